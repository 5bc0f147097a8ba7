"""The trie of shared beginnings, against a trie of nested dictionaries."""

import hashlib
import random

import pytest

from ratelake.llm import queries

TURNS = "conv_id long, turn int, role string, text string, depth string, name string"


def table(spark, rows):
    """Turns with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)


def slow_trie(rows, ids):
    """(conv_id, depth) -> the other columns."""
    talks = {i: [] for i in sorted({*ids, *(r[0] for r in rows)} - {None})}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    root = {"members": [], "ends": [], "next": {}}
    for conv, turns in talks.items():
        node = root
        node["members"].append(conv)
        for _, _, *said in sorted(turns):
            node = node["next"].setdefault(tuple(said), {"members": [], "ends": [], "next": {}})
            node["members"].append(conv)
        node["ends"].append(conv)
    found = {}

    def visit(node, depth, text, parent):
        own = node["members"][0]
        below = [visit(child, depth + 1, said[1], own) for said, child in node["next"].items()]
        leaves = sum(b[0] for b in below) or 1
        spared = sum(b[1] for b in below) + (len(node["members"]) - 1) * len(text.encode())
        found[own, depth] = (parent, len(node["members"]), len(below), leaves, spared,
                             hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest())
        return leaves, spared

    if talks:
        visit(root, 0, "", None)
    return found


def nodes_of(spark, rows, ids=()):
    found = queries.shared_beginnings(table(spark, rows), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in found.collect()}


def test_trie_of_conversations(spark):
    rng = random.Random(4)
    # made-up turns of one letter, so that many conversations begin alike
    rows = [(conv, turn, rng.choice("uuua"), rng.choice("xxxé")) for conv in range(60) for turn in range(rng.randrange(12))]
    rows += [(100, turn, "u", "x") for turn in range(37)]
    rows += [(101, None, None, None), (101, None, "", ""), (101, 3, "u", None), (101, 3, "a", "x"), (102, 1, "u", "x" * 100_000),
             (None, 1, "u", "x"), (-5, 0, "u", "x")]
    assert nodes_of(spark, rows, [7, 200, None]) == slow_trie(rows, [7, 200])


@pytest.mark.parametrize("ids", [[], [3, 9]])
def test_no_turns(spark, ids):
    assert nodes_of(spark, [], ids) == slow_trie([], ids)
