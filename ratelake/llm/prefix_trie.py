"""The trie of conversations that begin alike, with counts and totals for every shared beginning.

The trie is built by van Emde Boas recursion: it is cut at half its height into an upper trie and a forest of
lower ones, one below each cut prefix, and so on down to single turns.  All pieces of one height are rows of
one table.  Joining two halves takes one step for all of them: the lower halves' prefixes are named by the
cut prefix that they hang on.  Totals then go the other way: at each height, what the roots of the lower
tries have summed up is grafted onto every turn above them in the upper half.  So a conversation of n turns
takes log n steps, and its turns may lie in different tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ratelake.llm.tables import saved


@dataclass(frozen=True)
class Trie:
    """``nodes`` and ``ends``.

    A node is known by ``conv_id``, the smallest that passes through it, and ``depth``.  It has
    ``parent_conv_id`` (null for the root), ``n_convs`` through it, ``n_children``, and, over its subtree,
    ``n_leaves`` and ``saved_bytes``: text that need not be stored or computed again.  ``ends`` gives the node
    (``conv_id``, ``depth``) at which each ``member`` ends.
    """
    nodes: DataFrame
    ends: DataFrame


def _name(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _numbered(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """Each turn's depth, a name for its role and text, and the length of its text; every conversation's root."""
    said = turns.select(F.col(key).cast("long").alias("conv"), F.col(order).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).cast("binary").alias("role"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).where("conv is not null")
    place = W.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    length = F.octet_length("role").cast("string").cast("binary")
    return said.select("conv", F.row_number().over(place).cast("long").alias("depth"),
                       _name(length, F.lit(b":"), F.col("role"), F.col("text")).alias("name"),
                       F.octet_length("text").cast("long").alias("bytes"))


def _name_prefixes(turns: DataFrame) -> DataFrame:
    """Replace each turn's name by one for everything up to it, joining tries of doubled height."""
    deepest, half, rest = turns.agg(F.max("depth")).first()[0] or 0, 1, turns.where("depth > 0")
    whole = [turns.where("depth = 0")]  # prefixes that begin at the root are done
    while half <= deepest:
        trie = F.floor(F.col("depth") / (2 * half)).alias("trie")
        cuts = (whole[-1].unionByName(rest).where(F.col("depth") % (2 * half) == half - 1)
                .select("conv", trie, F.col("name").alias("cut")))
        lower = F.col("depth") % (2 * half) >= half
        named = (rest.where(lower).withColumn("trie", trie).join(cuts, ["conv", "trie"])
                 .withColumn("name", _name(F.col("cut"), F.col("name"))).select(*turns.columns))
        joined = saved(named.unionByName(rest.where(~lower & (F.col("depth") >= 2 * half))))
        half *= 2
        whole.append(joined.where(F.col("depth") < half))
        rest = joined.where(F.col("depth") >= half)
    found = whole[0]
    for part in whole[1:]:
        found = found.unionByName(part)
    return found


def _graft_totals(own: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_bytes`` of every node over its subtree, joining tries of doubled height."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_bytes")]
    totals, half = own, 1
    while half <= deepest:
        roots = totals.where(F.col("depth") % (2 * half) == half).select(
            F.col("conv_id").alias("conv"), F.floor(F.col("depth") / (2 * half)).alias("trie"), "n_leaves", "saved_bytes")
        above = (paths.where(F.col("depth") % (2 * half) < half)
                 .withColumn("trie", F.floor(F.col("depth") / (2 * half))).join(roots, ["conv", "trie"]))
        totals = saved(totals.unionByName(above.groupBy("conv_id", "depth").agg(*sums))
                       .groupBy("conv_id", "depth").agg(*sums))
        half *= 2
    return totals


def build(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
          role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations, each a sequence of (role, text) by ``order``, null first.

    ``conversations`` may name further ones, by ``key``, that have no turns; they begin and end at the root.
    Turns of equal order follow each other by role and text.  Null roles and texts are empty, repeated turns
    count each time, and turns without a key are left out.  Other columns are not read; without conversations
    there are no nodes.
    """
    numbered = _numbered(turns, key, order, role, text)
    members = numbered.select("conv")
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col(key).cast("long").alias("conv")).dropna())
    roots = members.distinct().select("conv", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"),
                                      F.lit(0).cast("long").alias("bytes"))
    named = _name_prefixes(saved(roots.unionByName(numbered)))
    nodes = saved(named.groupBy("depth", "name").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"),
                                                     F.first("bytes").alias("bytes")))
    paths = saved(named.select("conv", "depth", "name").join(nodes.select("depth", "name", "conv_id"), ["depth", "name"])
                  .select("conv", "depth", "conv_id"))
    parents = paths.select(F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    placed = saved(nodes.join(parents, ["conv_id", "depth"], "left"))
    children = (placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    counted = saved(placed.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]))
    own = counted.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    totals = _graft_totals(own, paths, counted.agg(F.max("depth")).first()[0] or 0)
    last = F.max(F.struct("depth", "conv_id")).alias("last")
    return Trie(counted.join(totals, ["conv_id", "depth"]).select(
                    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
                paths.groupBy(F.col("conv").alias("member")).agg(last).select("last.conv_id", "last.depth", "member"))


def member_digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends``, the SHA-256 of its members in ascending order, joined by commas.

    Members pass through in order and only the running digest is kept, so memory does not grow with them.
    """
    def digest(batches):
        node, running = None, None
        for batch in batches:
            found = []
            for conv, depth, member in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "member"))):
                if (conv, depth) != node:
                    if node:
                        found.append((*node, running.hexdigest()))
                    node, running = (conv, depth), hashlib.sha256(str(member).encode())
                else:
                    running.update(f",{member}".encode())
            yield packed(found)
        if node:
            yield packed([(*node, running.hexdigest())])

    def packed(rows):
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([r[0] for r in rows], pa.int64()),
                                           "depth": pa.array([r[1] for r in rows], pa.int64()),
                                           "ends_sha256": pa.array([r[2] for r in rows], pa.string())})

    return (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))
