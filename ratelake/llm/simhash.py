"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

The 64 bits are split into parts, correlated bits together.  If two fingerprints differ in at
most ``d`` bits and the parts' thresholds add up to ``d - parts + 1``, some part differs within
its threshold.  Dynamic programming hands out the thresholds so that the estimated number of
probes and candidates is least.  "Within t bits on a part" is the same as "equal once some t bits
of it are masked", so a plan is a list of bit masks: fingerprints are grouped by each mask, and
the members of a group are verified against each other.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.llm.batches import text_runs
from ratelake.llm.components import connected_components
from ratelake.llm.tables import saved

_ALL = (1 << 64) - 1


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 if it has no word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # ASCII case and spaces only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3,
                      output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed 64-bit number."""
    def compute(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t, shingle) for run in text_runs(texts) for t in run), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.withColumn(output, F.arrow_udf(compute, T.LongType()).asNondeterministic()(F.col(text)))


def _joint_bits(batches):
    """Over one partition: how many fingerprints have bits i and j both set."""
    total = np.zeros((64, 64))
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        for start in range(0, len(values), 50_000):
            bits = np.unpackbits(values[start:start + 50_000].astype("<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
    i, j = np.triu_indices(64)
    yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                      "n": pa.array(total[i, j], pa.float64())})


def bit_statistics(fingerprints: DataFrame) -> np.ndarray:
    """The 64 x 64 matrix of joint bit counts over all fingerprints."""
    counts = (fingerprints.select("fingerprint").mapInArrow(_joint_bits, "i int, j int, n double")
              .groupBy("i", "j").agg(F.sum("n").alias("n")).toArrow())
    joint = np.zeros((64, 64))
    joint[counts["i"].to_numpy(), counts["j"].to_numpy()] = counts["n"].to_numpy()
    return np.maximum(joint, joint.T)


def _parts(correlation: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` even parts, each grown by the bit closest to its last one."""
    left, parts = set(range(64)), []
    for k in range(count):
        part = [min(left)]
        left.remove(part[0])
        while len(part) < (64 + k) // count:
            part.append(max(left, key=lambda b: (correlation[part[-1], b], -b)))
            left.remove(part[-1])
        parts.append(part)
    return parts


def _near_chance(part: list[int], p11: np.ndarray, distance: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, .. ``distance`` bits of a part.

    Follows the part bit by bit; each bit's chance to differ depends on the bit before it.
    """
    one = p11.diagonal()
    differs = 2 * one * (1 - one)
    equal, unequal = np.zeros(distance + 2), np.zeros(distance + 2)  # by the state of the last bit
    equal[0], unequal[1] = 1 - differs[part[0]], differs[part[0]]
    for a, b in zip(part, part[1:]):
        both, only_a, only_b = p11[a, b], one[a] - p11[a, b], one[b] - p11[a, b]
        none = 1 - both - only_a - only_b
        a_equal, a_unequal = max(1 - differs[a], 1e-12), max(differs[a], 1e-12)
        to_equal = (both**2 + only_a**2 + only_b**2 + none**2) / a_equal
        from_unequal = 2 * (both * only_b + only_a * none) / a_unequal
        stay = equal * min(to_equal, 1) + unequal * min(from_unequal, 1)
        move = equal * max(1 - to_equal, 0) + unequal * max(1 - from_unequal, 0)
        equal, unequal = stay, np.concatenate([[0], move[:-1]])
    return np.cumsum(equal + unequal)[:distance + 1]


def plan_masks(joint: np.ndarray, count: int, distance: int = 3, probe_cost: float = 40.0) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` bits agree on at least one.

    Tries 1 to ``distance + 1`` parts; for each, thresholds come from dynamic programming over the
    parts.  The cost of a threshold is its number of masks per fingerprint, ``probe_cost`` each,
    plus the candidates a fingerprint is expected to meet.
    """
    p11 = joint / max(count, 1)
    one = p11.diagonal()
    deviation = np.sqrt(np.maximum(one * (1 - one), 1e-12))
    correlation = abs(p11 - np.outer(one, one)) / np.outer(deviation, deviation)
    best = (float("inf"), [])
    for number in range(1, distance + 2):
        budget = distance - number + 1
        # spent thresholds -> (cost, masks); a part may be left out, which counts as -1
        plans = {0: (0.0, [])}
        for part in _parts(correlation, number):
            near = _near_chance(part, p11, distance)
            mask = sum(1 << b for b in part)
            options = {-1: (0.0, [])}
            for t in range(min(distance, 2) + 1):
                masks = [mask - sum(1 << b for b in gone) for gone in combinations(part, t)]
                options[t] = (len(masks) * probe_cost + count * near[t] * len(masks), masks)
            plans = {spent: min(((cost + more, masks + own) for before, (cost, masks) in plans.items()
                                 for t, (more, own) in options.items() if before + t == spent),
                                key=lambda x: x[0])
                     for spent in {before + t for before in plans for t in options}}
        reached = [plans[s] for s in plans if s >= budget]
        best = min([best, *reached], key=lambda x: x[0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index reachable from every index, over links ``a``-``b``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
        if (label == before).all():
            return label


def _links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, distance: int):
    """Links among rows sorted by key: each row within ``distance`` of others points to one of its kin."""
    a_parts, b_parts, rows, step = [], [], np.arange(len(keys)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        a_parts.append(close)
        b_parts.append(close + step)
    a, b = np.concatenate(a_parts or [rows]), np.concatenate(b_parts or [rows])
    if not len(a):
        return ids[:0], ids[:0]
    root = _forest(len(keys), a, b)
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return ids[linked], ids[root[linked]]


def _finer(mask: int, distance: int, prints: np.ndarray) -> list[int]:
    """``mask`` with further bits, for each of ``distance`` + 1 parts of the others.

    Fingerprints within ``distance`` agree in one of the parts.  The bits that vary most among
    ``prints`` are dealt out evenly, so that every part tells members apart.
    """
    set_in = [np.count_nonzero(prints.view(np.uint64) >> np.uint64(b) & np.uint64(1)) for b in range(64)]
    rest = sorted((b for b in range(64) if not mask >> b & 1), key=lambda b: -min(set_in[b], len(prints) - set_in[b]))
    return [mask | sum(1 << b for b in rest[part::distance + 1]) for part in range(distance + 1)]


def _verify(distance: int, largest_group: int):
    """Turn rows sorted by key into links; members of a larger group come back under finer masks."""
    def run(batches):
        held = [np.zeros(0, np.int64)] * 4
        spilling, finer = None, []  # key of a group that is too large, and the masks that its rows are passed on with

        def out(kind, a, b, fp):
            return pa.RecordBatch.from_pydict({
                "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                "fingerprint": pa.array(fp, pa.int64()), "open": pa.array(np.full(len(a), kind), pa.bool_())})

        def finish(rows):
            keys, _, prints, ids = rows
            if len(keys):
                a, b = _links(keys, prints.view(np.uint64), ids, distance)
                yield out(False, a, b, np.zeros(len(a), np.int64))

        def pass_on(rows):
            _, _, prints, ids = rows
            for mask in finer:
                yield out(True, ids, np.full(len(ids), _signed(mask)), prints)

        for batch in batches:
            now = [batch[c].to_numpy(zero_copy_only=False) for c in ("key", "mask", "fingerprint", "id")]
            if spilling is not None:
                end = np.searchsorted(now[0], spilling, "right")
                yield from pass_on([c[:end] for c in now])
                now = [c[end:] for c in now]
                if not len(now[0]):
                    continue
                spilling = None
            held = [np.concatenate([x, y]) for x, y in zip(held, now)]
            cut = np.searchsorted(held[0], held[0][-1], "left") if len(held[0]) else 0
            yield from finish([c[:cut] for c in held])
            held = [c[cut:] for c in held]
            if len(held[0]) > largest_group and (~held[1][0].view(np.uint64)).bit_count() > distance:
                spilling = held[0][0]
                finer = _finer(int(held[1][0]) % 2**64, distance, held[2])
                yield from pass_on(held)
                held = [c[:0] for c in held]
        yield from finish(held)
    return run


def near_links(classes: DataFrame, masks: list[int], distance: int = 3,
               largest_group: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join all ``id`` whose ``fingerprint`` lie within ``distance`` bits.

    Chains of links stand for pairs, so a dense group gives about one link per member.  A group
    of more than about ``largest_group`` fingerprints under one key is split by further bits, again
    and again until its parts are small: of ``distance`` + 1 parts of the bits that its members
    needn't share, any pair within ``distance`` shares one.
    """
    fp, mask = F.col("fingerprint"), F.col("mask")
    rows = classes.select("id", "fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        keyed = rows.select(F.xxhash64(fp.bitwiseAND(mask), mask).alias("key"), "mask", "fingerprint", "id")
        found = saved(keyed.repartition("key").sortWithinPartitions("key")
                      .mapInArrow(_verify(distance, largest_group), "a long, b long, fingerprint long, open boolean"))
        closed = found.where("not open").select("a", "b")
        links = closed if links is None else links.unionByName(closed)
        rows = found.where("open").select(F.col("a").alias("id"), "fingerprint", F.col("b").alias("mask"))
        if rows.isEmpty():
            return links


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component`` of every row.

    The component is the smallest key reachable over fingerprints that differ in at most
    ``distance`` bits.  Texts without a word have fingerprint 0 and are linked like others.  Equal
    fingerprints are one class with one row in the search, however many documents share them.
    Rows that repeat a key get a row each; rows with a null key take the component of their
    fingerprint's other documents, or null.
    """
    prints = saved(with_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                     "text", shingle).select("key", "fingerprint"))
    classes = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("id")).where("id is not null"))
    masks = plan_masks(bit_statistics(classes), classes.count(), distance)
    components = connected_components(near_links(classes, masks, distance))
    labelled = (classes.join(components, F.col("id") == F.col("node"), "left")
                .select(F.col("fingerprint").alias("class_print"), F.coalesce("component", "id").alias("component")))
    return (prints.join(labelled, F.col("fingerprint") == F.col("class_print"), "left")
            .select(F.col("key").alias(key), "fingerprint", "component"))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                     distance: int = 3) -> DataFrame:
    """``docs`` without the near copies: of each component the document with the smallest key stays.

    Rows that repeat a key share its fate, and rows without a key stay.
    """
    dropped = (near_duplicates(docs, text, key, shingle, distance)
               .where(F.col(key) != F.col("component")).select(F.col(key).alias("dropped_key")).distinct())
    return docs.join(dropped, docs[key] == dropped["dropped_key"], "left_anti")
