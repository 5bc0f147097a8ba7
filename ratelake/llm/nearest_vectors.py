"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-random rotations, each three rounds of sign flips and a fast Hadamard transform, turn every
unit vector, and the signed axis that it then points along most is its hash.  A table combines the
hashes of a few rotations into one bucket, so that larger inputs have more buckets.  A query probes
the buckets whose axes it points along best in every table, and is compared exactly with what they
hold.  What it finds near its best buckets tells beforehand which of all others can be among its nearest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

_QUERY_BLOCK = 512
_SCORES_AT_ONCE = 1 << 22


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
        half *= 2
    return rows / np.sqrt(size)


@dataclass(frozen=True)
class Hashing:
    """The rotations of every table, for vectors of one dimension.

    ``axes`` holds how many axes each rotation of a table distinguishes, besides their sign.
    """
    dimension: int
    axes: tuple[int, ...]
    seed: int

    @classmethod
    def for_rows(cls, count: int, dimension: int, seed: int) -> Hashing:
        """About 16 buckets for every unit of the square root of ``count``."""
        width = 1 << max(dimension - 1, 1).bit_length()
        bits, axes = round(np.log2(16 * max(count, 1) ** 0.5)), []
        while bits > 0:
            axes.append(min(width, 1 << (bits - 1)))
            bits -= axes[-1].bit_length()
        return cls(dimension, tuple(axes), seed)

    @property
    def buckets(self) -> int:
        return int(np.prod([2 * n for n in self.axes]))

    def _turned(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """How far every vector points along each signed axis, for every rotation of a table."""
        width = 1 << max(self.dimension - 1, 1).bit_length()
        padded = np.zeros((len(vectors), width))
        padded[:, :self.dimension] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = []
        for flips, kept in zip(np.random.default_rng([self.seed, table]).choice([-1.0, 1.0], (len(self.axes), 3, width)),
                               self.axes):
            rows = padded
            for signs in flips:
                rows = _hadamard(rows * signs)
            turned.append(np.hstack([rows[:, :kept], -rows[:, :kept]]))
        return turned

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket that holds each vector."""
        found = np.zeros(len(vectors), np.int64)
        for along in self._turned(vectors, table):
            found = found * along.shape[1] + along.argmax(axis=1)
        return found

    def probes(self, vectors: np.ndarray, table: int, stored: np.ndarray, probes: int,
               wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, bucket) of every probe: the best buckets, until they hold ``wanted`` vectors.

        At least ``probes`` are made.  A crowded bucket counts as two usual ones, so that a crowd
        of equal vectors doesn't end the search.
        """
        usual = np.minimum(stored, 2 * stored.sum() / max(np.count_nonzero(stored), 1))
        step, found = max(_SCORES_AT_ONCE // self.buckets, 1), []
        for start in range(0, len(vectors), step):
            scores = np.zeros((len(vectors[start:start + step]), 1), np.float32)
            for along in self._turned(vectors[start:start + step], table):
                scores = (scores[:, :, None] + along[:, None, :].astype(np.float32)).reshape(len(scores), -1)
            order = np.argsort(-scores, axis=1)
            before = np.cumsum(usual[order], axis=1) - usual[order]
            row, place = np.nonzero((np.arange(self.buckets) < probes) | (before < wanted))
            bucket = order[row, place]
            used = stored[bucket] > 0
            found.append((start + row[used], bucket[used]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _usable(batch: pa.RecordBatch, dimension: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows whose vectors are whole, finite and not zero, and these vectors in float64."""
    whole = np.array([n == dimension for n in batch["vector"].value_lengths().to_pylist()], bool)
    whole &= np.asarray(batch["id"].is_valid())
    batch = batch.filter(pa.array(whole))
    rows = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    good = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    return batch.filter(pa.array(good)), rows[good]


def _ranked(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` of each query by falling score, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], vec_id[keep], score[keep]


def _top(asked: np.ndarray, q: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query id, id and score of the ``k`` nearest ``rows`` for each query, ties to the smaller id.

    Equal vectors are compared once, and rows that repeat an id and its vector count once.
    """
    order, found = np.argsort(ids, kind="stable"), []
    ids, rows = ids[order], rows[order]
    distinct, group = np.unique(rows, axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    same = (np.diff(ids[by_group]) == 0) & (np.diff(group.ravel()[by_group]) == 0)
    by_group = by_group[np.append(True, ~same)]
    sizes = np.bincount(group.ravel()[by_group])
    firsts = np.cumsum(sizes) - sizes
    copies = min(k + 1, int(sizes.max()))  # one may be the query itself
    for start in range(0, len(q), _QUERY_BLOCK):
        part = q[start:start + _QUERY_BLOCK]
        products = part @ distinct.T
        best = min(k + 1, len(distinct))
        last = -np.partition(-products, best - 1, axis=1)[:, best - 1:best]
        row, near = np.nonzero(products >= last - 1e-9 * np.maximum(np.abs(last), 1e-9))  # with all ties of the last place
        place, copy = np.nonzero(np.arange(copies) < np.minimum(sizes[near], copies)[:, None])
        row, which = row[place], near[place]
        vec_id = ids[by_group[firsts[which] + copy]]
        score = np.einsum("ij,ij->i", part[row], distinct[which])  # the same for equal vectors everywhere
        query = asked[start + row]
        other = vec_id != query
        found.append(_ranked(query[other], vec_id[other], score[other], k))
    return tuple(np.concatenate(x) for x in zip(*found))


def _promising(q: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which queries reach their ``least`` score with any of ``rows``, and which rows reach it for any query."""
    reaching, reached = np.zeros(len(q), bool), np.zeros(len(rows), bool)
    for start in range(0, len(q), _QUERY_BLOCK):
        part = slice(start, start + _QUERY_BLOCK)
        near = q[part] @ rows.T >= least[part, None]
        reaching[part] = near.any(axis=1)
        reached |= near.any(axis=0)
    return reaching, reached


def _compare(queries: pa.Table, base: pa.Table, kind: type, dimension: int, k: int) -> pa.Table:
    """The ``k`` nearest vectors of ``base`` for each query, among those in the buckets that it probes.

    A query brings along the id ``last`` and score ``least`` of a vector that it has met before.  Nothing that
    goes after this one comes back.
    """
    def matrix(table):
        return np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(-1, dimension).astype(np.float64)

    def by_bucket(table):
        """Rows in the order of their buckets, one for each bucket that they name."""
        named = table["buckets"].to_pylist()
        row = np.repeat(np.arange(len(named)), [len(x) // 4 for x in named])
        bucket = np.frombuffer(b"".join(named), np.int32)
        order = np.argsort(bucket, kind="stable")
        return row[order], bucket[order]

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(base):
        asked, q, ids, rows = queries["id"].to_numpy(), matrix(queries), base["id"].to_numpy(), matrix(base)
        least, last = queries["least"].to_numpy(), queries["last"].to_numpy()
        lowest = least - 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(rows, axis=1).max()  # whatever was rounded
        (asking, probed), (held, holding) = by_bucket(queries), by_bucket(base)
        for bucket in np.intersect1d(probed, holding):
            mine = asking[slice(*np.searchsorted(probed, [bucket, bucket + 1]))]
            its = held[slice(*np.searchsorted(holding, [bucket, bucket + 1]))]
            if np.isfinite(lowest[mine]).all():
                reaching, reached = _promising(q[mine], lowest[mine], rows[its])
                mine, its = mine[reaching], its[reached]
            if len(mine):
                found.append(_top(asked[mine], q[mine], ids[its], rows[its], k))
    query, vec_id, score = _ranked(*(np.concatenate(x) for x in zip(*found)), k)
    if len(query):
        order = np.argsort(asked)
        at = order[np.searchsorted(asked, query, sorter=order)]
        wanted = (score > least[at]) | ((score >= lowest[at]) & (vec_id <= last[at]))
        query, vec_id, score = query[wanted], vec_id[wanted], score[wanted]
    return pa.table({"query_id": query, "vec_id": vec_id, "score": score})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            tables: int = 6, probes: int = 32, least_candidates: int = 1_000, block: int = 8_192,
            seed: int = 11) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision.

    Each query gets its ``k`` nearest found, ties to the smaller id, and never itself.  In every
    table it probes at least ``probes`` buckets, and goes on until it has met the 3/4 power of the
    number of vectors, or ``least_candidates`` if that is more.  So small tables are searched nearly
    whole, and the share that a query is compared with falls as the table grows.

    Vectors that are null, zero, of unusual length, or hold null or non-finite numbers take no part,
    nor do null ids; rows that repeat an id count once.

    Buckets are gathered into cells of about ``block`` vectors.  A query is sent once to each cell
    that it probes, with the list of its buckets there.  A crowded cell is dealt out in blocks of
    vectors by blocks of queries, so it is split over many tasks.

    Every query first visits only the cell of its best bucket in every table.  The ``k``-th vector
    found there goes along when it visits all its cells, and they return nothing that goes after
    it.  So the number of rows that a query gets back hardly grows with that of the cells.
    """
    everything = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    single = all(isinstance(d.schema["vector"].dataType.elementType, FloatType) for d in (everything, asked))
    kind = np.float32 if single else np.float64
    dimension, count = everything.agg(F.mode(F.when(F.size("vector") > 0, F.size("vector"))), F.count("vector")).first()
    dimension = dimension or 1
    hashing = Hashing.for_rows(count, dimension, seed)
    wanted = max(least_candidates, count ** 0.75)

    def collected(rows: DataFrame, places, size: int) -> np.ndarray:
        """How many vectors come to each place of each table; ``places`` names those of a batch."""
        def counted(batches):
            totals = np.zeros((tables, size), np.int64)
            for batch in batches:
                _, found = _usable(batch, dimension)
                for table in range(tables):
                    totals[table] += np.bincount(places(found, table), minlength=size)
            table, place = np.nonzero(totals)
            yield pa.RecordBatch.from_pydict({"t": pa.array(table, pa.int32()), "p": pa.array(place, pa.int32()),
                                              "n": pa.array(totals[table, place], pa.int64())})

        found = rows.mapInArrow(counted, "t int, p int, n long").groupBy("t", "p").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros((tables, size), np.int64)
        totals[found["t"].to_numpy(), found["p"].to_numpy()] = found["n"].to_numpy()
        return totals

    stored = collected(everything, hashing.bucket, hashing.buckets)
    cell_of = (np.cumsum(stored, axis=1) - stored) // block
    cells = int(cell_of.max()) + 1
    held = np.array([np.bincount(c, n, cells) for c, n in zip(cell_of, stored)])

    def probed(rows: np.ndarray, table: int):
        """Row and cell of every visit, where its buckets start in the list of all, and if the best is among them."""
        row, bucket = hashing.probes(rows, table, stored[table], probes, wanted)
        best = np.zeros(len(rows), np.int64)
        best[row[::-1]] = cell_of[table][bucket[::-1]]  # the first probe of each row is written last
        order = np.lexsort((bucket, cell_of[table][bucket], row))
        row, bucket = row[order], bucket[order]
        cell = cell_of[table][bucket]
        first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(cell) != 0))[:len(row)])
        return row[first], cell[first], first, bucket, cell[first] == best[row[first]]

    def blocks(totals):  # a usual cell holds less than two blocks
        return np.maximum(np.ceil(totals / (2 * block)), 1).astype(np.int64)

    base_blocks = blocks(held)
    query_blocks = blocks(collected(asked, lambda rows, table: probed(rows, table)[1], cells))

    def dealt(batch, rows, table, row, cell, buckets, own_blocks, other_blocks, is_query):
        """One output row for each block of the other side."""
        ids, bound = batch["id"].to_numpy(), [name for name in batch.schema.names if name in ("least", "last")]
        times = other_blocks[table][cell]
        visit = np.repeat(np.arange(len(row)), times)
        other = np.arange(len(visit)) - np.repeat(np.cumsum(times) - times, times)
        row, cell = row[visit], cell[visit]
        own = (ids[row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        own %= own_blocks[table][cell]
        part = (own, other) if is_query else (other, own)
        packed = [r.tobytes() for r in rows.astype(kind)]
        return pa.RecordBatch.from_pydict({
            "place": pa.array(table * cells + cell, pa.int64()), "query_block": pa.array(part[0], pa.int32()),
            "base_block": pa.array(part[1], pa.int32()), "id": pa.array(ids[row], pa.int64()),
            "vector": pa.array([packed[i] for i in row], pa.binary()),
            "buckets": pa.array([buckets[i] for i in visit], pa.binary()),
            **{name: batch[name].take(pa.array(row)) for name in bound}})

    def store(batches):
        for batch in batches:
            batch, rows = _usable(batch, dimension)
            for table in range(tables):
                bucket = hashing.bucket(rows, table)
                yield dealt(batch, rows, table, np.arange(len(rows)), cell_of[table][bucket],
                            [b.tobytes() for b in bucket.astype(np.int32)], base_blocks, query_blocks, False)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _compare(left, right, kind, dimension, k)

    cell = ["place", "query_block", "base_block"]
    schema = "place long, query_block int, base_block int, id long, vector binary, buckets binary"
    held_rows = everything.mapInArrow(store, schema)

    def found(bounded: DataFrame, best_only: bool) -> DataFrame:
        """The ``k`` nearest of each query, in the cells of its best buckets or in all that it probes."""
        def probe(batches):
            for batch in batches:
                for start in range(0, len(batch), 1_000):
                    part, rows = _usable(batch.slice(start, 1_000), dimension)
                    for table in range(tables):
                        row, cell, first, bucket, has_best = probed(rows, table)
                        lists = np.split(bucket.astype(np.int32), first[1:])
                        visit = np.flatnonzero(has_best | (not best_only))
                        yield dealt(part, rows, table, row[visit], cell[visit], [lists[i].tobytes() for i in visit],
                                    query_blocks, base_blocks, True)

        pairs = (bounded.mapInArrow(probe, schema + ", least double, last long").groupBy(*cell)
                 .cogroup(held_rows.groupBy(*cell)).applyInArrow(compare, "query_id long, vec_id long, score double"))
        nearest_first = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    no_score, no_id = F.lit(float("-inf")), F.lit(0).cast("long")
    bounds = (found(asked.select("id", "vector", no_score.alias("least"), no_id.alias("last")), best_only=True)
              .where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score", "vec_id"))
    return found(asked.join(bounds, "id", "left").select(
        "id", "vector", F.coalesce("score", no_score).alias("least"), F.coalesce("vec_id", no_id).alias("last")), best_only=False)
