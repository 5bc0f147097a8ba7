"""Find passages that repeat word for word across a corpus, and texts without them.

Every text is cut into blocks of half a window, end to end; these are the anchors.  A repeated window
holds at least one whole anchor of its first occurrence, so it is enough to look up the words at every
place of every text among the anchors.  A hit is extended to the windows around it, and those are
compared over their full length.  What the repeated windows cover together are the maximal repeats.

Texts are dealt over parts of a few megabytes.  Parts exchange hashes, packed and free of repeats within
the part, by ranges of hash values; so a passage that all texts share costs one number for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import text_runs

_NO_KEY = np.iinfo(np.int64).max
_ANCHOR_SEED, _WINDOW_SEED, _RANGE_SEED = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93


def _mix(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    mixed = left * np.uint64(seed)
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of the ``length`` values from each place on; pieces of doubled length are joined."""
    found, covered, piece, size = None, 0, words, 1
    while size <= length:
        if length & size:
            found = piece if found is None else _mix(found[:len(words) - covered - size + 1], piece[covered:], seed)
            covered += size
        size *= 2
        if size <= length:
            piece = _mix(piece[:max(len(words) - size + 1, 0)], piece[size // 2:], seed)
    return found[:max(len(words) - length + 1, 0)]


class _Part:
    """The texts of one part in their order, as word hashes one after another."""

    def __init__(self, table: pa.Table):
        self.table = table.append_column("order", pc.fill_null(table["key"], _NO_KEY)).sort_by(
            [("order", "ascending"), ("text", "ascending")])
        self.texts = self.table["text"].combine_chunks()
        hashes, self.sizes = [np.zeros(0, np.uint64)], []
        for words in self.split():
            hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
            self.sizes.append(len(words))
        self.words = np.concatenate(hashes)
        self.text_of = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def split(self) -> Iterator[list[bytes]]:
        """The words of each text."""
        for run in text_runs(self.texts):
            for text in run:
                yield text.encode("utf-8", "surrogatepass").split()  # at ASCII white space only

    def hashes(self, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window at each place, and whether one text holds all of it."""
        found = rolling_hashes(self.words, length, seed)
        return found, self.text_of[:len(found)] == self.text_of[length - 1:][:len(found)]

    def anchors(self, length: int, ranges: int) -> tuple[np.ndarray, ...]:
        """Places that hold ``length`` words; their hashes, range and 32 more bits; and which are anchors."""
        found, whole = self.hashes(length, _ANCHOR_SEED)
        places = np.flatnonzero(whole)
        begins = np.cumsum([0, *self.sizes])[self.text_of[places]]
        low = found[places] & np.uint64(0xFFFFFFFF)
        high = (found[places] >> np.uint64(32)) % np.uint64(ranges)
        return places, high << np.uint64(32) | low, (places - begins) % length == 0


def _range_slices(ranges: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each range number in an ascending array, and where it stands."""
    numbers, begins = np.unique(ranges, return_index=True)
    for number, begin, end in zip(numbers.tolist(), begins, [*begins[1:], len(ranges)]):
        yield number, slice(begin, end)


def _binary(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _numbers(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(packed, kind) for packed in column.to_pylist()]


_LOOKUPS = "hash_range long, part long, anchors binary, others binary"


def _look_up(table: pa.Table, block: int, ranges: int) -> pa.Table:
    """The different block hashes of a part: those of anchors, and those at other places only."""
    _, keys, is_anchor = _Part(table).anchors(block, ranges)
    anchors = np.unique(keys[is_anchor])
    rows = {}
    for place, found in enumerate((anchors, np.setdiff1d(keys, anchors))):
        for number, at in _range_slices(found >> np.uint64(32)):
            rows.setdefault(number, [np.zeros(0, np.uint32)] * 2)[place] = found[at].astype(np.uint32)
    return pa.table({"hash_range": pa.array(list(rows), pa.int64()),
                     "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int64()),
                     "anchors": _binary(r[0] for r in rows.values()), "others": _binary(r[1] for r in rows.values())})


def _shared(table: pa.Table) -> pa.Table:
    """Of one range of hashes: for each part, those that another part has too, and that are anchors in one."""
    anchors, others = _numbers(table["anchors"], np.uint32), _numbers(table["others"], np.uint32)
    values, parts = np.unique(np.concatenate(anchors + others), return_counts=True)
    common = np.intersect1d(values[parts > 1], np.concatenate(anchors))
    hits = [np.concatenate([x[np.isin(x, common)] for x in pair]) for pair in zip(anchors, others)]
    return pa.table({"part": table["part"], "hash_range": table["hash_range"], "hits": _binary(hits)})


_WINDOWS = "hash_range long, part long, windows binary, keys binary"


def _extend(table: pa.Table, hits: pa.Table, length: int, block: int, ranges: int) -> pa.Table:
    """The windows around hits, each different one once, with the key of the first text that has it."""
    if not len(table):
        return pa.table({n: pa.array([], t) for n, t in
                         zip(("hash_range", "part", "windows", "keys"), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))})
    part = _Part(table)
    places, keys, is_anchor = part.anchors(block, ranges)
    values, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    known = np.zeros(len(values), bool)
    known[which[is_anchor]] = True
    known &= times > 1
    for number, packed in zip(hits["hash_range"].to_pylist(), _numbers(hits["hits"], np.uint32)):
        known[np.searchsorted(values, packed.astype(np.uint64) | np.uint64(number << 32))] = True
    windows, whole = part.hashes(length, _WINDOW_SEED)
    before = np.zeros(len(part.words) + 2, np.int64)  # hits before each place
    before[places[known[which]] + 1] = 1
    np.cumsum(before, out=before)
    starts = np.arange(len(windows))
    starts = starts[whole & (before[starts + length - block + 1] > before[starts])]
    _, first = np.unique(windows[starts], return_index=True)
    starts = starts[np.sort(first)]
    number = rolling_hashes(part.words, length, _RANGE_SEED)[starts] % np.uint64(ranges)
    order = np.argsort(number, kind="stable")
    starts, text_keys = starts[order], part.table["order"].to_numpy()
    rows = list(_range_slices(number[order]))
    return pa.table({"hash_range": pa.array([n for n, _ in rows], pa.int64()),
                     "part": pa.array([table["part"][0].as_py()] * len(rows), pa.int64()),
                     "windows": _binary(windows[starts[at]] for _, at in rows),
                     "keys": _binary(text_keys[part.text_of[starts[at]]] for _, at in rows)})


def _later(table: pa.Table) -> pa.Table:
    """Of one range of windows: for each part, those that an earlier text of another part has."""
    windows, keys = _numbers(table["windows"], np.uint64), _numbers(table["keys"], np.int64)
    sizes = [len(w) for w in windows]
    part = np.repeat(table["part"].to_numpy(), sizes)
    everything = np.concatenate(windows)
    order = np.lexsort((part, np.concatenate(keys), everything))
    later = np.zeros(len(everything), bool)
    later[order[1:]] = everything[order[1:]] == everything[order[:-1]]
    return pa.table({"part": table["part"], "repeated": _binary(
        w[flags] for w, flags in zip(windows, np.split(later, np.cumsum(sizes)[:-1])))})


_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _cut(table: pa.Table, repeated: pa.Table, length: int) -> pa.Table:
    """Mark the words of repeated windows, and join the others."""
    part = _Part(table) if len(table) else None
    rows = {"key": [], "n_words": [], "repeats": [], "kept": []}
    if part:
        windows, whole = part.hashes(length, _WINDOW_SEED)
        places = np.flatnonzero(whole)
        windows = windows[places]
        later = np.ones(len(places), bool)
        later[np.unique(windows, return_index=True)[1]] = False
        later |= np.isin(windows, np.concatenate([np.zeros(0, np.uint64), *_numbers(repeated["repeated"], np.uint64)]))
        edges = np.zeros(len(part.words) + 1, np.int64)
        edges[places[later]] += 1
        edges[places[later] + length] -= 1
        covered = np.cumsum(edges)[:-1] > 0
        rows["key"] = part.table["key"].to_pylist()
        begin = 0
        for words in part.split():
            gone = covered[begin:begin + len(words)]
            begin += len(words)
            steps = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            rows["n_words"].append(len(words))
            rows["repeats"].append([{"begin": a, "end": b} for a, b in zip(steps[::2], steps[1::2])])
            bounds = [0, *steps, len(words)]
            kept = [w for a, b in zip(bounds[::2], bounds[1::2]) for w in words[a:b]] if steps else words
            rows["kept"].append(b" ".join(kept).decode("utf-8", "surrogatepass"))
    return pa.table({"key": pa.array(rows["key"], pa.int64()), "n_words": pa.array(rows["n_words"], pa.int64()),
                     "repeats": pa.array(rows["repeats"], _SPANS), "kept": pa.array(rows["kept"], pa.string())})


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 20,
                      part_bytes: int = 8_000_000, range_words: int = 4_000_000) -> DataFrame:
    """``key``, ``n_words``, ``repeats`` and ``kept`` of every row.

    Words end at ASCII white space.  ``repeats`` lists the spans of words (first, and first after) that
    windows of ``length`` words cover which also begin earlier: in a text with a smaller key, or further
    ahead in the same one.  So the first occurrence of a passage stays, and all others go.  ``kept`` holds
    the words outside the spans, joined by single spaces.  Windows are judged by the texts as given.

    Null texts have no words.  Rows that repeat a key follow each other by text; rows without a key come
    after all others.  Other columns are not read, and an empty table gives no rows.  A part holds about
    ``part_bytes`` of text and a range the hashes of about ``range_words`` words, in one task's memory each.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts, ranges = 1 + size // part_bytes, 1 + size // 6 // range_words
    block = (length + 1) // 2
    number = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                        F.pmod(number, F.lit(parts)).alias("part")).groupBy("part")
    lookups = texts.applyInArrow(lambda table: _look_up(table, block, ranges), _LOOKUPS)
    hits = lookups.groupBy("hash_range").applyInArrow(_shared, "part long, hash_range long, hits binary")
    windows = texts.cogroup(hits.groupBy("part")).applyInArrow(
        lambda table, found: _extend(table, found, length, block, ranges), _WINDOWS)
    later = windows.groupBy("hash_range").applyInArrow(_later, "part long, repeated binary")
    spans = "array<struct<begin: long, end: long>>"
    return texts.cogroup(later.groupBy("part")).applyInArrow(
        lambda table, found: _cut(table, found, length),
        f"key long, n_words long, repeats {spans}, kept string").withColumnRenamed("key", key)
