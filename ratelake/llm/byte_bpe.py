"""Byte-level BPE encoding and decoding with public rank files.

A text is cut into pieces, and the pairs of each piece are merged by rank.  The cuts are found
without a regular expression: characters become classes, each class is a function from automaton
state to state, and such functions can be composed in any grouping.  So blocks of text are scanned
side by side for every possible first state, then linked.

The pieces are those of the common pattern for such vocabularies: the contractions 's 't 're 've
'm 'll 'd; runs of letters, of numbers and of other signs, each with a space before it if there is
one; and white space, whose last character stands alone if text follows.
"""

from __future__ import annotations

import base64
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratelake.llm.batches import runs

LETTER, NUMBER, OTHER, SPACE, LONE_SPACE, PREFIX, SHORT, LONG, END = range(9)

# States: what the last character left open
NOTHING, LETTERS, NUMBERS, OTHERS, SPACES, PREFIXED, ONE_MORE, TWO_MORE = range(8)

#: Next state by class and state; 8 is added where the character starts a piece.
_START = 8
_STEPS = np.empty((9, 8), np.uint8)
for _class, _run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
    _STEPS[_class] = _START + _run
    _STEPS[_class, [_run, PREFIXED]] = _run
_STEPS[LETTER, ONE_MORE], _STEPS[LETTER, TWO_MORE] = NOTHING, ONE_MORE
_STEPS[SPACE] = _START + SPACES
_STEPS[SPACE, SPACES] = SPACES
_STEPS[LONE_SPACE] = _START + NOTHING
_STEPS[PREFIX] = _START + PREFIXED
for _class, _open in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):  # an apostrophe that may begin a contraction
    _STEPS[_class] = _START + _open
    _STEPS[_class, [OTHERS, PREFIXED]] = OTHERS
_STEPS[END] = _START + NOTHING
#: The same, blind to starts and to be indexed by 8 * class + state.
_NEXT = (_STEPS % _START).ravel()
_MARKED = _STEPS.ravel()


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other, as the tokenizer's own patterns match."""
    classes = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        matched = bytes(matcher.encode_ordinary(everything)).decode()  # what doesn't match is left out
        classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(texts: list[str], classes: np.ndarray, columns: int = 4_096) -> tuple[str, np.ndarray]:
    """The texts joined with a NUL after each, and where every piece and every such NUL begins."""
    joined = "\0".join(texts) + "\0"
    chars = np.frombuffer((joined + "\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    size = len(joined)
    kinds = classes[chars]
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[ends] = END
    kinds[size:] = END
    spaces = np.flatnonzero(kinds[:size] == SPACE)
    last = spaces[(kinds[spaces + 1] != SPACE) & (kinds[spaces + 1] != END)]
    kinds[last] = np.where(chars[last] == 32, PREFIX, LONE_SPACE)
    quotes = np.flatnonzero(chars[:size] == ord("'"))
    one, two = chars[quotes + 1], chars[quotes + 2]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    longer = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[quotes[longer]] = LONG

    # one row per step, one column per block of text, so that all blocks advance together
    columns = max(1, min(columns, size // 64))
    rows = -(-size // columns)
    steps = np.full(rows * columns, END, np.uint8)
    steps[:size] = kinds[:size]
    steps = np.ascontiguousarray(steps.reshape(columns, rows).T) * np.uint8(8)
    reached = np.repeat(np.arange(8, dtype=np.uint8)[:, None], columns, axis=1)
    for step in steps:
        reached = _NEXT[step + reached]
    first, state = np.empty(columns, np.uint8), NOTHING
    for block, function in enumerate(reached.T.tolist()):
        first[block] = state
        state = function[state]
    marked = np.empty_like(steps)
    for row, step in enumerate(steps):
        marked[row] = _MARKED[step + first]
        first = marked[row] & np.uint8(7)
    return joined, np.flatnonzero(marked.T.ravel()[:size] >= _START)


@dataclass(frozen=True)
class Vocabulary:
    """Ranks of byte strings, and the code point classes."""
    ranks: dict[bytes, int]
    classes: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a line for each token, base64 bytes and rank."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs}, character_classes())


class _PieceCache(dict):
    """Piece -> its token ids, packed as 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # The pattern takes each given piece whole: what is left to do is the merging.
        merger = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.merge = merger.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        found = self[piece] = array("i", self.merge(piece)).tobytes()
        return found


class Codec:
    """Encodes and decodes batches of texts; keeps the merged pieces of earlier batches."""

    def __init__(self, vocabulary: Vocabulary, max_cached: int = 200_000):
        self.vocabulary, self.max_cached = vocabulary, max_cached
        self.cache = _PieceCache(vocabulary.ranks)
        size = max(vocabulary.ranks.values()) + 1
        self.lengths = np.zeros(size + 1, np.int64)
        for token, rank in vocabulary.ranks.items():
            self.lengths[rank] = len(token)
        by_rank = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.begins = np.concatenate([[0], np.cumsum(self.lengths[:-1])])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.cache) > self.max_cached:
            self.cache.clear()
        joined, starts = piece_starts(texts, self.vocabulary.classes)
        begins = starts.tolist()
        pieces = map(joined.__getitem__, map(slice, begins, begins[1:]))
        merged = list(map(self.cache.__getitem__, pieces))
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) - 1).tolist()  # the NULs
        return [np.frombuffer(b"".join(merged[a:b]), np.int32)
                for a, b in zip([0] + [end + 1 for end in ends], ends)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token of a text begins."""
        sizes = self.lengths[ids]
        return (np.cumsum(sizes) - sizes).astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Bytes of one text: every token's bytes are copied to its offset."""
        sizes = self.lengths[ids]
        source = np.repeat(self.begins[ids] - offsets, sizes)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


_worker: dict[str, object] = {}


def _codec(shared) -> Codec:
    """This worker's codec for a broadcast vocabulary, kept from task to task."""
    if shared.value is not _worker.get("vocabulary"):
        _worker.update(vocabulary=shared.value, codec=Codec(shared.value))
    return _worker["codec"]


_IDS = T.ArrayType(T.IntegerType())
_TOKENS = T.StructType([T.StructField("ids", _IDS), T.StructField("offsets", _IDS)])


def _with_columns(docs: DataFrame, change, **added: T.DataType) -> DataFrame:
    """``docs`` with the columns that ``change`` makes of each Arrow batch, in place of any of that name."""
    names = {name.lower() for name in added}
    kept = [k for k, field in enumerate(docs.schema) if field.name.lower() not in names]
    schema = T.StructType([docs.schema[k] for k in kept] + [T.StructField(n, kind) for n, kind in added.items()])

    def run(batches):
        for batch in batches:
            for part, columns in change(batch):
                yield pa.RecordBatch.from_arrays([part.column(k) for k in kept] + columns, schema.names)

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "tokens",
           decoded: str | None = None) -> DataFrame:
    """Add a struct of ``ids`` and ``offsets``, the byte at which each token begins in the text.

    Null and empty texts have no tokens.  Names of special tokens are ordinary text.  A text of any
    length is encoded whole.  ``decoded`` names a column for the bytes that the ids decode to, as by
    :func:`decode` but without a second way through Python.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(vocabulary), docs.columns.index(text)

    def change(batch):
        codec = _codec(shared)
        for start, end in runs(batch.column(place)):
            part = batch.slice(start, end - start)
            ids = codec.encode([t or "" for t in part.column(place).to_pylist()])
            offsets = list(map(codec.offsets, ids))
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            columns = [pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (ids, offsets)],
                ["ids", "offsets"])]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids, offsets), pa.binary()))
            yield part, columns

    return _with_columns(docs, change, **{output: _TOKENS}, **({decoded: T.BinaryType()} if decoded else {}))


def decode(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", output: str = "decoded") -> DataFrame:
    """Add the bytes that a ``tokens`` column of :func:`encode` stands for; null for null."""
    shared, place = docs.sparkSession.sparkContext.broadcast(vocabulary), docs.columns.index(tokens)

    def change(batch):
        codec = _codec(shared)
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            yield part, [pa.array([t and codec.decode(np.array(t["ids"], np.int32), np.array(t["offsets"], np.int32))
                                   for t in part.column(place).to_pylist()], pa.binary())]

    return _with_columns(docs, change, **{output: T.BinaryType()})
