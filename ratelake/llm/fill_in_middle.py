"""Turn texts into fill-in-the-middle examples, and back.

A text is matched as a whole as a repeated unit, by default one character.  The regex library keeps every
repetition of a group, so a single match gives the number of units and the offset at which each ends.  Two
pseudo-random cuts at such offsets split the text in prefix, middle and suffix, which markers then set in
another order: prefix, suffix, middle (psm) or suffix, prefix, middle (spm).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.llm.batches import text_runs

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Format:
    """Markers, the unit to cut at, and how many of 100 texts change and, of those, start with the suffix."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    unit: str = r"(?s:.)"
    changed_percent: int = 90
    suffix_first_percent: int = 20

    def __post_init__(self):
        markers = (self.prefix, self.suffix, self.middle)
        if any(a in b for a, b in permutations(markers, 2)) or any(
                a[-n:] == b[:n] for a, b in product(markers, repeat=2) for n in range(1, min(len(a), len(b)))):
            raise ValueError("markers must not be empty, hold each other or overlap")


def _draws(key: str | None, seed: int) -> list[int]:
    """Four numbers below 2^32 for a key."""
    digest = hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def transform(text: str, key: str | None, form: Format, whole: regex.Pattern, seed: int) -> dict:
    """One text as an example; ``whole`` matches the repeated unit of ``form`` as its only group."""
    match = whole.fullmatch(text)
    if match is None:
        raise ValueError(f"a text is not a run of {form.unit}")
    ends = [0, *match.ends(1)]  # of every repetition
    first, second, change, order = _draws(key, seed)
    units = len(ends) - 1
    a, b = sorted((ends[first % len(ends)], ends[second % len(ends)]))
    if not text or any(m in text for m in (form.prefix, form.suffix, form.middle)) or change % 100 >= form.changed_percent:
        return {"units": units, "form": PLAIN, "begin": None, "end": None, "text": text}
    before, after = form.prefix + text[:a], form.suffix + text[b:]
    suffix_first = order % 100 < form.suffix_first_percent
    return {"units": units, "form": SPM if suffix_first else PSM, "begin": a, "end": b,
            "text": (after + before if suffix_first else before + after) + form.middle + text[a:b]}


_EXAMPLE = T.StructType([T.StructField("units", T.LongType()), T.StructField("form", T.StringType()),
                         T.StructField("begin", T.LongType()), T.StructField("end", T.LongType()),
                         T.StructField("text", T.StringType())])
_ARROW = pa.struct([("units", pa.int64()), ("form", pa.string()), ("begin", pa.int64()), ("end", pa.int64()),
                    ("text", pa.string())])


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", form: Format = Format(), seed: int = 1,
                   output: str = "example") -> DataFrame:
    """Add a struct column: the example's ``text`` and ``form``, and how it came about.

    ``units`` counts the text's units; the middle runs from character ``begin`` up to ``end``.  Texts that are
    empty or hold a marker stay as they are (``plain``), as do some of the others; then ``begin`` and ``end``
    are null.  Null texts count as empty.  The draws hang on the key alone, so reruns agree and rows that
    repeat a key are cut by the same draws; null keys draw alike.  Texts are taken whole, whatever their length;
    other columns stay, but one named ``output`` is replaced.
    """
    whole = f"({form.unit})*"

    def convert(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pattern, names = regex.compile(whole), iter(keys.to_pylist())
        return pa.array([transform(t, next(names), form, pattern, seed) for run in text_runs(texts) for t in run], _ARROW)

    return docs.withColumn(output, F.arrow_udf(convert, _EXAMPLE).asNondeterministic()(
        F.col(text), F.col(key).cast("string")))


def restored(example: Column, form: Format = Format()) -> Column:
    """The text that an example was made of."""
    markers = "|".join(regex.escape(m) for m in (form.prefix, form.suffix, form.middle))
    parts = F.split(example["text"], markers)  # what precedes the first marker is empty
    first, second, middle = parts[1], parts[2], parts[3]
    return (F.when(example["form"] == PSM, F.concat(first, middle, second))
            .when(example["form"] == SPM, F.concat(second, middle, first))
            .otherwise(example["text"]))
