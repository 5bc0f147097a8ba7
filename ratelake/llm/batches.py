"""Go through the texts of an Arrow batch in small runs, so that memory follows the run, not the batch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def runs(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cut an array into runs of at most ``max_bytes``; a longer text is a run of its own."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > start and size + length > max_bytes:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def text_runs(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of each run; null becomes the empty text."""
    for start, end in runs(texts, max_bytes):
        yield [text or "" for text in texts.slice(start, end - start).to_pylist()]
