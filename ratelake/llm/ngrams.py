"""Hashed character n-grams of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

_MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def hashed_trigrams(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of every text's character trigrams, joined, and where each text's begin.

    Each text is followed by two line ends, so a text of n characters has n trigrams of its own.  Two more
    that reach into the next text are put in bucket 0, so that what follows a text never matters.
    """
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 2 for t in texts], out=starts[1:])
    joined = "\n\n".join(texts) + "\n\n\n\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = chars[:-2] * _MIX[0]
    mixed = (mixed ^ (mixed >> np.uint32(15))) + chars[1:-1]
    mixed *= _MIX[1]
    mixed = (mixed ^ (mixed >> np.uint32(13))) + chars[2:]
    mixed *= _MIX[2]
    mixed >>= np.uint32(32 - bits)
    mixed[starts[1:] - 1] = mixed[starts[1:] - 2] = 0
    return mixed[:starts[-1]], starts
