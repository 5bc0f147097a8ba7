"""Quality classifier: labelled neighbours in a latent semantic space vote.

A text becomes a histogram of hashed character trigrams and of words that follow themselves,
damped, weighted by rarity and projected on the leading singular vectors of the labelled texts.  Every document is then
compared with all labelled vectors, in blocks, and its nearest ones vote by their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.llm.batches import text_runs
from ratelake.llm.ngrams import hashed_trigrams

_BITS = 11
_COLUMNS = (1 << _BITS) + 1
#: Weight of a word that follows itself, next to that of a trigram.
_ECHO_WEIGHT = 4


@dataclass(frozen=True)
class VotingModel:
    """Unit vectors of the labelled texts, their labels, and the way into their space."""
    vectors: np.ndarray
    labels: np.ndarray
    projection: np.ndarray
    neighbours: int
    prior: float


def _histograms(texts: list[str]) -> np.ndarray:
    """Damped counts of trigrams and, last, of words equal to the word before; one row per text."""
    width = 1 << _BITS
    buckets, starts = hashed_trigrams(texts, _BITS)
    rows = np.repeat(np.arange(len(texts)) * width, np.diff(starts))
    counts = np.bincount(buckets + rows, minlength=width * len(texts))
    echoes = [sum(map(eq, words, words[1:])) for words in map(str.split, texts)]
    damped = np.log1p(np.column_stack([counts.reshape(len(texts), width), echoes]))
    damped[:, -1] *= _ECHO_WEIGHT
    return damped.astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@F.arrow_udf(returnType=T.BinaryType())
def _packed_histogram(texts: pa.Array) -> pa.Array:
    return pa.array([h.tobytes() for run in text_runs(texts, 200_000)
                     for h in _histograms(run).astype(np.float16)], pa.binary())


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          label: str = "quality", dimensions: int = 48, neighbours: int = 25,
          max_labelled: int = 4_000) -> VotingModel:
    """Fit on documents whose ``label`` is 0 or 1.

    At most ``max_labelled`` labels are used, those first by a hash of their key; their
    histograms (4 KB each) go to the driver for the decomposition.  Labels of unknown documents,
    null labels and empty texts don't count.  Without any label, every text scores 0.5.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key).alias("label_key"), F.col(label).cast("double").alias("label_value"))
              .orderBy(F.xxhash64("label_key"), "label_key", "label_value").limit(max_labelled))
    found = (docs.where(F.length(text) > 0)
             .join(F.broadcast(chosen), F.col(key) == F.col("label_key"))
             .select("label_key", "label_value", _packed_histogram(F.col(text)).alias("histogram"))
             .toArrow().sort_by([("label_key", "ascending"), ("label_value", "ascending")]))
    if not len(found):
        return VotingModel(np.zeros((0, 1), np.float32), np.zeros(0),
                           np.zeros((_COLUMNS, 1), np.float32), neighbours, 0.5)
    rows = np.frombuffer(b"".join(found["histogram"].to_pylist()), np.float16).astype(np.float32)
    rows = rows.reshape(len(found), -1)
    rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))) + 0.1
    scaled = _unit(rows * rarity)
    _, axes = np.linalg.eigh(scaled.T @ scaled)  # ascending
    projection = (rarity[:, None] * axes[:, ::-1][:, :dimensions]).astype(np.float32)
    labels_found = found["label_value"].to_numpy()
    return VotingModel(_unit(rows @ projection), labels_found, projection, neighbours,
                       float(labels_found.mean()))


def score(docs: DataFrame, model: VotingModel, text: Column | str = "text",
          output: str = "score") -> DataFrame:
    """Add the chance, from 0 to 1, that a text bears label 1.

    Null and empty texts get the share of label 1 among the labelled texts.  Only the text is
    read, so repeated rows agree.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(texts: pa.Array) -> pa.Array:
        m, scores = shared.value, []
        k = min(m.neighbours, len(m.labels))
        for run in text_runs(texts, 500_000):
            for start in range(0, len(run), 256):  # bounds the block of products
                part = run[start:start + 256]
                voted = np.full(len(part), m.prior)
                if k:
                    cosines = _unit(_histograms(part) @ m.projection) @ m.vectors.T
                    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                    weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6) ** 4
                    full = np.array([bool(t) for t in part])
                    voted[full] = ((weights * m.labels[nearest]).sum(axis=1) / weights.sum(axis=1))[full]
                scores.append(voted)
        return pa.array(np.concatenate([np.zeros(0), *scores]).clip(0, 1), pa.float64())

    return docs.withColumn(output, F.arrow_udf(vote, T.DoubleType()).asNondeterministic()(text))
