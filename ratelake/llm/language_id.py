"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language on Spark and turns them into one matrix of log
probabilities (buckets x languages).  Scoring broadcasts it and sums the rows that a text's
trigrams point to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.llm.batches import runs, text_runs
from ratelake.llm.ngrams import hashed_trigrams

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[bucket, k]`` belongs to ``languages[k]``; all languages are as likely beforehand.

    ``usual[k]`` is the mean log probability of a trigram in the texts that the language was learned from.
    """
    languages: list[str]
    log_probability: np.ndarray
    bits: int
    usual: np.ndarray


def _trigram_counts(bits: int):
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for a, b in runs(batch["text"]):
                texts = [t.lower() for t in batch["text"].slice(a, b - a).to_pylist()]
                buckets, starts = hashed_trigrams(texts, bits)
                for k, lang in enumerate(langs[a:b]):
                    total = totals.setdefault(lang, np.zeros(1 << bits, np.int64))
                    total += np.bincount(buckets[starts[k]:starts[k + 1] - 2], minlength=1 << bits)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()),
                "bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})
    return count


def train(docs: DataFrame, text: str = "text", lang: str = "lang", bits: int = 16,
          max_per_language: int = 2_500) -> LanguageModel:
    """Fit on the documents that have a text and a language.

    A language with more than ``max_per_language`` documents is learned from a random sample of
    about that many, so a rare one is read whole beside a common one.  The collected counts are
    bounded by languages x 2^bits.  No usable document gives a model without languages, which finds
    every text undetermined.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    sizes = labelled.groupBy("lang").count().collect()
    shares = {row["lang"]: min(1.0, max_per_language / row["count"]) for row in sizes}
    labelled = labelled.sampleBy("lang", shares, seed=17).dropna()
    counts = (labelled.mapInArrow(_trigram_counts(bits), "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(counts["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    matrix = np.ones((1 << bits, len(languages)))
    for k, name in enumerate(languages):
        own = names == name
        matrix[counts["bucket"].to_numpy()[own], k] += counts["n"].to_numpy()[own]
    log_probability = np.log(matrix / matrix.sum(axis=0))
    usual = ((matrix - 1) * log_probability).sum(axis=0) / (matrix - 1).sum(axis=0)
    return LanguageModel(languages, log_probability.astype(np.float32), bits, usual)


def predict(docs: DataFrame, model: LanguageModel, text: Column | str = "text",
            output: str = "language") -> DataFrame:
    """Add a struct column of ``lang``, the likeliest language, ``score``, its probability, and ``fit``.

    The score weighs the learned languages against each other, so it is near 1 for any longer text,
    even one in none of them.  ``fit`` tells those apart: it is the mean log probability of the
    text's trigrams, scaled so that the language's own texts are at 1 on average and a text
    whose trigrams are as likely as any others is at 0.

    Null texts and texts without a letter are ``und`` with score and fit 0.  Equally likely languages
    resolve to the first by name.  Only the text is read, so repeated rows agree.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores, fits = [], [], []
        chance = -m.bits * np.log(2)
        for run in text_runs(texts):
            part = [t.lower() for t in run]
            if m.languages:
                buckets, starts = hashed_trigrams(part, m.bits)
                sums = np.add.reduceat(m.log_probability[buckets], starts[:-1], axis=0,
                                       dtype=np.float64) - 2 * m.log_probability[0]  # each text's two fillers
                best = sums.argmax(axis=1)
                probability = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                fit = (sums.max(axis=1) / np.maximum(np.diff(starts) - 2, 1) - chance) / (m.usual[best] - chance)
            for k, t in enumerate(part):
                known = bool(m.languages) and any(map(str.isalpha, t))
                names.append(m.languages[best[k]] if known else UNDETERMINED)
                scores.append(float(probability[k]) if known else 0.0)
                fits.append(float(fit[k]) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(scores, pa.float64()),
                                           pa.array(fits, pa.float64())], ["lang", "score", "fit"])

    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                         T.StructField("fit", T.DoubleType())])
    return docs.withColumn(output, F.arrow_udf(classify, kind).asNondeterministic()(text))
