"""URL filter: a rule list decides where it can, a classifier trained on its verdicts elsewhere.

The classifier is a logistic regression on hashed character trigrams of host and path, fitted to
a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.tables import free_name

ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict on a host, its subdomains and the paths below a prefix, such as ``example.com/en/``."""
    verdict: str
    place: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``place`` and ``verdict``, or null.

    The list becomes one expression, so it should stay at some hundreds of rules.
    """
    found = F.lit(None).cast("struct<place:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        name, slash, rest = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _with_characters(urls: DataFrame) -> DataFrame:
    return urls.select("*", *[F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "").alias(f"{c}_characters")
                              for c in ("host", "path")])


def train(labelled: DataFrame, max_urls: int = 5_000, buckets: int = 4_096) -> PipelineModel | None:
    """Fit on rows of ``host``, ``path`` and ``blocked`` (0 or 1).

    Uses at most ``max_urls`` different rows, those first by hash.  Without both labels there is
    nothing to tell apart, and no model.
    """
    small = (labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked")).distinct()
             .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_urls)).cache()
    try:
        if small.select("blocked").distinct().count() < 2:
            return None
        steps = []
        for part in ("host", "path"):
            steps += [NGram(n=3, inputCol=f"{part}_characters", outputCol=f"{part}_trigrams"),
                      HashingTF(numFeatures=buckets, binary=True, inputCol=f"{part}_trigrams",
                                outputCol=f"{part}_features")]
        steps += [VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features"),
                  LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=40)]
        return Pipeline(stages=steps).fit(_with_characters(small))
    finally:
        small.unpersist()


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", max_urls: int = 5_000,
          output: str = "url_verdict") -> DataFrame:
    """Add a struct of ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``.

    URLs under a rule take its verdict; a bounded, hashed choice of them trains the classifier
    that judges the rest at a chance of one half.  Null URLs and those without ``://`` have an
    empty host and path and are judged like others.  If the rules show one verdict only, all else
    is allowed and its chance is null.  Repeated rows agree.
    """
    row = free_name(pages, "row")
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias(row),
                         host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    model = train(parts.where("found is not null")
                  .withColumn("blocked", (F.col("found.verdict") == BLOCK).cast("int")), max_urls)
    if model is None:
        judged = parts.withColumn("chance", F.lit(None).cast("double"))
    else:
        judged = (model.transform(_with_characters(parts))
                  .withColumn("chance", vector_to_array("probability")[1]))
    guess = F.when(F.col("chance") >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.struct("host", "path", F.col("found.place").alias("rule"),
                       F.coalesce("found.verdict", guess).alias("verdict"),
                       F.col("chance").alias("block_chance")).alias(output)
    return judged.select(*[F.col(row)[c].alias(c) for c in pages.columns if c.lower() != output.lower()], verdict)
