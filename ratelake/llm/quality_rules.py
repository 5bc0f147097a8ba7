"""Quality rules whose cutoffs follow the corpus.

Every document gets a few word, line and symbol figures.  Two fixed rules reject
very short and very repetitive texts.  The other cutoffs are upper and lower fences
read from quantile sketches of each language and source, so a source with long words
or many short lines is judged against itself.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.llm.batches import text_runs
from ratelake.llm.tables import free_name, own_columns, saved, small_side

SYMBOLS = "#*$%&|<>"
WORD_SEPARATORS = " \t\n\x0b\x0c\r"

_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
_FIGURES_TYPE = pa.struct([(name, pa.int64()) for name in _FIGURES])

#: Ratio -> the least distance between its middle quantiles that a fence counts with.
#: It keeps a very uniform group from rejecting texts that differ by a trifle.
RATIOS = {
    "symbol_ratio": 0.05,
    "upper_ratio": 0.05,
    "repeat_ratio": 0.1,
    "dup_line_ratio": 0.02,
    "word_length": 1.0,
}


def _repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, reached = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, reached)
            reached = start + 3
    return covered


def figures(text: str) -> tuple[int, ...]:
    """The figures of one text, in the order of the struct."""
    # str.split() also splits at non-ASCII spaces; bytes.split() knows the ASCII ones only
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WORD_SEPARATORS)]
    return (len(words),
            len(text) - sum(map(text.count, WORD_SEPARATORS)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            _repeated_words(words),
            sum(map(bytes.isupper, words)))


def _unfused(udf):
    """Keep the optimizer from running ``udf`` once more for every filter on its result."""
    return udf.asNondeterministic()


@_unfused
@F.arrow_udf(returnType=T.StructType([T.StructField(name, T.LongType()) for name in _FIGURES]))
def text_figures(texts: pa.Array) -> pa.Array:
    columns = zip(*(figures(t) for run in text_runs(texts) for t in run)) if len(texts) else [[]] * len(_FIGURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      fields=list(_FIGURES_TYPE))


def _ratios(q) -> dict:
    n = q["n_words"]
    return {
        "symbol_ratio": q["n_symbols"] / n,
        "upper_ratio": q["n_upper"] / n,
        "repeat_ratio": q["n_repeat_words"] / n,
        "dup_line_ratio": q["n_dup_lines"] / n,
        "word_length": q["word_chars"] / n,
    }


def _base_failed(q, min_words: int, max_repeat_percent: int):
    return ((q["n_words"] < min_words)
            | (100 * q["n_repeat_words"] > max_repeat_percent * q["n_words"]))


def fences(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"),
           spread: float = 4.0, prior: int = 50, min_words: int = 50,
           max_repeat_percent: int = 50) -> DataFrame:
    """Lower and upper limit of each ratio, per language and source.

    The quartiles come from mergeable sketches: each task sketches what it reads and only
    sketches are shuffled.  A limit lies ``spread`` times the distance between the quartiles
    outside them.  Few documents say little, so a group's limits are blended with those of its
    language, and these with the whole corpus's, as if ``prior`` documents had those.  Texts
    that fail the fixed rules don't count.
    """
    lang, source = groups
    q = F.col("q")
    counts = ~_base_failed(q, min_words, max_repeat_percent)
    rows = (docs.select(F.col(lang).alias("g_lang"), F.col(source).alias("g_source"),
                        text_figures(F.col(text)).alias("q"))
            .select("g_lang", "g_source",
                    *[F.when(counts, v).alias(k) for k, v in _ratios(q).items()]))
    levels = saved(rows.rollup("g_lang", "g_source")
                   .agg(F.grouping_id().alias("level"), F.count("word_length").alias("n"),
                        *[F.percentile_approx(r, [0.25, 0.75], 10_000).alias(r) for r in RATIOS]))
    limits = F.struct(*[F.struct((F.col(r)[0] - spread * width).alias("low"),
                                 (F.col(r)[1] + spread * width).alias("high")).alias(r)
                        for r, least in RATIOS.items()
                        for width in [F.greatest(F.col(r)[1] - F.col(r)[0], F.lit(least))]])
    levels = levels.select("g_lang", "g_source", "level", "n", limits.alias("limits"))
    own = levels.where("level = 0")
    by_lang = levels.where("level = 1").select(
        F.col("g_lang").alias("l_lang"), F.col("n").alias("l_n"), F.col("limits").alias("l_limits"))
    whole = levels.where("level = 3").select(F.col("limits").alias("w_limits"))

    def blended(limits: Column, n: Column, wider: Column) -> Column:
        share = n / (n + prior)
        return F.struct(*[F.struct(*[
            F.when(n == 0, wider[r][end]).otherwise(share * limits[r][end] + (1 - share) * wider[r][end]).alias(end)
            for end in ("low", "high")]).alias(r) for r in RATIOS])

    of_language = blended(F.col("l_limits"), F.col("l_n"), F.col("w_limits"))
    return saved(own.join(by_lang, F.col("g_lang").eqNullSafe(F.col("l_lang")))
                 .join(F.broadcast(whole))  # one row
                 .withColumn("of_language", of_language)
                 .select("g_lang", "g_source", blended(F.col("limits"), F.col("n"), F.col("of_language")).alias("limits")))


def judge(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"),
          spread: float = 4.0, prior: int = 50, min_words: int = 50,
          max_repeat_percent: int = 50, output: str = "quality") -> DataFrame:
    """Add a struct of the figures, ``base_failed`` and ``kept`` to every row of ``docs``.

    Null and empty texts have no words and fail.  A null language or source is a group like
    any other.  Repeated rows are judged alike.  The texts are read twice, once for the fences and
    once for the verdicts, so that no text is ever shuffled.
    """
    lang, source = groups
    fence = free_name(docs, "fence")  # one column, which no column of docs clashes with
    limits = small_side(fences(docs, text, groups, spread, prior, min_words, max_repeat_percent)
                        .select(F.struct("*").alias(fence)))
    q, own, within = F.col(output), F.col(fence), F.lit(True)
    for name, ratio in _ratios(q).items():
        within = within & ratio.between(own["limits"][name]["low"], own["limits"][name]["high"])
    failed = _base_failed(q, min_words, max_repeat_percent)
    judged = (docs.withColumn(output, text_figures(F.col(text)))
              .join(limits, F.col(lang).eqNullSafe(own["g_lang"])
                    & F.col(source).eqNullSafe(own["g_source"]), "left"))
    verdict = F.struct(*[q[name].alias(name) for name in _FIGURES], failed.alias("base_failed"),
                       F.when(failed, F.lit(False)).otherwise(F.coalesce(within, F.lit(True))).alias("kept"))
    return judged.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != output.lower()],
                         verdict.alias(output))


def keep_good(docs: DataFrame, **parameters) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    verdict = free_name(docs, "quality")
    return own_columns(judge(docs, output=verdict, **parameters).where(F.col(verdict)["kept"]), docs)
