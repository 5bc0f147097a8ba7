"""Series-level descriptions of Silver: span, observations, gaps and spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.gold import SERIES_KEY


def weekdays_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday dates from ``first`` through ``last`` inclusive (0 when first > last)."""
    n = F.datediff(last, first) + 1
    weeks = F.floor(n / 7)
    rem = n - weeks * 7
    wd = F.weekday(first)
    head = F.greatest(F.lit(0), F.least(wd + rem, F.lit(5)) - wd)
    wrap = F.least(F.greatest(F.lit(0), wd + rem - 7), F.lit(5))
    return F.when(n <= 0, F.lit(0)).otherwise(weeks * 5 + head + wrap).cast("long")


def series_inventory(silver: DataFrame) -> DataFrame:
    """Every Silver series: first and last date, observations, last rate, missing weekdays.

    Weekend rows count as observations, never as missing; holidays count as
    missing weekdays.
    """
    agg = silver.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observations"),
        F.max_by("exchange_rate", "date").alias("last_rate"),
        F.count_if(F.weekday("date") < 5).alias("_weekday_rows"))
    return agg.select(
        *SERIES_KEY, "first_date", "last_date", "observations", "last_rate",
        (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("_weekday_rows"))
        .alias("missing_weekdays"))


def rate_spikes(silver: DataFrame, factor: float = 1.2) -> DataFrame:
    """Single rates far from both neighbours in their series, while the neighbours agree.

    Two rates agree if the larger is at most ``factor`` times the smaller.  A series' first and last
    rates have one neighbour and are never listed, so a lasting move to a new level isn't a spike.
    """
    def agree(a: str, b: str) -> Column:
        return (F.col(a) <= factor * F.col(b)) & (F.col(b) <= factor * F.col(a))

    series = Window.partitionBy(*SERIES_KEY).orderBy("date")
    return (silver.select("date", *SERIES_KEY, "exchange_rate",
                          F.lag("exchange_rate").over(series).alias("prev_rate"),
                          F.lead("exchange_rate").over(series).alias("next_rate"))
            .where(agree("prev_rate", "next_rate") & ~agree("exchange_rate", "prev_rate")
                   & ~agree("exchange_rate", "next_rate")))
