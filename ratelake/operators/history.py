"""Rates over calendar days, over load time, and against those of other bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.rates import is_valid_rate
from ratelake.operators.gold import SERIES_KEY
from ratelake.operators.joins import deal_pulls, materialize
from ratelake.operators.silver import PULL_KEY, quote_entries


def calendar_day_rates(silver: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """A rate for every series and calendar day from ``start_date`` through ``end_date``.

    Days without a rate of their own take the last one before them, however old; ``days_old`` tells how old.
    Nothing comes before a series' first rate.  By default the range is Silver's own.
    """
    first, last = (F.lit(d).cast("date") if d is not None else silver.select(f(F.col("date"))).scalar()
                   for d, f in ((start_date, F.min), (end_date, F.max)))
    following = F.lead("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    spans = (silver.select("date", *SERIES_KEY, "exchange_rate", following.alias("_next"))
             .withColumn("_from", F.greatest("date", first))
             .withColumn("_until", F.least(F.coalesce(F.date_sub("_next", 1), last), last))
             .where("_from <= _until"))
    return (spans.withColumnRenamed("date", "rate_date")
            .select(F.explode(F.sequence("_from", "_until")).alias("date"), *SERIES_KEY, "exchange_rate", "rate_date")
            .withColumn("days_old", F.date_diff("date", "rate_date")))


def rate_versions(raw_rates: DataFrame) -> DataFrame:
    """Which rate Silver has shown for each day and pair, from and until which load time.

    A span ends when a newer pull of the day has another rate, an invalid one or none; it is open while the
    rate still shows.  Pulls that repeat the rate extend it.  A pull never shows if another of the day with
    the same load time has a greater id.  All steps work on the days of one task, which are few in any table.
    """
    pulls = Window.partitionBy(*PULL_KEY).orderBy("inserted_at", "id")
    shown = (deal_pulls(raw_rates, PULL_KEY).withColumn("_until", F.lead("inserted_at").over(pulls))
             .where("_until IS NULL OR _until > inserted_at")
             .withColumn("_turn", F.row_number().over(pulls)))
    rates = quote_entries(shown).where(is_valid_rate(F.col("exchange_rate")))
    key = [*PULL_KEY, "target_currency"]
    order = Window.partitionBy(*key).orderBy("_turn")
    follows = ((F.lag("_turn").over(order) == F.col("_turn") - 1)
               & (F.lag("exchange_rate").over(order) == F.col("exchange_rate")))
    spans = (rates.withColumn("_begins", (~F.coalesce(follows, F.lit(False))).cast("int"))
             .withColumn("_span", F.sum("_begins").over(order)))
    return (spans.groupBy(*key, "_span", "exchange_rate")
            .agg(F.min("inserted_at").alias("valid_from"), F.max_by("_until", "_turn").alias("valid_to"))
            .select(F.col("fetch_date").alias("date"), "base_currency", "target_currency", "exchange_rate",
                    "valid_from", "valid_to"))


def cross_base_conflicts(silver: DataFrame, base_currency: str = "USD", factor: float = 1.2) -> DataFrame:
    """Rates that differ by more than ``factor`` from what the day's other bases imply.

    A base's level is the median ratio of its rates to those of ``base_currency``; a code's value is the median
    of its rates, each divided by its base's level.  Their product is the expected rate.  Fewer than three
    ratios give no median, and without one nothing is reported.
    """
    def median(ratio):
        return F.when(F.count(ratio) >= 3, F.median(ratio))

    rates = materialize(silver.select("date", *SERIES_KEY, "exchange_rate"))
    main = rates.where(F.col("base_currency") == base_currency).select(
        "date", "target_currency", F.col("exchange_rate").alias("_main"))
    levels = (rates.join(main, ["date", "target_currency"]).groupBy("date", "base_currency")
              .agg(median(F.col("exchange_rate") / F.col("_main")).alias("_level")).dropna())
    levelled = rates.join(levels, ["date", "base_currency"])
    values = levelled.groupBy("date", "target_currency").agg(
        median(F.col("exchange_rate") / F.col("_level")).alias("_value")).dropna()
    expected = F.col("expected_rate")
    return (levelled.join(values, ["date", "target_currency"])
            .withColumn("expected_rate", F.col("_level") * F.col("_value"))
            .where(F.greatest("exchange_rate", expected) > factor * F.least("exchange_rate", expected))
            .select("date", *SERIES_KEY, "exchange_rate", "expected_rate"))
