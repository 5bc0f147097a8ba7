"""Audits of the append-only Bronze log: pulls, re-fetches, revisions, marks.

These read every pull, not only the latest one per day, so they explain what
Silver chose and what it hid.  All of them but the revisions aggregate with
map-side partial aggregation, so a day or base holding a large share of the
pulls never lands whole in one task.  Revisions put each day's pulls in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import deal_pulls, spread_for_cpu
from ratelake.operators.silver import PULL_KEY, quote_entries


def latest_pull_per_day(raw_rates: DataFrame) -> DataFrame:
    """The pull Silver reads for each day and base, and how many pulls the day has."""
    newest = F.max(F.struct("inserted_at", "id", "raw_json")).alias("_newest")
    return (raw_rates.groupBy(*PULL_KEY)
            .agg(newest, F.count(F.lit(1)).alias("pull_count"))
            .select(*PULL_KEY, "_newest.id", "_newest.inserted_at", "_newest.raw_json",
                    "pull_count"))


def refetch_counts(raw_rates: DataFrame) -> DataFrame:
    """Days and bases pulled at least twice, with the load-time span and a tie flag.

    ``tied`` is true when two or more pulls share the greatest ``inserted_at``,
    so the id decides which one Silver reads.  Pulls are first counted per
    load time, then per day and base; both steps combine map-side.
    """
    per_stamp = (raw_rates.groupBy(*PULL_KEY, "inserted_at")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_stamp.groupBy(*PULL_KEY)
            .agg(F.sum("_n").alias("pull_count"),
                 F.min("inserted_at").alias("first_inserted_at"),
                 F.max("inserted_at").alias("last_inserted_at"),
                 (F.max_by("_n", "inserted_at") >= 2).alias("tied"))
            .where(F.col("pull_count") >= 2))


def bronze_high_water_mark(raw_rates: DataFrame) -> DataFrame:
    """The greatest ``fetch_date`` per base, whatever the insert order."""
    return raw_rates.groupBy("base_currency").agg(F.max("fetch_date").alias("latest_fetch_date"))


def bronze_quote_rows(raw_rates: DataFrame) -> DataFrame:
    """Every pull's rates entries, one row per distinct key, invalid ones included."""
    pulls = spread_for_cpu(raw_rates).select("id", "fetch_date", "base_currency", "raw_json",
                                             "inserted_at")
    entries = quote_entries(pulls, with_text=True)
    return entries.select("id", "fetch_date", "base_currency", "target_currency", "raw_value",
                          "exchange_rate", "inserted_at")


def rate_text_cast(raw_rates: DataFrame) -> DataFrame:
    """Every distinct raw value text in Bronze, its cast, validity and frequency."""
    rows = bronze_quote_rows(raw_rates)
    return (rows.groupBy("raw_value")
            .agg(F.max("exchange_rate").alias("exchange_rate"),
                 F.count(F.lit(1)).alias("occurrences"))
            .select("raw_value", "exchange_rate",
                    (F.col("exchange_rate").isNotNull() & (F.col("exchange_rate") > 0))
                    .alias("valid"),
                    "occurrences"))


def rate_revisions(raw_rates: DataFrame) -> DataFrame:
    """Codes carried by several pulls of one day and base: first, last and distinct values.

    Only days and bases pulled at least twice can qualify, so the others are
    dropped before any JSON is parsed.  A day's pulls are numbered in load
    order, so all later steps are hash aggregations within the same task.
    Distinct values are counted in two levels (per value, then per code), a
    NULL cast counting as one value.
    """
    day = Window.partitionBy(*PULL_KEY).orderBy("inserted_at", "id")
    pulls = (deal_pulls(raw_rates.select("id", "fetch_date", "base_currency", "raw_json", "inserted_at"), PULL_KEY)
             .withColumn("_turn", F.row_number().over(day))
             .withColumn("_last_pull", F.lead("id").over(day).isNull())
             .where("_turn > 1 OR NOT _last_pull"))
    key = [*PULL_KEY, "target_currency"]
    per_value = quote_entries(pulls).groupBy(*key, "exchange_rate").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_turn").alias("_first"), F.max("_turn").alias("_last"))
    return (per_value.groupBy(*key)
            .agg(F.sum("_n").alias("pulls"),
                 F.min_by("exchange_rate", "_first").alias("first_rate"),
                 F.max_by("exchange_rate", "_last").alias("last_rate"),
                 F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("pulls") >= 2))
