"""Currency and calendar dimensions, and the Silver rows they fail to describe.

* The currency dimension is maintained as a type-1 upsert: for each code the
  latest curated update wins (nulls included), other rows survive.
* The calendar holds one row per day with ISO weekday numbering
  (Monday = 0) and a weekday flag.  Seeding a range only adds missing days,
  so it is idempotent and never changes an existing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.json_values import variant_kind, with_object_entries
from ratelake.operators.joins import broadcast_if_small
from ratelake.schemas import DIM_DATES

DEFAULT_LOOKBACK_DAYS = 730
FORWARD_DAYS = 30


def _as_date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def date_parts(date: Column) -> list[Column]:
    """Calendar attributes of a date: year, month, day, weekday (Monday = 0), weekday flag."""
    wd = F.weekday(date)
    return [F.year(date).alias("year"), F.month(date).alias("month"),
            F.dayofmonth(date).alias("day"), wd.alias("day_of_week"),
            (wd < 5).cast("int").alias("is_weekday")]


def calendar_generate(spark: SparkSession, start, end) -> DataFrame:
    """One calendar row per day from ``start`` through ``end``; none when ``start > end``."""
    s, e = _as_date(start), _as_date(end)
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))
    return (spark.range(1).select(F.explode(days).alias("date"))
            .select("date", *date_parts(F.col("date"))))


def calendar_seed(dim_dates: DataFrame, start, end) -> DataFrame:
    """``dim_dates`` plus the generated days of ``[start, end]`` it lacks; existing rows win."""
    new = calendar_generate(dim_dates.sparkSession, start, end)
    missing = new.join(dim_dates.select("date"), "date", "left_anti")
    return dim_dates.select(*DIM_DATES.fieldNames()).unionByName(missing)


def calendar_coverage(dim_dates: DataFrame, through_date,
                      lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Seed the calendar over ``through_date - lookback_days`` to ``through_date + 30``."""
    t = _as_date(through_date)
    return calendar_seed(dim_dates, F.date_sub(t, lookback_days), F.date_add(t, FORWARD_DAYS))


def currency_dim_upsert(dim_currencies: DataFrame, currency_updates: DataFrame) -> DataFrame:
    """Apply curated updates in ``update_id`` order: the last update of a code wins."""
    latest = (currency_updates.groupBy("currency_code")
              .agg(F.max_by(F.struct("name", "symbol", "country"), "update_id").alias("_u"))
              .select("currency_code", "_u.name", "_u.symbol", "_u.country"))
    kept = dim_currencies.join(latest.select("currency_code"), "currency_code", "left_anti")
    return (kept.select("currency_code", "name", "symbol", "country")
            .unionByName(latest))


def currency_catalogue_scan(currency_lists: DataFrame) -> DataFrame:
    """One ``(list_id, currency_code, name)`` row per entry of each catalogue body.

    Only bodies that parse as a JSON object whose values are all strings
    count; a truncated body gives no rows.
    """
    staged = with_object_entries(currency_lists, "body", "_e")
    strings_only = F.forall("_e", lambda x: variant_kind(x["value"]) == "STRING")
    return (staged.where(strings_only)
            .select("list_id", "fetched_at", F.explode("_e").alias("_x"))
            .select("list_id", "fetched_at", F.col("_x.key").alias("currency_code"),
                    F.variant_get("_x.value", "$", "string").alias("name")))


def currency_catalogue_refresh(dim_currencies: DataFrame, currency_lists: DataFrame) -> DataFrame:
    """``dim_currencies`` and, from the newest readable catalogue, the currencies that it lacks.

    Stored rows stay as they are; new ones have no symbol or country.  Catalogues that are empty
    or don't parse are passed over.
    """
    entries = currency_catalogue_scan(currency_lists)
    fetch = F.struct("fetched_at", "list_id")
    newest = entries.where(fetch == entries.select(F.max(fetch)).scalar())
    lacking = newest.join(dim_currencies.select("currency_code"), "currency_code", "left_anti")
    return (dim_currencies.select("currency_code", "name", "symbol", "country")
            .unionByName(lacking.select("currency_code", "name"), allowMissingColumns=True))


def unmatched_currencies(silver: DataFrame, dim_currencies: DataFrame) -> DataFrame:
    """Silver target codes unknown to the currency dimension (exact match), with their reach."""
    per_code = (silver.groupBy("target_currency", "base_currency")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("date").alias("_first"),
                     F.max("date").alias("_last")))
    known = broadcast_if_small(dim_currencies.select(F.col("currency_code").alias("target_currency"))
                               .distinct())
    return (per_code.join(known, "target_currency", "left_anti")
            .groupBy("target_currency")
            .agg(F.sum("_n").alias("silver_rows"), F.count(F.lit(1)).alias("bases"),
                 F.min("_first").alias("first_date"), F.max("_last").alias("last_date")))


def dates_outside_calendar(silver: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Silver dates the calendar lacks, with how many Silver rows fall on each."""
    per_date = silver.groupBy("date").agg(F.count(F.lit(1)).alias("silver_rows"))
    known = broadcast_if_small(dim_dates.select("date").distinct())
    return per_date.join(known, "date", "left_anti")
