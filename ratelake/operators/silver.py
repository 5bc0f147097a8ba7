"""Silver: the deduplicated, validated rate rows derived from Bronze.

For every ``(fetch_date, base_currency)`` the latest pull wins as a whole
envelope (greatest ``inserted_at``, then greatest ``id``); earlier pulls never
fill in codes the latest one lacks.  Its ``rates`` entries become one row per
target currency, cast leniently and kept when the rate is positive.

The pick is a ``row_number() == 1`` window, which Spark runs as a partial
top-1 before the shuffle, so a day with many re-fetches sends at most one pull
per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.json_values import value_json_text, variant_kind, with_rate_entries
from ratelake.functions.rates import is_valid_rate, lenient_rate
from ratelake.schemas import SILVER_COLUMNS

PULL_KEY = ["fetch_date", "base_currency"]


def latest_pulls(raw_rates: DataFrame) -> DataFrame:
    """The one Bronze row per ``(fetch_date, base_currency)`` that Silver reads."""
    w = Window.partitionBy(*PULL_KEY).orderBy(F.col("inserted_at").desc(), F.col("id").desc())
    return (raw_rates.withColumn("_pull_rank", F.row_number().over(w))
            .where(F.col("_pull_rank") == 1)
            .drop("_pull_rank"))


def with_typed_entries(pulls: DataFrame, with_text: bool = False,
                       out: str = "_entries") -> DataFrame:
    """Add ``out``: each distinct rates entry as ``struct<key, value, rate[, raw_value]>``.

    ``rate`` is the lenient cast; ``raw_value`` the value as JSON text.  The
    JSON type is computed once per entry and the cast inside the array, so
    nothing here is re-evaluated when later filters are pushed down.
    """
    staged = with_rate_entries(pulls, "raw_json", out, with_text=with_text)
    names = ["key", "value", "text"] if with_text else ["key", "value"]
    kinds = staged.withColumn(out, F.transform(out, lambda e: F.struct(
        *[e[f] for f in names], variant_kind(e["value"]).alias("kind"))))

    def typed(e):
        fields = [e["key"].alias("key"), e["value"].alias("value"),
                  lenient_rate(e["value"], e["kind"]).alias("rate")]
        if with_text:
            fields.append(value_json_text(e["kind"], e["text"]).alias("raw_value"))
        return F.struct(*fields)

    return kinds.withColumn(out, F.transform(out, typed))


def quote_entries(pulls: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per distinct key of each pull's ``rates`` object, invalid values included.

    Columns: the pull's columns except ``raw_json``, plus ``target_currency``,
    ``value`` (variant), ``exchange_rate`` (lenient cast) and, with
    ``with_text``, ``raw_value`` (the value as JSON text).  Filters on the
    rate stop at the ``Generate`` node, since the rate is an explode output.
    """
    typed_entries = with_typed_entries(pulls, with_text=with_text)
    exploded = (typed_entries.drop("raw_json")
                .select("*", F.explode_outer("_entries").alias("_e"))
                .drop("_entries")
                .where(F.col("_e").isNotNull()))
    cols = [c for c in exploded.columns if c != "_e"]
    out = [*cols,
           F.col("_e.key").alias("target_currency"),
           F.col("_e.value").alias("value"),
           F.col("_e.rate").alias("exchange_rate")]
    if with_text:
        out.append(F.col("_e.raw_value").alias("raw_value"))
    return exploded.select(*out)


def silver_from_pulls(pulls: DataFrame) -> DataFrame:
    """Silver rows from already chosen latest pulls."""
    entries = quote_entries(pulls.select("fetch_date", "base_currency", "raw_json", "inserted_at"))
    return (entries.where(is_valid_rate(F.col("exchange_rate")))
            .select(F.col("fetch_date").alias("date"), "base_currency", "target_currency",
                    "exchange_rate", F.col("inserted_at").alias("load_timestamp")))


def silver_cleaned_rates(raw_rates: DataFrame) -> DataFrame:
    """Silver ``cleaned_rates``: one valid rate per date, base and target."""
    return silver_from_pulls(latest_pulls(raw_rates)).select(*SILVER_COLUMNS)


def silver_lookup(silver: DataFrame, date=None, target_currency: str | None = None) -> DataFrame:
    """Silver rows of every base, optionally filtered by date and by target code.

    The code filter is upper-cased; stored codes are not, so a stored
    lower-case code never matches.  An empty code means no filter.
    """
    out = silver
    if date is not None:
        out = out.where(F.col("date") == F.lit(date).cast("date"))
    if target_currency:
        out = out.where(F.col("target_currency") == target_currency.upper())
    return out


def silver_as_of(raw_rates: DataFrame, as_of_time) -> DataFrame:
    """Silver as it stood at ``as_of_time``: only pulls inserted by then count."""
    seen = raw_rates.where(F.col("inserted_at") <= F.lit(as_of_time).cast("timestamp"))
    return silver_cleaned_rates(seen)


def invalid_rate_quarantine(raw_rates: DataFrame) -> DataFrame:
    """The entries of each day's latest pull that Silver drops, with their raw value.

    An entry is dropped when its lenient cast is NULL or not above zero.
    Together with Silver these rows account for every distinct key of every
    latest pull exactly once.
    """
    pulls = latest_pulls(raw_rates).select("fetch_date", "base_currency", "raw_json")
    entries = quote_entries(pulls, with_text=True)
    return (entries.where(~is_valid_rate(F.col("exchange_rate")))
            .select(F.col("fetch_date").alias("date"), "base_currency", "target_currency",
                    "raw_value", F.col("exchange_rate").alias("cast_value")))


def non_trading_day_rows(silver: DataFrame) -> DataFrame:
    """Silver rows dated on a Saturday (5) or Sunday (6), with that weekday."""
    return (silver.withColumn("day_of_week", F.weekday("date"))
            .where(F.col("day_of_week") >= 5))
