"""What an append would change in Silver and Gold, for incremental maintenance.

A new pull replaces a whole day's envelope for its base, so only the days and
bases it touches can change in Silver, and only the series with a changed
Silver row can change in Gold (the row itself, the next row's change and up
to six following averages).  Silver's delta recomputes just that slice before
and after the append, then compares rows by key.  Gold's reads every pull that
either version shows once, and compares the versions series by series.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.rates import is_valid_rate
from ratelake.operators.delta import row_delta
from ratelake.operators.feed import accepted_envelopes, bronze_rows
from ratelake.operators.gold import SERIES_KEY, with_attributes, with_series_metrics
from ratelake.operators.joins import broadcast_if_small, materialize, parts_for
from ratelake.operators.silver import PULL_KEY, latest_pulls, quote_entries, silver_cleaned_rates
from ratelake.schemas import SILVER_COLUMNS

SILVER_KEY = ["date", "base_currency", "target_currency"]


def appended_rows(raw_rates: DataFrame, feed_responses: DataFrame, load_time=None) -> DataFrame:
    """The Bronze rows an append of the accepted landed responses would add."""
    return materialize(bronze_rows(accepted_envelopes(feed_responses), raw_rates, load_time).drop("response_id"))


def silver_delta(raw_rates: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Silver rows inserted, updated or deleted by appending ``new_rows`` to Bronze."""
    touched = new_rows.select(*PULL_KEY).distinct()
    before_raw = raw_rates.join(touched, PULL_KEY, "left_semi")
    after_raw = before_raw.unionByName(new_rows.select(*raw_rates.columns))
    return row_delta(silver_cleaned_rates(before_raw), silver_cleaned_rates(after_raw),
                     SILVER_KEY, ["exchange_rate", "load_timestamp"]).select(*SILVER_COLUMNS, "change")


def silver_delta_after_append(raw_rates: DataFrame, feed_responses: DataFrame,
                              load_time=None) -> DataFrame:
    return silver_delta(raw_rates, appended_rows(raw_rates, feed_responses, load_time))


def _shown_pulls(raw_rates: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Every pull that Silver shows before or after the append, once, for the bases that it touches.

    ``versions`` holds false if the pull shows before, and true if it shows after.
    """
    pull = F.struct("inserted_at", "id", "raw_json")
    bases = broadcast_if_small(new_rows.select("base_currency").distinct())
    old = latest_pulls(raw_rates.join(bases, "base_currency", "left_semi")).select(*PULL_KEY, pull.alias("_old"))
    new = latest_pulls(new_rows).select(*PULL_KEY, pull.alias("_new"))
    replaced = F.col("_new").isNotNull() & (F.col("_old").isNull() | (
        F.struct("_new.inserted_at", "_new.id") > F.struct("_old.inserted_at", "_old.id")))

    def shown(name: str, *versions: bool):
        return F.struct(F.col(name).alias("pull"), F.array(*map(F.lit, versions)).alias("versions"))

    pulls = F.when(replaced, F.array(shown("_old", False), shown("_new", True))).otherwise(
        F.array(shown("_old", False, True)))
    return (old.join(new, PULL_KEY, "full_outer").select(*PULL_KEY, F.inline(pulls))
            .where(F.col("pull").isNotNull()).select(*PULL_KEY, "pull.raw_json", "pull.inserted_at", "versions"))


def gold_delta(raw_rates: DataFrame, new_rows: DataFrame, dim_currencies: DataFrame,
               dim_dates: DataFrame) -> DataFrame:
    """Gold rows inserted, updated or deleted by appending ``new_rows`` to Bronze."""
    rates = (quote_entries(_shown_pulls(raw_rates, new_rows)).where(is_valid_rate(F.col("exchange_rate")))
             .select(F.col("fetch_date").alias("date"), *SERIES_KEY, "exchange_rate",
                     F.col("inserted_at").alias("load_timestamp"), "versions")
             .repartition(parts_for(raw_rates), *SERIES_KEY))
    metrics = with_series_metrics(rates.withColumn("_after", F.explode("versions")), version=("_after",))
    values = ["exchange_rate", "rate_change_pct", "seven_day_avg", "load_timestamp"]
    after = F.col("_after")
    both = metrics.groupBy(*SILVER_KEY).agg(
        F.max(after).alias("_in_after"), F.max(~after).alias("_in_before"),
        *[F.max(F.when(after, F.col(c))).alias(c) for c in values],
        *[F.max(F.when(~after, F.col(c))).alias(f"_old_{c}") for c in values])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values])
    change = F.when(~F.col("_in_before"), "insert").when(~F.col("_in_after"), "delete").when(~same, "update")
    changed = both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *SILVER_KEY, "change", *[F.when(F.col("_in_after"), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in values])
    return with_attributes(changed, dim_currencies, dim_dates, "change")


def gold_delta_after_append(raw_rates: DataFrame, feed_responses: DataFrame,
                            dim_currencies: DataFrame, dim_dates: DataFrame,
                            load_time=None) -> DataFrame:
    return gold_delta(raw_rates, appended_rows(raw_rates, feed_responses, load_time),
                      dim_currencies, dim_dates)


def fixed_load_time(raw_rates: DataFrame, feed_responses: DataFrame):
    """A load time one second after every Bronze and landing time, as a column."""
    latest = F.greatest(raw_rates.select(F.max("inserted_at")).scalar(),
                        feed_responses.select(F.max("fetched_at")).scalar())
    return latest + F.expr("INTERVAL 1 SECOND")
