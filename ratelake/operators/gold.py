"""Gold: Silver plus day-over-day change, a seven-observation mean and dimensions.

Within each ``(base_currency, target_currency)`` series ordered by date, the
change compares with the previous Silver row however old, and the mean covers
this row and up to six earlier rows (observations, not calendar days).  Both
windows share one shuffle, sort and ``Window`` node.  The currency and
calendar attributes come from left joins against the dimensions, which are
broadcast after a size check; unknown codes and dates get NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.rates import percent_change, round_half_away
from ratelake.operators.joins import broadcast_if_small, materialize
from ratelake.operators.silver import silver_cleaned_rates
from ratelake.schemas import GOLD_COLUMNS, SILVER_COLUMNS

SERIES_KEY = ["base_currency", "target_currency"]
WINDOW_ROWS = 7
CHANGE_PLACES = 4
AVERAGE_PLACES = 6


def _series_window(*version: str) -> Window:
    return Window.partitionBy(*SERIES_KEY, *version).orderBy("date")


def with_series_metrics(silver: DataFrame, window_rows: int = WINDOW_ROWS, version: tuple[str, ...] = ()) -> DataFrame:
    """Silver plus change and rolling mean of each series, and ``_is_last``.

    Columns in ``version`` tell versions of Silver apart; a series is then measured within each.
    """
    w = _series_window(*version)
    found = silver.select(
        *SILVER_COLUMNS, *version,
        F.lag("exchange_rate").over(w).alias("_prev"),
        F.avg("exchange_rate").over(w.rowsBetween(-(window_rows - 1), 0)).alias("_mean"),
        F.lead("date").over(w).isNull().alias("_is_last"))
    return found.select(
        *SILVER_COLUMNS, *version,
        round_half_away(percent_change(F.col("exchange_rate"), F.col("_prev")), CHANGE_PLACES).alias("rate_change_pct"),
        round_half_away(F.col("_mean"), AVERAGE_PLACES).alias("seven_day_avg"), "_is_last")


def currency_attributes(dim_currencies: DataFrame) -> DataFrame:
    dim = broadcast_if_small(dim_currencies.select("currency_code", "name", "symbol", "country"))
    return dim.select(F.col("currency_code").alias("_code"),
                      F.col("name").alias("target_currency_name"),
                      F.col("symbol").alias("target_currency_symbol"),
                      F.col("country").alias("target_currency_country"))


def date_attributes(dim_dates: DataFrame) -> DataFrame:
    return broadcast_if_small(dim_dates.select("date", "year", "month", "day", "is_weekday"))


def with_attributes(metrics: DataFrame, dim_currencies: DataFrame, dim_dates: DataFrame,
                    *more: str) -> DataFrame:
    """The Gold columns, and those named in ``more``, of rows that have their metrics."""
    cur = currency_attributes(dim_currencies)
    return (metrics.join(cur, metrics["target_currency"] == cur["_code"], "left")
            .join(date_attributes(dim_dates), "date", "left")
            .select(*GOLD_COLUMNS, *more))


def gold_from_silver(silver: DataFrame, dim_currencies: DataFrame, dim_dates: DataFrame,
                     keep_last_flag: bool = False) -> DataFrame:
    """Gold ``aggregated_rates`` from Silver rows and the two dimensions."""
    return with_attributes(with_series_metrics(silver), dim_currencies, dim_dates,
                           *(["_is_last"] if keep_last_flag else []))


def gold_aggregated_rates(raw_rates: DataFrame, dim_currencies: DataFrame,
                          dim_dates: DataFrame) -> DataFrame:
    """Gold over Bronze: Silver, its series metrics and the dimension attributes."""
    return gold_from_silver(silver_cleaned_rates(raw_rates), dim_currencies, dim_dates)


def latest_rate_date(silver: DataFrame) -> DataFrame:
    """One row: the greatest Silver date over every base and target (NULL when empty)."""
    return silver.agg(F.max("date").alias("latest_date"))


def series_last_rows(raw_rates: DataFrame, dim_currencies: DataFrame,
                     dim_dates: DataFrame) -> DataFrame:
    """The last Gold row of every series, computed once and checkpointed.

    One row per pair, so it stays small next to Gold, and both the latest
    date and the snapshot derive from it without recomputing Silver.
    """
    gold = gold_from_silver(silver_cleaned_rates(raw_rates), dim_currencies, dim_dates,
                            keep_last_flag=True)
    return materialize(gold.where(F.col("_is_last")).select(*GOLD_COLUMNS))


def latest_rates_snapshot(raw_rates: DataFrame, dim_currencies: DataFrame,
                          dim_dates: DataFrame) -> DataFrame:
    """Gold rows on the single latest Silver date, ordered by target then base.

    Pairs whose last row is older simply do not appear.  The metrics are
    computed over full history before the date is selected.  A row on the
    global latest date is always the last row of its series, so the
    snapshot is taken from the series' last rows.
    """
    last = series_last_rows(raw_rates, dim_currencies, dim_dates)
    latest = last.select(F.max("date")).scalar()
    return (last.where(F.col("date") == latest)
            .orderBy("target_currency", "base_currency"))


def latest_rate_per_pair(raw_rates: DataFrame, dim_currencies: DataFrame,
                         dim_dates: DataFrame) -> DataFrame:
    """The most recent Gold row of every pair, whatever its date."""
    gold = gold_from_silver(silver_cleaned_rates(raw_rates), dim_currencies, dim_dates,
                            keep_last_flag=True)
    return gold.where(F.col("_is_last")).select(*GOLD_COLUMNS)


def stale_pairs(silver: DataFrame) -> DataFrame:
    """Series whose last date is before the global latest Silver date, and by how much."""
    last = materialize(silver.groupBy(*SERIES_KEY).agg(F.max("date").alias("last_date")))
    latest = last.select(F.max("last_date")).scalar()
    return (last.where(F.col("last_date") < latest)
            .select(*SERIES_KEY, "last_date",
                    F.datediff(latest, F.col("last_date")).alias("days_behind")))


def gold_range_read(raw_rates: DataFrame, dim_currencies: DataFrame, dim_dates: DataFrame,
                    target_currency: str | None = None, start_date=None,
                    end_date=None) -> DataFrame:
    """Gold history for an optional code and inclusive date range, filtered after the windows.

    Both windows only look back, so Bronze rows after ``end_date`` can never
    affect a returned row and are dropped at the scan; ``start_date`` is applied
    to the finished rows, so the first row keeps its earlier history.
    """
    raw = raw_rates
    if end_date is not None:
        raw = raw.where(F.col("fetch_date") <= F.lit(end_date).cast("date"))
    gold = gold_from_silver(silver_cleaned_rates(raw), dim_currencies, dim_dates)
    if target_currency:
        gold = gold.where(F.col("target_currency") == target_currency.upper())
    if start_date is not None:
        gold = gold.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        gold = gold.where(F.col("date") <= F.lit(end_date).cast("date"))
    return gold.orderBy("date", "base_currency", "target_currency")


def previous_observation(silver: DataFrame) -> DataFrame:
    """Each Silver row with its series' previous valid observation and the gap in days."""
    w = _series_window()
    prev_date = F.lag("date").over(w)
    return silver.select(
        "date", "base_currency", "target_currency", "exchange_rate",
        prev_date.alias("prev_date"),
        F.lag("exchange_rate").over(w).alias("prev_rate"),
        F.datediff(F.col("date"), prev_date).alias("gap_days"))


def monthly_rate_summary(gold: DataFrame) -> DataFrame:
    """Per series and calendar month of Gold: first, last, lowest, highest and mean rate.

    Months come from the rate date itself (not the calendar dimension), so
    dates the calendar lacks are still summarised.  Aggregates combine
    map-side; a group is one series' month, at most 31 rows.
    """
    month = F.trunc("date", "month")
    return (gold.groupBy(*SERIES_KEY, month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.min_by("exchange_rate", "date").alias("first_rate"),
                 F.max_by("exchange_rate", "date").alias("last_rate"),
                 F.min("exchange_rate").alias("low_rate"),
                 F.max("exchange_rate").alias("high_rate"),
                 F.avg("exchange_rate").alias("mean_rate")))


def weekly_closes(gold: DataFrame) -> DataFrame:
    """Per series and week (Monday start): the week's last rate and its change on the prior week.

    ``close_rate`` is the rate of the week's last observation, ``close_date``
    its date; ``change_pct`` compares with the series' previous week that has
    an observation (however far back), rounded to 4 places, NULL on a
    series' first week.  One aggregate per series and week, then a window
    over at most one row per week of each series.
    """
    weekly = (gold.groupBy(*SERIES_KEY, F.date_trunc("week", "date").cast("date").alias("week_start"))
              .agg(F.max("date").alias("close_date"),
                   F.max_by("exchange_rate", "date").alias("close_rate"),
                   F.count(F.lit(1)).alias("observations")))
    w = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    prev = F.lag("close_rate").over(w)
    return weekly.select(*SERIES_KEY, "week_start", "close_date", "close_rate", "observations",
                         round_half_away(percent_change(F.col("close_rate"), prev),
                                         CHANGE_PLACES).alias("change_pct"))


def rate_volatility(gold: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per pair and month, the sample standard deviation of the day-over-day changes, in points.

    A change belongs to the month of its own date.  With fewer than two changes the volatility is
    NULL and the month counts as stable.
    """
    change = F.col("rate_change_pct")
    return (gold.groupBy(*SERIES_KEY, F.trunc("date", "month").alias("month"))
            .agg(F.count(change).alias("changes"), F.stddev_samp(change).alias("volatility"))
            .withColumn("unstable", F.coalesce(F.col("volatility") > threshold, F.lit(False))))
