"""Runnable jobs over a folder of tables: one function per query, ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``.  Read-only jobs
return their result lazily.  Jobs that write (appends, refreshes, loads,
streams) use a new warehouse under the cluster's shared checkpoint folder,
seeded read-only from ``folder``, and return what they wrote as read back.

Parameters that a caller would normally pass (a run date, a load time, a
date range) default to values derived from the tables themselves, so every
job runs over whole tables as they grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators import bronze as bronze_ops
from ratelake.operators import conversion, dimensions, feed, gold, history, quality, series, silver
from ratelake.plans import incremental, loads, refresh, repair
from ratelake.plans.warehouse import Warehouse
from ratelake.session import new_run_folder
from ratelake.sources.fetch import LandedTransport, feed_requests, land
from ratelake.sources.tables import TableFolder
from ratelake.streaming import ingest


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, label), seed_folder=folder)


def latest_requested_date(tables: TableFolder):
    """The newest requested day among landed dated responses (a scalar column)."""
    return (tables.feed_responses.where(F.col("request_kind") == "dated")
            .select(F.max("requested_date")).scalar())


def latest_bronze_date(tables: TableFolder):
    return tables.raw_rates.select(F.max("fetch_date")).scalar()


# Silver, Gold and their reads

def silver_cleaned_rates(spark, folder) -> DataFrame:
    return silver.silver_cleaned_rates(_t(spark, folder).raw_rates)


def gold_aggregated_rates(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return gold.gold_aggregated_rates(t.raw_rates, t.dim_currencies, t.dim_dates)


def latest_rates_snapshot(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return gold.latest_rates_snapshot(t.raw_rates, t.dim_currencies, t.dim_dates)


def latest_rate_date(spark, folder) -> DataFrame:
    return gold.latest_rate_date(silver.silver_cleaned_rates(_t(spark, folder).raw_rates))


def latest_rate_per_pair(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return gold.latest_rate_per_pair(t.raw_rates, t.dim_currencies, t.dim_dates)


def stale_pairs(spark, folder) -> DataFrame:
    return gold.stale_pairs(silver.silver_cleaned_rates(_t(spark, folder).raw_rates))


def gold_range_read(spark, folder, target_currency=None, start_date=None, end_date=None) -> DataFrame:
    t = _t(spark, folder)
    return gold.gold_range_read(t.raw_rates, t.dim_currencies, t.dim_dates, target_currency,
                                start_date, end_date)


def previous_observation(spark, folder) -> DataFrame:
    return gold.previous_observation(silver.silver_cleaned_rates(_t(spark, folder).raw_rates))


def silver_lookup(spark, folder, date=None, target_currency=None) -> DataFrame:
    return silver.silver_lookup(silver.silver_cleaned_rates(_t(spark, folder).raw_rates), date,
                                target_currency)


def silver_as_of_load_time(spark, folder, as_of_time=None) -> DataFrame:
    """Silver as of ``as_of_time``; by default halfway through the loaded span."""
    raw = _t(spark, folder).raw_rates
    if as_of_time is None:
        span = raw.select(F.min("inserted_at").cast("long").alias("lo"),
                          F.max("inserted_at").cast("long").alias("hi"))
        as_of_time = span.select(F.timestamp_seconds(F.floor((F.col("lo") + F.col("hi")) / 2))).scalar()
    return silver.silver_as_of(raw, as_of_time)


def non_trading_day_rows(spark, folder) -> DataFrame:
    return silver.non_trading_day_rows(silver.silver_cleaned_rates(_t(spark, folder).raw_rates))


def series_inventory(spark, folder) -> DataFrame:
    return series.series_inventory(silver.silver_cleaned_rates(_t(spark, folder).raw_rates))


def rate_spikes(spark, folder, factor=1.2) -> DataFrame:
    return series.rate_spikes(silver.silver_cleaned_rates(_t(spark, folder).raw_rates), factor)


def rebased_rates(spark, folder, reporting_currency="EUR") -> DataFrame:
    return conversion.rebased_rates(silver.silver_cleaned_rates(_t(spark, folder).raw_rates), reporting_currency)


def unmatched_currencies(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return dimensions.unmatched_currencies(silver.silver_cleaned_rates(t.raw_rates), t.dim_currencies)


def dates_outside_calendar(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return dimensions.dates_outside_calendar(silver.silver_cleaned_rates(t.raw_rates), t.dim_dates)


# Bronze audits

def bronze_quote_rows(spark, folder) -> DataFrame:
    return bronze_ops.bronze_quote_rows(_t(spark, folder).raw_rates)


def latest_pull_per_day(spark, folder) -> DataFrame:
    return bronze_ops.latest_pull_per_day(_t(spark, folder).raw_rates)


def bronze_high_water_mark(spark, folder) -> DataFrame:
    return bronze_ops.bronze_high_water_mark(_t(spark, folder).raw_rates)


def rate_revisions(spark, folder) -> DataFrame:
    return bronze_ops.rate_revisions(_t(spark, folder).raw_rates)


def refetch_counts(spark, folder) -> DataFrame:
    return bronze_ops.refetch_counts(_t(spark, folder).raw_rates)


def rate_text_cast(spark, folder) -> DataFrame:
    return bronze_ops.rate_text_cast(_t(spark, folder).raw_rates)


def invalid_rate_quarantine(spark, folder) -> DataFrame:
    return refresh.quarantine_refresh(_warehouse(spark, folder, "quarantine"))


# Quality

def watchlist_codes(spark, folder) -> DataFrame:
    return quality.watchlist_codes(_t(spark, folder).watchlists)


def silver_quality_report(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return quality.silver_quality_report(t.raw_rates, t.watchlists)


def missing_quote_diagnosis(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return quality.missing_quote_diagnosis(t.raw_rates, t.watchlists)


# Dimensions

def currency_dim_upsert(spark, folder) -> DataFrame:
    wh = _warehouse(spark, folder, "currencies")
    wh.currencies.write(dimensions.currency_dim_upsert(wh.dim_currencies(), wh.currency_updates()))
    return wh.dim_currencies()


def currency_catalogue_scan(spark, folder) -> DataFrame:
    return dimensions.currency_catalogue_scan(_t(spark, folder).currency_lists)


def currency_catalogue_refresh(spark, folder) -> DataFrame:
    return refresh.currency_catalogue_refresh(_warehouse(spark, folder, "catalogue"))


def calendar_seed(spark, folder, start=None, end=None) -> DataFrame:
    """Seed the calendar; by default over the span of Bronze dates."""
    wh = _warehouse(spark, folder, "calendar")
    raw = wh.raw_rates()
    start = raw.select(F.min("fetch_date")).scalar() if start is None else start
    end = raw.select(F.max("fetch_date")).scalar() if end is None else end
    wh.calendar.write(dimensions.calendar_seed(wh.dim_dates(), start, end))
    return wh.dim_dates()


def calendar_coverage(spark, folder, through_date=None, lookback_days=730) -> DataFrame:
    """Extend the calendar around ``through_date``; by default the newest Bronze date."""
    wh = _warehouse(spark, folder, "calendar")
    through = wh.raw_rates().select(F.max("fetch_date")).scalar() if through_date is None else through_date
    wh.calendar.write(dimensions.calendar_coverage(wh.dim_dates(), through, lookback_days))
    return wh.dim_dates()


# Feed responses

def feed_quote_rows(spark, folder) -> DataFrame:
    return feed.feed_quote_rows(_t(spark, folder).feed_responses)


def quotes_to_envelope(spark, folder) -> DataFrame:
    return feed.quotes_to_envelope(_t(spark, folder).feed_responses)


def envelope_validation(spark, folder) -> DataFrame:
    return feed.envelope_validation(_t(spark, folder).feed_responses)


def feed_fetch(spark, folder) -> DataFrame:
    """Request every watched base's latest day and its backfill days, answered by a replay
    of the landed responses, and land what comes back."""
    t = _t(spark, folder)
    plan = loads.backfill_request_plan(t.watchlists, latest_requested_date(t))
    responses = LandedTransport(t.feed_responses).fetch(feed_requests(t.watchlists, plan))
    return land(responses, new_run_folder(spark, "landing") + "/responses")


# Loads

def bronze_append(spark, folder, load_time=None) -> DataFrame:
    return loads.bronze_append(_warehouse(spark, folder, "append"), load_time).outcomes


def dated_load(spark, folder, load_time=None) -> DataFrame:
    return loads.dated_load(_warehouse(spark, folder, "dated"), load_time).outcomes


def backfill_request_plan(spark, folder, as_of=None, days=loads.DEFAULT_BACKFILL_DAYS) -> DataFrame:
    """The backfill plan; ``as_of`` defaults to the newest requested day in the landings."""
    t = _t(spark, folder)
    return loads.backfill_request_plan(t.watchlists, latest_requested_date(t) if as_of is None else as_of, days)


def backfill_run(spark, folder, as_of=None, days=loads.DEFAULT_BACKFILL_DAYS, load_time=None) -> DataFrame:
    t = _t(spark, folder)
    wh = _warehouse(spark, folder, "backfill")
    return loads.backfill_run(wh, latest_requested_date(t) if as_of is None else as_of, days, load_time).outcomes


def backfill_tally(spark, folder, as_of=None, days=loads.DEFAULT_BACKFILL_DAYS) -> DataFrame:
    t = _t(spark, folder)
    plan = loads.backfill_request_plan(t.watchlists, latest_requested_date(t) if as_of is None else as_of, days)
    return loads.status_tally(loads.backfill_outcomes(plan, t.feed_responses))


def daily_incremental_load(spark, folder, as_of=None, load_time=None) -> DataFrame:
    return loads.daily_incremental_load(_warehouse(spark, folder, "daily"), as_of, load_time).outcomes


def live_load(spark, folder, as_of=None, load_time=None) -> DataFrame:
    """Request every watched base's newest rates, keep the answers and run the daily load.

    A replay of the landed responses answers the requests.
    """
    wh = _warehouse(spark, folder, "live")
    wh.landings.write(LandedTransport(wh.seed.feed_responses).fetch(feed_requests(wh.watchlists())))
    return loads.daily_incremental_load(wh, as_of, load_time).outcomes


def post_load_quality_report(spark, folder, load_time=None) -> DataFrame:
    wh = _warehouse(spark, folder, "postload")
    appended = loads.bronze_append(wh, load_time).appended
    return loads.validate_after_load(wh, appended)


def silver_delta_after_append(spark, folder, load_time=None) -> DataFrame:
    t = _t(spark, folder)
    lt = incremental.fixed_load_time(t.raw_rates, t.feed_responses) if load_time is None else load_time
    return incremental.silver_delta_after_append(t.raw_rates, t.feed_responses, lt)


def gold_delta_after_append(spark, folder, load_time=None) -> DataFrame:
    t = _t(spark, folder)
    lt = incremental.fixed_load_time(t.raw_rates, t.feed_responses) if load_time is None else load_time
    return incremental.gold_delta_after_append(t.raw_rates, t.feed_responses, t.dim_currencies,
                                               t.dim_dates, lt)


# Materialised layers, SQL surface, streaming

def silver_table_refresh(spark, folder) -> DataFrame:
    return refresh.silver_table_refresh(_warehouse(spark, folder, "silver"))


def gold_table_refresh(spark, folder) -> DataFrame:
    return refresh.gold_table_refresh(_warehouse(spark, folder, "gold"))


def sql_layer_views(spark, folder) -> DataFrame:
    return refresh.sql_layer_views(_warehouse(spark, folder, "views"))


def stream_ingest(spark, folder, max_files_per_trigger=None) -> DataFrame:
    """Stream the landed responses into Bronze and return one outcome per response."""
    wh = _warehouse(spark, folder, "stream")
    q = ingest.start_ingest(wh, ingest.as_stream_path(_t(spark, folder).path("feed_responses")),
                            f"{wh.root}/checkpoint",
                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return ingest.ingest_outcomes(wh)


def monthly_rate_summary(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return gold.monthly_rate_summary(gold.gold_aggregated_rates(t.raw_rates, t.dim_currencies,
                                                                t.dim_dates))


def quality_trend(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return quality.quality_trend(quality.silver_quality_report(t.raw_rates, t.watchlists))


def weekly_closes(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return gold.weekly_closes(gold.gold_aggregated_rates(t.raw_rates, t.dim_currencies, t.dim_dates))


def rate_volatility(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return gold.rate_volatility(gold.gold_aggregated_rates(t.raw_rates, t.dim_currencies, t.dim_dates))


# History: calendar days, load time, other bases, gaps

def calendar_day_rates(spark, folder, start_date=None, end_date=None) -> DataFrame:
    return history.calendar_day_rates(silver.silver_cleaned_rates(_t(spark, folder).raw_rates), start_date, end_date)


def rate_versions(spark, folder) -> DataFrame:
    return history.rate_versions(_t(spark, folder).raw_rates)


def cross_base_conflicts(spark, folder, base_currency="USD", factor=1.2) -> DataFrame:
    return history.cross_base_conflicts(silver.silver_cleaned_rates(_t(spark, folder).raw_rates), base_currency, factor)


def trading_calendar(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return repair.trading_calendar(t.raw_rates, t.feed_responses)


def missing_rate_repair(spark, folder, load_time=None) -> DataFrame:
    return repair.missing_rate_repair(_warehouse(spark, folder, "repair"), load_time)
