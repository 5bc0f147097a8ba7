"""Loads into Bronze: appends, dated loads, backfills and the daily incremental run.

Each load works on a whole table of landed feed responses at once (every
base and date in one job), appends its accepted envelopes to Bronze in one
commit, and then validates exactly the days and bases it touched.

Outcome statuses:

* ``loaded``: the envelope was appended;
* ``skipped_non_trading_day``: a weekend date (gated before any request) or a
  holiday echo (the feed answered with an earlier trading day);
* ``error``: no response, an HTTP error, or a body that is not a usable quote
  list;
* ``no_new_data`` (daily run only): the latest published day is not newer
  than Bronze's high-water mark for that base.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import materialize
from ratelake.operators.dimensions import (DEFAULT_LOOKBACK_DAYS, calendar_coverage,
                                           calendar_seed, currency_dim_upsert)
from ratelake.operators.feed import (bronze_rows, checked_responses, distinct_landings, envelope_json,
                                     response_summary, with_validation)
from ratelake.operators.quality import (missing_quote_diagnosis, log_quality_warnings,
                                        silver_quality_report)
from ratelake.operators.silver import latest_pulls
from ratelake.plans.warehouse import Warehouse
from ratelake.sources.fetch import feed_requests, fetch_http

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped_non_trading_day"
ERROR = "error"
NO_NEW_DATA = "no_new_data"

DEFAULT_BACKFILL_DAYS = 730


@dataclass
class LoadResult:
    """What a load did: per-request outcomes, the appended rows and their quality report."""
    outcomes: DataFrame
    appended: DataFrame | None
    report: DataFrame | None

    def tally(self) -> DataFrame:
        return status_tally(self.outcomes)


def _date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def status_tally(outcomes: DataFrame) -> DataFrame:
    """One row counting outcomes by status; all three counters exist even at zero."""
    s = F.col("status")
    return outcomes.agg(F.count_if(s == LOADED).cast("long").alias(LOADED),
                        F.count_if(s == SKIPPED).cast("long").alias(SKIPPED),
                        F.count_if(s == ERROR).cast("long").alias(ERROR))


def append_envelopes(wh: Warehouse, envelopes: DataFrame, load_time=None) -> DataFrame:
    """Append envelopes to Bronze in one load; return the appended rows as read back."""
    rows = bronze_rows(envelopes, wh.new_ids(envelopes.count()), load_time)
    return wh.append_bronze(rows.drop("response_id"))


def touched_bronze(wh: Warehouse, touched: DataFrame) -> DataFrame:
    """Current Bronze rows of the ``(fetch_date, base_currency)`` pairs in ``touched``; other months are not read."""
    first, last = touched.agg(F.min("fetch_date"), F.max("fetch_date")).first()
    keys = touched.select("fetch_date", "base_currency").distinct()
    return wh.raw_rates(first or today_utc(), last or today_utc()).join(keys, ["fetch_date", "base_currency"], "left_semi")


def validate_after_load(wh: Warehouse, appended: DataFrame) -> DataFrame:
    """Report on the touched days and bases, log its warnings and keep it in the report log.

    Returns the stored report as read back.  Bronze is read once, for the latest pull of each
    touched day; the report and the warnings share it.
    """
    pulls = materialize(latest_pulls(touched_bronze(wh, appended)))
    report = wh.quality_log.write(silver_quality_report(pulls, wh.watchlists()))
    log_quality_warnings(materialize(missing_quote_diagnosis(pulls, wh.watchlists())))
    return report


def bronze_append(wh: Warehouse, load_time=None, strict: bool = False) -> LoadResult:
    """Append every accepted successful landed response to Bronze.

    Rejected responses go to the rejects log with their reason.  In strict
    mode any rejection raises before anything is written.  Responses are
    parsed once.
    """
    checked = materialize(checked_responses(wh.feed_responses()))
    rejected = checked.where(~F.col("accepted"))
    if strict and rejected.limit(1).count() > 0:
        raise ValueError("rejected feed responses present; nothing was appended")
    wh.rejects.write(rejected)
    accepted = checked.where("accepted")
    rows = materialize(bronze_rows(accepted, wh.new_ids(accepted.count()), load_time))
    appended = wh.append_bronze(rows.drop("response_id"))
    return LoadResult(outcomes=rows, appended=appended, report=None)


def dated_status(summary: DataFrame) -> DataFrame:
    """Add ``status`` and ``actual_date`` to summaries of dated responses (rules in order)."""
    requested = F.date_format("requested_date", "yyyy-MM-dd")
    weekend = F.coalesce(F.weekday("requested_date") >= 5, F.lit(False))
    bad_http = F.col("http_status").isNull() | (F.col("http_status") != 200)
    bad_body = (~F.col("is_array") | (F.col("n_elements") == 0) | ~F.col("all_objects")
                | ~F.col("all_quoted"))
    echoed = ~F.col("first.date_text").eqNullSafe(requested)
    bad_base = F.coalesce(F.col("first.base"), F.lit("")) == ""
    status = (F.when(weekend, F.lit(SKIPPED))
              .when(bad_http | bad_body, F.lit(ERROR))
              .when(echoed, F.lit(SKIPPED))
              .when(bad_base, F.lit(ERROR))
              .otherwise(F.lit(LOADED)))
    actual = (F.when(status == LOADED, requested)
              .when((status == SKIPPED) & ~weekend, F.col("first.date_text")))
    return summary.withColumn("status", status).withColumn("actual_date", actual)


def _with_envelope(decided: DataFrame) -> DataFrame:
    """Add ``env_base`` and ``raw_json`` to loaded rows, dropping the parsed response."""
    loaded = F.col("status") == LOADED
    return (decided
            .withColumn("env_base", F.when(loaded, F.col("first.base")))
            .withColumn("raw_json", F.when(loaded, envelope_json(F.col("first.base"), F.col("first.date"),
                                                                 F.col("rates_entries"))))
            .drop("first", "rates_entries"))


def _envelopes_of(decided: DataFrame, date_col: str) -> DataFrame:
    return (decided.where(F.col("status") == LOADED)
            .select("response_id", "base_currency", F.col(date_col).alias("fetch_date"), "env_base",
                    "raw_json"))


def dated_load(wh: Warehouse, load_time=None) -> LoadResult:
    """Process every landed dated response as a one-date load.

    Outcomes are decided once and checkpointed; the append and the returned
    outcomes both read that copy.
    """
    dated = distinct_landings(wh.feed_responses()).where(F.col("request_kind") == "dated")
    decided = materialize(_with_envelope(dated_status(response_summary(dated))).select(
        "response_id", "base_currency", "requested_date", "status", "actual_date", "env_base",
        "raw_json"))
    appended = append_envelopes(wh, _envelopes_of(decided, "requested_date"), load_time)
    report = validate_after_load(wh, appended)
    outcomes = decided.select("response_id", "base_currency", "requested_date", "status",
                              "actual_date")
    return LoadResult(outcomes, appended, report)


def backfill_request_plan(watchlists: DataFrame, as_of, days: int = DEFAULT_BACKFILL_DAYS) -> DataFrame:
    """Every watched base and day of ``[as_of - days, as_of]``; weekends are skipped unfetched.

    Each base row generates its own days, so the plan needs no join.
    """
    end = _date(as_of)
    days_of = F.when(F.lit(days) >= 0,
                     F.sequence(F.date_sub(end, days), end, F.expr("INTERVAL 1 DAY")))
    plan = watchlists.select("base_currency").distinct().select(
        "base_currency", F.explode(days_of).alias("date"))
    return plan.select("base_currency", "date",
                       F.when(F.weekday("date") >= 5, F.lit("skip")).otherwise(F.lit("fetch"))
                       .alias("action"))


def newest_landing(landings: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``, the landing with the greatest ``fetched_at``, then ``response_id``."""
    w = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return landings.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def backfill_outcomes(plan: DataFrame, feed_responses: DataFrame) -> DataFrame:
    """Outcome per planned base and day, from the newest landed dated response."""
    dated = distinct_landings(feed_responses).where(F.col("request_kind") == "dated")
    chosen = newest_landing(dated.join(plan.where(F.col("action") == "fetch")
                                       .select("base_currency", F.col("date").alias("requested_date")),
                                       ["base_currency", "requested_date"], "left_semi"),
                            ["base_currency", "requested_date"])
    with_status = dated_status(response_summary(chosen))
    joined = plan.join(with_status.withColumnRenamed("requested_date", "date"),
                       ["base_currency", "date"], "left")
    status = (F.when(F.col("action") == "skip", F.lit(SKIPPED))
              .when(F.col("response_id").isNull(), F.lit(ERROR))
              .otherwise(F.col("status")))
    return joined.select(
        "base_currency", "date", status.alias("status"),
        F.when(F.col("action") == "fetch", F.col("actual_date")).alias("actual_date"),
        F.when(F.col("action") == "fetch", F.col("response_id")).alias("response_id"),
        *[F.col(c) for c in with_status.columns
          if c not in ("base_currency", "requested_date", "status", "actual_date", "response_id")])


def backfill_run(wh: Warehouse, as_of=None, days: int = DEFAULT_BACKFILL_DAYS,
                 load_time=None) -> LoadResult:
    """Backfill every watched base over ``[as_of - days, as_of]`` from landed dated responses.

    Seeds the dimensions first, ignores the high-water mark (a rerun appends
    again; Silver's rates stay the same), appends all loaded envelopes in one
    commit and reports on the loaded days.
    """
    if as_of is None:
        as_of = today_utc()
    end = _date(as_of)
    wh.currencies.write(currency_dim_upsert(wh.dim_currencies(), wh.currency_updates()))
    wh.calendar.write(calendar_seed(wh.dim_dates(), F.date_sub(end, days), F.date_add(end, 30)))
    plan = backfill_request_plan(wh.watchlists(), as_of, days)
    decided = materialize(_with_envelope(backfill_outcomes(plan, wh.feed_responses())).select(
        "base_currency", "date", "status", "actual_date", "response_id", "env_base", "raw_json"))
    appended = append_envelopes(wh, _envelopes_of(decided, "date"), load_time)
    report = validate_after_load(wh, appended)
    result = decided.select("base_currency", "date", "status", "actual_date", "response_id")
    return LoadResult(result, appended, report)


def fetch_landings(wh: Warehouse, make_transport: Callable, plan: DataFrame | None = None,
                   partitions: int = 8, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Ask the feed for every watched base's newest rates and for the days of ``plan``, and keep the answers.

    Requests that were never answered land too, with a null status.  The loads
    that follow read what landed.
    """
    requests = feed_requests(wh.watchlists(), plan)
    return wh.landings.write(fetch_http(requests, make_transport, partitions, sleep))


def daily_incremental_load(wh: Warehouse, as_of=None, load_time=None) -> LoadResult:
    """The daily run for every watched base: load the newest latest-rates response if newer.

    The mark is Bronze as it stood before this run, so a batch is gated
    against the old mark even though its own appends raise it.
    """
    if as_of is None:
        as_of = today_utc()
    wh.currencies.write(currency_dim_upsert(wh.dim_currencies(), wh.currency_updates()))
    bases = wh.watchlists().select("base_currency").distinct()
    marks = wh.high_water_marks().withColumnRenamed("latest_fetch_date", "bronze_date")
    latest = newest_landing(
        distinct_landings(wh.feed_responses()).where(F.col("request_kind") == "latest")
        .join(bases, "base_currency", "left_semi"), ["base_currency"])
    summary = with_validation(response_summary(latest))
    api_date = F.to_date(F.col("first.date"), "yyyy-MM-dd")
    failed = (F.col("response_id").isNull() | F.col("http_status").isNull()
              | (F.col("http_status") != 200) | ~F.coalesce(F.col("accepted"), F.lit(False)))
    joined = bases.join(summary, "base_currency", "left").join(marks, "base_currency", "left")
    status = (F.when(failed, F.lit(ERROR))
              .when(F.col("bronze_date").isNotNull() & (api_date <= F.col("bronze_date")),
                    F.lit(NO_NEW_DATA))
              .otherwise(F.lit(LOADED)))
    decided = materialize(_with_envelope(
        joined.withColumn("status", status).withColumn("api_date", F.when(~failed, api_date)))
        .select("base_currency", "response_id", "api_date", "bronze_date", "status", "env_base",
                "raw_json"))
    outcomes = decided.select("base_currency", "response_id", "api_date", "bronze_date", "status")
    appended = append_envelopes(wh, _envelopes_of(decided, "api_date"), load_time)
    report = validate_after_load(wh, appended)
    if appended.limit(1).count() > 0:
        wh.calendar.write(calendar_coverage(wh.dim_dates(), as_of, DEFAULT_LOOKBACK_DAYS))
    return LoadResult(outcomes, appended, report)
