import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import (D, feed_responses, landing, quote, raw_rates, rows_of, ts, write_tables)
from ratelake import schemas
from ratelake.operators import bronze as bronze_ops
from ratelake.operators import joins, silver
from ratelake.plans import loads, refresh
from ratelake.plans.warehouse import Warehouse


def day(n):
    return D + timedelta(days=n)


def watch(spark, *bases, quotes="eur, GBP ,rub"):
    return spark.createDataFrame([(b, quotes, ts(D)) for b in bases], schemas.WATCHLISTS)


def warehouse(spark, tmp_dir, **tables):
    seed = write_tables(spark, f"{tmp_dir}/seed", **tables)
    return Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed)


def test_appended_envelopes_hold_what_the_feed_sent(spark, tmp_dir):
    body = '[{"date": "2029-11-08", "base": "SEK", "quote": "NOK", "rate": 1.0500}, {"quote": "ISK", "rate": "13"},' \
           ' {"quote": "NOK", "rate": null}]'
    wh = warehouse(spark, tmp_dir, feed_responses=feed_responses(spark, [landing(4, body, base="SEK"), landing(4, body, base="SEK"),
                                                                         landing(6, body, base="SEK", status=500)]))
    rows = loads.bronze_append(wh, ts(D, 23)).outcomes.collect()
    assert [(r.response_id, r.fetch_date, r.base_currency, r.inserted_at) for r in rows] == [(4, date(2029, 11, 8), "SEK", ts(D, 23))]
    assert json.loads(rows[0].raw_json) == {"amount": 1.0, "base": "SEK", "date": "2029-11-08", "rates": {"ISK": "13", "NOK": None}}
    assert rows_of(wh.raw_rates(), "id", "raw_json") == [(rows[0].id, rows[0].raw_json)]


def test_appending_again_adds_pulls_and_changes_none(spark, tmp_dir):
    wh = warehouse(spark, tmp_dir, feed_responses=feed_responses(spark, [landing(k, [quote("THB", 30 + k)]) for k in (8, 5)]))
    first = rows_of(loads.bronze_append(wh, ts(D, 20)).outcomes, "id", "response_id", "raw_json")
    second = rows_of(loads.bronze_append(wh, ts(D, 21)).outcomes, "id", "response_id", "raw_json")
    assert [r[1] for r in first + second] == [5, 8, 5, 8]
    assert rows_of(wh.raw_rates(), "id", "raw_json") == [(i, text) for i, _, text in first + second]
    assert rows_of(silver.silver_cleaned_rates(wh.raw_rates()), "exchange_rate") == [(38.0,)]


def test_malformed_rejected_and_strict_mode_writes_nothing(spark, tmp_dir):
    # Made-up malformed response without date and base.
    fr = feed_responses(spark, [landing(1, [{"quote": "EUR", "rate": 0.9}]), landing(2, [quote("GBP", 0.8)])])
    wh = warehouse(spark, tmp_dir, feed_responses=fr)
    with pytest.raises(ValueError):
        loads.bronze_append(wh, ts(D, 23), strict=True)
    assert wh.raw_rates().count() == 0
    loads.bronze_append(wh, ts(D, 23))
    assert wh.raw_rates().count() == 1
    assert rows_of(wh.rejects.read(), "response_id") == [(1,)]


def test_append_after_existing_rows_gets_higher_ids(spark, tmp_dir):
    raw = raw_rates(spark, [(500, D, "USD", {"EUR": 0.9}, ts(D))])
    fr = feed_responses(spark, [landing(3, [quote("EUR", 0.91)]), landing(9, [quote("EUR", 0.92)])])
    wh = warehouse(spark, tmp_dir, raw_rates=raw, feed_responses=fr)
    ids = sorted(r.id for r in loads.bronze_append(wh, ts(D, 23)).outcomes.collect())
    assert ids[0] > 500 and ids == sorted(set(ids))
    assert wh.raw_rates().count() == 3


def test_marks_follow_loads_without_reading_bronze(spark, tmp_dir):
    raw = raw_rates(spark, [(k, day(n), base, {"AUD": 1.5}, ts(D, k)) for k, n, base in ((1, 9, "NZD"), (2, 4, "NZD"), (3, -30, "CAD"))])
    wh = warehouse(spark, tmp_dir, raw_rates=raw)
    marks = ("base_currency", "latest_fetch_date")
    assert rows_of(wh.high_water_marks(), *marks) == [("CAD", day(-30)), ("NZD", day(9))]
    wh.append_bronze(raw_rates(spark, [(k, day(n), base, {}, ts(D, 9)) for k, n, base in ((4, 2, "CAD"), (5, 3, "NZD"), (6, 0, "FJD"))]))
    assert rows_of(wh.high_water_marks(), *marks) == [("CAD", day(2)), ("FJD", D), ("NZD", day(9))]
    assert rows_of(wh.high_water_marks(), *marks) == rows_of(bronze_ops.bronze_high_water_mark(wh.raw_rates()), *marks)
    assert not any("/raw_rates/" in f for f in wh.high_water_marks().inputFiles())


def test_pull_audits(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.9, "GBP": 0.8}, ts(D, 8)),
                            (2, D, "USD", {"EUR": 0.9, "GBP": "x"}, ts(D, 9)),
                            (3, D, "USD", {"EUR": 0.95}, ts(D, 9)),
                            (4, day(1), "USD", {"EUR": 1.0}, ts(day(1)))])
    latest = bronze_ops.latest_pull_per_day(raw).where(F.col("fetch_date") == D).collect()[0]
    assert (latest.id, latest.pull_count) == (3, 3)
    counts = bronze_ops.refetch_counts(raw).collect()
    assert [(r.pull_count, r.first_inserted_at, r.last_inserted_at, r.tied) for r in counts] == [
        (3, ts(D, 8), ts(D, 9), True)]
    rev = {r.target_currency: (r.pulls, r.first_rate, r.last_rate, r.distinct_values)
           for r in bronze_ops.rate_revisions(raw).collect()}
    assert rev == {"EUR": (3, 0.9, 0.95, 2), "GBP": (2, 0.8, 0.0, 2)}


def test_dated_load_statuses(spark, tmp_dir):
    sat = date(2026, 6, 6)
    fr = feed_responses(spark, [
        landing(1, [quote("EUR", 0.9, "2026-06-01")], requested=day(0)),
        landing(2, [quote("EUR", 0.9, "2026-06-01")], requested=day(1)),
        landing(3, {"message": "server error"}, requested=day(2), status=500),
        landing(4, [quote("EUR", 0.9, "2026-06-06")], requested=sat),
        landing(5, [quote("EUR", 0.9, "2026-06-04", base="")], requested=day(3)),
        landing(6, [], requested=day(4)),
    ])
    wh = warehouse(spark, tmp_dir, feed_responses=fr, watchlists=watch(spark, "USD"))
    res = loads.dated_load(wh, ts(D, 23))
    got = {r.response_id: (r.status, r.actual_date) for r in res.outcomes.collect()}
    assert got == {1: ("loaded", "2026-06-01"), 2: ("skipped_non_trading_day", "2026-06-01"),
                   3: ("error", None), 4: ("skipped_non_trading_day", None), 5: ("error", None),
                   6: ("error", None)}
    assert wh.raw_rates().count() == 1
    report = res.report.collect()[0]
    assert (report.rows_in_silver, report.expected_currencies, report.missing_currencies) == (
        1, ["EUR", "GBP", "RUB"], ["GBP", "RUB"])


def test_backfill_counts_and_rerun(spark, tmp_dir):
    as_of = date(2026, 6, 7)
    rows = [landing(10 + i, [quote("EUR", 1.0 + i, (day(i)).isoformat())], requested=day(i))
            for i in (0, 1, 4)]
    rows.append(landing(13, [quote("EUR", 2.0, "2026-06-02")], requested=day(2)))
    rows.append(landing(14, {"message": "boom"}, requested=day(3), status=500))
    wh = warehouse(spark, tmp_dir, feed_responses=feed_responses(spark, rows),
                   watchlists=watch(spark, "USD"))
    res = loads.backfill_run(wh, as_of, 6, ts(D, 23))
    tally = res.tally().collect()[0]
    assert (tally.loaded, tally.skipped_non_trading_day, tally.error) == (3, 3, 1)
    assert res.outcomes.count() == 7
    assert wh.dim_dates().where(F.col("date") == date(2026, 7, 7)).count() == 1
    before = rows_of(silver.silver_cleaned_rates(wh.raw_rates()), "date", "exchange_rate")
    loads.backfill_run(wh, as_of, 6, ts(D, 23) + timedelta(hours=1))
    assert wh.raw_rates().count() == 6
    assert rows_of(silver.silver_cleaned_rates(wh.raw_rates()), "date", "exchange_rate") == before


def test_backfill_plan(spark):
    plan = loads.backfill_request_plan(watch(spark, "USD", "EUR"), date(2026, 6, 7), 6)
    assert plan.count() == 14
    assert plan.where(F.col("action") == "skip").count() == 4
    assert loads.backfill_request_plan(watch(spark, "USD"), date(2026, 6, 7), -1).count() == 0


@pytest.mark.parametrize("api_day,status", [(0, "no_new_data"), (1, "no_new_data"), (2, "loaded")])
def test_daily_gate_against_mark(spark, tmp_dir, api_day, status):
    raw = raw_rates(spark, [(1, day(1), "USD", {"EUR": 0.9}, ts(day(1)))])
    fr = feed_responses(spark, [landing(5, [quote("EUR", 0.95, day(api_day).isoformat())], kind="latest")])
    wh = warehouse(spark, tmp_dir, raw_rates=raw, feed_responses=fr, watchlists=watch(spark, "USD", "GBP"))
    res = loads.daily_incremental_load(wh, day(3), ts(day(3)))
    got = {r.base_currency: (r.status, r.api_date, r.bronze_date) for r in res.outcomes.collect()}
    assert got["USD"] == (status, day(api_day), day(1))
    assert got["GBP"] == ("error", None, None)
    assert wh.raw_rates().count() == (2 if status == "loaded" else 1)


def test_views_see_later_appends(spark, tmp_dir):
    from ratelake.plans import refresh
    fr = feed_responses(spark, [landing(1, [quote("EUR", 0.93)])])
    wh = warehouse(spark, tmp_dir, feed_responses=fr)
    counts = {r.name: r.row_count for r in refresh.sql_layer_views(wh, "t_").collect()}
    assert counts["raw_rates"] == 0 and counts["cleaned_rates"] == 0
    loads.bronze_append(wh, ts(D, 23))
    assert spark.sql("SELECT count(*) AS n FROM t_raw_rates").collect()[0].n == 1
    assert spark.sql("SELECT count(*) AS n FROM t_aggregated_rates").collect()[0].n == 1
    again = {r.name: r.row_count for r in refresh.sql_layer_views(wh, "t_").collect()}
    assert again["cleaned_rates"] == 1


def test_two_writers_at_once_share_no_ids(spark, tmp_dir):
    raw = raw_rates(spark, [(2**33, D, "USD", {"EUR": 0.9}, ts(D))])
    seed = write_tables(spark, f"{tmp_dir}/seed", raw_rates=raw, feed_responses=feed_responses(
        spark, [landing(k, [quote("EUR", k)]) for k in range(1, 6)]))
    writers = [Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed) for _ in range(3)]
    reader = Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed)
    refresh.register_views(reader, "other_")
    with ThreadPoolExecutor(3) as pool:
        ids = [r.id for result in pool.map(loads.bronze_append, writers) for r in result.outcomes.collect()]
    assert len(set(ids)) == 15 and min(ids) > 2**33
    assert spark.sql("SELECT count(DISTINCT id) AS n FROM other_raw_rates").first().n == 16


def test_only_months_asked_for_are_read(spark, tmp_dir):
    wh = warehouse(spark, tmp_dir)
    wh.append_bronze(raw_rates(spark, [(k, day(40 * k), "USD", {"EUR": 0.9}, ts(D)) for k in range(6)]))
    found = wh.raw_rates(day(75), day(85))
    assert rows_of(found, "id") == [(2,)]
    months = {f.split("load_month=")[1][:7] for f in found.inputFiles() if "load_month=" in f}
    assert months <= {day(75).isoformat()[:7], day(85).isoformat()[:7]}


def test_a_repeated_load_replaces_itself(spark, tmp_dir):
    wh = warehouse(spark, tmp_dir)
    for ids in ((1, 2), (3, 4)):
        wh.append_bronze(raw_rates(spark, [(k, D, "USD", {"EUR": 0.9}, ts(D)) for k in ids]), "batch-7")
    wh.append_bronze(raw_rates(spark, [(9, D, "USD", {"EUR": 0.9}, ts(D))]), "batch-8")
    assert rows_of(wh.bronze.read(), "id") == [(3,), (4,), (9,)]
    assert rows_of(wh.bronze.read(before_load="batch-8"), "id") == [(3,), (4,)]


def test_revisions_keep_null_first_and_last_values(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": None, "GBP": 0.8}, ts(D, 8)),
                            (2, D, "USD", {"EUR": 0.9, "GBP": 0.8}, ts(D, 9)),
                            (3, D, "USD", {"EUR": 0.9, "GBP": None}, ts(D, 10))])
    rev = {r.target_currency: (r.pulls, r.first_rate, r.last_rate, r.distinct_values)
           for r in bronze_ops.rate_revisions(raw).collect()}
    assert rev == {"EUR": (3, None, 0.9, 2), "GBP": (3, 0.8, None, 2)}


def test_revisions_are_found_in_more_tasks_as_pulls_grow(spark, monkeypatch):
    monkeypatch.setattr(joins, "PULLS_PER_TASK", 10)
    pulls = [(2 * n + i, day(n), "USD", {"EUR": 1.0 + i}, ts(day(n), 12 + i)) for n in range(200) for i in range(2)]
    once = [(1000, day(0), "GBP", {"EUR": 1.0}, ts(day(0)))]
    found = bronze_ops.rate_revisions(raw_rates(spark, pulls + once)).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 20
    assert sorted((r.fetch_date, r.pulls, r.first_rate, r.last_rate, r.distinct_values) for r in found) == [
        (day(n), 2, 1.0, 2.0, 2) for n in range(200)]
