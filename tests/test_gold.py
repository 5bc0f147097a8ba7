from datetime import date, timedelta

import duckdb
import pandas as pd
import pytest

from conftest import D, empty, raw_rates, rows_of, ts
from ratelake import schemas
from ratelake.operators import dimensions, gold, silver


def day(n):
    return D + timedelta(days=n)


def series(spark, values, step=1, code="EUR"):
    rows = [(i + 1, day(i * step), "USD", {code: v}, ts(day(i * step))) for i, v in enumerate(values)]
    return raw_rates(spark, rows)


def gold_of(spark, raw, cur=None, dates=None):
    cur = cur if cur is not None else empty(spark, schemas.DIM_CURRENCIES)
    dates = dates if dates is not None else empty(spark, schemas.DIM_DATES)
    return gold.gold_aggregated_rates(raw, cur, dates)


def test_change_and_mean_of_a_short_series(spark):
    g = gold_of(spark, series(spark, [8.0, 10.0, 7.5])).orderBy("date").collect()
    assert [r.rate_change_pct for r in g] == [None, 25.0, -25.0]
    assert [r.seven_day_avg for r in g] == [8.0, 9.0, 8.5]


def test_mean_slides_over_observations_not_days(spark):
    g = gold_of(spark, series(spark, [1, 2, 3, 4, 5, 6, 7, 8], step=7)).orderBy("date").collect()
    assert g[-1].seven_day_avg == 5.0


def test_invalid_rates_take_no_slot(spark):
    g = gold_of(spark, series(spark, [1.0, 0, 1.21])).orderBy("date").collect()
    assert len(g) == 2
    assert g[-1].rate_change_pct == 21.0
    assert g[-1].seven_day_avg == 1.105


def test_rounding_places(spark):
    g = gold_of(spark, series(spark, [3.0, 7.0, 1.0])).orderBy("date").collect()
    assert g[1].rate_change_pct == 133.3333
    assert g[2].seven_day_avg == 3.666667


def test_currency_and_calendar_attributes(spark):
    cur = spark.createDataFrame([("EUR", "Euro", "€", "Eurozone")], schemas.DIM_CURRENCIES)
    dates = dimensions.calendar_generate(spark, D, day(6))
    g = gold_of(spark, series(spark, [0.93]), cur, dates).collect()[0]
    assert (g.target_currency_name, g.target_currency_symbol, g.target_currency_country) == ("Euro", "€", "Eurozone")
    assert (g.year, g.month, g.day, g.is_weekday) == (2026, 6, 1, 1)


def test_unknown_code_and_date_keep_row_with_nulls(spark):
    cur = spark.createDataFrame([("EUR", "Euro", "€", "Eurozone")], schemas.DIM_CURRENCIES)
    dates = dimensions.calendar_generate(spark, D, day(6))
    raw = raw_rates(spark, [(1, date(2030, 1, 1), "USD", {"JPY": 150.0}, ts(date(2030, 1, 1)))])
    g = gold_of(spark, raw, cur, dates).collect()
    assert len(g) == 1
    r = g[0]
    assert all(v is None for v in (r.target_currency_name, r.target_currency_symbol,
                                   r.target_currency_country, r.year, r.month, r.day, r.is_weekday))


def test_repeated_dimension_keys_show(spark):
    cur = spark.createDataFrame([("EUR", "Euro", "€", "A"), ("EUR", "Euro", "€", "B")], schemas.DIM_CURRENCIES)
    assert gold_of(spark, series(spark, [0.9, 0.95]), cur).count() == 4


def test_gold_columns_in_order(spark):
    assert gold_of(spark, series(spark, [0.9])).columns == schemas.GOLD_COLUMNS


def test_range_read_filters_after_windows(spark):
    raw = series(spark, [1.0, 2.0, 3.0])
    cur, dates = empty(spark, schemas.DIM_CURRENCIES), empty(spark, schemas.DIM_DATES)
    r = gold.gold_range_read(raw, cur, dates, start_date=day(2)).collect()
    assert len(r) == 1
    assert (r[0].rate_change_pct, r[0].seven_day_avg) == (50.0, 2.0)
    assert gold.gold_range_read(raw, cur, dates, "eur", day(0), day(1)).count() == 2
    assert gold.gold_range_read(raw, cur, dates, start_date=day(2), end_date=day(1)).count() == 0


def test_snapshot_uses_single_global_date(spark):
    raw = raw_rates(spark, [(1, day(0), "USD", {"EUR": 0.9, "GBP": 0.8}, ts(day(0))),
                            (2, day(1), "USD", {"EUR": 0.95}, ts(day(1)))])
    cur, dates = empty(spark, schemas.DIM_CURRENCIES), empty(spark, schemas.DIM_DATES)
    snap = gold.latest_rates_snapshot(raw, cur, dates).collect()
    assert [(r.target_currency, r.date) for r in snap] == [("EUR", day(1))]
    assert snap[0].rate_change_pct == pytest.approx(5.5556, abs=1e-4)
    per_pair = gold.latest_rate_per_pair(raw, cur, dates)
    assert rows_of(per_pair, "target_currency", "date") == [("EUR", day(1)), ("GBP", day(0))]
    stale = gold.stale_pairs(silver.silver_cleaned_rates(raw))
    assert rows_of(stale, "target_currency", "last_date", "days_behind") == [("GBP", day(0), 1)]


def test_snapshot_of_empty_silver_is_empty(spark):
    raw = empty(spark, schemas.RAW_RATES)
    cur, dates = empty(spark, schemas.DIM_CURRENCIES), empty(spark, schemas.DIM_DATES)
    assert gold.latest_rates_snapshot(raw, cur, dates).count() == 0
    assert gold.latest_rate_date(silver.silver_cleaned_rates(raw)).collect()[0].latest_date is None


def test_previous_observation_skips_dropped_rates(spark):
    raw = raw_rates(spark, [(1, day(0), "USD", {"EUR": 0.9}, ts(day(0))),
                            (2, day(1), "USD", {"EUR": -1}, ts(day(1))),
                            (3, day(5), "USD", {"EUR": 0.95}, ts(day(5)))])
    prev = gold.previous_observation(silver.silver_cleaned_rates(raw)).orderBy("date").collect()
    assert [(r.prev_date, r.prev_rate, r.gap_days) for r in prev] == [(None, None, None), (day(0), 0.9, 5)]


def test_monthly_summary(spark):
    rows = [(1, date(2026, 5, 29), "USD", {"EUR": 1.0}, ts(date(2026, 5, 29))),
            (2, date(2026, 6, 1), "USD", {"EUR": 2.0}, ts(date(2026, 6, 1))),
            (3, date(2026, 6, 3), "USD", {"EUR": 4.0}, ts(date(2026, 6, 3))),
            (4, date(2026, 6, 2), "USD", {"EUR": 3.0}, ts(date(2026, 6, 2)))]
    g = gold_of(spark, raw_rates(spark, rows))
    out = {r.month_start: r for r in gold.monthly_rate_summary(g).collect()}
    june = out[date(2026, 6, 1)]
    assert (june.observations, june.first_rate, june.last_rate, june.low_rate, june.high_rate,
            june.mean_rate) == (3, 2.0, 4.0, 2.0, 4.0, 3.0)
    assert out[date(2026, 5, 1)].observations == 1


def test_weekly_closes(spark):
    rows = [(1, date(2026, 6, 1), "USD", {"EUR": 1.0}, ts(date(2026, 6, 1))),
            (2, date(2026, 6, 5), "USD", {"EUR": 2.0}, ts(date(2026, 6, 5))),
            (3, date(2026, 6, 3), "USD", {"EUR": 1.5}, ts(date(2026, 6, 3))),
            (4, date(2026, 6, 16), "USD", {"EUR": 3.0}, ts(date(2026, 6, 16)))]
    weeks = gold.weekly_closes(gold_of(spark, raw_rates(spark, rows))).orderBy("week_start").collect()
    assert [(r.week_start, r.close_date, r.close_rate, r.observations, r.change_pct) for r in weeks] == [
        (date(2026, 6, 1), date(2026, 6, 5), 2.0, 3, None),
        (date(2026, 6, 15), date(2026, 6, 16), 3.0, 1, 50.0)]


def test_volatility_by_month(spark):
    g = gold_of(spark, series(spark, [10.0, 11.0, 9.9, 9.9], step=15))
    rows = gold.rate_volatility(g, threshold=5.0).orderBy("month").collect()
    assert [(r.month, r.changes, r.unstable) for r in rows] == [
        (date(2026, 6, 1), 1, False), (date(2026, 7, 1), 2, True)]
    assert rows[0].volatility is None and rows[1].volatility == pytest.approx(50 ** 0.5)
