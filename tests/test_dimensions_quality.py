import json
from datetime import date, timedelta

from pyspark.sql import functions as F

from conftest import D, raw_rates, rows_of, ts
from ratelake import schemas
from ratelake.operators import dimensions, quality, series, silver


def day(n):
    return D + timedelta(days=n)


def test_calendar_generate(spark):
    cal = dimensions.calendar_generate(spark, D, day(6)).orderBy("date").collect()
    assert len(cal) == 7
    assert [r.is_weekday for r in cal] == [1, 1, 1, 1, 1, 0, 0]
    assert (cal[0].day_of_week, cal[6].day_of_week) == (0, 6)
    assert dimensions.calendar_generate(spark, day(6), D).count() == 0


def test_calendar_seed_idempotent_and_existing_rows_win(spark):
    old = spark.createDataFrame([(D, 1999, 1, 1, 3, 0)], schemas.DIM_DATES)
    once = dimensions.calendar_seed(old, D, day(6))
    twice = dimensions.calendar_seed(once, D, day(6))
    assert once.count() == twice.count() == 7
    assert rows_of(twice.where(F.col("date") == D), "year") == [(1999,)]
    assert dimensions.calendar_seed(old, day(6), D).count() == 1


def test_calendar_coverage_default_span(spark):
    empty = spark.createDataFrame([], schemas.DIM_DATES)
    assert dimensions.calendar_coverage(empty, D).count() == 761


def test_currency_upsert(spark):
    stored = spark.createDataFrame([("ISK", "Krona", "kr", None), ("FJD", "Fiji Dollar", "$", "Fiji")], schemas.DIM_CURRENCIES)
    updates = spark.createDataFrame([
        (7, "ISK", "Icelandic Krona", None, "Iceland", ts(day(1))), (3, "ISK", "Old Krona", "kr", "Iceland", ts(day(2))),
        (4, "WST", "Tala ", "T", "Samoa", ts(D))], schemas.CURRENCY_UPDATES)
    merged = dimensions.currency_dim_upsert(stored, updates)
    want = [("FJD", "Fiji Dollar", "$"), ("ISK", "Icelandic Krona", None), ("WST", "Tala ", "T")]
    assert rows_of(merged, "currency_code", "name", "symbol") == want
    assert rows_of(dimensions.currency_dim_upsert(merged, updates), "currency_code", "name", "symbol") == want


def test_catalogue_scan(spark):
    # Made-up catalogue bodies; the last one is deliberately truncated.
    lists = spark.createDataFrame([
        (1, ts(D), json.dumps({"USD": "Dollar", "EUR": "Euro"})),
        (2, ts(D), json.dumps({"USD": "Dollar", "XYZ": 5})),
        (3, ts(D), '{"USD": "Dollar", "EU'),
    ], schemas.CURRENCY_LISTS)
    assert rows_of(dimensions.currency_catalogue_scan(lists), "list_id", "currency_code", "name") == [
        (1, "EUR", "Euro"), (1, "USD", "Dollar")]


def test_watchlist_codes(spark):
    w = spark.createDataFrame([("USD", "eur, GBP ,,EUR, rub", ts(D)), ("EUR", "", ts(D)),
                               ("GBP", None, ts(D))], schemas.WATCHLISTS)
    assert rows_of(quality.watchlist_codes(w), "base_currency", "currency_code") == [
        ("USD", "EUR"), ("USD", "GBP"), ("USD", "RUB")]


def test_quality_report_and_diagnosis(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.93, "GBP": None, "JPY": 150, "CHF": -1}, ts(D)),
                            (2, day(1), "EUR", {"USD": 1.1}, ts(day(1)))])
    w = spark.createDataFrame([("USD", "eur, gbp, rub", ts(D))], schemas.WATCHLISTS)
    rep = {r.base_currency: r for r in quality.silver_quality_report(raw, w).collect()}
    usd = rep["USD"]
    assert (usd.rows_in_silver, usd.expected_currencies, usd.missing_currencies, usd.invalid_filtered_count) == (
        2, ["EUR", "GBP", "RUB"], ["GBP", "RUB"], 1)
    eur = rep["EUR"]
    assert (eur.rows_in_silver, eur.expected_currencies, eur.missing_currencies, eur.invalid_filtered_count) == (
        1, [], [], 0)
    diag = rows_of(quality.missing_quote_diagnosis(raw, w), "currency_code", "cause", "raw_value")
    assert diag == [("GBP", "filtered_invalid", "null"), ("RUB", "not_returned", None)]


def test_quality_report_without_rates(spark):
    raw = raw_rates(spark, [(1, D, "USD", '{"amount": 1.0, "base": "USD", "date": "2026-06-01"}', ts(D))])
    w = spark.createDataFrame([("USD", "EUR", ts(D))], schemas.WATCHLISTS)
    r = quality.silver_quality_report(raw, w).collect()[0]
    assert (r.rows_in_silver, r.missing_currencies, r.invalid_filtered_count) == (0, ["EUR"], 0)


def test_unmatched_and_outside_calendar(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.9, "JPY": 150.0}, ts(D)),
                            (2, day(40), "GBP", {"JPY": 190.0}, ts(day(40)))])
    s = silver.silver_cleaned_rates(raw)
    cur = spark.createDataFrame([("EUR", "Euro", "€", "Eurozone")], schemas.DIM_CURRENCIES)
    un = dimensions.unmatched_currencies(s, cur).collect()
    assert [(r.target_currency, r.silver_rows, r.bases, r.first_date, r.last_date) for r in un] == [
        ("JPY", 2, 2, D, day(40))]
    cal = dimensions.calendar_generate(spark, D, day(6))
    assert rows_of(dimensions.dates_outside_calendar(s, cal), "date", "silver_rows") == [(day(40), 1)]


def test_non_trading_day_rows(spark):
    raw = raw_rates(spark, [(1, date(2026, 6, 6), "USD", {"EUR": 0.9}, ts(D)),
                            (2, date(2026, 6, 8), "USD", {"EUR": 0.9}, ts(D))])
    rows = silver.non_trading_day_rows(silver.silver_cleaned_rates(raw)).collect()
    assert [(r.date, r.day_of_week) for r in rows] == [(date(2026, 6, 6), 5)]


def test_weekdays_between_matches_brute_force(spark):
    pairs = [(D + timedelta(days=a), D + timedelta(days=a + n)) for a in range(7) for n in range(0, 23)]
    df = spark.createDataFrame(pairs, "a date, b date").select(
        "a", "b", series.weekdays_between(F.col("a"), F.col("b")).alias("n"))
    for r in df.collect():
        brute = sum(1 for k in range((r.b - r.a).days + 1) if (r.a + timedelta(days=k)).weekday() < 5)
        assert r.n == brute


def test_series_inventory(spark):
    raw = raw_rates(spark, [(1, date(2026, 6, 5), "USD", {"EUR": 0.9}, ts(D)),
                            (2, date(2026, 6, 6), "USD", {"EUR": 0.91}, ts(D)),
                            (3, date(2026, 6, 10), "USD", {"EUR": 0.95}, ts(D))])
    r = series.series_inventory(silver.silver_cleaned_rates(raw)).collect()[0]
    assert (r.first_date, r.last_date, r.observations, r.last_rate, r.missing_weekdays) == (
        date(2026, 6, 5), date(2026, 6, 10), 3, 0.95, 2)


def test_quality_trend(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.93, "GBP": None}, ts(D)),
                            (2, day(1), "USD", {"EUR": 0.94, "GBP": 0.8}, ts(day(1))),
                            (3, day(40), "USD", {"EUR": 0.95}, ts(day(40)))])
    w = spark.createDataFrame([("USD", "EUR, GBP", ts(D))], schemas.WATCHLISTS)
    trend = {r.month_start: r for r in quality.quality_trend(quality.silver_quality_report(raw, w)).collect()}
    june = trend[date(2026, 6, 1)]
    assert (june.report_days, june.days_with_missing, june.missing_codes, june.filtered_invalid,
            june.silver_rows) == (2, 1, 1, 1, 3)
    july = trend[date(2026, 7, 1)]
    assert (july.report_days, july.days_with_missing, july.filtered_invalid) == (1, 1, 0)
