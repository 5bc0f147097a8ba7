from datetime import timedelta

from pyspark.sql import functions as F

from conftest import D, raw_rates, rows_of, ts
from ratelake import schemas
from ratelake.operators import conversion, dimensions, history, joins, series
from ratelake.sources import fetch


def day(n):
    return D + timedelta(days=n)


def silver(spark, rows):
    """rows: (day number, base, target, rate)."""
    return spark.createDataFrame([(day(n), b, t, float(r), ts(day(n))) for n, b, t, r in rows], schemas.SILVER)


def test_spike_is_one_rate_between_two_that_agree(spark):
    up = [(n, "USD", "EUR", r) for n, r in enumerate([1.0, 1.1, 5.0, 1.15, 1.1])]
    moved = [(n, "USD", "GBP", r) for n, r in enumerate([1.0, 1.0, 2.0, 2.0, 9.0])]
    down = [(n * 30, "USD", "RUB", r) for n, r in enumerate([90.0, 0.9, 91.0])]
    found = series.rate_spikes(silver(spark, up + moved + down))
    assert rows_of(found, "target_currency", "exchange_rate", "prev_rate", "next_rate") == [
        ("EUR", 5.0, 1.1, 1.15), ("RUB", 0.9, 90.0, 91.0)]
    assert series.rate_spikes(silver(spark, [])).count() == 0


def test_rebased_takes_own_rate_or_median(spark):
    rows = [(0, "USD", "EUR", 0.5), (0, "USD", "GBP", 0.4), (0, "GBP", "EUR", 1.25), (0, "GBP", "USD", 2.4),
            (0, "RUB", "USD", 0.01),                                 # doesn't quote EUR
            (1, "EUR", "USD", 2.2), (1, "EUR", "EUR", 7.0), (1, "USD", "EUR", 0.5)]
    got = {(r.date, r.currency_code): (round(r.exchange_rate, 9), r.published, r.sources)
           for r in conversion.rebased_rates(silver(spark, rows)).collect()}
    assert got == {(day(0), "USD"): (1.96, False, 2), (day(0), "GBP"): (0.8, False, 2),
                   (day(1), "USD"): (2.2, True, 2)}


def test_amounts_convert_at_the_last_rate_before_them(spark):
    rates = silver(spark, [(0, "USD", "EUR", 0.5), (5, "USD", "EUR", 0.8), (0, "GBP", "EUR", 9.0)])
    amounts = spark.createDataFrame(
        [(1, "EUR", 10.0, day(4)), (2, "EUR", 8.0, day(5)), (3, "EUR", 8.0, day(-1)), (4, "USD", 3.0, day(-9)),
         (5, "XXX", 1.0, day(9)), (6, "EUR", None, day(99)), (7, "EUR", 1.0, None), (8, "USD", 2.0, None),
         (9, None, 2.0, day(9)), (1, "EUR", 10.0, day(4))],
        "id int, currency_code string, amount double, amount_date date")
    got = conversion.convert_amounts(amounts, rates)
    assert got.columns == [*amounts.columns, "rate_date", "exchange_rate", "converted_amount"]
    assert sorted((r.id, r.rate_date, r.exchange_rate, r.converted_amount) for r in got.collect() if r.id < 3) == [
        (1, day(0), 0.5, 20.0), (1, day(0), 0.5, 20.0), (2, day(5), 0.8, 10.0)]
    rest = {r.id: (r.rate_date, r.exchange_rate, r.converted_amount) for r in got.collect() if r.id >= 3}
    none = (None, None, None)
    assert rest == {3: none, 4: (day(-9), 1.0, 3.0), 5: none, 6: (day(5), 0.8, None), 7: none,
                    8: (None, 1.0, 2.0), 9: none}


def test_catalogue_adds_only_what_lacks(spark):
    stored = spark.createDataFrame([("EUR", "Own name", "€", None)], schemas.DIM_CURRENCIES)
    lists = spark.createDataFrame(
        [(1, ts(day(0)), '{"OLD": "Gone"}'), (2, ts(day(1)), '{"EUR": "Euro", "GBP": "first", "GBP": "Pound"}'),
         (3, ts(day(2)), '{}'), (4, ts(day(3)), '{"CUT": "Of')], schemas.CURRENCY_LISTS)
    got = dimensions.currency_catalogue_refresh(stored, lists)
    assert sorted(tuple(r) for r in got.collect()) == [("EUR", "Own name", "€", None), ("GBP", "Pound", None, None)]
    assert dimensions.currency_catalogue_refresh(got, lists).count() == 2
    assert dimensions.currency_catalogue_refresh(stored, lists.limit(0)).count() == 1


def test_catalogue_is_fetched_again_after_a_timeout(spark):
    calls = []

    def get():  # a made-up feed that times out once
        calls.append(1)
        if len(calls) == 1:
            raise fetch.TransientError("timed out")
        return 200, '{"EUR": "Euro"}'

    assert fetch.fetch_catalogue(spark, get, lambda s: None).first().body == '{"EUR": "Euro"}'
    assert fetch.fetch_catalogue(spark, lambda: (500, "no"), lambda s: None).count() == 0


def test_versions_are_found_in_more_tasks_as_pulls_grow(spark, monkeypatch):
    monkeypatch.setattr(joins, "PULLS_PER_TASK", 10)
    pulls = [(2 * n + i, day(n), "USD", {"EUR": 1.0 + i}, ts(day(n), 12 + i)) for n in range(200) for i in range(2)]
    found = history.rate_versions(raw_rates(spark, pulls)).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 20
    assert sorted((r.date, r.exchange_rate, r.valid_from, r.valid_to) for r in found) == [
        (day(n), 1.0 + i, ts(day(n), 12 + i), None if i else ts(day(n), 13)) for n in range(200) for i in range(2)]
