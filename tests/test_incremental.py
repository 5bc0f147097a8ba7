from datetime import timedelta

from conftest import D, counted, feed_responses, landing, quote, raw_rates, rows_of, ts
from ratelake import schemas
from ratelake.plans import incremental

LOAD = ts(D + timedelta(days=30))


def day(n):
    return D + timedelta(days=n)


def test_silver_delta(spark):
    raw = raw_rates(spark, [(1, day(0), "USD", {"EUR": 0.9, "GBP": 0.8}, ts(day(0))),
                            (2, day(3), "USD", {"EUR": 0.7}, ts(day(3)))])
    fr = feed_responses(spark, [landing(1, [quote("EUR", 0.95, day(0).isoformat())]),
                                landing(2, [quote("EUR", 1.0, day(1).isoformat())], requested=day(1))])
    delta = incremental.silver_delta_after_append(raw, fr, LOAD)
    assert rows_of(delta, "date", "target_currency", "exchange_rate", "change") == [
        (day(0), "EUR", 0.95, "update"), (day(0), "GBP", 0.8, "delete"), (day(1), "EUR", 1.0, "insert")]
    assert delta.columns == [*schemas.SILVER_COLUMNS, "change"]


def test_gold_delta_touches_only_the_window_after_a_revision(spark):
    rows = [(i + 1, day(i), "USD", {"EUR": 1.0 + i / 10, "GBP": 2.0}, ts(day(i))) for i in range(10)]
    raw = raw_rates(spark, rows)
    fr = feed_responses(spark, [landing(50, [quote("EUR", 9.0, day(2).isoformat()),
                                             quote("GBP", 2.0, day(2).isoformat())],
                                        requested=day(2))])
    cur = spark.createDataFrame([], schemas.DIM_CURRENCIES)
    dates = spark.createDataFrame([], schemas.DIM_DATES)
    delta = incremental.gold_delta_after_append(raw, fr, cur, dates, LOAD).collect()
    eur = sorted(r.date for r in delta if r.target_currency == "EUR")
    assert eur == [day(i) for i in range(2, 9)]
    assert all(r.change == "update" for r in delta)
    gbp = [r for r in delta if r.target_currency == "GBP"]
    assert [(r.date, r.exchange_rate, r.load_timestamp) for r in gbp] == [(day(2), 2.0, LOAD)]


def test_gold_delta_reads_every_pull_and_response_once(spark):
    raw, pulls = counted(raw_rates(spark, [(i + 1, day(i), "USD", {"EUR": 1.0, "GBP": 2.0}, ts(day(i))) for i in range(10)]), "raw_json")
    answers = [landing(50, [quote("EUR", 1.0, day(8).isoformat())], requested=day(8)),
               landing(51, [quote("EUR", 3.0, day(10).isoformat())], requested=day(10))]
    responses, bodies = counted(feed_responses(spark, answers), "body")
    empty = [spark.createDataFrame([], s) for s in (schemas.DIM_CURRENCIES, schemas.DIM_DATES)]
    delta = incremental.gold_delta_after_append(raw, responses, *empty, LOAD)
    assert rows_of(delta, "date", "target_currency", "change", "exchange_rate") == [
        (day(8), "EUR", "update", 1.0), (day(8), "GBP", "delete", 2.0), (day(10), "EUR", "insert", 3.0)]
    assert (pulls.value, bodies.value) == (10, 2)
