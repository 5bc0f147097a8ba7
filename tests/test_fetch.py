from datetime import date

from conftest import D, rows_of, ts, write_tables
from ratelake import schemas
from ratelake.plans import loads
from ratelake.plans.warehouse import Warehouse
from ratelake.sources import fetch


def flaky_transport_class():
    """The fake feed, defined in a function so it ships to Python workers by value."""

    class FlakyTransport:
        """An in-process stand-in for the feed: times out a set number of times per base."""

        def __init__(self, timeouts):
            self.timeouts = dict(timeouts)

        def __call__(self, base, quotes, date):
            if self.timeouts.get(base, 0) > 0:
                self.timeouts[base] -= 1
                raise fetch.TransientError("timed out")
            if base == "ERR":
                return 500, '{"message": "server error"}'
            return 200, f'[{{"date": "{date or "2026-06-05"}", "base": "{base}", "quote": "EUR", "rate": 0.9}}]'

    return FlakyTransport


def test_retry_policy_direct():
    FlakyTransport = flaky_transport_class()
    waits = []
    t = FlakyTransport({"USD": 3, "GBP": 4})
    assert fetch.fetch_with_retry(t, "USD", "EUR", None, waits.append)[::2] == (200, 4)
    assert fetch.fetch_with_retry(t, "GBP", "EUR", None, waits.append) == (None, None, 4)
    assert all(2 <= w <= 20 for w in waits)
    assert fetch.fetch_with_retry(t, "ERR", "EUR", None, waits.append)[0] == 500


def test_parallel_fetch_lands_responses(spark, tmp_dir):
    FlakyTransport = flaky_transport_class()
    watch = spark.createDataFrame([("USD", "eur", ts(date(2026, 6, 1))), ("GBP", "EUR", ts(date(2026, 6, 1))),
                                   ("ERR", "EUR", ts(date(2026, 6, 1)))], schemas.WATCHLISTS)
    plan = loads.backfill_request_plan(watch, date(2026, 6, 2), 1)
    reqs = fetch.feed_requests(watch, plan)
    out = fetch.fetch_http(reqs, lambda: FlakyTransport({"USD": 3, "GBP": 4}), partitions=3,
                           sleep=lambda s: None)
    landed = fetch.land(out, f"{tmp_dir}/landing").collect()
    assert len(landed) == 9
    by_base = {}
    for r in landed:
        by_base.setdefault(r.base_currency, []).append((r.http_status, r.attempts))
    assert (200, 4) in by_base["USD"]
    assert (None, 4) in by_base["GBP"]
    assert {s for s, _ in by_base["ERR"]} == {500}
    assert all(r.quotes == "EUR" for r in landed)


def test_landed_transport_replays_newest(spark):
    landed = spark.createDataFrame([
        (1, "USD", "latest", None, "EUR", ts(date(2026, 6, 1), 8), 1, 200, "[]"),
        (2, "USD", "latest", None, "EUR", ts(date(2026, 6, 1), 9), 1, 200, "[1]"),
    ], schemas.FEED_RESPONSES)
    watch = spark.createDataFrame([("USD", "EUR", ts(date(2026, 6, 1)))], schemas.WATCHLISTS)
    got = fetch.LandedTransport(landed).fetch(fetch.feed_requests(watch)).collect()
    assert [(r.response_id, r.body) for r in got] == [(2, "[1]")]
    unanswered = fetch.LandedTransport(landed.limit(0)).fetch(fetch.feed_requests(watch)).collect()
    assert [(r.base_currency, r.http_status, r.attempts) for r in unanswered] == [("USD", None, 0)]


def test_fetched_days_load_one_after_the_other(spark, tmp_dir):
    def feed_of(day):
        # A made-up feed that has published up to one day and never answers for GBP.
        def answer(base, quotes, asked):
            if base == "GBP":
                raise fetch.TransientError("timed out")
            return 200, f'[{{"date": "{day}", "base": "{base}", "quote": "EUR", "rate": 0.9}}]'
        return lambda: answer

    watch = spark.createDataFrame([("USD", "EUR", ts(D)), ("GBP", "EUR", ts(D))], schemas.WATCHLISTS)
    wh = Warehouse(spark, f"{tmp_dir}/wh", seed_folder=write_tables(spark, f"{tmp_dir}/seed", watchlists=watch))
    ids = []
    for day in ("2026-06-01", "2026-06-02", "2026-06-02"):
        landed = loads.fetch_landings(wh, feed_of(day), sleep=lambda s: None).collect()
        assert {r.base_currency: r.http_status for r in landed} == {"USD": 200, "GBP": None}
        ids += sorted(r.response_id for r in landed)
        loads.daily_incremental_load(wh, as_of=day)
    assert ids == sorted(set(ids))
    assert rows_of(wh.raw_rates(), "fetch_date") == [(date(2026, 6, 1),), (date(2026, 6, 2),)]
