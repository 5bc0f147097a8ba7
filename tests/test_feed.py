import json

import pytest

from conftest import D, feed_responses, landing, quote, raw_rates, ts
from ratelake.operators import feed
from ratelake.sources.tables import TableFolder


class Num(str):
    """A JSON number kept as the text it was written with."""


def text_of(v):
    if isinstance(v, Num):
        return str(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def expected_quote_rows(pdf):
    exp, seen = {}, set()
    for r in pdf.itertuples():
        if r.response_id in seen:
            continue
        seen.add(r.response_id)
        try:
            arr = json.loads(r.body, parse_float=Num, parse_int=Num)
        except (TypeError, ValueError):
            continue
        if not isinstance(arr, list):
            continue
        for i, e in enumerate(arr):
            if not isinstance(e, dict):
                exp[(r.response_id, i)] = (None, None, None, None)
                continue

            def s(k):
                v = e.get(k)
                return v if isinstance(v, str) and not isinstance(v, Num) else None
            exp[(r.response_id, i)] = (s("date"), s("base"), s("quote"),
                                       text_of(e["rate"]) if "rate" in e else None)
    return exp


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quote_rows_match_python_parse(spark, data_dir, sf):
    fr = TableFolder(spark, f"{data_dir}/{sf}").feed_responses
    got = {(r.response_id, r.position): (r.date, r.base, r.quote, r.rate_json)
           for r in feed.feed_quote_rows(fr).collect()}
    assert got == expected_quote_rows(fr.toPandas())


def test_quote_rows_keep_absent_and_null_apart(spark):
    # Hand-made bodies, including elements that are not objects.
    body = [quote("EUR", None), {"date": "2026-06-01", "quote": "GBP"}, 5, quote("JPY", 1.5e-05),
            quote("CHF", "0.9")]
    rows = feed.feed_quote_rows(feed_responses(spark, [landing(1, body)])).orderBy("position").collect()
    assert [r.rate_json for r in rows] == ["null", None, None, "1.5e-05", '"0.9"']
    assert rows[2].quote is None and rows[2].date is None


def test_non_array_bodies_give_no_rows(spark):
    # Made-up error bodies of the kind a failing feed returns.
    rows = [landing(1, None), landing(2, "<html>busy</html>"), landing(3, {"message": "x"}),
            landing(4, [])]
    assert feed.feed_quote_rows(feed_responses(spark, rows)).count() == 0


def test_repeated_landings_count_once(spark):
    row = landing(7, [quote("EUR", 0.9)])
    fr = feed_responses(spark, [row, row])
    assert feed.feed_quote_rows(fr).count() == 1
    assert feed.envelope_validation(fr).count() == 1


def test_envelope_last_duplicate_quote_wins_and_first_date(spark):
    body = [quote("EUR", 0.90, "2026-06-01"), quote("EUR", 0.93, "2026-06-02"), quote("GBP", 0.8)]
    env = feed.quotes_to_envelope(feed_responses(spark, [landing(1, body)])).collect()[0]
    assert (env.amount, env.base, env.date) == (1.0, "USD", "2026-06-01")
    assert env.rates == {"EUR": "0.93", "GBP": "0.8"}


@pytest.mark.parametrize("body,reason", [
    ([], "empty"),
    ("[{\"date\": \"2026-06-01\", \"base\": \"USD\", \"quote\": \"EUR\"", "not a JSON array"),
    ([quote("EUR", 0.9, base="")], "base"),
    ([quote("EUR", 0.9, day="junk")], "valid"),
    ([quote("EUR", 0.9, day="2024-13-45")], "valid"),
    ([{"base": "USD", "quote": "EUR", "rate": 0.9}], "date"),
    ([quote("EUR", 0.9), {"date": "2026-06-01", "base": "USD", "rate": 1}], "quote or rate"),
    ([quote("EUR", 0.9), [1]], "not an object"),
])
def test_validation_rejects(spark, body, reason):
    # Deliberately malformed bodies, made up for the test.
    v = feed.envelope_validation(feed_responses(spark, [landing(1, body)])).collect()[0]
    assert v.accepted is False
    assert reason in v.reason


def test_validation_accepts_null_rate_and_other_dates(spark):
    body = [quote("EUR", None), quote("GBP", 0.8, "2026-05-29")]
    v = feed.envelope_validation(feed_responses(spark, [landing(1, body)])).collect()[0]
    assert (v.accepted, v.reason) == (True, None)


def test_error_statuses_are_not_validated(spark):
    fr = feed_responses(spark, [landing(1, {"message": "rate limited"}, status=429),
                                landing(2, None, status=None)])
    assert feed.envelope_validation(fr).count() == 0


def test_bronze_rows_ids_and_envelope_round_trip(spark):
    raw = raw_rates(spark, [(100, D, "USD", {"EUR": 0.9}, ts(D))])
    fr = feed_responses(spark, [landing(20, [quote("EUR", 0.95), quote("UZS", 12700)]),
                                landing(10, [quote("GBP", "0.8", base="EUR")], base="EUR")])
    rows = feed.bronze_rows(feed.accepted_envelopes(fr), raw, ts(D, 23)).orderBy("response_id").collect()
    assert [r.id for r in rows] == [101, 111]
    assert [r.base_currency for r in rows] == ["EUR", "USD"]
    assert json.loads(rows[1].raw_json) == {"amount": 1.0, "base": "USD", "date": "2026-06-01",
                                            "rates": {"EUR": 0.95, "UZS": 12700}}
    assert json.loads(rows[0].raw_json)["rates"] == {"GBP": "0.8"}
    assert all(r.inserted_at == ts(D, 23) for r in rows)
