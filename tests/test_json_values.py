"""Values of Bronze envelopes as written, and texts that are not JSON."""

import json
from datetime import date

import pytest
from conftest import feed_responses, landing, raw_rates, ts

from ratelake.operators import bronze, feed, silver

DAY = date(2031, 3, 4)

# made-up envelopes: escaped keys and values, nested values, and "rates" in other places
WRITTEN = r"""{"rates": {"AAA": 1.50, "BBB": 2.0e+3, "say \"5\"": -0.10, "str": "é 5 \" \\ x 6", "gap": " 1.250 ",
  "nil": null, "yes": true, "map": {"z": 1.50, "a": [1.0, "q\t 7", {"deep": [ 0.00 ]}]}, "AAA": 7.10},
  "rates_of": {"rates": {"AAA": 9.0}}, "note": "\"rates\": {\"AAA\": 8.0}"}"""


def entries(spark, text):
    rows = bronze.bronze_quote_rows(raw_rates(spark, [(1, DAY, "USD", text, ts(DAY))])).collect()
    return {r.target_currency: (r.raw_value, r.exchange_rate) for r in rows}


def test_values_keep_their_own_text(spark):
    assert entries(spark, WRITTEN) == {
        "AAA": ("7.10", 7.1), "BBB": ("2.0e+3", 2000.0), 'say "5"': ("-0.10", -0.1),
        "str": (r'"é 5 \" \\ x 6"', 0.0), "gap": ('" 1.250 "', 1.25), "nil": ("null", None), "yes": ("true", 1.0),
        "map": (r'{"z":1.50,"a":[1.0,"q\t 7",{"deep":[0.00]}]}', 0.0)}


@pytest.mark.parametrize("text", [
    '{"rates": {"AAA": 1.5}} x', '{"rates": {"AAA": 1.5}}, {}] x', '{"rates": {"AAA": 1.5}}, {}',
    '{"rates": {"AAA": 1.5}}, {"rates": {"AAA": 2}}] x', '{"rates": {"AAA": 1.5}', "{'rates': {'AAA': 1.5}}",
    '{"rates": {"AAA": NaN}}', '[{"rates": {"AAA": 1.5}}]', '{"rates": [1.5]}', '{"rates": null}', "", "5"])
def test_what_is_no_envelope_gives_no_rows(spark, text):
    raw = raw_rates(spark, [(1, DAY, "USD", text, ts(DAY))])
    assert entries(spark, text) == {} and silver.silver_cleaned_rates(raw).count() == 0


def test_casts_are_counted_by_text(spark):
    raw = raw_rates(spark, [(1, DAY, "USD", '{"rates": {"A": 0.50, "B": 0.5, "C": "0.50"}}', ts(DAY)),
                            (2, DAY, "USD", '{"rates": {"A": 0.50, "B": "x", "C": null}}', ts(DAY))])
    assert {tuple(r) for r in bronze.rate_text_cast(raw).collect()} == {
        ("0.50", 0.5, True, 2), ("0.5", 0.5, True, 1), ('"0.50"', 0.5, True, 1), ('"x"', 0.0, False, 1), ("null", None, False, 1)}


def test_feed_rates_keep_their_text(spark):
    body = '[{"date": "2031-03-04", "base": "USD", "quote": "A\\u0042", "rate": 1.50}, 7, {"quote": 5.0, "rate": [1.0]}, {"quote": "C"}]'
    found = {r.position: tuple(r)[2:] for r in feed.feed_quote_rows(feed_responses(spark, [landing(1, body)])).collect()}
    assert found == {0: ("2031-03-04", "USD", "AB", "1.50"), 1: (None,) * 4, 2: (None, None, None, "[1.0]"), 3: (None, None, "C", None)}
    more = feed_responses(spark, [landing(2, body + " x"), landing(3, body + ', []] "'), landing(4, json.dumps({"a": 1}))])
    assert feed.feed_quote_rows(more).count() == 0
