from datetime import date

import duckdb
import pandas as pd
import pytest

from conftest import D, raw_rates, rows_of, ts
from ratelake.operators import silver
from ratelake.operators.sql_statements import sql_text
from ratelake.sources.tables import TableFolder


def cleaned(spark, rows):
    return silver.silver_cleaned_rates(raw_rates(spark, rows))


def test_only_positive_numbers_become_rows(spark):
    df = cleaned(spark, [(4, D, "CHF", {"SEK": 11.25, "PLN": -4.4, "NOK": 0, "DKK": None, "HUF": 402}, ts(D))])
    assert rows_of(df, "target_currency", "exchange_rate") == [("HUF", 402.0), ("SEK", 11.25)]


def test_each_base_has_its_own_latest_pull(spark):
    df = cleaned(spark, [(1, D, "CHF", {"SEK": 11.0}, ts(D, 8)), (2, D, "SEK", {"CHF": 0.09}, ts(D, 7)),
                         (3, D, "CHF", {"SEK": 11.5}, ts(D, 10))])
    assert rows_of(df, "base_currency", "exchange_rate") == [("CHF", 11.5), ("SEK", 0.09)]


def test_a_later_pull_hides_all_of_the_earlier_one(spark):
    df = cleaned(spark, [(1, D, "ZAR", {"BWP": 0.73, "NAD": 1.0}, ts(D, 8)), (2, D, "ZAR", {"BWP": 0.71, "MUR": -2}, ts(D, 9)),
                         (3, D, "BWP", {"ZAR": 1.4}, ts(D, 8)), (4, D, "BWP", {"ZAR": 0}, ts(D, 9))])
    assert rows_of(df, "target_currency", "exchange_rate") == [("BWP", 0.71)]


@pytest.mark.parametrize("pulls, rate", [(((1, 8, 21.5), (2, 8, 22.5)), 22.5), (((6, 8, 21.5), (3, 9, 23.5)), 23.5)])
def test_load_time_decides_then_the_id(spark, pulls, rate):
    df = cleaned(spark, [(i, D, "CZK", {"HUF": r}, ts(D, hour)) for i, hour, r in pulls])
    assert rows_of(df, "exchange_rate") == [(rate,)]


def test_lenient_cast(spark):
    rates = {"A": 0.93, "B": "1.5", "C": "abc", "D": "NaN", "E": True, "F": "1.5abc", "G": [1],
             "H": {"value": 1}, "I": " 2.5", "J": "1,234.5", "K": "", "L": False, "M": "1e2x",
             "N": 12700, "O": "-3"}
    df = cleaned(spark, [(1, D, "USD", rates, ts(D))])
    got = dict(rows_of(df, "target_currency", "exchange_rate"))
    assert got == {"A": 0.93, "B": 1.5, "E": 1.0, "F": 1.5, "I": 2.5, "J": 1.0, "M": 100.0,
                   "N": 12700.0}


def test_repeated_key_keeps_last_value(spark):
    # Hand-written envelope with a key repeated inside one object.
    text = '{"amount": 1.0, "base": "USD", "date": "2026-06-01", "rates": {"EUR": 0.9, "GBP": 0.8, "EUR": 0.95}}'
    df = cleaned(spark, [(1, D, "USD", text, ts(D))])
    assert rows_of(df, "target_currency", "exchange_rate") == [("EUR", 0.95), ("GBP", 0.8)]


@pytest.mark.parametrize("text", [
    '{"amount": 1.0, "base": "USD", "date": "2026-06-01", "rates": {}}',
    '{"amount": 1.0, "base": "USD", "date": "2026-06-01", "rates": null}',
    '{"amount": 1.0, "base": "USD", "date": "2026-06-01"}',
    '{"amount": 1.0, "base": "USD", "date": "2026-06-01", "rates": [1, 2]}',
    '{"amount": 1.0, "base": "USD", "rates": {"EUR": 0.9',
    '{"amount": 1.0, "base": "USD", "rates": {"EUR": NaN}}',
    "{'amount': 1.0, 'base': 'USD', 'rates': {'EUR': 0.9}}",
    '{"amount": 1.0, "base": "USD", "rates": {"EUR": 0.9}} and more',
    '{"amount": 1.0, "base": "USD", "rates": {"EUR": 0.9}}}',
    '{"amount": 1.0, "base": "USD", "rates": {"EUR": 0.9}}, {"rates": {}}',
])
def test_unusable_rates_give_no_rows(spark, text):
    # Deliberately broken or empty envelopes, made up for the test.
    assert cleaned(spark, [(1, D, "USD", text, ts(D))]).count() == 0


def test_codes_are_case_sensitive(spark):
    df = cleaned(spark, [(1, D, "USD", {"eur": 0.93, "EUR": 0.94}, ts(D))])
    assert rows_of(df, "target_currency") == [("EUR",), ("eur",)]


def test_lookup_filters(spark):
    s = cleaned(spark, [(1, D, "USD", {"EUR": 0.93, "GBP": 0.8, "eur": 0.5}, ts(D)),
                        (2, date(2026, 6, 2), "USD", {"EUR": 0.94}, ts(date(2026, 6, 2)))])
    assert silver.silver_lookup(s, target_currency="eur").count() == 2
    assert silver.silver_lookup(s, target_currency="").count() == 4
    assert silver.silver_lookup(s, date=D).count() == 3


def test_as_of_load_time(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.90}, ts(D, 8)), (2, D, "USD", {"EUR": 0.93}, ts(D, 9))])
    assert rows_of(silver.silver_as_of(raw, ts(D, 8, 30)), "exchange_rate") == [(0.90,)]
    assert silver.silver_as_of(raw, ts(D, 7)).count() == 0
    assert rows_of(silver.silver_as_of(raw, ts(D, 23)), "exchange_rate") == [(0.93,)]


def test_quarantine_and_silver_cover_latest_keys(spark):
    rates = {"A": 0.93, "B": None, "C": "abc", "D": -1, "E": "2.5"}
    raw = raw_rates(spark, [(1, D, "USD", rates, ts(D))])
    q = silver.invalid_rate_quarantine(raw)
    assert rows_of(q, "target_currency", "raw_value", "cast_value") == [
        ("B", "null", None), ("C", '"abc"', 0.0), ("D", "-1", -1.0)]
    assert q.count() + silver.silver_cleaned_rates(raw).count() == len(rates)


def duck_views(con, folder, names):
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_silver_matches_sql_statement(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    got = silver.silver_cleaned_rates(TableFolder(spark, folder).raw_rates).toPandas()
    con = duckdb.connect()
    duck_views(con, folder, ["raw_rates"])
    exp = con.execute(sql_text("silver_cleaned_rates")).df()
    key = ["date", "base_currency", "target_currency"]
    for df in (got, exp):
        df["date"] = pd.to_datetime(df["date"])
    m = got.merge(exp, on=key, how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert len(got) == len(exp)
    assert ((m["exchange_rate_x"] - m["exchange_rate_y"]).abs() <= 1e-12 * m["exchange_rate_y"].abs()).all()
