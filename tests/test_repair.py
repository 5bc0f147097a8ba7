"""Recovered rates and the learned trading calendar."""

from datetime import date

from conftest import counted, feed_responses, landing, quote, raw_rates, rows_of, ts, write_tables

from ratelake import schemas
from ratelake.operators.silver import silver_cleaned_rates
from ratelake.plans import repair
from ratelake.plans.warehouse import Warehouse

MON, TUE, WED, SAT = date(2030, 4, 8), date(2030, 4, 9), date(2030, 4, 10), date(2030, 4, 13)
SILVER = ("date", "base_currency", "target_currency", "exchange_rate")


def at(day, hour):
    return ts(day, hour)


def test_repair_adds_what_is_missing_and_keeps_the_rest(spark, tmp_dir):
    pulls = [(1, MON, "CHF", {"DKK": 7.5, "NOK": 11.2, "PLN": 4.4}, at(TUE, 1)), (2, MON, "CHF", {"DKK": 7.6, "NOK": -1, "HUF": 1e-7}, at(TUE, 2)),
             (3, TUE, "CHF", {"DKK": 7.7}, at(WED, 1)), (4, MON, "SEK", {}, at(TUE, 1))]
    landings = [landing(1, [quote("NOK", 99.0, MON.isoformat(), "CHF"), quote("CZK", "25.5", MON.isoformat(), "CHF")], base="CHF"),
                landing(2, [quote("DKK", 7.9, WED.isoformat(), "CHF")], base="CHF"), landing(3, "junk", base="CHF")]
    seed = write_tables(spark, f"{tmp_dir}/seed", raw_rates=raw_rates(spark, pulls), feed_responses=feed_responses(spark, landings),
                        watchlists=spark.createDataFrame([("CHF", "dkk,NOK,CZK,XXX", at(MON, 1))], schemas.WATCHLISTS))
    wh = Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed)
    before = rows_of(silver_cleaned_rates(wh.raw_rates()), *SILVER)
    found = rows_of(repair.missing_rate_repair(wh), "date", "currency_code", "exchange_rate", "source")
    lost = [(TUE, c, None, "none") for c in ("CZK", "NOK", "XXX")] + [(WED, c, None, "none") for c in ("CZK", "NOK", "XXX")]
    assert found == sorted([(MON, "NOK", 11.2, "bronze"), (MON, "CZK", 25.5, "landing"), (MON, "XXX", None, "none"),
                            (WED, "DKK", 7.9, "landing"), *lost], key=lambda r: r[:2])
    after = rows_of(silver_cleaned_rates(wh.raw_rates()), *SILVER)
    assert after == sorted(before + [(day, "CHF", code, rate) for day, code, rate, source in found if source != "none"])
    assert wh.raw_rates().count() == 6
    repair.missing_rate_repair(wh)
    assert wh.raw_rates().count() == 6


def test_repair_reads_every_pull_and_response_once(spark, tmp_dir, monkeypatch):
    pulls = raw_rates(spark, [(i, MON, "CHF", {"DKK": 7.5} if i == 1 else {"NOK": 11.0}, at(TUE, i)) for i in range(1, 6)])
    seed = write_tables(spark, f"{tmp_dir}/seed", watchlists=spark.createDataFrame([("CHF", "DKK,NOK,CZK", at(MON, 1))], schemas.WATCHLISTS))
    wh = Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed)
    raw, texts = counted(pulls, "raw_json")
    responses, bodies = counted(feed_responses(spark, [landing(1, [quote("CZK", 25.5, MON.isoformat(), "CHF")], base="CHF")]), "body")
    monkeypatch.setattr(wh, "raw_rates", lambda: raw)
    monkeypatch.setattr(wh, "feed_responses", lambda: responses)
    assert rows_of(repair.missing_rate_repair(wh), "currency_code", "exchange_rate", "source") == [
        ("CZK", 25.5, "landing"), ("DKK", 7.5, "bronze")]
    assert (texts.value, bodies.value) == (5, 1)


def test_days_are_told_apart(spark):
    raw = raw_rates(spark, [(1, MON, "CHF", {}, at(MON, 9)), (2, MON, "SEK", {"DKK": 1}, at(MON, 9)), (3, SAT, "CHF", {"DKK": 1}, at(SAT, 9))])
    echo = [quote("DKK", 7.9, MON.isoformat(), "CHF")]
    responses = feed_responses(spark, [
        landing(1, echo, base="CHF", requested=TUE, fetched=at(WED, 1)),  # answered with an earlier day afterwards
        landing(2, echo, base="CHF", requested=WED, fetched=at(WED, 9)),  # too early to tell
        landing(3, None, base="CHF", requested=date(2030, 4, 11), status=None, fetched=at(SAT, 1)),
        landing(3, None, base="CHF", requested=date(2030, 4, 11), status=None, fetched=at(SAT, 1))])
    assert rows_of(repair.trading_calendar(raw, responses), "date", "day_type", "bases") == [
        (MON, "trading", 2), (TUE, "holiday", 0), (WED, "unknown", 0), (date(2030, 4, 11), "unknown", 0), (SAT, "weekend", 1)]
