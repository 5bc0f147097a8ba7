"""Close gaps that outages and partial pulls have left, and tell them from days without rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.json_values import json_string
from ratelake.functions.rates import is_valid_rate
from ratelake.operators.feed import accepted_envelopes, distinct_landings, response_summary, with_validation
from ratelake.operators.joins import broadcast_if_small, deal_pulls, materialize
from ratelake.operators.numbering import with_row_numbers
from ratelake.operators.quality import expected_codes
from ratelake.operators.silver import PULL_KEY, with_typed_entries
from ratelake.plans.loads import dated_status
from ratelake.plans.warehouse import Warehouse


def trading_calendar(raw_rates: DataFrame, feed_responses: DataFrame) -> DataFrame:
    """Every date that pulls, requests or answers name, as weekend, trading day, holiday or unknown.

    A holiday is proved by a dated request that the feed answered with an earlier day, if it was answered after
    the day had passed.  ``bases`` counts the bases with rates.  Responses are parsed once.
    """
    found = materialize(dated_status(with_validation(response_summary(distinct_landings(feed_responses)))).select(
        "request_kind", "requested_date", "fetched_at", "actual_date", F.col("first.base").alias("base_currency"),
        F.when(F.col("accepted") & (F.col("http_status") == 200), F.to_date("first.date", "yyyy-MM-dd")).alias("date")))
    answered = F.when(F.col("actual_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("actual_date", "yyyy-MM-dd"))
    closed = ((F.col("request_kind") == "dated") & (answered < F.col("requested_date"))
              & (F.to_date("fetched_at") > F.col("requested_date")))
    nobody = F.lit(None).cast("string")
    named = (raw_rates.select(F.col("fetch_date").alias("date"), "base_currency", F.lit(False).alias("closed")).distinct()
             .unionByName(found.select("date", "base_currency", F.lit(False).alias("closed")))
             .unionByName(found.select(F.col("requested_date").alias("date"), nobody.alias("base_currency"),
                                       F.coalesce(closed, F.lit(False)).alias("closed"))).where("date IS NOT NULL"))
    days = named.groupBy("date", "base_currency").agg(F.max("closed").alias("closed")).groupBy("date").agg(
        F.count("base_currency").alias("bases"), F.max("closed").alias("closed"))
    kind = (F.when(F.weekday("date") >= 5, "weekend").when(F.col("bases") > 0, "trading")
            .when(F.col("closed"), "holiday").otherwise("unknown"))
    return days.select("date", kind.alias("day_type"), "bases")


def _rates_by_day(pulls: DataFrame, order: list[str]) -> DataFrame:
    """One row per day and base: ``rates``, the newest valid rate of each code that any of its pulls has.

    ``age`` is 1 for rates of the day's newest pull; ``newest`` is the greatest of the first column of ``order``.
    """
    last_first = Window.partitionBy(*PULL_KEY).orderBy(*[F.col(c).desc() for c in order])
    entries = with_typed_entries(pulls.withColumn("age", F.row_number().over(last_first))).select(
        *PULL_KEY, "age", F.col(order[0]).alias("newest"), F.explode_outer("_entries").alias("_e"))
    code = F.when(is_valid_rate(F.col("_e.rate")), F.col("_e.key"))  # a day without valid rates keeps a row
    newest = entries.select(*PULL_KEY, "age", "newest", code.alias("code"), "_e.rate").groupBy(*PULL_KEY, "code").agg(
        F.min_by("rate", "age").alias("rate"), F.min("age").alias("age"), F.max("newest").alias("newest"))
    return newest.groupBy(*PULL_KEY).agg(
        F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "rate", "age"))).alias("rates"),
        F.max("newest").alias("newest"))


def _incomplete_days(raw_rates: DataFrame, feed_responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Every day on which Silver lacks watched rates, computed once and kept.

    ``missing`` holds these codes with what an older pull or a landing has for them, ``kept`` the rates that
    Silver has, if any can be recovered.  Every pull and every response is parsed once.
    """
    pulled = _rates_by_day(deal_pulls(raw_rates, PULL_KEY), ["inserted_at", "id"])
    landed = _rates_by_day(accepted_envelopes(feed_responses).select(
        "fetch_date", F.col("env_base").alias("base_currency"), "raw_json", "fetched_at", "response_id"),
        ["fetched_at", "response_id"]).select(*PULL_KEY, F.col("rates").alias("_landed"))
    watched = broadcast_if_small(expected_codes(watchlists))

    def by_code(rates: str):
        return F.map_from_entries(F.transform(F.coalesce(rates, F.array()), lambda r: F.struct(r["code"], r["rate"])))

    def found(code):
        bronze, landing = F.try_element_at("_bronze", code), F.try_element_at("_landing", code)
        source = F.when(bronze.isNotNull(), "bronze").when(landing.isNotNull(), "landing").otherwise("none")
        return F.struct(code.alias("code"), F.coalesce(bronze, landing).alias("rate"), source.alias("source"))

    days = (pulled.join(landed, PULL_KEY, "full_outer").join(watched, "base_currency")
            .withColumn("kept", F.filter(F.coalesce("rates", F.array()), lambda r: r["age"] == 1))
            .withColumn("_lost", F.array_except("expected_currencies", F.transform("kept", lambda r: r["code"])))
            .where(F.size("_lost") > 0)
            .withColumn("_bronze", by_code("rates")).withColumn("_landing", by_code("_landed"))
            .withColumn("missing", F.transform("_lost", found)))
    recovered = F.exists("missing", lambda m: m["source"] != "none")
    return materialize(days.select(*PULL_KEY, "newest", "missing", F.when(recovered, F.col("kept")).alias("kept")))


def missing_rate_repair(wh: Warehouse, load_time=None) -> DataFrame:
    """Append one completed envelope for every day with recovered rates; return what was missing.

    Days are those on which a watched base has a pull or an accepted landing.  ``source`` tells whether an older
    pull (``bronze``) or a landing has the newest valid value of a rate that Silver lacks, or ``none`` does.

    An envelope holds the day's Silver rates and the recovered ones, so Silver gains these and keeps the rest.
    Its load time is later than that of the day's other pulls.  Running again finds nothing more to append.
    """
    days = _incomplete_days(wh.raw_rates(), wh.feed_responses(), wh.watchlists())
    recovered = F.filter("missing", lambda m: m["source"] != "none")
    entries = F.transform(F.concat(*[F.transform(rates, lambda r: F.struct(r["code"], r["rate"]))
                                     for rates in ("kept", recovered)]),
                          lambda r: F.concat(json_string(r["code"]), F.lit(": "), r["rate"].cast("string")))
    now = F.date_trunc("second", F.current_timestamp()) if load_time is None else F.lit(load_time).cast("timestamp")
    envelopes = days.where(F.col("kept").isNotNull()).select(
        *PULL_KEY, F.concat(F.lit('{"amount": 1.0, "base": '), json_string(F.col("base_currency")), F.lit(', "date": "'),
                            F.col("fetch_date").cast("string"), F.lit('", "rates": {'),
                            F.array_join(F.array_sort(entries), ", "), F.lit("}}")).alias("raw_json"),
        F.greatest(now, F.col("newest") + F.expr("INTERVAL 1 SECOND")).alias("inserted_at"))
    count = envelopes.count()
    if count:
        numbered = with_row_numbers(envelopes, PULL_KEY, "id")
        wh.append_bronze(numbered.withColumn("id", F.col("id") + wh.new_ids(count)))
    return days.select("base_currency", F.col("fetch_date").alias("date"), F.inline("missing")).select(
        "base_currency", "date", F.col("code").alias("currency_code"), F.col("rate").alias("exchange_rate"), "source")
