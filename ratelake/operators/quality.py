"""Data-quality checks of Silver against the watched quote lists.

For every day and base in Bronze the report compares the Silver codes of that
day's latest pull with the base's watched codes: how many rows Silver has
(unexpected codes included), which expected codes are missing, and how many of
those the feed did send but Silver filtered as invalid.  Missing data is
reported, never raised.

The report works on the latest pulls alone: each pull's entries are checked
inside its own row, so the only shuffle is the latest-pull pick, and the
watch lists join as a small broadcast side.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.codes import code_list
from ratelake.functions.json_values import value_json_text, variant_kind, with_object_entries
from ratelake.operators.joins import broadcast_if_small
from ratelake.operators.silver import latest_pulls, with_typed_entries
from ratelake.schemas import QUALITY_COLUMNS

log = logging.getLogger(__name__)


def watchlist_codes(watchlists: DataFrame) -> DataFrame:
    """One row per base and distinct normalised watched code."""
    return (watchlists.select("base_currency", F.explode(code_list(F.col("quotes"))).alias("currency_code"))
            .distinct())


def expected_codes(watchlists: DataFrame) -> DataFrame:
    """Per base, its watched codes as a sorted array."""
    return (watchlist_codes(watchlists).groupBy("base_currency")
            .agg(F.array_sort(F.collect_set("currency_code")).alias("expected_currencies")))


def _report_rows(pulls: DataFrame, watchlists: DataFrame, keep_json: bool = False) -> DataFrame:
    typed = with_typed_entries(pulls.select("fetch_date", "base_currency", "raw_json"))
    expected = broadcast_if_small(expected_codes(watchlists))
    empty = F.array().cast("array<string>")
    entries = F.coalesce(F.col("_entries"), F.array().cast(typed.schema["_entries"].dataType))
    found = F.transform(F.filter(entries, lambda e: e["rate"].isNotNull() & (e["rate"] > 0)),
                        lambda e: e["key"])
    all_keys = F.transform(entries, lambda e: e["key"])
    staged = (typed.join(expected, "base_currency", "left")
              .select("fetch_date", "base_currency", *(["raw_json"] if keep_json else []),
                      entries.alias("_entries"),
                      F.coalesce("expected_currencies", empty).alias("expected_currencies"),
                      found.alias("_found"), all_keys.alias("_keys")))
    missing = F.array_sort(F.array_except("expected_currencies", "_found"))
    return staged.select(
        "fetch_date", "base_currency",
        F.size("_found").cast("long").alias("rows_in_silver"),
        "expected_currencies", missing.alias("missing_currencies"),
        "_keys", "_entries", *(["raw_json"] if keep_json else []))


def silver_quality_report(raw_rates: DataFrame, watchlists: DataFrame) -> DataFrame:
    """The quality report: one row per ``(fetch_date, base_currency)`` present in Bronze."""
    rows = _report_rows(latest_pulls(raw_rates), watchlists)
    invalid = F.size(F.array_intersect("missing_currencies", "_keys")).cast("long")
    return rows.withColumn("invalid_filtered_count", invalid).select(*QUALITY_COLUMNS)


def missing_quote_diagnosis(raw_rates: DataFrame, watchlists: DataFrame) -> DataFrame:
    """For each missing expected code: sent but invalid (with its raw value), or never returned.

    Only pulls that sent a missing code, which are few, are parsed once more
    for the value as written.
    """
    rows = _report_rows(latest_pulls(raw_rates), watchlists, keep_json=True)
    need = F.exists("missing_currencies", lambda c: F.array_contains("_keys", c))
    rows = rows.withColumn("_json_needed", F.when(need, F.col("raw_json"))).drop("raw_json")
    texts = with_object_entries(rows, "_json_needed", "_tx", with_text=True, field="rates")
    raw_by_key = F.map_from_entries(F.transform(
        F.coalesce(F.col("_tx"), F.array().cast(texts.schema["_tx"].dataType)),
        lambda e: F.struct(e["key"], value_json_text(variant_kind(e["value"]), e["text"]))))
    exploded = texts.select("fetch_date", "base_currency", "_keys", raw_by_key.alias("_raw"),
                            F.explode("missing_currencies").alias("currency_code"))
    sent = F.array_contains("_keys", F.col("currency_code"))
    return exploded.select(
        "fetch_date", "base_currency", "currency_code",
        F.when(sent, F.lit("filtered_invalid")).otherwise(F.lit("not_returned")).alias("cause"),
        F.when(sent, F.element_at("_raw", F.col("currency_code"))).alias("raw_value"))


def log_quality_warnings(diagnosis: DataFrame) -> dict[str, int]:
    """Log a warning per missing or filtered code, and a summary per cause; return the counts.

    Per-code warnings are written by the tasks that hold the rows (executor
    logs), so nothing unbounded is brought to the driver; the driver logs one
    line per cause.
    """
    def warn_each(rows) -> None:
        import logging as task_logging
        task_log = task_logging.getLogger("ratelake.quality")
        for r in rows:
            if r["cause"] == "filtered_invalid":
                task_log.warning("%s %s: %s present but filtered out as invalid (value %s)",
                                 r["fetch_date"], r["base_currency"], r["currency_code"],
                                 r["raw_value"])
            else:
                task_log.warning("%s %s: %s was not returned by the feed",
                                 r["fetch_date"], r["base_currency"], r["currency_code"])

    diagnosis.foreachPartition(warn_each)
    counts = {r["cause"]: r["n"] for r in
              diagnosis.groupBy("cause").agg(F.count(F.lit(1)).alias("n")).collect()}
    for cause, n in sorted(counts.items()):
        if cause == "filtered_invalid":
            log.warning("quality: %d expected codes were sent but filtered out as invalid", n)
        else:
            log.warning("quality: %d expected codes were not returned by the feed", n)
    return counts


def quality_trend(report: DataFrame) -> DataFrame:
    """Per base and calendar month of the quality report: how complete the feed was.

    ``report_days`` counts the days reported, ``days_with_missing`` those with
    any expected code missing, ``missing_codes`` and ``filtered_invalid`` the
    summed counts, and ``silver_rows`` the summed Silver rows.
    """
    missing = F.size("missing_currencies")
    return (report.groupBy("base_currency", F.trunc("fetch_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("report_days"),
                 F.count_if(missing > 0).alias("days_with_missing"),
                 F.sum(missing).cast("long").alias("missing_codes"),
                 F.sum("invalid_filtered_count").cast("long").alias("filtered_invalid"),
                 F.sum("rows_in_silver").cast("long").alias("silver_rows")))
