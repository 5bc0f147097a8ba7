"""Landed feed responses: quote rows, envelopes, validation and Bronze rows.

A successful feed response is a JSON array of quote elements
``{"date", "base", "quote", "rate"}``.  It folds into one Bronze envelope
``{"amount": 1.0, "base", "date", "rates": {quote: rate}}``, taking date and
base from the first element and letting the last element win for a repeated
quote.  Rates are carried as JSON text exactly as the feed wrote them, so the
envelope keeps numbers, strings, booleans and nulls apart.

Repeated landings of one ``response_id`` are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.json_values import (json_string, marked_number, marked_value_text, numbers_as_text,
                                            parse_list, variant_kind)
from ratelake.operators.joins import materialize
from ratelake.operators.numbering import with_row_numbers

ISO_DATE = r'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'


def distinct_landings(feed_responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; repeated landings are exact copies."""
    return feed_responses.dropDuplicates(["response_id"])


def _member(e: Column, name: str) -> Column:
    """The variant of member ``name`` of an object element; NULL when absent."""
    return F.try_variant_get(e, f"$.{name}", "variant")


def _as_text(v: Column, kind: Column) -> Column:
    """A JSON value as text: a string's own value, other values as JSON, NULL for null."""
    return F.when(kind != "VOID", F.coalesce(
        marked_number(v), F.try_variant_get(v, "$", "string"), marked_value_text(v)))


def _as_string(v: Column) -> Column:
    """The value of a JSON string, NULL for any other value."""
    return F.when((variant_kind(v) == "STRING") & marked_number(v).isNull(), F.variant_get(v, "$", "string"))


LANDING_KEYS = ["response_id", "base_currency", "request_kind", "requested_date", "fetched_at",
                "attempts", "http_status"]


def feed_elements(landings: DataFrame) -> DataFrame:
    """One row per element of each landing's body, keyed by ``(response_id, position)``.

    A body that is null, not JSON, not an array or an empty array keeps one
    row with a NULL ``position`` and ``is_array`` telling which case it is.
    Per element: ``is_object``; ``date``, ``base``, ``quote`` (string values
    or NULL); ``date_text``, ``base_text`` (values as text); ``quote_key``
    (the quote as a map key); ``has_quote``, ``has_rate``; ``rate_json``.
    """
    keys = [c for c in LANDING_KEYS if c in landings.columns]
    parsed = landings.select(*keys, parse_list(numbers_as_text(F.col("body"))).alias("_elems"))
    rows = parsed.select(*keys, F.col("_elems").isNotNull().alias("is_array"),
                         F.posexplode_outer("_elems").alias("position", "_e"))
    parts = rows.select(*keys, "is_array", F.col("position").cast("int").alias("position"),
                        variant_kind(F.col("_e")).startswith("OBJECT").alias("is_object"),
                        *[_member(F.col("_e"), name).alias(f"_{name}") for name in ("date", "base", "quote", "rate")])
    date, base, quote, rate = (F.col(f"_{name}") for name in ("date", "base", "quote", "rate"))
    return parts.select(
        *keys, "is_array", "position", F.coalesce("is_object", F.lit(False)).alias("is_object"),
        _as_string(date).alias("date"), _as_string(base).alias("base"), _as_string(quote).alias("quote"),
        _as_text(date, variant_kind(date)).alias("date_text"),
        _as_text(base, variant_kind(base)).alias("base_text"),
        F.coalesce(_as_text(quote, variant_kind(quote)), F.when(quote.isNotNull(), F.lit("null"))).alias("quote_key"),
        quote.isNotNull().alias("has_quote"), rate.isNotNull().alias("has_rate"),
        F.when(rate.isNotNull(), marked_value_text(rate)).alias("rate_json"))


def feed_quote_rows(feed_responses: DataFrame) -> DataFrame:
    """One typed row per element of every body that parses as a JSON array."""
    elements = feed_elements(distinct_landings(feed_responses).select("response_id", "body"))
    return (elements.where(F.col("position").isNotNull())
            .select("response_id", "position", "date", "base", "quote", "rate_json"))


def response_summary(landings: DataFrame) -> DataFrame:
    """Fold each landing's elements back into one row: shape checks, first element, rates.

    Grouping is by ``response_id``, on which the landings are already
    partitioned, so folding adds no shuffle.  ``rates_entries`` lists
    ``struct<key, text>`` per distinct quote, the last element winning.
    """
    keys = [c for c in LANDING_KEYS if c in landings.columns]
    elements = feed_elements(landings)
    folded = elements.groupBy(*keys).agg(
        F.max("is_array").alias("is_array"),
        F.count("position").alias("n_elements"),
        F.coalesce(F.bool_and(F.when(F.col("position").isNotNull(), F.col("is_object"))),
                   F.lit(True)).alias("all_objects"),
        F.coalesce(F.bool_and(F.when(F.col("position").isNotNull(),
                                     F.col("has_quote") & F.col("has_rate"))),
                   F.lit(True)).alias("all_quoted"),
        F.min_by(F.struct("date", "base", "date_text", "base_text"), "position").alias("first"),
        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), F.struct(
            (-F.col("position")).alias("order"), "quote_key", "rate_json")))).alias("_by_last"))
    # Sorted by key would lose order; sorted by descending position, the first
    # occurrence of a key in this list is its last element in the body.
    entries = F.filter(
        F.col("_by_last"),
        lambda x, i: ~F.exists(F.slice(F.col("_by_last"), 1, i), lambda y: y["quote_key"] == x["quote_key"]))
    return folded.withColumn("rates_entries", F.transform(F.reverse(entries), lambda x: F.struct(
        x["quote_key"].alias("key"), x["rate_json"].alias("text")))).drop("_by_last")


def _check_reason() -> Column:
    """Why a summarised successful body cannot become an envelope; NULL when it can."""
    first_date = F.col("first.date")
    first_base = F.col("first.base")
    valid_date = (first_date.rlike(ISO_DATE)
                  & F.try_to_timestamp(first_date, F.lit("yyyy-MM-dd")).isNotNull())
    return (F.when(~F.col("is_array"), F.lit("body is not a JSON array"))
            .when(F.col("n_elements") == 0, F.lit("body is an empty array"))
            .when(~F.col("all_objects"), F.lit("an element is not an object"))
            .when(~F.col("all_quoted"), F.lit("an element lacks quote or rate"))
            .when(F.coalesce(first_date, F.lit("")) == "", F.lit("first element lacks a date"))
            .when(F.coalesce(first_base, F.lit("")) == "", F.lit("first element lacks a base"))
            .when(~F.coalesce(valid_date, F.lit(False)), F.lit("date is not a valid YYYY-MM-DD date")))


def with_validation(summary: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` to a ``response_summary``."""
    return (summary.withColumn("reason", _check_reason())
            .withColumn("accepted", F.col("reason").isNull()))


def successful_summary(feed_responses: DataFrame) -> DataFrame:
    """Validated summaries of every distinct landing with HTTP status 200."""
    ok = distinct_landings(feed_responses).where(F.col("http_status") == 200)
    return with_validation(response_summary(ok))


def envelope_validation(feed_responses: DataFrame) -> DataFrame:
    """For every distinct successful response: can its body become an envelope, and why not."""
    return successful_summary(feed_responses).select("response_id", "accepted", "reason")


def quotes_to_envelope(feed_responses: DataFrame) -> DataFrame:
    """Fold each usable successful response into ``(amount, base, date, rates)``."""
    summary = successful_summary(feed_responses)
    usable = summary.where(F.col("is_array") & (F.col("n_elements") > 0)
                           & F.col("all_objects") & F.col("all_quoted"))
    return usable.select(
        "response_id", F.lit(1.0).alias("amount"),
        F.col("first.base_text").alias("base"), F.col("first.date_text").alias("date"),
        F.map_from_entries("rates_entries").alias("rates"))


def envelope_json(base: Column, date: Column, entries: Column) -> Column:
    """The envelope as JSON text, rates embedded as written."""
    rates = F.array_join(F.transform(entries, lambda p: F.concat(json_string(p["key"]), F.lit(": "),
                                                                 p["text"])), ", ")
    return F.concat(F.lit('{"amount": 1.0, "base": '), json_string(base),
                    F.lit(', "date": '), json_string(date),
                    F.lit(', "rates": {'), rates, F.lit("}}"))


def checked_responses(feed_responses: DataFrame) -> DataFrame:
    """Distinct successful responses: the accepted ones with their envelope, the others with the reason."""
    date, base = F.col("first.date"), F.col("first.base")
    return successful_summary(feed_responses).select(
        *LANDING_KEYS, "accepted", "reason", F.when(F.col("accepted"), base).alias("env_base"),
        F.when(F.col("accepted"), F.to_date(date, "yyyy-MM-dd")).alias("fetch_date"),
        F.when(F.col("accepted"), envelope_json(base, date, F.col("rates_entries"))).alias("raw_json"))


def accepted_envelopes(feed_responses: DataFrame) -> DataFrame:
    """Distinct successful responses that validate, with their envelope."""
    return checked_responses(feed_responses).where("accepted")


def rejected_responses(feed_responses: DataFrame) -> DataFrame:
    """Distinct successful responses that fail validation, with the reason."""
    return successful_summary(feed_responses).where(~F.col("accepted")).select(*LANDING_KEYS, "reason")


def bronze_rows(envelopes: DataFrame, first_id, load_time=None) -> DataFrame:
    """Bronze rows for accepted envelopes, with ids from ``first_id`` on in the order of ``response_id``.

    The envelopes are computed once and kept.  Given Bronze itself instead of a first id, ids start above its
    greatest and lie as far apart as the response ids, so nothing has to be numbered.
    ``load_time`` defaults to the current time in whole seconds.
    """
    stamp = (F.date_trunc("second", F.current_timestamp()) if load_time is None
             else F.lit(load_time).cast("timestamp"))
    needed = envelopes.select("response_id", "fetch_date", "env_base", "raw_json")
    if isinstance(first_id, DataFrame):
        kept = materialize(needed)
        first = first_id.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
        placed = kept.withColumn("_place", F.col("response_id") - kept.select(F.min("response_id")).scalar())
    else:
        first = first_id if isinstance(first_id, Column) else F.lit(first_id)
        placed = with_row_numbers(needed, ["response_id"], "_place")
    return placed.select(
        "response_id", (first + F.col("_place")).cast("long").alias("id"), "fetch_date",
        F.col("env_base").alias("base_currency"), "raw_json", stamp.alias("inserted_at"))
