"""Declared schemas of the stored tables and of the layer outputs.

Tables are always read with these schemas, never inferred, so an absent or
empty table still has the right columns and types.
"""

from pyspark.sql import types as T

RAW_RATES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fetch_date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("quotes", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WATCHLISTS = T.StructType([
    T.StructField("base_currency", T.StringType()),
    T.StructField("quotes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DIM_CURRENCIES = T.StructType([
    T.StructField("currency_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("country", T.StringType()),
])

CURRENCY_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CURRENCY_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DIM_DATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekday", T.IntegerType()),
])

MARKS = T.StructType([
    T.StructField("base_currency", T.StringType()),
    T.StructField("latest_fetch_date", T.DateType()),
])

TABLES = {
    "raw_rates": RAW_RATES,
    "feed_responses": FEED_RESPONSES,
    "watchlists": WATCHLISTS,
    "dim_currencies": DIM_CURRENCIES,
    "currency_updates": CURRENCY_UPDATES,
    "currency_lists": CURRENCY_LISTS,
    "dim_dates": DIM_DATES,
}

SILVER_COLUMNS = ["date", "base_currency", "target_currency", "exchange_rate", "load_timestamp"]

GOLD_COLUMNS = [
    "date", "base_currency", "target_currency", "exchange_rate", "rate_change_pct",
    "seven_day_avg", "target_currency_name", "target_currency_symbol",
    "target_currency_country", "year", "month", "day", "is_weekday", "load_timestamp",
]

QUALITY_COLUMNS = [
    "fetch_date", "base_currency", "rows_in_silver", "expected_currencies",
    "missing_currencies", "invalid_filtered_count",
]

SILVER = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

GOLD = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("rate_change_pct", T.DoubleType()),
    T.StructField("seven_day_avg", T.DoubleType()),
    T.StructField("target_currency_name", T.StringType()),
    T.StructField("target_currency_symbol", T.StringType()),
    T.StructField("target_currency_country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("is_weekday", T.IntegerType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

QUARANTINE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("target_currency", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("cast_value", T.DoubleType()),
])

QUALITY = T.StructType([
    T.StructField("fetch_date", T.DateType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("rows_in_silver", T.LongType()),
    T.StructField("expected_currencies", T.ArrayType(T.StringType())),
    T.StructField("missing_currencies", T.ArrayType(T.StringType())),
    T.StructField("invalid_filtered_count", T.LongType()),
])

REJECTED = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])
