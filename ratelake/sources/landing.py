"""Landing folders of raw feed responses.

A fetcher lands each response as one JSON record with the request it
answered and what came back: ``response_id, base_currency, request_kind,
requested_date, quotes, fetched_at, attempts, http_status, body``.  The
folder is read with that explicit schema (never inferred), so a malformed
record yields NULL fields instead of a changed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake import schemas


def landing_folder_scan(spark: SparkSession, folder: str, fmt: str = "json") -> DataFrame:
    """Rows shaped like ``feed_responses`` from a landing folder (JSON lines or Parquet)."""
    reader = spark.read.schema(schemas.FEED_RESPONSES).option("recursiveFileLookup", "true")
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(folder)
    if fmt == "parquet":
        return reader.parquet(folder)
    raise ValueError(f"unknown landing format: {fmt}")


def write_landing(responses: DataFrame, folder: str) -> None:
    """Land responses as JSON records (the format ``landing_folder_scan`` reads)."""
    responses.select(*schemas.FEED_RESPONSES.fieldNames()).write.mode("error").json(folder)
