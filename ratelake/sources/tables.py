"""Read the stored tables with their declared schemas.

A table location may be a single Parquet file or a folder of Parquet files
(nested append folders included).  A location that was never written reads as an
empty table with the declared schema, so a fresh deployment needs no DDL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratelake import schemas


def read_table(spark: SparkSession, locations: str | Iterable[str],
               schema: T.StructType, committed: Iterable[str] = ()) -> DataFrame:
    """Read one logical table from one or more Parquet locations.

    ``locations`` may not exist yet.  ``committed`` folders hold data that was
    written; if one of them is missing, reading fails.
    """
    paths = [locations] if isinstance(locations, str) else list(locations)
    present = [p for p in paths if _exists(spark, p, schema)] + list(committed)
    if not present:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*present))


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        return True
    except AnalysisException:
        return False


class TableFolder:
    """The tables of one folder, ``<folder>/<name>.parquet``, read by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    @property
    def raw_rates(self) -> DataFrame:
        return self.read("raw_rates")

    @property
    def feed_responses(self) -> DataFrame:
        return self.read("feed_responses")

    @property
    def watchlists(self) -> DataFrame:
        return self.read("watchlists")

    @property
    def dim_currencies(self) -> DataFrame:
        return self.read("dim_currencies")

    @property
    def currency_updates(self) -> DataFrame:
        return self.read("currency_updates")

    @property
    def currency_lists(self) -> DataFrame:
        return self.read("currency_lists")

    @property
    def dim_dates(self) -> DataFrame:
        return self.read("dim_dates")
