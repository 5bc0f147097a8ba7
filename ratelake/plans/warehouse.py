"""The pipeline's tables in one place: where they live and how they are read.

A ``Warehouse`` has a writable ``root`` and, optionally, a folder of seed
tables (``<name>.parquet``) that it reads but never writes.  Bronze is the
seed log plus every load; the dimensions and the materialised layers are
replaced by each load, and the seed stands until the first one.  Warehouses
of the same root share their tables through Spark's catalogue.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import schemas
from ratelake.operators.bronze import bronze_high_water_mark
from ratelake.sources.loads import LoadTable, claim_ids
from ratelake.sources.tables import TableFolder

_SEED = "seed"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = TableFolder(spark, seed_folder or self.root)
        self.database = f"ratelake_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        self.bronze = self.table("raw_rates", schemas.RAW_RATES, "fetch_date")
        self.marks = self.table("newest_dates", schemas.MARKS)
        self.landings = self.table("landed_responses", schemas.FEED_RESPONSES)
        self.catalogues = self.table("landed_catalogues", schemas.CURRENCY_LISTS)
        self.quality_log = self.table("quality_reports", schemas.QUALITY, "fetch_date")
        self.rejects = self.table("rejected_responses", schemas.REJECTED)
        self.currencies = self.table("dim_currencies", schemas.DIM_CURRENCIES)
        self.calendar = self.table("dim_dates", schemas.DIM_DATES)
        self.silver_table = self.table("cleaned_rates", schemas.SILVER, "date")
        self.gold_table = self.table("aggregated_rates", schemas.GOLD, "date")
        self.quarantine = self.table("invalid_rates", schemas.QUARANTINE, "date")

    def table(self, name: str, schema, date: str | None = None) -> LoadTable:
        return LoadTable(self.spark, self.database, f"{self.root}/tables", name, schema, date)

    def append_bronze(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Add pulls to Bronze and note their newest dates; return the pulls as read back."""
        appended = self.bronze.write(rows, load)
        self.marks.write(bronze_high_water_mark(appended), load)
        return appended

    def new_ids(self, count: int) -> int:
        """The first of ``count`` Bronze ids above all others that no other writer gets."""
        return claim_ids(self.spark, f"{self.root}/bronze_ids", count,
                         lambda: self.raw_rates().agg(F.max("id")).first()[0] or 0)

    def high_water_marks(self) -> DataFrame:
        """The greatest ``fetch_date`` per base, from what each load has noted; Bronze is not read.

        Only the seed has to be read, once in the warehouse's life.
        """
        if not self.marks.has(_SEED):
            self.marks.write(bronze_high_water_mark(self.seed.raw_rates), _SEED)
        return self.marks.read().groupBy("base_currency").agg(F.max("latest_fetch_date").alias("latest_fetch_date"))

    def raw_rates(self, first=None, last=None) -> DataFrame:
        """Bronze, or its pulls for the dates from ``first`` to ``last``; other months are not read."""
        rows = self.seed.raw_rates.unionByName(self.bronze.read(first, last))
        return rows if first is None else rows.where(F.col("fetch_date").between(F.lit(first), F.lit(last)))

    def feed_responses(self) -> DataFrame:
        """Landed responses: the stored ones and those fetched by this warehouse's loads."""
        return self.seed.feed_responses.unionByName(self.landings.read())

    def watchlists(self) -> DataFrame:
        return self.seed.watchlists

    def currency_updates(self) -> DataFrame:
        return self.seed.currency_updates

    def currency_lists(self) -> DataFrame:
        """Landed currency catalogues: the stored ones and those fetched here."""
        return self.seed.currency_lists.unionByName(self.catalogues.read())

    def dim_currencies(self) -> DataFrame:
        return self.currencies.newest(self.seed.dim_currencies)

    def dim_dates(self) -> DataFrame:
        return self.calendar.newest(self.seed.dim_dates)
