"""Tables of Spark's catalogue that are written load by load, and ids that no two writers share.

Every write is a load with a key of its own, and the key is a partition column, next to the month for tables
with dates.  Spark stages a load's files and moves them into place when all are written.  A load that is
repeated under its key replaces itself, so a retried batch adds nothing twice, and loads of other writers are
never touched.  DataFrames and views over a table list its partitions anew in every query, so they show what
any writer of the same catalogue has added.
"""

from __future__ import annotations

import random
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOAD, _MONTH = "load_key", "load_month"
#: Ids are handed out in blocks of this size.
ID_BLOCK = 2**32


def _files(spark: SparkSession, folder: str):
    """A folder's path and its file system, after creating the folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path)
    return path, system


def _month(date) -> F.Column:
    return F.date_format(F.lit(date) if not isinstance(date, F.Column) else date, "yyyy-MM")


class LoadTable:
    """A Parquet table that grows by loads; ``date`` names the column whose month partitions it."""

    def __init__(self, spark: SparkSession, database: str, folder: str, name: str, schema: T.StructType,
                 date: str | None = None):
        self.spark, self.schema, self.date = spark, schema, date
        self.name = f"`{database}`.`{name}`"
        self._database, self._folder = database, f"{folder}/{name}"
        self._known = False

    def _table(self) -> str:
        """The table's name, after adding it to the catalogue if it isn't there."""
        if not self._known:
            _files(self.spark, self._folder)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self._database}` LOCATION '{self._folder.rpartition(chr(47))[0]}'")
            if not self.spark.catalog.tableExists(self.name):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
                months = f", {_MONTH}" if self.date else ""
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {_LOAD} STRING{months and months + ' STRING'}) "
                    f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({_LOAD}{months}) "
                    f"LOCATION '{self._folder}'")
                self.spark.sql(f"MSCK REPAIR TABLE {self.name}")  # loads that another catalogue knows
            self._known = True
        return self.name

    def write(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Write ``rows`` as one load and return them as read back; a repeated ``load`` replaces itself."""
        load = load or f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # later loads have greater keys
        keyed = rows.select(*self.schema.fieldNames(), F.lit(load).alias(_LOAD))
        if self.date:  # a month's rows go to few files, but never all to one task if they are many
            keyed = keyed.withColumn(_MONTH, _month(F.col(self.date))).hint("rebalance", _MONTH)
        keyed.write.insertInto(self._table(), overwrite=True)
        return self._rows(load)

    def _rows(self, load: str) -> DataFrame:
        return self.spark.table(self._table()).where(F.col(_LOAD) == load).select(*self.schema.fieldNames())

    def has(self, load: str) -> bool:
        """Whether a load of this key has written rows."""
        return self.spark.sql(f"SHOW PARTITIONS {self._table()} PARTITION ({_LOAD} = '{load}')").limit(1).count() > 0

    def read(self, first=None, last=None, before_load: str | None = None) -> DataFrame:
        """All loads, or only the months from date ``first`` to ``last``, or only the loads of smaller keys."""
        rows = self.spark.table(self._table())
        if first is not None:
            rows = rows.where(F.col(_MONTH).between(_month(first), _month(last)))
        if before_load is not None:
            rows = rows.where(F.col(_LOAD) < before_load)
        return rows.select(*self.schema.fieldNames())

    def newest(self, before: DataFrame | None = None) -> DataFrame:
        """The load with the greatest key alone; the rows of ``before`` while there is none."""
        rows = self.spark.table(self._table()).select(*self.schema.fieldNames(), _LOAD)
        if before is not None:
            rows = rows.unionByName(before.select(*self.schema.fieldNames(), F.lit("").alias(_LOAD)))
        return rows.where(F.col(_LOAD) == rows.select(F.max(_LOAD)).scalar()).drop(_LOAD)


def claim_ids(spark: SparkSession, folder: str, count: int, greatest: Callable[[], int]) -> int:
    """The first of ``count`` ids that belong to the caller alone, above all that were claimed before.

    A writer claims blocks of ids by leaving files with their numbers, then looks who else did.  If two meet
    on a block, neither takes it and both try further on.  ``greatest`` tells the greatest id in use; it is
    asked only for the first claim of all.
    """
    path, system = _files(spark, folder)
    own, blocks = uuid.uuid4().hex, count // ID_BLOCK + 1

    def claims() -> list[tuple[int, str]]:
        names = (file.getPath().getName().split("-") for file in system.listStatus(path))
        return [(int(block), writer) for block, writer in names]

    taken = [block for block, _ in claims()]
    first = max(taken) + 1 if taken else greatest() // ID_BLOCK + 1
    while True:
        for block in range(first, first + blocks):
            system.create(spark._jvm.org.apache.hadoop.fs.Path(path, f"{block}-{own}")).close()
        found = claims()
        if all(writer == own for block, writer in found if first <= block < first + blocks):
            return first * ID_BLOCK
        first = max(block for block, _ in found) + random.randint(1, 8)
