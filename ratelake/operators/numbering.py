"""Number rows in order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import materialize


def with_row_numbers(rows: DataFrame, order: list[str], output: str) -> DataFrame:
    """Add each row's place, from 0, in ascending order of the columns ``order``.

    The rows are dealt into ranges and kept; each range numbers its own from the count of all before.
    Only these counts, one for each range, pass through a single task.
    """
    dealt = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(F.broadcast(starts), "_range")
            .select(*rows.columns, (F.col("_start") + F.col("_within")).alias(output)))
