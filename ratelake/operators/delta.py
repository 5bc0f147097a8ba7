"""Row-level differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_delta(before: DataFrame, after: DataFrame, key: list[str],
              compare: list[str]) -> DataFrame:
    """Keys inserted, deleted or updated between ``before`` and ``after``.

    Returns the columns of ``after`` (of ``before`` for deletes) plus
    ``change``: 'insert' (key only in after), 'delete' (only in before) or
    'update' (any ``compare`` column differs, NULLs compared as values).
    Unchanged keys are absent.  One full outer join on the key.
    """
    cols = after.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(*cols, F.lit(True).alias("_in_a"))
    cond = [a[k] == b[f"_b_{k}"] for k in key]
    j = a.join(b, cond, "full_outer")
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    change = (F.when(in_a & ~in_b, F.lit("insert"))
              .when(in_b & ~in_a, F.lit("delete"))
              .when(differs, F.lit("update")))
    return (j.withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(*[F.when(in_a, F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c) for c in cols],
                    "change"))
