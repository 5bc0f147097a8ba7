"""Helpers for joins with small dimension tables, and for how rows are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to these rows and bytes are broadcast; larger ones are shuffled.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64_000_000
# Pulls in a task that unnests them after a shuffle; each may hold dozens of rates.
PULLS_PER_TASK = 20_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking how many rows and bytes it has.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, so Spark plans a shuffle join (or AQE converts it at run time).
    """
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    from ratelake.session import shared_folder
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Rebalance a table scan before CPU-heavy per-row work when it has fewer splits than cores.

    A few large unsplittable input files would otherwise leave most cores
    idle; with many input splits (the normal case at scale) this is a no-op
    and adds no shuffle.  Meant for a plain scan: counting the partitions of
    a plan with shuffles would run those shuffles early.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parts_for(pulls: DataFrame) -> int:
    """Into how many tasks the rates of a scan of pulls go, so that a task's share stays the same for any table."""
    return max(pulls.count() // PULLS_PER_TASK + 1, pulls.sparkSession.sparkContext.defaultParallelism)


def deal_pulls(pulls: DataFrame, key: list[str]) -> DataFrame:
    """Shuffle a scan of pulls by ``key`` into parts that grow in number, not in size, with the table.

    What follows on the same key stays in these parts, so unnesting and sorting the rates of a part
    takes about the same memory for any table.
    """
    return pulls.repartition(parts_for(pulls), *key)
