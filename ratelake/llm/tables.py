"""Helpers for results that several later steps of an operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.session import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """A saved lookup table, broadcast if it has at most ``max_rows`` rows, else joined by shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``df`` that ``like`` has, in the order of ``like``."""
    return df.select(*[F.col(f"`{c}`") for c in like.columns])
