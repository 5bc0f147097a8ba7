"""Materialised layers and the SQL surface.

Silver and Gold are cheap to define but costly to recompute at scale (a
shuffle of all of Bronze, JSON parsing, two window passes).  A refresh writes
the current result as a new load of its table; readers see the previous one
until all of it is there.

``register_views`` exposes Bronze, both dimensions and the Silver and Gold
views to SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators import dimensions
from ratelake.operators.gold import gold_from_silver
from ratelake.operators.silver import invalid_rate_quarantine, silver_cleaned_rates
from ratelake.plans.warehouse import Warehouse

TABLE_VIEWS = ("raw_rates", "dim_currencies", "dim_dates")
LAYER_VIEWS = ("cleaned_rates", "aggregated_rates")


def silver_table_refresh(wh: Warehouse) -> DataFrame:
    """Write Silver over current Bronze as a new version; return it as read back."""
    return wh.silver_table.write(silver_cleaned_rates(wh.raw_rates()))


def gold_table_refresh(wh: Warehouse) -> DataFrame:
    """Write Gold over current Bronze and dimensions as a new version; return it as read back."""
    gold = gold_from_silver(silver_cleaned_rates(wh.raw_rates()), wh.dim_currencies(),
                            wh.dim_dates())
    return wh.gold_table.write(gold)


def currency_catalogue_refresh(wh: Warehouse) -> DataFrame:
    """Add the currencies that the dimension lacks from the landed catalogues; return it as read back."""
    wh.currencies.write(dimensions.currency_catalogue_refresh(wh.dim_currencies(), wh.currency_lists()))
    return wh.dim_currencies()


def quarantine_refresh(wh: Warehouse) -> DataFrame:
    """Write the entries Silver drops as a table; return it as read back."""
    return wh.quarantine.write(invalid_rate_quarantine(wh.raw_rates()))


def register_views(wh: Warehouse, prefix: str = "") -> dict[str, DataFrame]:
    """Register the three tables and two views as temporary views; idempotent.

    They stand over tables of the catalogue, whose loads every query lists anew.
    So SQL on these names shows what any writer has added since.  Returns the
    registered DataFrames by name.
    """
    raw, cur, dates = wh.raw_rates(), wh.dim_currencies(), wh.dim_dates()
    silver = silver_cleaned_rates(raw)
    gold = gold_from_silver(silver, cur, dates)
    frames = {"raw_rates": raw, "dim_currencies": cur, "dim_dates": dates,
              "cleaned_rates": silver, "aggregated_rates": gold}
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
    return frames


def sql_layer_views(wh: Warehouse, prefix: str = "") -> DataFrame:
    """Register the SQL surface and describe it: name, kind and current row count."""
    register_views(wh, prefix)
    spark = wh.spark
    parts = []
    for name in (*TABLE_VIEWS, *LAYER_VIEWS):
        kind = "table" if name in TABLE_VIEWS else "view"
        parts.append(spark.table(prefix + name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
