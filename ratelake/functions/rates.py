"""Rate values: the lenient numeric cast, validity, change and rounding.

The cast follows the rules of a lenient SQL ``CAST(value AS REAL)`` over a
JSON value, so a feed that writes rates as text still loads:

* a JSON number is its value, ``true`` is 1.0, ``false`` is 0.0;
* a JSON string is the value of its longest numeric prefix after leading
  white space (sign, digits, optional point and fraction, optional
  exponent), else 0.0, so ``"1.5abc"`` is 1.5 and ``"NaN"`` is 0.0;
* arrays and objects are 0.0; JSON null stays NULL.

Only rates that are non-null and greater than zero are valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelake.functions.json_values import variant_kind

# Longest numeric prefix of a text value after leading white space.
NUMERIC_PREFIX = r'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'


def text_to_rate(text: Column) -> Column:
    """Lenient cast of a text value: its numeric prefix, else 0.0."""
    prefix = F.regexp_extract(text, NUMERIC_PREFIX, 1)
    return F.coalesce(F.when(prefix != "", prefix.try_cast("double")), F.lit(0.0))


def lenient_rate(value: Column, kind: Column | None = None) -> Column:
    """Lenient cast of a variant JSON value to DOUBLE (see the module notes).

    ``kind`` may pass an already computed ``variant_kind(value)``.
    """
    kind = variant_kind(value) if kind is None else kind
    return (F.when(kind == "VOID", F.lit(None).cast("double"))
            .when(kind == "BOOLEAN",
                  F.when(F.variant_get(value, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
            .when(kind == "STRING", text_to_rate(F.variant_get(value, "$", "string")))
            .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.lit(0.0))
            .otherwise(F.try_variant_get(value, "$", "double")))


def is_valid_rate(rate: Column) -> Column:
    """A rate Silver keeps: a number greater than zero, so neither NULL nor NaN."""
    return rate.isNotNull() & ~F.isnan(rate) & (rate > 0)


def percent_change(rate: Column, prev: Column) -> Column:
    """``((rate - prev) / prev) * 100.0``; NULL when ``prev`` is NULL or 0."""
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        ((rate - prev) / prev) * F.lit(100.0))


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(x, places)
