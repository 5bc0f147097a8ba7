"""Currency code lists: comma-separated text to normalised code arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_list(text: Column) -> Column:
    """Split on commas, trim white space, upper-case and drop empty items (repeats kept).

    NULL text gives an empty list.
    """
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","),
                        lambda s: F.upper(F.regexp_replace(s, r"^\s+|\s+$", "")))
    return F.filter(items, lambda s: s != "")


def join_codes(codes: Column) -> Column:
    """Codes joined with commas, as a request parameter."""
    return F.array_join(codes, ",")
