"""ratelake: a Spark-native medallion pipeline for daily exchange-rate series.

Bronze is an append-only log of feed pulls (one JSON envelope per pull), Silver
keeps the latest pull of every day and base and turns its ``rates`` object into
validated quote rows, and Gold adds day-over-day change, a seven-observation
rolling mean and the currency and calendar dimensions.  Every operator is a
``DataFrame -> DataFrame`` function that works on all bases and dates at once.
"""

from ratelake.operators.silver import silver_cleaned_rates, latest_pulls
from ratelake.operators.gold import gold_aggregated_rates, latest_rates_snapshot

__all__ = [
    "latest_pulls",
    "silver_cleaned_rates",
    "gold_aggregated_rates",
    "latest_rates_snapshot",
]
