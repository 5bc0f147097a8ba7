"""Rates against another currency than the one they were fetched under, and amounts converted by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.joins import broadcast_if_small, materialize


def rebased_rates(silver: DataFrame, reporting_currency: str = "EUR") -> DataFrame:
    """One daily history against ``reporting_currency`` out of the rates of all bases.

    A base that quotes the reporting currency on a day implies a rate for each other code that it
    quotes and for itself: its rate for the code over its rate for the reporting currency.  The
    reporting currency's own rate wins (``published``); else the median of the implied rates counts.
    No rate is carried over from another day.
    """
    base, reporting = F.col("base_currency"), F.lit(reporting_currency)
    quote = F.struct(F.col("target_currency").alias("code"), F.col("exchange_rate").alias("rate"))
    itself = F.struct(base.alias("code"), F.lit(1.0).alias("rate"))
    # One row per day and base; it holds what one pull quotes, a few hundred codes at most.
    pulls = (silver.where(F.col("target_currency") != base).groupBy("date", "base_currency")
             .agg(F.collect_list(quote).alias("quotes"),
                  F.max(F.when(F.col("target_currency") == reporting, F.col("exchange_rate"))).alias("quoted"))
             .withColumn("unit", F.when(base == reporting, 1.0).otherwise(F.col("quoted")))
             .where("unit is not null"))
    implied = (pulls.select("date", (base == reporting).alias("own"), "unit",
                            F.inline(F.array_append("quotes", itself)))
               .where(F.col("code") != reporting)
               .select("date", F.col("code").alias("currency_code"), "own", (F.col("rate") / F.col("unit")).alias("rate")))
    own_rate = F.max(F.when(F.col("own"), F.col("rate")))
    return implied.groupBy("date", "currency_code").agg(
        F.coalesce(own_rate, F.median("rate")).alias("exchange_rate"),
        F.max("own").alias("published"), F.count("*").alias("sources"))


def convert_amounts(amounts: DataFrame, silver: DataFrame, base_currency: str = "USD", amount: str = "amount",
                    date: str = "amount_date", currency: str = "currency_code") -> DataFrame:
    """Add ``rate_date``, ``exchange_rate`` and ``converted_amount`` in ``base_currency`` to every amount.

    The rate is the base's last one for the currency on or before the amount's date.  Amounts in
    the base currency convert at 1.  Without a rate or a date the new columns are null.  Rates are looked up
    once per currency and day that occurs, so a currency with very many amounts is no hot key.
    """
    rate = F.struct(F.col("date").alias("rate_date"), "exchange_rate")
    rates = silver.where(F.col("base_currency") == base_currency).select(
        F.col("target_currency").alias("rate_code"), F.col("date").alias("rate_day"), rate.alias("rate"))
    asked = (amounts.select(F.col(currency).alias("rate_code"), F.col(date).alias("rate_day"))
             .where((F.col("rate_code") != base_currency) & F.col("rate_day").isNotNull()).distinct())
    latest = F.last("rate", ignorenulls=True).over(Window.partitionBy("rate_code").orderBy("rate_day"))
    found = materialize(asked.withColumn("asked", F.lit(True)).unionByName(rates, allowMissingColumns=True)
                        .withColumn("known", latest).where("asked").select("rate_code", "rate_day", "known"))
    own = F.col(currency) == base_currency
    used = F.when(own, F.lit(1.0)).otherwise(F.col("known.exchange_rate"))
    return (amounts.join(broadcast_if_small(found), (F.col(currency) == F.col("rate_code"))
                         & (F.col(date) == F.col("rate_day")), "left")
            .select(*[amounts[c] for c in amounts.columns],
                    F.when(own, F.col(date)).otherwise(F.col("known.rate_date")).alias("rate_date"),
                    used.alias("exchange_rate"), (F.col(amount) / used).alias("converted_amount")))
