"""Physical-plan properties that matter at scale."""

from conftest import D, raw_rates, ts
from ratelake import schemas
from ratelake.operators import gold, silver


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_pull_pick_is_partial_before_shuffle(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.9}, ts(D))])
    text = plan_text(silver.silver_cleaned_rates(raw))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_gold_has_no_python_and_broadcasts_dimensions(spark):
    raw = raw_rates(spark, [(1, D, "USD", {"EUR": 0.9}, ts(D))])
    cur = spark.createDataFrame([], schemas.DIM_CURRENCIES)
    dates = spark.createDataFrame([], schemas.DIM_DATES)
    text = plan_text(gold.gold_aggregated_rates(raw, cur, dates))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
