import json
import os
import sys
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ratelake import schemas


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratelake-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ratelake-test-")


D = date(2026, 6, 1)


def ts(day: date, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute)


def envelope(rates, base="USD", day=D) -> str:
    return json.dumps({"amount": 1.0, "base": base, "date": day.isoformat(), "rates": rates})


def raw_rates(spark, rows):
    """rows: (id, fetch_date, base, raw_json or rates dict, inserted_at)."""
    out = []
    for i, d, b, payload, at in rows:
        text = payload if isinstance(payload, str) else envelope(payload, b, d)
        out.append((i, d, b, text, at))
    return spark.createDataFrame(out, schemas.RAW_RATES)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def counted(df, column):
    """``df`` and a counter of how often a value of ``column`` is computed from it."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    return df.withColumn(column, F.udf(read, "string")(column)), reads


def quote(q, r, day="2026-06-01", base="USD"):
    return {"date": day, "base": base, "quote": q, "rate": r}


def landing(response_id, body, base="USD", kind="dated", requested=D, status=200,
            fetched=None, attempts=1, quotes="EUR,GBP"):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (response_id, base, kind, requested if kind == "dated" else None, quotes,
            fetched or ts(D, 18, response_id % 60), attempts, status, text)


def feed_responses(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)


def write_tables(spark, folder, **tables):
    """Write DataFrames as <folder>/<name>.parquet and fill absent tables as empty."""
    for name, schema in schemas.TABLES.items():
        df = tables.get(name)
        if df is None:
            df = spark.createDataFrame([], schema)
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
