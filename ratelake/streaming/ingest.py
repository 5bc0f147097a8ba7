"""Continuous ingestion of landed feed responses into Bronze.

The landing folder is read as a file stream with the declared schema.  Each
micro-batch is handled in ``foreachBatch``: it decides every new response's
status against the stream's marks (per base, the newest Bronze date), writes
the outcomes, appends the loaded envelopes to Bronze and notes their newest
dates as further marks.

The marks start from Bronze once, when the stream first runs, so no batch
reads Bronze.  All that a batch writes are loads under its own key.  A batch
replayed after a failure reads the marks of earlier batches only, comes to the
same outcomes and replaces its own loads, so each envelope lands exactly once;
the checkpoint makes a restart resume after the last finished batch.  Copies of
a response that land in a later batch are dropped by a streaming
``dropDuplicates`` on ``response_id``, whose state is checkpointed with the
offsets (no watermark: copies may land arbitrarily late, so the state holds
every id; use the RocksDB state store at scale).

Dated responses follow the dated-load rules.  A latest response loads when
its envelope date is after its base's mark: the greatest Bronze date before
the batch, raised by every earlier loaded response of that base in
``response_id`` order.  No event-time watermark is used: a revision may be
arbitrarily old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratelake import schemas
from ratelake.operators.bronze import bronze_high_water_mark
from ratelake.operators.feed import ISO_DATE, bronze_rows, envelope_json, response_summary, with_validation
from ratelake.operators.joins import materialize
from ratelake.plans.loads import ERROR, LOADED, NO_NEW_DATA, dated_status
from ratelake.plans.warehouse import Warehouse
from ratelake.sources.loads import LoadTable

STREAM_OUTCOMES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("fetch_date", T.DateType()),
    T.StructField("status", T.StringType()),
])


def outcome_log(wh: Warehouse, name: str) -> LoadTable:
    return wh.table(f"{name}_outcomes", STREAM_OUTCOMES)


def marks_log(wh: Warehouse, name: str) -> LoadTable:
    """Per base, the newest dates that the stream has seen: those of Bronze at its start and each batch's."""
    return wh.table(f"{name}_marks", schemas.MARKS)


def decide_batch(landings: DataFrame, marks: DataFrame) -> DataFrame:
    """Statuses of one batch of landed responses, and the envelopes (``env_base``, ``raw_json``) of loaded ones.

    ``marks`` holds, per base, the newest Bronze date before the batch.
    """
    fresh = landings.dropDuplicates(["response_id"])
    summary = with_validation(response_summary(fresh))
    dated = dated_status(summary)
    env_date = F.col("first.date")
    valid_date = (env_date.rlike(ISO_DATE) & F.try_to_date(env_date, "yyyy-MM-dd").isNotNull())
    shaped = (F.col("is_array") & (F.col("n_elements") > 0) & F.col("all_objects")
              & F.col("all_quoted") & (F.col("http_status") == 200))
    fetch_date = F.when(shaped & F.coalesce(valid_date, F.lit(False)),
                        F.to_date(env_date, "yyyy-MM-dd"))
    is_latest = F.col("request_kind") == "latest"
    latest_ok = F.coalesce((F.col("http_status") == 200) & F.col("accepted"), F.lit(False))
    candidate = (F.when(~is_latest & (F.col("status") == LOADED), F.col("requested_date"))
                 .when(is_latest & latest_ok, fetch_date))
    w = (Window.partitionBy("base_currency").orderBy("response_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    # Only ids, bases and dates go through the window: a backlog of one base stays small there.
    earlier = (dated.select("response_id", "base_currency", candidate.alias("_cand"))
               .select("response_id", F.max("_cand").over(w).alias("_earlier")))
    staged = (dated.withColumn("fetch_date", fetch_date)
              .join(earlier, "response_id")
              .join(marks.select("base_currency", "latest_fetch_date"), "base_currency", "left")
              .withColumn("_mark", F.greatest("latest_fetch_date", "_earlier")))
    latest_status = (F.when(~latest_ok, F.lit(ERROR))
                     .when(F.col("_mark").isNotNull() & (F.col("fetch_date") <= F.col("_mark")),
                           F.lit(NO_NEW_DATA))
                     .otherwise(F.lit(LOADED)))
    decided = staged.withColumn("status", F.when(is_latest, latest_status).otherwise(F.col("status")))
    loaded = F.col("status") == LOADED
    return decided.select(
        "response_id", "base_currency", "fetch_date", "status",
        F.when(loaded, envelope_json(F.col("first.base"), env_date, F.col("rates_entries"))).alias("raw_json"),
        F.when(loaded, F.col("first.base")).alias("env_base"))


def _batch_handler(wh: Warehouse, name: str, load_time=None):
    outcomes, marks = outcome_log(wh, name), marks_log(wh, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not marks.has(name):  # sorts before the keys of all batches
            started = wh.spark.createDataFrame([(None, None)], schemas.MARKS)  # tells an empty start from none
            marks.write(wh.high_water_marks().unionByName(started), name)
        key = f"{name}-{batch_id:012d}"
        earlier = marks.read(before_load=key).groupBy("base_currency").agg(
            F.max("latest_fetch_date").alias("latest_fetch_date"))
        decided = materialize(decide_batch(batch, earlier))
        loaded = decided.where(F.col("status") == LOADED)
        outcomes.write(decided, key)
        appended = wh.append_bronze(bronze_rows(loaded, wh.new_ids(loaded.count()), load_time), key)
        marks.write(bronze_high_water_mark(appended), key)

    return handle


def as_stream_path(path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a one-file glob."""
    if path.endswith(".parquet") and "*" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def start_ingest(wh: Warehouse, landing: str, checkpoint: str, name: str = "ingest",
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 load_time=None) -> StreamingQuery:
    """Start the ingestion stream from a landing folder of feed-response Parquet files."""
    reader = wh.spark.readStream.schema(schemas.FEED_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing).dropDuplicates(["response_id"])
    writer = (stream.writeStream.foreachBatch(_batch_handler(wh, name, load_time))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_outcomes(wh: Warehouse, name: str = "ingest") -> DataFrame:
    """One row per ingested response: base, envelope date and status."""
    return outcome_log(wh, name).read().select("response_id", "base_currency", "fetch_date", "status")
