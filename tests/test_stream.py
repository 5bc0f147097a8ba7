from datetime import timedelta

from conftest import D, feed_responses, landing, quote, raw_rates, rows_of, ts, write_tables
from ratelake.plans.warehouse import Warehouse
from ratelake.streaming import ingest


def day(n):
    return D + timedelta(days=n)


def responses(spark):
    rows = [
        landing(1, [quote("EUR", 0.90, day(2).isoformat())], kind="latest"),
        landing(2, [quote("EUR", 0.91, day(2).isoformat())], kind="latest"),
        landing(3, [quote("EUR", 0.92, day(3).isoformat())], kind="latest"),
        landing(4, [quote("EUR", 0.80, day(0).isoformat())], requested=day(0)),
        landing(5, {"message": "unavailable"}, kind="latest", status=503),
        landing(6, [quote("EUR", 0.93, day(1).isoformat())], kind="latest"),
    ]
    return feed_responses(spark, rows + [rows[2]])


def run(spark, tmp_dir, files, per_trigger, name="s"):
    seed = write_tables(spark, f"{tmp_dir}/seed",
                        raw_rates=raw_rates(spark, [(1, day(1), "USD", {"EUR": 0.9}, ts(day(1)))]))
    land = f"{tmp_dir}/landing"
    fr = responses(spark).orderBy("response_id")
    parts = fr.randomSplit([1.0] * files, seed=3) if files > 1 else [fr]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(land)
    wh = Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed)
    q = ingest.start_ingest(wh, land, f"{tmp_dir}/ckpt", name=name,
                            max_files_per_trigger=per_trigger, load_time=ts(day(5)))
    q.awaitTermination()
    return wh, land


EXPECTED = [(1, "latest", day(2), "loaded"), (2, "latest", day(2), "no_new_data"),
            (3, "latest", day(3), "loaded"), (4, "dated", day(0), "loaded"),
            (5, "latest", None, "error"), (6, "latest", day(1), "no_new_data")]


def check(wh):
    out = rows_of(ingest.ingest_outcomes(wh, "s"), "response_id", "fetch_date", "status")
    assert out == [(r, d, s) for r, _, d, s in EXPECTED]
    assert wh.raw_rates().count() == 4


def test_single_batch(spark, tmp_dir):
    wh, _ = run(spark, tmp_dir, 1, None)
    check(wh)


def test_many_batches_same_result_and_restart_adds_nothing(spark, tmp_dir):
    wh, land = run(spark, tmp_dir, 3, 1)
    check(wh)
    q = ingest.start_ingest(wh, land, f"{tmp_dir}/ckpt", name="s", load_time=ts(day(6)))
    q.awaitTermination()
    check(wh)


def test_replayed_batch_appends_nothing_twice(spark, tmp_dir):
    seed = write_tables(spark, f"{tmp_dir}/seed")
    wh = Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed)
    handle = ingest._batch_handler(wh, "replay", ts(day(5)))
    batch = responses(spark)
    handle(batch, 0)
    handle(batch, 0)
    assert wh.raw_rates().count() == 3
    assert ingest.ingest_outcomes(wh, "replay").count() == 6


def test_unanswered_and_foreign_envelopes_and_other_writers(spark, tmp_dir):
    seed = write_tables(spark, f"{tmp_dir}/seed",
                        raw_rates=raw_rates(spark, [(7, day(1), "USD", {"EUR": 0.9}, ts(day(1)))]))
    wh, other = (Warehouse(spark, f"{tmp_dir}/wh", seed_folder=seed) for _ in range(2))
    wh.raw_rates().count()
    handle = ingest._batch_handler(wh, "s", ts(day(5)))
    handle(feed_responses(spark, [landing(1, [quote("EUR", 0.9, day(2).isoformat())], kind="latest", status=None),
                                  landing(2, [quote("USD", 1.1, day(2).isoformat(), base="EUR")], kind="latest")]), 0)
    other.append_bronze(raw_rates(spark, [(other.new_ids(1), day(3), "GBP", {"EUR": 1.2}, ts(day(3)))]))
    handle(feed_responses(spark, [landing(3, [quote("EUR", 0.9, day(4).isoformat())], kind="latest")]), 1)
    assert rows_of(ingest.ingest_outcomes(wh, "s"), "response_id", "status") == [(1, "error"), (2, "loaded"), (3, "loaded")]
    assert [base for _, base in rows_of(wh.raw_rates(), "id", "base_currency")] == ["USD", "EUR", "GBP", "USD"]
