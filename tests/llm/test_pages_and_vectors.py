"""Web page and vector operators, against plain Python."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from ratelake.llm import nearest_vectors, url_filter, warc

RULES = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "bad.com/x/"), url_filter.Rule("allow", "www.bad.com/x/")]


def test_url_rules_and_learned_verdicts(spark):
    rows = [(1, "http://BAD.com/x/1?q"), (2, "https://www.bad.com/x/"), (3, "http://notbad.com/x/"), (4, None), (5, "no scheme"),
            (6, "http://other.org#x"), (7, "a://b://c/d"), (8, "http://a.com")]
    rows += [(100 + i, f"http://h{i}.bad.com/x/{i}") for i in range(40)] + [(200 + i, f"http://h{i}.com/y/{i}") for i in range(40)]
    rows += [(300, "http://new.org/x/5"), (301, "http://new.org/y/5")]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in rows], "page_id long, url string, row string")
    found = {r.page_id: r.url_verdict for r in url_filter.judge(pages, RULES).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("bad.com", "/x/1", "bad.com/x/", "block")
    assert found[2].rule == "www.bad.com/x/" and found[3].rule == "com/"
    assert (found[4].host, found[5].host, found[6].host, found[6].path) == ("", "", "other.org", "")
    assert (found[7].host, found[7].path) == ("b:", "//c/d") and found[8].rule is None
    assert (found[300].verdict, found[301].verdict) == ("block", "allow")
    alone = url_filter.judge(pages, RULES[:1]).where("page_id = 300").first().url_verdict
    assert alone.verdict == "allow" and alone.block_chance is None


def test_captures_survive_the_way_through_archives(spark, tmp_dir):
    long = "é" * 600
    nested = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 30  # a payload that looks like records
    payloads = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 7: nested, 8: long, 9: "end\r\n\r\n"}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i}", p) for i, p in payloads.items()],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_dir}/warc")
    rows = warc.captures(warc.read_records(spark, f"{tmp_dir}/warc")).collect()
    found = {int(r.metadata.payload.decode().split()[1]): r for r in rows}
    assert sorted(found) == sorted(payloads)
    for i, r in found.items():
        body = (payloads[i] or "").encode()
        assert r.response.payload_digest == "sha1:" + hashlib.sha1(body).hexdigest()
        assert f"Content-Length: {len(body)}" in r.response.http_header
        if i in (1, 2):
            assert r.response.record_type == "revisit" and r.response.refers_to == found[8].response.record_id
        else:
            assert r.response.record_type == "response" and bytes(r.response.payload) == body
        assert r.request.concurrent_to == r.capture_id == r.response.record_id


def test_no_record_is_lost_where_a_read_buffer_ends(spark, tmp_dir):
    pages = spark.range(3000).selectExpr("id page_id", "concat('http://h/', repeat('x', int(id % 97))) url", "'' html")
    warc.write_archives(pages.coalesce(1), f"{tmp_dir}/warc")
    spark.conf.set("io.file.buffer.size", "512")  # many buffers in a small archive
    try:
        records = warc.read_records(spark, f"{tmp_dir}/warc").groupBy("record_type").count().collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert {r.record_type: r["count"] for r in records} == {"request": 3000, "response": 3000, "metadata": 3000}


@pytest.mark.parametrize("block", [64, 8192])
def test_nearest_vectors_against_all_products(spark, block):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 24)).astype(np.float32).astype(float)
    rows[1000:1900] = rows[0]  # a crowd of equal vectors
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, block=block).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, ranks in found.items():
        products = rows @ rows[query]
        products[query] = -np.inf
        best = sorted(range(len(rows)), key=lambda i: (-round(products[i], 9), i))[:10]
        assert sorted(ranks) == list(range(1, 11))
        hits += len(set(best) & {i for i, _ in ranks.values()})
        assert all(score == pytest.approx(products[i]) for i, score in ranks.values())
    assert hits >= 0.9 * 10 * len(found)
    assert [found[1000][k][0] for k in range(1, 4)] == [0, 1001, 1002]


def test_few_vectors_are_searched_whole(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3]
    assert nearest_vectors.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_ties_and_repeated_ids():
    rng = np.random.default_rng(1)
    ones = [rng.permutation([1.0] * 8 + [0.0] * 8) for _ in range(199)]  # all equally near to the query
    rows = [(i + 1, v) for i, v in enumerate(ones)] + [(7, ones[6])] * 30
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    _, found, scores = nearest_vectors._top(np.array([500]), np.ones((1, 16)), ids, vectors, 20)
    assert found.tolist() == list(range(1, 21)) and set(scores) == {8.0}


def test_answers_of_a_query_do_not_grow_with_the_cells(spark, monkeypatch):
    """Four times the vectors are four times the cells, but a query gets back about as many rows."""
    compare = nearest_vectors._compare
    rows = np.random.default_rng(6).normal(size=(8000, 16))

    def returned(count):
        made = spark.sparkContext.accumulator(0)

        def counted(*args):
            found = compare(*args)
            made.add(len(found))
            return found

        monkeypatch.setattr(nearest_vectors, "_compare", counted)
        vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": list(rows[:count])}))
        assert len(nearest_vectors.nearest(vectors, vectors.where("vec_id < 50"), k=10, block=256).collect()) == 500
        return made.value

    few = returned(2000)
    assert 500 <= few and returned(8000) < 1.5 * few


def test_many_vectors_are_compared_with_few(spark):
    """60,000 vectors around 3,000 centres: nearly all true neighbours, from a small share of the table."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(3000, 32))[rng.integers(0, 3000, 60_000)] + 0.5 * rng.normal(size=(60_000, 32))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(60_000), "embedding": list(rows)}))
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id % 600 = 0"), k=10).toPandas()
    asked = rows[::600]
    products = asked @ rows.T
    products[np.arange(100), np.arange(0, 60_000, 600)] = -np.inf
    true = {(600 * q, i) for q, best in enumerate(np.argsort(-products, axis=1)[:, :10]) for i in best}
    assert len(found) == 1000 and len(true & set(zip(found.query_id, found.vec_id))) >= 900

    hashing, met = nearest_vectors.Hashing.for_rows(60_000, 32, 11), np.zeros((100, 60_000), bool)
    for table in range(6):
        bucket = hashing.bucket(rows, table)
        probed = np.zeros((100, hashing.buckets), bool)
        probed[hashing.probes(asked, table, np.bincount(bucket, minlength=hashing.buckets), 32, 60_000 ** 0.75)] = True
        met |= probed[:, bucket]
    assert met.mean() < 0.35
