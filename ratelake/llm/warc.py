"""Write web captures as WARC archives and assemble them again.

A capture is three records: the request, the response (or a revisit that points to an earlier
response with the same payload) and metadata.  Request and metadata name the response in
``WARC-Concurrent-To``; reading joins the three by that identifier.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import saved, small_side

_LINE = "\r\n"
_RECORD_END = "\r\n\r\n"
_NEXT_RECORD = b"\r\n\r\nWARC/1."

_RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
            "payload_digest string, http_header string, payload binary")


def _record_id(kind: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(kind + " "), F.coalesce(key.cast("string"), F.lit(""))))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: Column | str, record_id: Column, fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """A record up to the end of its block; fields that are null are left out."""
    head = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
            F.concat(F.lit("WARC-Record-ID: "), record_id)]
    head += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    head += [F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_LINE, *head), F.lit(_RECORD_END), block)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit_bytes: int = 1_000) -> None:
    """Write one capture per page into gzip archives in a new folder.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the page with the largest key
    keeps the payload and the others become revisits.  A null payload is an empty one.  Rows that
    repeat a key describe one capture.  The capture date is when this runs.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(F.col(url), r"\s", "%20").alias("uri"),
                        body.alias("body"), F.octet_length(body).alias("bytes"),
                        F.sha1(body.cast("binary")).alias("digest"))
    shared = small_side(saved(
        rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("digest").alias("shared_digest"), "original")))
    rows = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.coalesce(F.col("original") != F.col("key"), F.lit(False))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    response_id = _record_id("response", F.col("key"))
    common = {"WARC-Date": now, "WARC-Target-URI": F.col("uri")}
    header = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("bytes").cast("string"), F.lit(_RECORD_END))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), response_id,
        common | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                  "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("original"))),
                  "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")},
        "application/http; msgtype=response", F.concat(header, F.when(revisit, "").otherwise(F.col("body"))))
    place = F.regexp_extract(F.coalesce("uri", F.lit("")), "^[^:]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract(F.coalesce("uri", F.lit("")), "^[^:]*://([^/?#]*)", 1)
    request = _record("request", _record_id("request", F.col("key")), common | {"WARC-Concurrent-To": response_id},
                      "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)),
                               F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_RECORD_END)))
    metadata = _record("metadata", _record_id("metadata", F.col("key")), common | {"WARC-Concurrent-To": response_id},
                       "application/warc-fields",
                       F.concat(F.lit("page: "), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(_LINE)))
    # Every record ends in two line ends, which is what the text writer puts after each row.
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _RECORD_END).option("compression", "gzip").text(folder))


def _parse(head: bytes, block: bytes) -> tuple:
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    header = None
    if fields.get(b"content-type", "").startswith("application/http"):
        top, _, block = block.partition(b"\r\n\r\n")
        header = top.decode("utf-8", "replace")
    return (fields.get(b"warc-record-id"), fields.get(b"warc-type"), fields.get(b"warc-concurrent-to"),
            fields.get(b"warc-refers-to"), fields.get(b"warc-target-uri"), fields.get(b"warc-payload-digest"),
            header, block)


def _records(batches):
    """Records from text cut where a record may begin; a block that holds such a place is mended.

    Where one of Spark's read buffers ends among the blank lines between two records, the text isn't
    cut, so one text can hold several records.
    """
    path, open_text = None, b""

    def first(text: bytes):
        """The first record and the text from the next one on; None and ``text`` if it is cut off."""
        head, _, block = text.partition(b"\r\n\r\n")
        length = next((int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x[:15].lower() == b"content-length:"), 0)
        if len(block) < length:
            return None, text
        return _parse(head, block[:length]), block[length:].partition(_NEXT_RECORD)[2]

    names = [column.split()[0] for column in _RECORDS.split(", ")]
    for batch in batches:
        found = []
        for file, text in zip(batch["file"].to_pylist(), batch["value"].to_pylist()):
            open_text = open_text + _NEXT_RECORD + text if file == path and open_text else text
            path = file
            while open_text:
                record, open_text = first(open_text)
                if not record:
                    break
                found.append(record)
        columns = list(zip(*found)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, columns)], names)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete record of the gzip archives in a folder; a record that is cut off is left out.

    Gzip files aren't split, so each is read from its start by one task, record by record.
    """
    text = (spark.read.option("lineSep", _NEXT_RECORD.decode()).option("pathGlobFilter", "*.gz").text(folder)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")))
    return text.mapInArrow(_records, _RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    The response record has no ``concurrent_to`` and its own identifier is the capture's.  A record
    that is missing is a null struct; of several of a kind, the first by identifier counts.
    """
    row = F.struct(*[c.split()[0] for c in _RECORDS.split(", ")])

    def only(*kinds: str) -> Column:
        return F.min_by(F.when(F.col("record_type").isin(*kinds), row), F.when(F.col("record_type").isin(*kinds),
                                                                              F.col("record_id")))

    return (records.where("record_id is not null")
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(only("request").alias("request"), only("response", "revisit").alias("response"),
                 only("metadata").alias("metadata")))
