"""Fetching rates from the feed, in parallel, with the retry policy.

Requests are rows ``(request_id, base_currency, request_kind, requested_date,
quotes)``; a dated request asks for one day, a latest request for the newest
published day.  The fetch runs in ``mapInPandas`` over a bounded number of
partitions (which caps the concurrent load on the feed); each request is
tried up to four times on connection errors and timeouts, waiting
exponentially between 2 and 20 seconds, with a 15 second timeout.  HTTP
error statuses are not retried: they land as they are, and a request whose
every try timed out lands with a NULL status.

Fetching is a side effect, so the landed rows are written once and read
back; everything downstream reads that copy.

The transport is pluggable: ``HttpTransport`` talks to the feed over HTTP,
and ``LandedTransport`` answers from responses landed earlier (a replay),
which is how loads are rerun without the network.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake import schemas
from ratelake.functions.codes import code_list, join_codes
from ratelake.operators.numbering import with_row_numbers

MAX_ATTEMPTS = 4
TIMEOUT_SECONDS = 15
BACKOFF_MIN_SECONDS = 2
BACKOFF_MAX_SECONDS = 20
#: Up to 2^20 requests share one start time in milliseconds.
_REQUEST_BITS = 20


class TransientError(Exception):
    """A connection error or timeout: worth another try."""


class HttpTransport:
    """GET ``<base_url>/rates?base=..&quotes=..[&date=..]`` and return ``(status, body)``.

    :meth:`currencies` does the same for the catalogue at ``<base_url>/currencies``.
    """

    def __init__(self, base_url: str, timeout: float = TIMEOUT_SECONDS):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, base: str, quotes: str, date: str | None) -> tuple[int, str]:
        params = {"base": base, "quotes": quotes}
        if date:
            params["date"] = date
        return self._get(f"{self.base_url}/rates?{urllib.parse.urlencode(params)}")

    def currencies(self) -> tuple[int, str]:
        return self._get(f"{self.base_url}/currencies")

    def _get(self, url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, ConnectionError) as e:
            raise TransientError(str(e)) from e


def backoff_seconds(attempt: int) -> float:
    """Wait before try ``attempt + 1``: exponential, between 2 and 20 seconds."""
    return float(min(BACKOFF_MAX_SECONDS, max(BACKOFF_MIN_SECONDS, 2 ** attempt)))


def fetch_with_retry(transport: Callable, base: str, quotes: str, date: str | None,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[int | None, str | None, int]:
    """Call the transport with the retry policy; return ``(status, body, attempts)``."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, body = transport(base, quotes, date)
            return status, body, attempt
        except TransientError:
            if attempt == MAX_ATTEMPTS:
                return None, None, attempt
            sleep(backoff_seconds(attempt))
    return None, None, MAX_ATTEMPTS


def _fetch_partition(make_transport: Callable, sleep: Callable[[float], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                date = None if pd.isna(r.requested_date) else str(r.requested_date)[:10]
                status, body, attempts = fetch_with_retry(transport, r.base_currency, r.quotes,
                                                          date, sleep)
                out.append((r.request_id, r.base_currency, r.request_kind, r.requested_date,
                            r.quotes, pd.Timestamp(dt.datetime.now(dt.timezone.utc)), attempts,
                            status, body))
            yield pd.DataFrame(out, columns=schemas.FEED_RESPONSES.fieldNames())
    return run


def feed_requests(watchlists: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Requests for every watched base: one latest request, plus the fetch days of ``plan``."""
    codes = watchlists.select("base_currency", join_codes(code_list(F.col("quotes"))).alias("quotes"))
    latest = codes.select("base_currency", F.lit("latest").alias("request_kind"),
                          F.lit(None).cast("date").alias("requested_date"), "quotes")
    reqs = latest
    if plan is not None:
        dated = (plan.where(F.col("action") == "fetch")
                 .join(codes, "base_currency")
                 .select("base_currency", F.lit("dated").alias("request_kind"),
                         F.col("date").alias("requested_date"), "quotes"))
        reqs = latest.unionByName(dated)
    started = time.time_ns() // 1_000_000  # comes first, so that later fetches have greater ids
    numbered = with_row_numbers(reqs, ["request_kind", "requested_date", "base_currency"], "request_id")
    return numbered.withColumn("request_id", F.lit(started << _REQUEST_BITS) + F.col("request_id"))


def fetch_http(requests: DataFrame, make_transport: Callable, partitions: int = 8,
               sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every request through a transport made once per task; rows shaped like landings.

    ``partitions`` bounds how many requests run at once across the cluster.
    The request id becomes the landing's ``response_id``.
    """
    spread = requests.repartition(partitions, "request_id")
    return (spread.select("request_id", "base_currency", "request_kind", "requested_date", "quotes")
            .mapInPandas(_fetch_partition(make_transport, sleep), schema=schemas.FEED_RESPONSES))


def fetch_catalogue(spark: SparkSession, get: Callable[[], tuple[int, str]],
                    sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Ask for the currency catalogue, one request with the retry policy; a row of ``currency_lists``.

    There is no row if the feed doesn't answer with a catalogue.
    """
    status, body, _ = fetch_with_retry(lambda *_: get(), "", "", None, sleep)
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(time.time_ns() // 1_000_000 << _REQUEST_BITS, now, body)] if status == 200 else []
    return spark.createDataFrame(rows, schemas.CURRENCY_LISTS)


class LandedTransport:
    """Answer requests from responses landed earlier: the newest landing per request.

    A request without one comes back unanswered: null status and body, no attempts.
    """

    def __init__(self, landed: DataFrame):
        self.landed = landed

    def fetch(self, requests: DataFrame) -> DataFrame:
        key = ["base_currency", "request_kind", "requested_date"]
        w = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
        newest = (self.landed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                  .drop("_r", "quotes"))
        joined = requests.join(newest, [requests[k].eqNullSafe(newest[k]) for k in key], "left")
        return joined.select(F.coalesce(newest["response_id"], requests["request_id"]).alias("response_id"),
                             *[requests[k] for k in key], requests["quotes"],
                             F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"),
                             F.coalesce("attempts", F.lit(0)).alias("attempts"), "http_status", "body")


def land(responses: DataFrame, folder: str) -> DataFrame:
    """Write fetched responses once to a landing folder and read them back."""
    responses.select(*schemas.FEED_RESPONSES.fieldNames()).write.mode("error").parquet(folder)
    return responses.sparkSession.read.schema(schemas.FEED_RESPONSES).parquet(folder)
