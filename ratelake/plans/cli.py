"""Command line: backfill, one daily run, or a daily schedule of runs.

    python -m ratelake.plans.cli backfill --root R --tables T --days 730 [--as-of YYYY-MM-DD]
    python -m ratelake.plans.cli daily    --root R --tables T [--as-of YYYY-MM-DD]
    python -m ratelake.plans.cli schedule --root R --tables T [--at 03:00]
    python -m ratelake.plans.cli catalogue --root R --tables T

With ``--feed URL``, all fetch from the feed first; without it they load what has landed.  ``catalogue`` adds the currencies that the dimension lacks.

``schedule`` runs the daily load once a day at the given UTC time; a failed
run is logged and does not stop the next one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import time

from ratelake.plans import loads, refresh
from ratelake.plans.warehouse import Warehouse
from ratelake.session import build_session
from ratelake.sources.fetch import HttpTransport, fetch_catalogue

log = logging.getLogger("ratelake")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ratelake")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("backfill", "daily", "schedule", "catalogue"):
        s = sub.add_parser(name)
        s.add_argument("--root", required=True, help="writable warehouse folder")
        s.add_argument("--tables", default=None, help="folder of read-only seed tables")
        s.add_argument("--feed", default=None, help="address of the rate feed to fetch from")
        if name == "backfill":
            s.add_argument("--days", type=int, default=loads.DEFAULT_BACKFILL_DAYS)
        if name in ("backfill", "daily"):
            s.add_argument("--as-of", default=None, help="run date, UTC today by default")
        if name == "schedule":
            s.add_argument("--at", default="03:00", help="daily UTC run time, HH:MM")
    return p


def _summary(result: loads.LoadResult) -> str:
    counts = result.outcomes.groupBy("status").count().collect()
    return ", ".join(f"{r['status']}: {r['count']}" for r in sorted(counts, key=lambda r: r["status"]))


def run_daily(wh: Warehouse, as_of=None, feed: str | None = None) -> loads.LoadResult:
    if feed:
        loads.fetch_landings(wh, lambda: HttpTransport(feed))
    result = loads.daily_incremental_load(wh, as_of)
    log.info("daily run: %s", _summary(result))
    return result


def seconds_until(at: str, now: dt.datetime) -> float:
    """Seconds from ``now`` to the next ``HH:MM`` (UTC)."""
    hh, mm = (int(x) for x in at.split(":"))
    target = now.replace(hour=hh, minute=mm, second=0, microsecond=0)
    if target <= now:
        target += dt.timedelta(days=1)
    return (target - now).total_seconds()


def main(argv=None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    args = _parser().parse_args(argv)
    spark = build_session()
    wh = Warehouse(spark, args.root, seed_folder=args.tables)
    if args.command == "backfill":
        if args.feed:
            plan = loads.backfill_request_plan(wh.watchlists(), args.as_of or loads.today_utc(), args.days)
            loads.fetch_landings(wh, lambda: HttpTransport(args.feed), plan)
        result = loads.backfill_run(wh, args.as_of, args.days)
        t = result.tally().collect()[0]
        log.info("backfill over %d days: %d loaded, %d non-trading days skipped, %d errors",
                 args.days, t[loads.LOADED], t[loads.SKIPPED], t[loads.ERROR])
    elif args.command == "daily":
        run_daily(wh, args.as_of, args.feed)
    elif args.command == "catalogue":
        if args.feed:
            wh.catalogues.write(fetch_catalogue(spark, HttpTransport(args.feed).currencies))
        log.info("%d currencies", refresh.currency_catalogue_refresh(wh).count())
    else:
        while True:
            time.sleep(seconds_until(args.at, dt.datetime.now(dt.timezone.utc)))
            try:
                run_daily(wh, feed=args.feed)
            except Exception:
                log.exception("daily run failed; the next run is still scheduled")


if __name__ == "__main__":
    main()
