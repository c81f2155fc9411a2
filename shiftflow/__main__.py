"""Command line for the main jobs.

    python -m shiftflow snapshot STORE [--as-of DATE]
    python -m shiftflow backfill STORE FROM TO
    python -m shiftflow ingest LANDING STORE [--as-of DATE]
    python -m shiftflow load STORE HOST... [--as-of DATE]

``STORE`` is a folder of tables (``<table>.parquet``). ``ingest`` reads the
fetch log ``LANDING/feed_pages.parquet``, appends accepted rows and the KPI
snapshot to ``STORE``; ``load`` fetches the feeds at the given hosts (``http://...``) and
loads them in the same run. Both need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from shiftflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shiftflow")
    sub = parser.add_subparsers(dest="command", required=True)
    snap = sub.add_parser("snapshot", help="the six KPIs as of a date")
    snap.add_argument("store")
    snap.add_argument("--as-of", default=dt.date.today().isoformat())
    back = sub.add_parser("backfill", help="the KPI snapshot for every day of a range")
    back.add_argument("store")
    back.add_argument("from_date")
    back.add_argument("to_date")
    ingest = sub.add_parser("ingest", help="load the paged feed's fetch log into the store")
    ingest.add_argument("landing")
    ingest.add_argument("store")
    ingest.add_argument("--as-of", default=dt.date.today().isoformat())
    load = sub.add_parser("load", help="fetch live feeds and load them into the store")
    load.add_argument("store")
    load.add_argument("hosts", nargs="+")
    load.add_argument("--as-of")
    load.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                      help="an option of the paged reader, such as timeout=10")
    args = parser.parse_args(argv)

    spark = build_session(f"shiftflow-{args.command}")
    from shiftflow.sources.tables import TableStore, read_table, read_tables
    if args.command == "snapshot":
        from shiftflow.operators.kpis import kpi_snapshot
        result = kpi_snapshot(read_tables(spark, args.store), args.as_of)
    elif args.command == "backfill":
        from shiftflow.plans.kpi_jobs import daily_backfill
        result = daily_backfill(read_tables(spark, args.store), args.from_date, args.to_date)
    elif args.command == "load":
        from shiftflow.plans.live_load import fetch_feeds, load_live_feeds
        options = dict(option.split("=", 1) for option in args.option)
        result = load_live_feeds(fetch_feeds(spark, args.hosts, **options), TableStore(spark, args.store), args.as_of)
    else:
        from shiftflow.plans.ingest import ingest_feed
        result = ingest_feed(spark, read_table(spark, args.landing, "feed_pages"),
                             TableStore(spark, args.store), args.as_of)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
