"""Command line: run a named query, the warehouse batch, or the ingestion stream.

    python -m tillwise query mart_daily_financials --feeds /data/feeds [--out /data/out/daily --format parquet]
    python -m tillwise batch --feeds /data/feeds --store /data/warehouse --run-id 2025-10-01
    python -m tillwise stream --feeds /data/feeds --manifests /data/landing/manifests --root /data/streams/feeds
"""

from __future__ import annotations

import argparse
import inspect

from tillwise.plans import jobs
from tillwise.session import build_session


def query_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_dir"] and name != "store_for")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillwise")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name", choices=query_names())
    q.add_argument("--feeds", required=True)
    q.add_argument("--out")
    q.add_argument("--format", default="parquet")
    b = sub.add_parser("batch", help="bronze, gate, silver, gold, marts, anomalies, forecast, export, audit")
    b.add_argument("--feeds", required=True)
    b.add_argument("--store", required=True)
    b.add_argument("--run-id", required=True)
    s = sub.add_parser("stream", help="ingest delivery manifests continuously and refresh the marts")
    s.add_argument("--feeds", required=True)
    s.add_argument("--manifests", required=True)
    s.add_argument("--root", required=True)
    s.add_argument("--every", default="3 seconds")
    s.add_argument("--for-seconds", type=float, default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "query":
        df = getattr(jobs, args.name)(spark, args.feeds)
        if args.out:
            df.write.mode("overwrite").format(args.format).save(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "batch":
        from tillwise.plans.batch import warehouse_batch_run
        from tillwise.sources.layers import LayerStore
        warehouse_batch_run(spark, args.feeds, LayerStore(spark, args.store), args.run_id).show(truncate=False)
    else:
        from tillwise.streaming.ingest import BronzeStream, feed_line_source
        from tillwise.streaming.refresh import refresh_after_batch
        stream = BronzeStream(spark, args.root, feed_line_source(spark, args.feeds),
                              after_batch=refresh_after_batch(args.feeds))
        stream.run(args.manifests, processing_time=args.every, timeout_s=args.for_seconds)
        stream.summary().show(truncate=False)


if __name__ == "__main__":
    main()
