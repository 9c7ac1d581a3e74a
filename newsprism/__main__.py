"""Command line: run an enrichment job against article, store and resource locations.

    python -m newsprism incremental --articles PATH --store DIR --resources DIR [--quarantine DIR]
    python -m newsprism backfill    --articles PATH --store DIR --resources DIR [--cap N]
    python -m newsprism stream      --articles DIR  --store DIR --resources DIR --checkpoint DIR [--continuous]
    python -m newsprism compact     --store DIR

The Spark session comes from the environment (spark-submit, or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from newsprism.plans import incremental as inc
from newsprism.sources.store import Store
from newsprism.streaming import enrich_stream as stream


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="newsprism")
    ap.add_argument("command", choices=["incremental", "backfill", "stream", "compact"])
    ap.add_argument("--articles")
    ap.add_argument("--store", required=True)
    ap.add_argument("--resources")
    ap.add_argument("--quarantine")
    ap.add_argument("--checkpoint")
    ap.add_argument("--continuous", action="store_true", help="keep the stream running until it is stopped")
    ap.add_argument("--cap", type=int, default=inc.BATCH_CAP)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"newsprism-{args.command}").getOrCreate()
    if args.command == "incremental":
        rows = inc.incremental_enrich(spark, args.articles, args.store, args.resources, args.quarantine)
        print(f"wrote {rows.count()} articles")
    elif args.command == "backfill":
        rows = inc.batched_backfill(spark, args.articles, args.store, args.resources, cap=args.cap)
        print(f"wrote {rows.count()} articles")
    elif args.command == "stream" and args.continuous:
        stream.start_enrichment(spark, args.articles, args.store, args.resources, args.checkpoint).awaitTermination()
    elif args.command == "stream":
        rows = stream.stream_enrich(spark, args.articles, args.store, args.resources, args.checkpoint)
        print(f"stream has written {rows.count()} articles")
    else:
        print(f"snapshot version {Store(spark, args.store).compact()}")


if __name__ == "__main__":
    main()
