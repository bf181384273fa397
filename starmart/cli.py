"""Command line: run the warehouse refresh or the delta-feed stream.

    spark-submit --py-files starmart.zip starmart/cli.py refresh \\
        --extracts /shared/extracts --warehouse /shared/warehouse [--resume]
    spark-submit --py-files starmart.zip starmart/cli.py feed-stream \\
        --arrivals /shared/feed-arrivals --out /shared/feed --checkpoint /shared/ckpt
"""

from __future__ import annotations

import argparse

from starmart.plans import warehouse
from starmart.session import build_session
from starmart.sources.catalog import Warehouse
from starmart.streaming import ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the fifteen warehouse tables from CSV extracts")
    refresh.add_argument("--extracts", required=True, help="root holding source_crm/ and source_erp/")
    refresh.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    refresh.add_argument("--namespace", default="starmart")
    refresh.add_argument("--format", default="parquet")
    refresh.add_argument("--resume", action="store_true", help="keep tables completed from the same inputs")
    refresh.add_argument("--parallelism", type=int, default=6)
    refresh.add_argument("--product-buckets", type=int, default=None,
                         help="store silver sales and the product dimension in this many "
                              "buckets of product number")
    stream = sub.add_parser("feed-stream", help="ingest delivered delta-feed files continuously")
    stream.add_argument("--arrivals", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default="1 minute", help="trigger interval")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)

    spark = build_session("starmart-" + args.command)
    if args.command == "refresh":
        wh = Warehouse(args.warehouse, namespace=args.namespace, format=args.format)
        warehouse.run_refresh(spark, args.extracts, wh, resume=args.resume,
                              parallelism=args.parallelism, product_buckets=args.product_buckets)
        warehouse.table_counts(spark, wh).orderBy("layer", "table_name").show(truncate=False)
    else:
        query = ingest.start_ingest(spark, args.arrivals, args.out, args.checkpoint,
                                    max_files_per_trigger=None, available_now=args.once,
                                    processing_time=args.every)
        query.awaitTermination()


if __name__ == "__main__":
    main()
