"""Command-line entry point: ``spark-submit featurelake/__main__.py refresh ...``
or ``python -m featurelake refresh ...``.

``refresh`` runs the full bronze, silver and gold refresh from four CSV
exports; ``gold`` rebuilds gold from an existing silver table. The Spark
session comes from the submitting environment (master, memory, and
``spark.checkpoint.dir``, which must name storage every executor can reach).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from featurelake.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="featurelake")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("refresh", help="CSV exports to bronze, silver and gold")
    for name in ("attributes", "financials", "clickstream", "loan_daily"):
        full.add_argument(f"--{name.replace('_', '-')}", required=True, dest=name,
                          help=f"path of the {name} CSV export")
    full.add_argument("--output", required=True, help="root folder of the stored layers")
    full.add_argument("--exact", action="store_true", help="exact instead of sketch quantiles")
    full.add_argument("--as-text", action="store_true",
                      help="accept changed headers and junk in numeric columns")
    full.add_argument("--multi-line", action="store_true", help="accept values that span lines")
    gold = sub.add_parser("gold", help="gold from an existing silver table")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--exact", action="store_true")
    gold.add_argument("--fit-before", default=None, help="fit on snapshots before this date")
    gold.add_argument("--point-in-time", action="store_true",
                      help="never use a first-loan date after the snapshot")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"featurelake-{args.command}").getOrCreate()
    if args.command == "refresh":
        paths = {n: getattr(args, n) for n in ("attributes", "financials", "clickstream",
                                               "loan_daily")}
        jobs.refresh(spark, paths, args.output, exact=args.exact,
                     multi_line=args.multi_line, as_text=args.as_text)
    else:
        jobs.build_gold(spark, args.silver, args.gold, exact=args.exact,
                        fit_before=args.fit_before, point_in_time=args.point_in_time)


if __name__ == "__main__":
    main()
