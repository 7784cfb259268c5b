"""Run a warehouse report from the command line.

    python -m shoptide list
    python -m shoptide run REPORT TABLE_FOLDER OUTPUT [--format parquet|csv|json]

The table folder holds ``<name>.parquet`` for each topic table.  The result
is written to OUTPUT, replacing an earlier result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shoptide.plans.catalog import reports
from shoptide.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoptide", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports")
    run = commands.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    available = reports()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'python -m shoptide list'")
    existing = SparkSession.getActiveSession()
    spark = build_session(f"shoptide-{args.report}")
    result = available[args.report](spark, args.tables)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    writer.save(args.output)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
