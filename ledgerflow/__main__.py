"""Command line: run the refresh jobs or a report, e.g. under spark-submit.

    spark-submit --py-files ledgerflow.zip ledgerflow/__main__.py full-refresh \\
        --landing s3a://b/landing --store s3a://b/layers
    python -m ledgerflow daily-refresh --manifest /data/ledger_deliveries.parquet \\
        --landing /data/landing --store /data/layers [--day 2024-12-31]
    python -m ledgerflow report contract_report --data /data/ledger [--out /data/reports/contract]

The master and resources come from spark-submit or the environment; ``--master``
sets one for a local run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from ledgerflow.plans import incremental, refresh, reports
from ledgerflow.session import build_session
from ledgerflow.sources.stores import ParquetStore


def _reports() -> dict:
    return {
        name: fn
        for name, fn in vars(reports).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == reports.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[*]")
    sub = parser.add_subparsers(dest="command", required=True)

    full = sub.add_parser("full-refresh", help="rebuild bronze, silver and gold from every file in a folder")
    full.add_argument("--landing", required=True, help="folder (or file) of delivered CSV files")
    full.add_argument("--store", required=True, help="root folder of the versioned layers")

    daily = sub.add_parser("daily-refresh", help="the scheduled run over every file delivered by the end of a day")
    daily.add_argument("--manifest", required=True, help="Parquet table of deliveries (file_name, arrived_at, ...)")
    daily.add_argument("--landing", required=True, help="folder holding the delivered files by name")
    daily.add_argument("--store", required=True)
    daily.add_argument("--day", type=dt.date.fromisoformat, help="the run's day (default: last arrival day)")
    daily.add_argument("--retry-delay", type=float, default=60.0, help="seconds before retrying a failed stage")

    merge = sub.add_parser("incremental", help="merge every not yet applied delivery into pair totals and gold")
    merge.add_argument("--manifest", required=True)
    merge.add_argument("--landing", required=True)
    merge.add_argument("--store", required=True)
    merge.add_argument(
        "--per-merge", type=int, default=1, help="deliveries folded into one rewrite of the pair table (a backlog)"
    )

    report = sub.add_parser("report", help="run one report over a folder of Parquet tables")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--data", required=True, help="folder holding transfers, ledger_lines, ... as Parquet")
    report.add_argument("--out", help="write the result here as Parquet instead of printing it")

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)

    def path_of(name: str) -> str:
        return f"{args.landing.rstrip('/')}/{name}"

    if args.command == "full-refresh":
        result = refresh.full_refresh(spark, args.landing, ParquetStore(args.store))
    elif args.command == "daily-refresh":
        manifest = spark.read.parquet(args.manifest)
        result = refresh.daily_refresh(
            spark, manifest, path_of, ParquetStore(args.store), day=args.day, retry_delay_s=args.retry_delay
        )
    elif args.command == "incremental":
        manifest = spark.read.parquet(args.manifest)
        result = incremental.incremental_gold_upsert(
            spark, manifest, path_of, ParquetStore(args.store), deliveries_per_merge=args.per_merge
        )
    else:
        result = _reports()[args.name](spark, args.data)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return 0
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
