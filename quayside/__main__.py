"""Command line: run a source's ingest or print the run plan (use with spark-submit or python -m).

    python -m quayside ingest --lake hdfs:///lake [--source erp_core ...] [--retry] [--first-load]
    python -m quayside plan --lake hdfs:///lake

``--config`` and ``--log`` adopt existing Parquet datasets as the lake's
control table and run log the first time.
"""

from __future__ import annotations

import argparse
import sys

from quayside.jobs.lake import Lake
from quayside.jobs.orchestrate import ingest_sources
from quayside.plans.batch import ingest_plan
from quayside.session import build_session


def _lake(args) -> Lake:
    spark = build_session("quayside-" + args.command)
    lake = Lake.at(spark, args.lake, target_buckets=args.buckets)
    if args.jdbc_url_template:
        lake.jdbc_url_template = args.jdbc_url_template
    if args.config and not lake.store.exists(lake.config_table):
        lake.store.adopt(lake.config_table, args.config)
    if args.log and not lake.store.exists(lake.log_table):
        lake.store.adopt(lake.log_table, args.log)
    return lake


def main(argv: list[str] | None = None) -> int:
    """Run the command; the exit code is 1 when any table of an ingest failed."""
    parser = argparse.ArgumentParser(prog="quayside")
    parser.add_argument("command", choices=["ingest", "plan"])
    parser.add_argument("--lake", required=True, help="root folder of the lake (tables and landing zone)")
    parser.add_argument("--source", action="append", help="source to ingest (repeatable; all sources when absent)")
    parser.add_argument("--retry", action="store_true", help="reload only the failed tables of a failed batch")
    parser.add_argument("--first-load", action="store_true", help="ignore watermarks and rebuild targets")
    parser.add_argument("--config", help="Parquet control table to adopt when the lake has none")
    parser.add_argument("--log", help="Parquet run log to adopt when the lake has none")
    parser.add_argument("--buckets", type=int, default=None, help="bucket incremental targets by key")
    parser.add_argument("--jdbc-url-template", default=None, help="e.g. jdbc:sqlserver://{url};databaseName={database}")
    args = parser.parse_args(argv)
    lake = _lake(args)
    if args.command == "plan":
        from datetime import datetime, timezone

        now = datetime.now(timezone.utc).replace(tzinfo=None)
        plan = ingest_plan(lake.config(), lake.log(), now, args.first_load, True)
        print("\t".join(plan.columns))
        for row in plan.toLocalIterator():
            print("\t".join("" if v is None else str(v) for v in row))
        return 0
    outcomes = ingest_sources(lake, args.source, first_load=args.first_load, retry_failed=args.retry)
    rows = outcomes.collect()
    for r in rows:
        print(f"{r.source_name}\t{r.table_name}\t{r.status}\t{r.exec_date}\t{r.last_success_exec_date}")
    return 0 if all(r.status == "Success" for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
