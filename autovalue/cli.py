"""Command line: run the weekly refresh, or some of its jobs, for one run date.

    spark-submit --py-files autovalue.zip autovalue/cli.py \\
        --source s3://bucket/raw --primary s3://bucket/pricing/primary \\
        --replica s3://bucket/pricing/replica --csv s3://bucket/pricing/csv \\
        --as-of 2018-09-17 [--jobs market,fleet]

Inputs are read as ``<source>/<table>.parquet``.  Where ``--source``,
``--primary`` or ``--replica`` is a ``jdbc:`` URL, it names a database instead;
``--db-properties`` is a file of ``key=value`` lines (user, password, driver)
for its connections.  ``--requests`` gives the ad hoc job a header CSV file.  The run prints one line per
published table with its row count.  ``--keep-history`` also keeps the
fleet valuation as a dated snapshot.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date
from autovalue.plans.jobs import JOBS, weekly_refresh
from autovalue.sources.csv import read_requests_csv
from autovalue.sources.tables import JdbcDatabase, ParquetFolder, TableSource
from autovalue.sources.targets import FileTarget, JdbcTarget, Publication, Target


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="autovalue", description="Run the weekly valuation refresh.")
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--primary", required=True, help="folder of the primary published tables")
    parser.add_argument("--replica", action="append", default=[], help="folder of a replica (repeatable)")
    parser.add_argument("--csv", default=None, help="folder for header CSV exports")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(), help="run date, yyyy-mm-dd")
    parser.add_argument("--jobs", default=",".join(JOBS), help=f"comma-separated subset of {','.join(JOBS)}")
    parser.add_argument("--keep-history", action="store_true", help="also keep the fleet valuation per run date")
    parser.add_argument("--requests", default=None, help="header CSV file of requests for the ad hoc job")
    parser.add_argument("--requests-encoding", default="UTF-8", help="encoding of the request file")
    parser.add_argument("--db-properties", default=None, help="file of key=value connection properties")
    return parser.parse_args(argv)


def read_properties(path: str | None) -> dict[str, str]:
    """Connection properties from ``key=value`` lines; blank lines and ``#`` comments are skipped."""
    if path is None:
        return {}
    with open(path, encoding="utf-8") as lines:
        pairs = [line.strip().partition("=") for line in lines if line.strip() and not line.lstrip().startswith("#")]
    return {key.strip(): value.strip() for key, _, value in pairs}


def source_at(place: str, properties: dict[str, str]) -> TableSource:
    return JdbcDatabase(place, properties) if place.startswith("jdbc:") else ParquetFolder(place)


def target_at(place: str, properties: dict[str, str]) -> Target:
    return JdbcTarget(place, properties) if place.startswith("jdbc:") else FileTarget(place)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[tuple[str, int]]:
    args = parse(argv)
    session = spark or SparkSession.builder.appName("autovalue-weekly-refresh").getOrCreate()
    properties = read_properties(args.db_properties)
    publication = Publication(
        primary=target_at(args.primary, properties),
        replicas=tuple(target_at(r, properties) for r in args.replica),
        csv_root=args.csv,
    )
    jobs = tuple(j.strip() for j in args.jobs.split(",") if j.strip())
    requests = read_requests_csv(session, args.requests, encoding=args.requests_encoding) if args.requests else None
    summary = weekly_refresh(session, source_at(args.source, properties), publication, as_date(args.as_of), jobs,
                             keep_history=args.keep_history, requests=requests)
    # The summary has one row per published table (at most seven).
    counts = [(r.table_name, r.rows) for r in summary.collect()]
    for table, rows in counts:
        print(f"{table}\t{rows}")
    return counts


if __name__ == "__main__":
    main()
