"""Load an online shop's extracts into a star schema, and check and analyse it."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.backfill import backfill_by_year
from orderloom.plans.load import LoadReport, load_extract
from orderloom.plans.retry import retry_quarantine
from orderloom.plans.rollback import roll_back
from orderloom.plans.strict import load_strictly
from orderloom.plans.upsert import upsert_extract
from orderloom.registry import discover_jobs
from orderloom.schema import TABLES
from orderloom.session import build_session
from orderloom.sources.extract import Extract
from orderloom.sources.layout import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from orderloom.sources.snapshot import Snapshot
from orderloom.storage.catalog import CatalogWarehouse
from orderloom.storage.compaction import (
    TARGET_FILE_BYTES,
    compact_tables,
    list_replaced_files,
)
from orderloom.storage.database import DatabaseWarehouse
from orderloom.storage.folder import Folder
from orderloom.storage.warehouse import ParquetWarehouse, Warehouse

SOURCE_OPTIONS = {
    "orders": ORDERS,
    "items": ITEMS,
    "payments": PAYMENTS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "reviews": REVIEWS,
}
EXIT_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 3 if a strict load refused its extract."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {job.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    return args.run(spark, args) or 0


def load(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Load an extract's files into a warehouse, creating it if need be."""
    warehouse = _warehouse(spark, args)
    if args.mode == "upsert" and not isinstance(warehouse, ParquetWarehouse):
        raise SystemExit("Only a warehouse of Parquet folders takes upserts")
    extract = _extract(spark, args)
    if args.mode == "backfill":
        for _, report in backfill_by_year(extract, warehouse):
            _print_report(report)
    elif args.mode == "strict":
        outcome = load_strictly(extract, warehouse)
        if not outcome.committed:
            print(
                f"Nothing was loaded. Violations: {outcome.violations}. Their rows are in {outcome.evidence.path}"
            )
            return EXIT_REJECTED
        _print_report(outcome.load)
    else:
        _print_report(
            (upsert_extract if args.mode == "upsert" else load_extract)(
                extract, warehouse, args.load_id
            )
        )
    return None


def retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Offer the orders that a load quarantined again."""
    products = (
        Extract.from_files(spark, {PRODUCTS: args.products}).products
        if args.products
        else None
    )
    _print_report(retry_quarantine(_warehouse(spark, args), args.load_id, products))


def undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take back the latest load of a warehouse of Parquet folders."""
    for table, rows in roll_back(
        ParquetWarehouse(Folder(spark, args.warehouse)), args.load_id
    ).items():
        print(f"  {table.name}: {rows} removed")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a warehouse of Parquet folders, and list the files that are no longer read."""
    location = Folder(spark, args.warehouse)
    compact_tables(location, args.target_mb << 20).show()
    _write_or_show(list_replaced_files(location), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over a warehouse's six tables."""
    _warehouse(spark, args).create_views()
    _write_or_show(spark.sql(args.query), args)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an extract's files to a data folder as typed tables."""
    _extract(spark, args).to_parquet(spark, args.data_dir)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a warehouse's current tables to a data folder."""
    Snapshot(spark, args.data_dir).take(_warehouse(spark, args))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a check, report, model or trial load on a data folder."""
    _write_or_show(discover_jobs()[args.job](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "warehouse", help="the warehouse's folder, which also holds its quarantine"
    )
    kind = warehouse.add_mutually_exclusive_group()
    kind.add_argument(
        "--database",
        help="keep the tables bucketed, in this database of Spark's catalog",
    )
    kind.add_argument("--jdbc-url", help="keep the tables in this relational database")
    warehouse.add_argument(
        "--buckets", type=int, default=1024, help="per table of a new --database (1024)"
    )
    warehouse.add_argument(
        "--jdbc-connections", type=int, default=4, help="how many to use at a time (4)"
    )
    warehouse.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file with the user, password and the like",
    )

    files = argparse.ArgumentParser(add_help=False)
    for option, source in SOURCE_OPTIONS.items():
        form = "JSON lines" if source is REVIEWS else "CSV"
        files.add_argument(
            f"--{option}",
            required=True,
            metavar="PATH",
            help=f"{form}: a file, folder or pattern",
        )
    files.add_argument(
        "--timestamp-format",
        help="Spark's pattern for purchase times that aren't in ISO form",
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder, and show none of it",
    )

    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__, parents=parents, help=function.__doc__
        )
        added.set_defaults(run=function)
        return added

    load_command = command(load, warehouse, files)
    load_command.add_argument(
        "--mode", choices=("insert", "strict", "upsert", "backfill"), default="insert"
    )
    load_command.add_argument(
        "--load-id",
        help="names an insert or upsert, so that its retries share one quarantine",
    )
    retry_command = command(retry, warehouse)
    retry_command.add_argument("load_id")
    retry_command.add_argument(
        "--products", metavar="PATH", help="a late catalogue to merge first"
    )
    undo_command = command(undo)
    undo_command.add_argument("warehouse")
    undo_command.add_argument("load_id")
    compact_command = command(compact, result)
    compact_command.add_argument("warehouse")
    compact_command.add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES >> 20, help="per file (128)"
    )
    command(sql, warehouse, result).add_argument("query")
    command(land, files).add_argument("data_dir")
    command(snapshot, warehouse).add_argument("data_dir")
    run_command = command(run, result)
    run_command.add_argument("job", choices=discover_jobs(), metavar="job")
    run_command.add_argument("data_dir")
    commands.add_parser("jobs", help="List the jobs that `run` takes.")
    return parser


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    folder = Folder(spark, args.warehouse)
    if args.jdbc_url:
        properties = (
            json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
        )
        return DatabaseWarehouse(
            folder, args.jdbc_url, properties, args.jdbc_connections
        )
    if args.database:
        warehouse = CatalogWarehouse(folder, args.database, args.buckets)
        # Without a metastore, every session has to declare the tables over their files anew.
        warehouse.create_tables()
        return warehouse
    return ParquetWarehouse(folder)


def _extract(spark: SparkSession, args: argparse.Namespace) -> Extract:
    paths = {source: getattr(args, option) for option, source in SOURCE_OPTIONS.items()}
    return Extract.from_files(spark, paths, args.timestamp_format)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _print_report(report: LoadReport) -> None:
    print(f"Load {report.load_id}")
    if report.unreadable_records:
        print(f"  {report.unreadable_records} unreadable records were quarantined")
    for table in TABLES:
        inserted = report.inserted[table]
        updated = report.updated[table]
        rejected = report.rejected[table]
        print(
            f"  {table.name}: {inserted} inserted, {updated} updated, {rejected} rejected"
        )
