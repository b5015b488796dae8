"""Command-line interface to load, build, validate and report on a warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from wattledger import catalog
from wattledger.operators import reports
from wattledger.plans.audit import CheckReport, run_audit, select_checks
from wattledger.plans.backfill import backfill
from wattledger.plans.build import BuildOptions, BuildReport, build, run_deliveries
from wattledger.plans.deletion import withdraw
from wattledger.plans.load import (
    SOURCE_TABLES,
    LoadResult,
    copy_inputs,
    load_delivery,
    load_factor_csv,
    read_deliveries,
)
from wattledger.plans.migrate import migrate
from wattledger.plans.uploads import apply_uploads
from wattledger.quality.suites import FULL_SUITE
from wattledger.runtime.files import HadoopFileSystem
from wattledger.runtime.session import get_session
from wattledger.sources.csv_files import read_csv, write_csv
from wattledger.sources.parquet import read_table, table_path
from wattledger.sources.warehouse import Warehouse

Command = Callable[[Warehouse, argparse.Namespace], int | None]

_DEFAULT_NAME = "energy"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    warehouse = Warehouse(get_session(), args.warehouse, name=args.name)
    if warehouse.names is None:
        warehouse = Warehouse(warehouse.spark, args.warehouse, name=_DEFAULT_NAME)
    return int(args.command(warehouse, args) or 0)


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Initialize a warehouse by copying the Parquet tables from a folder."""
    fs = HadoopFileSystem(warehouse.spark, args.inputs)
    snapshot = warehouse.latest()
    tables = (*SOURCE_TABLES, catalog.FUEL_FACTORS, catalog.GRID_REGIONS)
    found = [table for table in tables if fs.exists(table_path(args.inputs, table))]
    if not found:
        raise SystemExit(f"no input tables in {args.inputs}")
    copy_inputs(
        warehouse, args.inputs, *(table for table in found if not snapshot.has(table))
    )
    for table in found:
        print(f"{table.name}: {'already stored' if snapshot.has(table) else 'copied'}")


def _factors(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the emission factors with those in a CSV file."""
    load_factor_csv(warehouse, args.csv).show(truncate=False)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load one delivery into the source tables. Exits with 1 if it is rejected as stale."""
    deliveries = {
        d.batch_id: d for d in read_deliveries(warehouse.spark, args.deliveries)
    }
    if args.batch_id not in deliveries:
        raise SystemExit(f"no delivery {args.batch_id} in {args.deliveries}")
    result = load_delivery(warehouse, deliveries[args.batch_id])
    _print_load_summary(result)
    return not result.loaded


def _build(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Refresh all tables and run data quality checks. Exits with 1 if a check fails."""
    report = build(warehouse, _get_build_options(args))
    _print_build_report(report)
    return report.failed


def _run(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load, build and run checks for each new delivery. Exits with 1 if a check fails."""
    deliveries = read_deliveries(warehouse.spark, args.deliveries)
    report = run_deliveries(warehouse, deliveries, _get_build_options(args))
    for load_result in report.receipts:
        _print_load_summary(load_result)
    for last_build in report.builds[-1:]:
        _print_build_report(last_build)
    return report.failed


def _check(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run checks on the stored relations without rebuilding. Exits with 1 if a check fails."""
    suite = select_checks(FULL_SUITE, args.relation, args.check)
    report = run_audit(warehouse, suite, args.allowed_percent)
    _print_check_results(report)
    return report.failed


def _upload(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Apply uploaded meter files. Exits with 1 if any is malformed, but still applies the rest."""
    lines = read_table(warehouse.spark, args.inputs, catalog.METER_CSV_LINES)
    results, failed_files = apply_uploads(warehouse, lines)
    results.groupBy("outcome").count().show()
    failed_files.show(truncate=False)
    return not failed_files.isEmpty()


def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Delete readings from the logs and recompute all data derived from them."""
    withdraw(warehouse, args.generation, args.load)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill a date range, optionally with effective-dated emission factors from a CSV file."""
    versions = None
    if args.factor_versions:
        versions = read_csv(
            warehouse.spark, args.factor_versions, catalog.FACTOR_VERSIONS
        )
    backfill(warehouse, args.first, args.last, versions)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Preview a report on the stored marts, or export the full report as CSV."""
    if args.report == "windows":
        report = reports.build_window_report(warehouse.read(catalog.CLEANER_WINDOWS))
    elif args.report == "facilities":
        report = reports.build_facility_report(warehouse.read(catalog.FACILITY_DAILY))
    else:
        names = warehouse.read(catalog.DIM_FACILITIES)
        report = reports.build_named_facility_report(
            warehouse.read(catalog.FACILITY_DAILY), names
        )
    if args.csv:
        write_csv(report, args.csv)
    else:
        report.show(args.rows, truncate=60)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Query the relations by name with SQL, even without a persistent catalog."""
    warehouse.names.renew(warehouse.latest())
    warehouse.spark.sql(args.query).show(args.rows, truncate=60)


def _migrate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Copy the sources via CSV into a second warehouse, build it and reconcile the two."""
    migrate(warehouse, Warehouse(warehouse.spark, args.target), args.csv)


def _get_build_options(args: argparse.Namespace) -> BuildOptions:
    return BuildOptions(
        full_refresh=args.full_refresh,
        totals=True,
        gate=args.gate,
        allowed_percent=args.allowed_percent,
    )


def _print_load_summary(result: LoadResult) -> None:
    print(f"delivery {result.batch_id}: {result.status}")
    for stats in result.lines:
        print(
            f"  {stats.table_name}: {stats.offered_rows} offered, {stats.inserted_rows} inserted,"
            f" {stats.updated_rows} updated, {stats.rows_after} stored"
        )


def _print_build_report(report: BuildReport) -> None:
    for table in sorted(report.blocked | report.skipped, key=lambda table: table.name):
        print(f"{table.name}: {report.status(table)}")
    _print_check_results(report)


def _print_check_results(report: CheckReport) -> None:
    for check in report.failed_checks:
        print(
            f"{check.relation}: {check.check_name}({check.column_name}) found {check.failures}"
        )
    print(f"{len(report.failed_checks)} of {len(report.results)} checks found failures")


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("warehouse", help="folder of the warehouse")
        subparser.add_argument(
            "--name", help="prefix of its namespaces in Spark's catalog"
        )
        return subparser.add_argument

    add_command("init", _init)("inputs", help="folder with <table>.parquet")
    add_command("factors", _factors)("csv", help="headed CSV file")
    add_command("upload", _upload)("inputs", help="folder with meter_csv_lines.parquet")

    add_load_arg = add_command("load", _load)
    add_run_arg = add_command("run", _run)
    add_build_arg = add_command("build", _build)
    add_check_arg = add_command("check", _check)
    for add_arg in (add_load_arg, add_run_arg):
        add_arg("deliveries", help="folder with the three tables of batches")
    for add_arg in (add_build_arg, add_run_arg):
        add_arg(
            "--full-refresh",
            action="store_true",
            help="ignore the grid fact's watermark",
        )
        add_arg(
            "--gate",
            action="store_true",
            help="build nothing downstream of a failed check",
        )
    for add_arg in (add_build_arg, add_run_arg, add_check_arg):
        add_arg(
            "--allowed-percent",
            type=float,
            default=0,
            help="failures that a check lets pass",
        )
    add_load_arg("batch_id", type=int)
    add_check_arg(
        "--relation",
        action="append",
        default=[],
        help="check only this relation; repeatable",
    )
    add_check_arg(
        "--check", action="append", default=[], help="run only this check; repeatable"
    )

    add_arg = add_command("withdraw", _withdraw)
    add_arg("--generation", default="false", help="SQL condition on the generation log")
    add_arg("--load", default="false", help="SQL condition on the meter log")

    add_arg = add_command("backfill", _backfill)
    add_arg("first", type=date.fromisoformat, help="first UTC date")
    add_arg("last", type=date.fromisoformat, help="last UTC date")
    add_arg("--factor-versions", help="headed CSV file")

    add_report_arg = add_command("report", _report)
    add_sql_arg = add_command("sql", _sql)
    add_report_arg("report", choices=["facilities", "named", "windows"])
    add_report_arg("--csv", help="new folder for the whole report")
    add_sql_arg("query", help="such as: SELECT * FROM energy_marts.region_daily")
    for add_arg in (add_report_arg, add_sql_arg):
        add_arg("--rows", type=int, default=20, help="rows to show")

    add_arg = add_command("migrate", _migrate)
    add_arg("target", help="folder of the second warehouse")
    add_arg("csv", help="new folder for the CSV files")
    return parser
