"""Command-line interface: `python -m starmart --help`.

Failed jobs and checks that find violations exit with a non-zero status for the scheduler.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.analysis.consistency import ConsistencyAnalysis
from starmart.catalog import discover_queries
from starmart.marts.adhoc import query_store, store_result
from starmart.marts.dashboard import DashboardFilters, select_births
from starmart.marts.publication import register_views, publish_dashboard
from starmart.plans.builds import (
    DeliveryError,
    LoadPaths,
    PrepareTablesFn,
    RawTables,
    load_delivery,
    refresh_warehouse,
    require_valid,
)
from starmart.plans.staging import drop_staging, stored_row_counts
from starmart.plans.state_load import cell_guard, year_guard
from starmart.plans.warehouse import Warehouse, initialize_warehouse
from starmart.quality.audit import audit_constraints
from starmart.quality.validation import input_validation
from starmart.schemas import STAR_TABLES, STATES
from starmart.session import build_session
from starmart.sources.delivery import read_state_list
from starmart.sources.scratch import materialize
from starmart.sources.tables import has_table

GUARDS = {"year": year_guard, "cell": cell_guard}
# Maps each option of the `run` command to the job parameter it sets.
JOB_OPTIONS = {"warehouse": "root", "landing": "landing", "every": "every"}


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=40)


def _report_violations(check_results: DataFrame, args: argparse.Namespace) -> None:
    _output_result(check_results, args)
    if failed_rule_count := check_results.where("violations > 0").count():
        raise SystemExit(f"{failed_rule_count} rules are violated")


def _build_validator(
    spark: SparkSession, args: argparse.Namespace
) -> PrepareTablesFn | None:
    if not args.validate:
        return None
    return lambda raw: require_valid(raw, Warehouse(spark, args.warehouse).read(STATES))


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land, verify, stage and load a publisher's files."""
    paths = LoadPaths(args.delivery, args.landing, args.warehouse)
    warehouse = load_delivery(
        spark, paths, GUARDS[args.guard], args.strict, _build_validator(spark, args)
    )
    _output_result(stored_row_counts(warehouse, STAR_TABLES), args)


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a data directory's raw tables, starting from its star schema tables if present."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in STAR_TABLES:
        if has_table(spark, args.data, table):
            warehouse.starting_from(args.data, table)
    initialize_warehouse(warehouse, read_state_list(spark, args.data))
    refresh_warehouse(
        warehouse,
        RawTables.read(spark, args.data),
        GUARDS[args.guard],
        _build_validator(spark, args),
    )
    _output_result(stored_row_counts(warehouse, STAR_TABLES), args)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a data directory's raw tables against the warehouse's rules."""
    _report_violations(input_validation(spark, args.data), args)


def _consistency(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the two sources and output every result of the consistency analysis."""
    for name, result in ConsistencyAnalysis.read(spark, args.data).outputs().items():
        print(name)
        _output_result(
            result,
            argparse.Namespace(out=args.out and f"{args.out}/{name}", show=args.show),
        )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dashboard's tables, and print the folder that holds each."""
    table_paths = publish_dashboard(Warehouse(spark, args.warehouse))
    if args.database:
        register_views(spark, args.database, table_paths)
    for name, path in table_paths.items():
        print(f"{name:28}{path}")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a warehouse's keys, text lengths and gender domain."""
    _report_violations(
        materialize(audit_constraints(Warehouse(spark, args.warehouse).star())), args
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the star schema and list orphaned directories."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact()
    print(*warehouse.leftovers(), sep="\n")


def _clean_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the staging tables and list orphaned directories."""
    warehouse = Warehouse(spark, args.warehouse)
    drop_staging(warehouse)
    print(*warehouse.leftovers(), sep="\n")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over a warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    result = query_store(warehouse, args.text)
    _output_result(
        store_result(warehouse, args.into, result) if args.into else result, args
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a warehouse's tables with their columns."""
    for table in Warehouse(spark, args.warehouse).tables():
        print(f"{table.name:28}{table.ddl}")


def _select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the births that match the dashboard's filters."""
    filters = DashboardFilters(
        args.states, args.name, args.genders, args.years, args.origins
    )
    _output_result(
        select_births(Warehouse(spark, args.warehouse).star(), filters), args
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job over a data directory, a warehouse or both."""
    if not (args.data or args.warehouse):
        raise SystemExit("give --data, --warehouse or both")
    job = discover_queries()[args.name]
    job_kwargs = {}
    for option, parameter in JOB_OPTIONS.items():
        if value := getattr(args, option):
            if parameter not in inspect.signature(job).parameters:
                raise SystemExit(f"{args.name} takes no --{option}")
            job_kwargs[parameter] = value
    _output_result(job(spark, args.data or args.warehouse, **job_kwargs), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments from a file, one per line.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named jobs.")

    def add_command(
        name: str, handler: Callable, *path_options: str, has_output: bool = True
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        if has_output:
            subparser.add_argument(
                "--out", metavar="FOLDER", help="new folder for the result"
            )
            subparser.add_argument(
                "--show", type=int, default=20, metavar="ROWS", help="rows to print"
            )
        subparser.set_defaults(run=handler)
        return subparser

    load_files = add_command(
        "load-files", _load_files, "delivery", "landing", "warehouse"
    )
    load_files.add_argument(
        "--strict", action="store_true", help="load nothing if a file is bad"
    )
    for load in (
        load_files,
        add_command("load-tables", _load_tables, "data", "warehouse"),
    ):
        load.add_argument(
            "--guard", choices=GUARDS, default="year", help="what counts as loaded"
        )
        load.add_argument(
            "--validate", action="store_true", help="load nothing if a row is bad"
        )
    add_command("validate", _validate, "data")
    add_command("consistency", _consistency, "data")
    publish = add_command("publish", _publish, "warehouse", has_output=False)
    publish.add_argument(
        "--database", help="catalog database that gets a view of each table"
    )
    add_command("audit", _audit, "warehouse")
    add_command("compact", _compact, "warehouse", has_output=False)
    add_command("clean-up", _clean_up, "warehouse", has_output=False)
    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("text")
    sql.add_argument("--into", metavar="TABLE", help="store the result under this name")
    add_command("tables", _tables, "warehouse", has_output=False)
    select = add_command("select", _select, "warehouse")
    for dimension in ("states", "genders", "origins"):
        select.add_argument(f"--{dimension}", nargs="+", metavar="VALUE")
    select.add_argument(
        "--name", metavar="PATTERN", help="regular expression to find in the name"
    )
    select.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    run = add_command("run", _run)
    run.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    run.add_argument("--data", metavar="FOLDER", help="where the input tables are")
    run.add_argument(
        "--warehouse", metavar="FOLDER", help="where the stored tables are"
    )
    run.add_argument(
        "--landing", metavar="FOLDER", help="where the job keeps landed files"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, as in '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_queries().items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except DeliveryError as error:
        raise SystemExit(f"nothing was loaded: {error}") from error
