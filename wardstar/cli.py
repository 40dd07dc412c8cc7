"""The command line: build a warehouse, validate it, analyse it and query it."""

import argparse
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.star import Star
from wardstar.plans.build import build_warehouse, run_end_to_end
from wardstar.plans.corrections import merge_changes
from wardstar.plans.deliveries import append_extracts
from wardstar.plans.publish import LoadRefused, publish_discharges
from wardstar.plans.reporting import run_analyses, run_validation
from wardstar.plans.restart import get_build_progress, resume_build
from wardstar.plans.upkeep import compact_fact
from wardstar.quality.constraints import audit_constraints
from wardstar.quality.validation import regional_control_totals
from wardstar.registry import all_queries
from wardstar.reports.catalog import GROUPS
from wardstar.session import get_spark_session
from wardstar.sources.store import MissingTable, TableStore
from wardstar.sources.tables import CHANGES, DISCHARGES, EXTRACT_FILES, EXTRACT_LINES

logger = logging.getLogger(__name__)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the warehouse from CSV extracts with one record per line."""
    return build_warehouse(spark, args.csv, args.warehouse, args.strict)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a full CSV export, build and validate the star, and run every analysis."""
    return run_end_to_end(spark, args.csv, args.warehouse, args.validate, args.strict)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the star with one built from the landed discharges."""
    return regional_control_totals(
        publish_discharges(TableStore(spark, args.warehouse), args.data)
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build from the landed discharges in stages, going on from where an earlier run stopped."""
    store = TableStore(spark, args.warehouse)
    resume_build(store, DISCHARGES.read(spark, args.data))
    return get_build_progress(store)


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the landed extracts that are not loaded yet."""
    store = TableStore(spark, args.warehouse)
    files = EXTRACT_FILES.read(spark, args.data)
    lines = EXTRACT_LINES.read(spark, args.data)
    append_extracts(store, files, lines)
    return regional_control_totals(Star.read(store))


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the landed change feed into the fact."""
    store = TableStore(spark, args.warehouse)
    merge_changes(store, CHANGES.read(spark, args.data))
    if args.fold:
        compact_fact(store)
    return regional_control_totals(Star.read(store))


def _open_stores(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[TableStore, TableStore]:
    warehouse = TableStore(spark, args.warehouse)
    return warehouse, TableStore(spark, args.output) if args.output else warehouse


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the six validation reports."""
    return run_validation(*_open_stores(spark, args))


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count violations of the star's key and not-null rules."""
    return audit_constraints(Star.read(TableStore(spark, args.warehouse)))


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the analyses of all groups, or of the chosen ones."""
    settings = defaultdict(dict)
    for report, parameter, value in args.set:
        settings[report][parameter] = value
    return run_analyses(*_open_stores(spark, args), args.group or GROUPS, settings)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL against the star, its staging table and any stored report."""
    store = TableStore(spark, args.warehouse)
    for name in store.tables:
        store.read(name).createOrReplaceTempView(name)
    Star.read(store).create_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the library's queries on the landed tables."""
    query = all_queries()[args.name]
    if "output" in signature(query).parameters:
        return query(spark, args.data, args.output)
    result = query(spark, args.data)
    if args.output is None:
        return result
    store = TableStore(spark, args.output)
    store.save(args.name, result)
    return store.read_in_order(args.name)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stored table or report."""
    return TableStore(spark, args.warehouse).read_in_order(args.table)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no current table uses."""
    for folder in TableStore(spark, args.warehouse).unused_folders():
        print(folder)


def _setting(text: str) -> tuple[str, str, int]:
    parts = re.fullmatch(r"(\w+)\.(\w+)=(\d+)", text)
    if parts is None:
        raise argparse.ArgumentTypeError(
            "expected the form facility_scorecard.min_cases=200"
        )
    return parts[1], parts[2], int(parts[3])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    meanings = {
        "csv": "a CSV file, or a folder of them",
        "data": "the folder with the landed Parquet tables",
        "warehouse": "the folder of the stored tables",
        "statement": "a Spark SQL query",
        "table": "its name, such as dim_payment or facility_scorecard",
    }

    def command(job, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in arguments:
            added.add_argument(name, help=meanings[name])
        added.add_argument(
            "--rows", type=int, default=100, help="how many result rows to print"
        )
        return added

    build = command(_build, "csv", "warehouse")
    run = command(_run, "csv", "warehouse")
    for load in (build, run):
        load.add_argument(
            "--strict", action="store_true", help="refuse input with any fault"
        )
    run.add_argument(
        "--no-validate", dest="validate", action="store_false", help="skip validation"
    )

    command(_publish, "data", "warehouse")
    command(_resume, "data", "warehouse")
    command(_append, "data", "warehouse")
    merge = command(_merge, "data", "warehouse")
    merge.add_argument(
        "--fold", action="store_true", help="then lay the whole fact out anew"
    )

    validate = command(_validate, "warehouse")
    analyse = command(_analyse, "warehouse")
    for reporting in (validate, analyse):
        reporting.add_argument(
            "--output", help="store the reports here, not in the warehouse"
        )
    analyse.add_argument(
        "--group", action="append", choices=GROUPS, help="may be repeated"
    )
    analyse.add_argument(
        "--set",
        action="append",
        type=_setting,
        default=[],
        metavar="REPORT.PARAMETER=N",
    )

    query = command(_query, "data")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--output", help="store its tables and any progress here")

    command(_audit, "warehouse")
    command(_sql, "warehouse", "statement")
    command(_show, "warehouse", "table")
    command(_unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result. Returns the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = args.job(get_spark_session(), args)
    except (LoadRefused, MissingTable) as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0
