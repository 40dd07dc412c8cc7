"""Run validation reports and analyses against a single warehouse snapshot.

A `TableStore` is pinned to the commit it was opened at, so all reports in a run read the same
snapshot even if a new one is published concurrently. A run's reports are committed atomically.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from wardstar.model.star import Star
from wardstar.model.totals import SharedTotals, StarTotals
from wardstar.operators.together import map_concurrently, union_all
from wardstar.quality import validation
from wardstar.reports.catalog import GROUPS, REPORTS, Report
from wardstar.schemas import STAGING
from wardstar.sources.store import TableFiles, TableStore

# SQL expression for the key metric of each validation report.
HEADLINE_METRICS = {
    "row_counts": "sum(IF(table_name = 'Staging Table', total_rows, -total_rows))",
    "null_foreign_keys": "sum(aggregate(array(*), 0L, (total, nulls) -> total + nulls))",
    "duplicate_business_keys": "sum(count)",
    "encounter_uniqueness": "sum(unique_encounters)",
    "measure_profile": "sum(total_rows)",
    "top_combinations": "sum(encounter_count)",
}


def _validate_choices(
    kind: str, selected: Sequence[str], allowed: Sequence[str]
) -> None:
    unknown = sorted(set(selected) - set(allowed))
    if unknown:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown)}. Choose from {', '.join(allowed)}."
        )


def _read_report(output: TableStore, name: str) -> DataFrame:
    """Read a report into one partition. It is small, so aggregating it is not worth a shuffle."""
    return output.read(name).coalesce(1)


def run_validation(
    warehouse: TableStore,
    output: TableStore,
    names: Sequence[str] = tuple(HEADLINE_METRICS),
) -> DataFrame:
    """Write the validation reports and return the row count and headline metric of each."""
    _validate_choices("report", names, tuple(HEADLINE_METRICS))
    star = Star.read(warehouse)
    checks = {
        "row_counts": lambda: validation.row_counts(warehouse.read(STAGING), star.fact),
        "null_foreign_keys": lambda: validation.null_foreign_keys(star.fact),
        "duplicate_business_keys": lambda: validation.duplicate_business_keys(
            star.dimensions
        ),
        "encounter_uniqueness": lambda: validation.encounter_uniqueness(star.fact),
        "measure_profile": lambda: validation.measure_profile(star.fact),
        "top_combinations": lambda: validation.top_combinations(
            StarTotals(star, complete_only=False)
        ),
    }
    output.commit(
        map_concurrently(
            output.spark, lambda name: output.write(name, checks[name]()), names
        )
    )
    return union_all(
        _read_report(output, name).selectExpr(
            f"'{name}' AS report_name",
            "count(*) AS report_rows",
            f"coalesce({HEADLINE_METRICS[name]}, 0) AS headline",
        )
        for name in names
    )


def run_analyses(
    warehouse: TableStore,
    output: TableStore,
    groups: Sequence[str] = GROUPS,
    settings: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Write the analyses in the selected groups and return the row and case counts of each.

    `settings` overrides thresholds and limits, e.g. `{"facility_scorecard": {"min_cases": 200}}`.
    A report's row order is preserved when its files are read in filename order.
    """
    settings = settings or {}
    _validate_choices("group", groups, GROUPS)
    _validate_choices("report", tuple(settings), [report.name for report in REPORTS])
    reports = [report for report in REPORTS if report.group in groups]
    grains = list(dict.fromkeys(report.grain for report in reports))
    totals = SharedTotals(warehouse.spark, StarTotals(Star.read(warehouse)), grains)

    def write_report(report: Report) -> TableFiles:
        return output.write(
            report.name, report.compute(totals, **settings.get(report.name, {}))
        )

    output.commit(map_concurrently(output.spark, write_report, reports))
    return union_all(
        _read_report(output, report.name).selectExpr(
            f"'{report.name}' AS report_name",
            f"'{report.group}' AS report_group",
            "count(*) AS report_rows",
            f"coalesce(sum({report.count_column or '0L'}), 0) AS cases_covered",
        )
        for report in reports
    )
