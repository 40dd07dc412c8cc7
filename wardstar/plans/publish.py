"""Write-audit-publish for the star schema, replacing all six tables in one atomic commit."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardstar.model.loading import NEXT_ENCOUNTER_ID, write_star
from wardstar.model.star import Star
from wardstar.quality.constraints import UNIQUE, audit_constraints
from wardstar.quality.validation import duplicate_business_keys
from wardstar.schemas import STAGING
from wardstar.sources.store import TableFiles, TableStore
from wardstar.sources.tables import DISCHARGES

DUPLICATE_BUSINESS_KEYS = "shared_business_keys"

logger = logging.getLogger(__name__)


class LoadRefused(Exception):
    """The input or the resulting star schema failed validation. Stored tables are unchanged."""


def enforce_constraints(star: Star) -> dict[str, int]:
    """Raise `LoadRefused` on a primary key, not-null or foreign key violation.

    Duplicate business keys do not affect joins, so they are only logged. Returns the number of
    surplus rows for each dimension that has duplicates.
    """
    violations = audit_constraints(star).filter("violations > 0").collect()
    errors = [
        f"{row.violations} x {row.rule} on {row.table_name}.{row.column_name}"
        for row in violations
        if row.rule != UNIQUE
    ]
    if errors:
        raise LoadRefused(f"The star violates its rules: {'; '.join(errors)}.")
    duplicate_counts = {row.table_name: row.violations for row in violations}
    if duplicate_counts:
        logger.warning(
            "Dimension rows that repeat a business key: %s", duplicate_counts
        )
    return duplicate_counts


def publish_star(
    store: TableStore,
    staging: DataFrame,
    extra_tables: Sequence[TableFiles] = (),
    audit: bool = True,
) -> Star:
    """Replace the store's contents with the star schema built from `staging`, plus `extra_tables`.

    If anything fails before the final commit, readers still see the previous tables. Duplicate
    business keys found by the audit are written to the `DUPLICATE_BUSINESS_KEYS` table.
    """
    result = write_star(staging, store)
    tables = [*extra_tables, *result.dimension_files, result.fact_files]
    duplicate_counts = enforce_constraints(result.star) if audit else {}
    if duplicate_counts:
        tables.append(
            store.write(
                DUPLICATE_BUSINESS_KEYS, duplicate_business_keys(result.star.dimensions)
            )
        )
    store.commit(
        tables, drop=store.tables, notes={NEXT_ENCOUNTER_ID: result.next_encounter_id}
    )
    return Star.read(store)


def publish_discharges(store: TableStore, data_dir: str, audit: bool = True) -> Star:
    """Publish the star schema, using the currently landed discharge files as its staging table."""
    staging_files = store.link(STAGING, DISCHARGES.path(data_dir), DISCHARGES.schema)
    return publish_star(store, store.read_files(staging_files), [staging_files], audit)
