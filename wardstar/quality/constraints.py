"""Star schema constraints. Parquet does not enforce them, so they are audited before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardstar.model.dimensions import (
    DIMENSIONS,
    HOSPITAL,
    REQUIRED_DIMENSIONS,
    Dimension,
)
from wardstar.model.star import Star
from wardstar.operators.together import union_all
from wardstar.schemas import FACT

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
NOT_NULL = "not_null"
FOREIGN_KEY = "foreign_key"


def _count_violations(
    table_name: str, df: DataFrame, count_exprs: dict[tuple[str, str], str]
) -> DataFrame:
    """Evaluate SQL aggregates that count violations and return one row per (rule, column)."""
    structs = ", ".join(
        f"named_struct('table_name', '{table_name}', 'rule', '{rule}', "
        f"'column_name', '{column}', 'violations', coalesce({count_expr}, 0))"
        for (rule, column), count_expr in count_exprs.items()
    )
    return df.selectExpr(f"array({structs}) AS findings").selectExpr("inline(findings)")


def _null_or_duplicate_count_sql(column: str) -> str:
    return f"count(*) - count(DISTINCT {column})"


def _audit_dimension(dimension: Dimension, table: DataFrame) -> DataFrame:
    key = dimension.key_column
    count_exprs = {
        (PRIMARY_KEY, dimension.id_column): _null_or_duplicate_count_sql(
            dimension.id_column
        ),
        (UNIQUE, key): f"count({key}) - count(DISTINCT {key})",
    }
    if dimension == HOSPITAL:
        count_exprs[NOT_NULL, "facility_name"] = "count_if(facility_name IS NULL)"
    return _count_violations(dimension.name, table, count_exprs)


def _audit_foreign_keys(star: Star) -> DataFrame:
    """Count null and orphaned foreign keys in a single scan of the fact table.

    Only the row counts per ID are matched against the dimension IDs.
    """
    id_columns = [dimension.id_column for dimension in DIMENSIONS]
    fact_ids = star.fact.unpivot([], id_columns, "id_column", "id").selectExpr(
        "*", "1L AS fact_rows", "false AS known"
    )
    dimension_ids = union_all(
        table.selectExpr(
            f"'{dim.id_column}' AS id_column",
            f"{dim.id_column} AS id",
            "0L AS fact_rows",
            "true AS known",
        )
        for dim, table in star.dimensions.items()
    )
    id_counts = (
        fact_ids.unionByName(dimension_ids)
        .groupBy("id_column", "id")
        .agg(expr("sum(fact_rows) AS fact_rows"), expr("bool_or(known) AS known"))
    )
    rules = (
        (NOT_NULL, REQUIRED_DIMENSIONS, "id IS NULL"),
        (FOREIGN_KEY, DIMENSIONS, "id IS NOT NULL AND NOT known"),
    )
    count_exprs = {
        (rule, dim.id_column): (
            f"sum(fact_rows) FILTER (WHERE id_column = '{dim.id_column}' AND {violation_sql})"
        )
        for rule, dimensions, violation_sql in rules
        for dim in dimensions
    }
    return _count_violations(FACT, id_counts, count_exprs)


def audit_constraints(star: Star) -> DataFrame:
    """Count primary key, unique, not-null and foreign key violations, including zero counts."""
    primary_key_check = {
        (PRIMARY_KEY, "encounter_id"): _null_or_duplicate_count_sql("encounter_id")
    }
    return union_all(
        [
            *(_audit_dimension(dim, table) for dim, table in star.dimensions.items()),
            _count_violations(FACT, star.fact, primary_key_check),
            _audit_foreign_keys(star),
        ]
    )
