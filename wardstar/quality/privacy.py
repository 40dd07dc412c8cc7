"""Re-identification risk metrics for assessing a dataset before release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardstar.functions.exact import ratio
from wardstar.model.totals import StagingTotals

# Patient attributes, besides the hospital, that a neighbour or an employer might know.
QUASI_IDENTIFIERS = (
    "discharge_year",
    "zip_code_3_digits",
    "age_group",
    "gender",
    "race",
    "ethnicity",
)


def small_cell_exposure(totals: StagingTotals, min_cell_size: int = 11) -> DataFrame:
    """Count each hospital's encounters in `QUASI_IDENTIFIERS` groups smaller than `min_cell_size`.

    `unique_encounters` counts groups of size one. `mean_risk` is the mean probability of picking a
    patient's own record from those with matching quasi-identifiers.
    """
    exposed_count_sql = f"sum(IF(cases < {min_cell_size}, cases, 0))"
    return (
        totals.by("facility_name", *QUASI_IDENTIFIERS)
        .groupBy("facility_name")
        .agg(
            expr("sum(cases) AS encounters"),
            expr(f"{exposed_count_sql} AS exposed_encounters"),
            expr("count_if(cases = 1) AS unique_encounters"),
            ratio(f"100 * {exposed_count_sql}", "sum(cases)").alias("exposed_pct"),
            ratio("count(*)", "sum(cases)").alias("mean_risk"),
        )
    )
