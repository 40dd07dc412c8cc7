"""Market structure: concentration, trends, patient origin and facility affiliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from wardstar.functions.exact import ratio
from wardstar.model.totals import StagingTotals, Totals, with_prior_year
from wardstar.operators.communities import detect_bipartite_communities
from wardstar.operators.components import components_by_shared_value
from wardstar.operators.grouping import (
    sum_columns,
    with_group_sums,
    with_large_group_sums,
)
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.ranking import with_rank_by_count
from wardstar.sources.scratch import materialize

_MARKET_KEYS = ("region", "discharge_year")
_AREA_COLUMN = "zip_code_3_digits"
_FACILITY_ID_COLUMN = "permanent_facility_id"


def _aggregate_by_facility_year(totals: Totals) -> DataFrame:
    return totals.by(*_MARKET_KEYS, "facility_name").filter(
        "discharge_year IS NOT NULL"
    )


def regional_concentration(totals: Totals) -> DataFrame:
    """Compute market concentration and market leader metrics per region and year.

    `concentration_index` is the Herfindahl-Hirschman index: the sum of squared percentage shares.
    """
    facility_totals = _aggregate_by_facility_year(totals)
    volume_window = Window.partitionBy(*_MARKET_KEYS).orderBy(
        desc("cases"), "facility_name"
    )
    leaders = (
        facility_totals.withColumn("place", row_number().over(volume_window))
        .filter("place <= 2")
        .groupBy(*_MARKET_KEYS)
        .agg(
            expr("min_by(struct(facility_name, cases, cost_cents), place) AS leader"),
            expr("max(cases) FILTER (WHERE place = 2) AS second_cases"),
        )
    )
    market_totals = facility_totals.groupBy(*_MARKET_KEYS).agg(
        *sum_columns("cases", "cost_cents"),
        expr("count(*) AS facilities"),
        expr("sum(pow(cases, 2)) AS squares"),
    )
    cost_ratio = ratio(
        "leader.cost_cents * (cases - leader.cases)",
        "(cost_cents - leader.cost_cents) * leader.cases",
    )
    return market_totals.join(leaders, list(_MARKET_KEYS)).select(
        *_MARKET_KEYS,
        "facilities",
        expr("cases AS encounters"),
        ratio("10000 * squares", "pow(cases, 2)").alias("concentration_index"),
        expr("leader.facility_name AS leader_name"),
        ratio("100 * leader.cases", "cases").alias("leader_share_pct"),
        ratio("leader.cases", "second_cases").alias("leader_to_second"),
        cost_ratio.alias("leader_cost_ratio"),
    )


def facility_yearly_trend(totals: Totals) -> DataFrame:
    """Compute each facility's volume, mean cost and regional rank, with year-over-year changes."""
    yearly_stats = _aggregate_by_facility_year(totals).select(
        *_MARKET_KEYS,
        "facility_name",
        "cases",
        ratio("cost_cents", "100 * cases").alias("mean"),
    )
    ranked = with_rank_by_count(yearly_stats, _MARKET_KEYS, "cases")
    return with_prior_year(
        ranked, ["region", "facility_name"], "cases", "mean", "rank"
    ).select(
        "region",
        "facility_name",
        "discharge_year",
        expr("cases AS encounters"),
        expr("mean AS avg_cost"),
        expr("rank AS regional_rank"),
        ratio("100 * (cases - earlier_cases)", "earlier_cases").alias(
            "volume_growth_pct"
        ),
        ratio("100 * (mean - earlier_mean)", "earlier_mean").alias("cost_growth_pct"),
        expr("earlier_rank - rank AS ranks_gained"),
    )


def _aggregate_patient_flows(totals: StagingTotals) -> DataFrame:
    """Count encounters by patient ZIP area and facility.

    Requires staging totals because the star schema does not store the ZIP area.
    """
    flows = totals.by(_AREA_COLUMN, "facility_name").filter(f"{_AREA_COLUMN} <> ''")
    return flows.select(_AREA_COLUMN, "facility_name", "cases")


def patient_origin_shares(totals: StagingTotals) -> DataFrame:
    """Compute each facility's market share per ZIP area and each area's share of its volume."""
    volume_window = Window.partitionBy("facility_name").orderBy(
        desc("cases"), _AREA_COLUMN
    )
    flows = with_large_group_sums(
        _aggregate_patient_flows(totals), [_AREA_COLUMN], "area", "cases"
    )
    return (
        with_group_sums(flows, ["facility_name"], "facility", "cases")
        .withColumn("running_cases", F.sum("cases").over(volume_window))
        .select(
            _AREA_COLUMN,
            "facility_name",
            expr("cases AS encounters"),
            ratio("100 * cases", "area_cases").alias("area_share_pct"),
            ratio("100 * cases", "facility_cases").alias("facility_share_pct"),
            ratio("100 * running_cases", "facility_cases").alias(
                "cumulative_facility_pct"
            ),
        )
    )


def patient_flow_markets(totals: StagingTotals) -> DataFrame:
    """Identify markets by community detection on patient flows between ZIP areas and facilities.

    Returns one row per `member` (an area or a facility) with its `market`, labelled by one of the
    ZIP areas. `within_market_pct` is the share of the member's encounters within that market.
    """
    flows = detect_bipartite_communities(
        materialize(_aggregate_patient_flows(totals).toDF("a", "b", "weight"))
    )
    endpoints = flows.selectExpr(
        "stack(2, a_community, 'area', a, b_community, 'facility', b)"
        " AS (market, member_type, member)",
        "weight",
        "IF(a_community = b_community, weight, 0) AS inside",
    )
    return endpoints.groupBy("market", "member_type", "member").agg(
        expr("sum(weight) AS encounters"),
        ratio("100 * sum(inside)", "sum(weight)").alias("within_market_pct"),
    )


def facility_lineage_groups(staging: DataFrame) -> DataFrame:
    """Group facility IDs into hospital systems.

    Each system is a connected component of facilities linked by shared operating certificates.
    """
    certificate_col = "operating_certificate_number"
    certificate_counts = materialize(
        staging.filter(f"{_FACILITY_ID_COLUMN} <> ''")
        .groupBy(_FACILITY_ID_COLUMN, certificate_col)
        .count()
    )
    components = components_by_shared_value(
        certificate_counts.filter(f"{certificate_col} <> ''"),
        _FACILITY_ID_COLUMN,
        certificate_col,
    )
    facilities = materialize(
        certificate_counts.groupBy(_FACILITY_ID_COLUMN)
        .agg(F.sum("count").alias("rows"))
        .join(components, _FACILITY_ID_COLUMN, "left")
        .selectExpr(
            _FACILITY_ID_COLUMN,
            f"coalesce(component, {_FACILITY_ID_COLUMN}) AS group_id",
            "rows",
        )
    )
    group_totals = facilities.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("sum(rows) AS group_rows")
    )
    return SkewAwareLookup(group_totals, ["group_id"]).attach(facilities).drop("rows")
