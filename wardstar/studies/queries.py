"""Entry points that run each study on the staged discharges in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.encounters import build_labelled_encounters, parse_encounters
from wardstar.model.totals import StagingTotals
from wardstar.sources.store import TableStore
from wardstar.sources.tables import DISCHARGES
from wardstar.studies import anomalies, case_mix, equity, estimates, markets, peers


def _read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_encounters(DISCHARGES.read(spark, data_dir))


def exclusive_disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each facility's discharges into mutually exclusive dispositions.

    Nursing home discharges are counted separately from home discharges.
    """
    return case_mix.exclusive_disposition_mix(StagingTotals.read(spark, data_dir))


def risk_adjusted_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's deaths and nursing transfers with those expected for its case mix."""
    return case_mix.risk_adjusted_outcomes(StagingTotals.read(spark, data_dir))


def mortality_funnel_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify facilities whose risk-adjusted mortality is an outlier for their volume."""
    return case_mix.mortality_funnel_limits(StagingTotals.read(spark, data_dir))


def case_mix_adjusted_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facility costs after adjusting for case mix."""
    return case_mix.case_mix_adjusted_cost(StagingTotals.read(spark, data_dir))


def like_for_like_surgical_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of surgery among patients with the same diagnosis, severity and age."""
    return case_mix.like_for_like_surgical_premium(StagingTotals.read(spark, data_dir))


def severity_cost_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose cost differences by severity into length-of-stay and cost-per-day effects."""
    return case_mix.severity_cost_decomposition(StagingTotals.read(spark, data_dir))


def spend_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's year-over-year spend change into volume, case mix and unit cost."""
    return case_mix.spend_growth_decomposition(StagingTotals.read(spark, data_dir))


def case_mix_adjusted_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay gaps by race, adjusted for case mix and then also for facility."""
    return equity.case_mix_adjusted_equity(StagingTotals.read(spark, data_dir))


def equity_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for length-of-stay gaps by race and severity."""
    return equity.equity_gap_intervals(StagingTotals.read(spark, data_dir))


def adjusted_stay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress length of stay on race, controlling for severity, age, admission type and payer."""
    return equity.adjusted_stay_regression(StagingTotals.read(spark, data_dir))


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market concentration and the leader's share and relative cost per region and year."""
    return markets.regional_concentration(StagingTotals.read(spark, data_dir))


def facility_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's volume, mean cost and regional rank, with year-over-year changes."""
    return markets.facility_yearly_trend(StagingTotals.read(spark, data_dir))


def patient_origin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's market share per ZIP area and each area's share of its volume."""
    return markets.patient_origin_shares(StagingTotals.read(spark, data_dir))


def patient_flow_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify markets from patient flows between ZIP areas and facilities."""
    return markets.patient_flow_markets(StagingTotals.read(spark, data_dir))


def facility_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facility IDs linked by renumbering or shared operating certificates."""
    return markets.facility_lineage_groups(DISCHARGES.read(spark, data_dir))


def similar_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's five nearest peers by case mix."""
    return peers.similar_facilities(StagingTotals.read(spark, data_dir))


def facility_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities into six peer groups by case mix."""
    return peers.facility_peer_clusters(StagingTotals.read(spark, data_dir))


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each encounter's anomaly score from diagnosis, procedure, stay, charges and cost."""
    return anomalies.billing_anomaly_scores(_read_encounters(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's cost quantiles in a single pass with bounded rank error."""
    return estimates.approx_cost_quantiles(_read_encounters(spark, data_dir))


def approx_frequent_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of facility, age group and diagnosis group using a sketch."""
    return estimates.approx_frequent_combinations(_read_encounters(spark, data_dir))


def facility_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 50 encounters per facility, with weights."""
    return estimates.facility_audit_sample(_read_encounters(spark, data_dir))


def approx_unique_encounters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch per region and year, then estimate distinct combinations from the sketches."""
    sketches = estimates.combination_sketches(
        parse_encounters(DISCHARGES.read(spark, data_dir))
    )
    saved_sketches = TableStore.at(spark, output).save("combination_sketches", sketches)
    return estimates.estimate_unique_combinations(saved_sketches)
