"""Standard reports run on a data directory's landed discharges without persisting a star schema."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.model.totals import StagingTotals
from wardstar.reports import clinical, demographics, market, outcomes, payer


def regional_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top hospitals by volume, with mean cost and length of stay."""
    return market.regional_market_leaders(StagingTotals.read(spark, data_dir))


def regional_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hospital as high, mid or low cost relative to its regional peers."""
    return market.regional_cost_bands(StagingTotals.read(spark, data_dir))


def regional_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market share of each region's top ten hospitals by volume."""
    return market.regional_market_share(StagingTotals.read(spark, data_dir))


def severity_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean cost, length of stay, daily cost and procedure rate by severity."""
    return clinical.severity_benchmark(StagingTotals.read(spark, data_dir))


def diagnosis_financial_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty conditions by spend, with their spend and volume ranks."""
    return clinical.diagnosis_financial_ranking(StagingTotals.read(spark, data_dir))


def surgical_vs_medical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases with and without a procedure, including the surgical cost premium."""
    return clinical.surgical_vs_medical(StagingTotals.read(spark, data_dir))


def payer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer category's volume, market share, unit cost and spend."""
    return payer.payer_concentration(StagingTotals.read(spark, data_dir))


def payer_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payer category's mean cost with the overall mean."""
    return payer.payer_cost_variance(StagingTotals.read(spark, data_dir))


def facility_payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer mix of the twenty largest hospitals."""
    return payer.facility_payer_mix(StagingTotals.read(spark, data_dir))


def demographic_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, length of stay, mortality and home discharge rate by age group and gender."""
    return demographics.demographic_outcomes(StagingTotals.read(spark, data_dir))


def severity_adjusted_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each race's mean length of stay with that of all patients at the same severity."""
    return demographics.severity_adjusted_equity(StagingTotals.read(spark, data_dir))


def admission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, mean cost and home discharge rate by admission type."""
    return demographics.admission_outcomes(StagingTotals.read(spark, data_dir))


def mortality_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen conditions with the highest mortality rate."""
    return outcomes.mortality_by_condition(StagingTotals.read(spark, data_dir))


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty high-volume hospitals with the lowest mortality rate."""
    return outcomes.facility_scorecard(StagingTotals.read(spark, data_dir))


def post_acute_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen hospitals that most often discharge to skilled nursing care."""
    return outcomes.post_acute_transfers(StagingTotals.read(spark, data_dir))
