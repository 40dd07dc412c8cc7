"""Catalog of the standard reports, for jobs that run them together."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardstar.reports import clinical, demographics, market, outcomes, payer

# All fifteen reports can be computed from fact table aggregates at these three grains.
BY_FACILITY = ("region", "facility_name", "payer_category", "patient_disposition")
BY_CONDITION = (
    "diagnosis",
    "severity_label",
    "length_of_stay",
    "has_procedure",
    "patient_disposition",
)
BY_PATIENT = (
    "age_group",
    "gender",
    "race",
    "severity_label",
    "type_of_admission",
    "patient_disposition",
)


@dataclass(frozen=True)
class Report:
    """A report definition, with its input grain and optional encounter count column."""

    group: str
    compute: Callable[..., DataFrame]
    grain: tuple[str, ...]
    count_column: str | None = "total_cases"

    @property
    def name(self) -> str:
        """The name of the report's output table."""
        return self.compute.__name__


REPORTS = (
    Report("market", market.regional_market_leaders, BY_FACILITY, "total_encounters"),
    Report("market", market.regional_cost_bands, BY_FACILITY, "encounters"),
    Report("market", market.regional_market_share, BY_FACILITY, "hospital_volume"),
    Report("clinical", clinical.severity_benchmark, BY_CONDITION),
    Report("clinical", clinical.diagnosis_financial_ranking, BY_CONDITION),
    Report("clinical", clinical.surgical_vs_medical, BY_CONDITION),
    Report("payer", payer.payer_concentration, BY_FACILITY, "total_encounters"),
    Report("payer", payer.payer_cost_variance, BY_FACILITY, None),
    Report("payer", payer.facility_payer_mix, BY_FACILITY),
    Report("demographics", demographics.demographic_outcomes, BY_PATIENT),
    Report("demographics", demographics.severity_adjusted_equity, BY_PATIENT),
    Report("demographics", demographics.admission_outcomes, BY_PATIENT),
    Report("outcomes", outcomes.mortality_by_condition, BY_CONDITION),
    Report("outcomes", outcomes.facility_scorecard, BY_FACILITY),
    Report("outcomes", outcomes.post_acute_transfers, BY_FACILITY),
)

GROUPS = tuple(dict.fromkeys(report.group for report in REPORTS))
