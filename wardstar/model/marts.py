"""Denormalized and pre-aggregated data marts for dashboards and notebooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from wardstar.functions.exact import ratio, cents_to_total_money
from wardstar.functions.labels import OUTCOME_KEYWORDS, disposition_contains
from wardstar.model.dimensions import CLINICAL
from wardstar.model.encounters import build_labelled_encounters
from wardstar.model.totals import Totals, get_diagnosis_descriptions
from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import materialize

FLAT_COLUMNS = (
    "record_id",
    "region",
    "facility_name",
    "age_group",
    "gender",
    "race",
    "diagnosis",
    "severity_label",
    "payer_category",
    "type_of_admission",
    "patient_disposition",
    "is_emergency",
    "discharge_year",
    "length_of_stay",
    "total_costs",
)

CUBE_DIMENSIONS = ("region", "discharge_year", "payer_category", "severity_label")


def flat_encounters(staging: DataFrame) -> DataFrame:
    """Return one denormalized row per encounter, with labels from all five dimensions."""
    diagnosis_lookup = SkewAwareLookup(
        materialize(get_diagnosis_descriptions(staging)), CLINICAL.sources
    )
    return diagnosis_lookup.attach(build_labelled_encounters(staging)).selectExpr(
        *FLAT_COLUMNS
    )


def encounter_cube(totals: Totals) -> DataFrame:
    """Aggregate volume, cost, stay and deaths over all 16 grouping sets of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping id: one bit per rolled-up dimension, the first being the most
    significant. It distinguishes subtotals from groups with a null year or payer.
    """
    facility_totals = totals.by(
        *CUBE_DIMENSIONS,
        "facility_name",
        deaths=disposition_contains(OUTCOME_KEYWORDS.death)
    )
    cube = facility_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("cases").alias("encounters"),
        count_distinct("facility_name").alias("facilities"),
        cents_to_total_money(F.sum("cost_cents")).alias("total_costs"),
        ratio("sum(days)", "sum(stays)").alias("avg_los"),
        F.sum("deaths").alias("deaths"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")
