"""Definitions of the five dimensions and their shared builder.

A build first deduplicates staging into *variants*, the distinct combinations of a dimension's raw
source values (stored in the `spellings` column). Labels, hashes and ids are then computed per
variant, not per record.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, md5, stack, struct

from wardstar.functions import labels
from wardstar.functions.keys import business_key, encode_flag
from wardstar.operators.grouping import distinct_with_barrier
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.numbering import assign_ids
from wardstar.sources.scratch import materialize

# Maps each column added by `with_derived_sources` to the staging column it is derived from.
_DERIVED_FROM = {"is_emergency": "emergency_department_indicator"}


@dataclass(frozen=True)
class Dimension:
    """Specification for building a dimension table from staging rows.

    Attributes:
        subject: The entity described, used to name the table and its id and key columns.
        attributes: The table's columns between id and key, with their types.
        sources: The staging columns that determine which member a record belongs to.
        required: The source column that must be present for a record to belong to a member.
        zone_by: The attribute that ids are clustered by, so equal values get nearby ids.
        derive: Returns expressions for the business key and the derived attributes.
        wordings: Descriptive attributes that can vary within a member; the maximum is kept.
        empty_is_missing: Whether an empty string in the required column counts as missing.
    """

    subject: str
    attributes: tuple[str, ...]
    sources: tuple[str, ...]
    required: str
    zone_by: str
    derive: Callable[[], dict[str, Column]]
    wordings: tuple[str, ...] = ()
    empty_is_missing: bool = False

    @property
    def name(self) -> str:
        """The table's name."""
        return f"dim_{self.subject}"

    @property
    def id_column(self) -> str:
        """The name of the surrogate id column, which the fact table references."""
        return f"{self.subject}_id"

    @property
    def key_column(self) -> str:
        """The name of the business key column, which identifies a member across builds."""
        return f"{self.subject}_key"

    @property
    def schema(self) -> str:
        """The table's fixed schema."""
        return ", ".join(
            (f"{self.id_column} int", *self.attributes, f"{self.key_column} string")
        )

    @property
    def spellings_schema(self) -> str:
        """The schema of the variants stored for `id_lookup`, which are hidden from table readers."""
        types = dict(field.split() for field in self.attributes)
        source_fields = ", ".join(
            f"{name} {types.get(name, 'string')}" for name in self.sources
        )
        return f"{self.id_column} int, spellings array<struct<{source_fields}>>"

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return [
            self.id_column,
            *(field.split()[0] for field in self.attributes),
            self.key_column,
        ]

    @property
    def identity(self) -> list[str]:
        """The columns that together uniquely identify a member."""
        return [name for name in self.columns[1:] if name not in self.wordings]

    def without_wordings(self) -> "Dimension":
        """Return a copy that builds the same members and ids without reading long descriptions."""
        attributes = tuple(
            field for field in self.attributes if field.split()[0] in self.identity
        )
        return replace(self, attributes=attributes, wordings=())

    def admits(self) -> Column:
        """Return whether a staging row has this dimension's required value. Never null."""
        present = isnotnull(self.required)
        return (
            present & (col(self.required) != "") if self.empty_is_missing else present
        )

    def business_key(self) -> Column:
        """Return the business key expression for rows produced by `with_derived_sources`."""
        return self.derive()[self.key_column]

    def _spelled_members(
        self, staging: DataFrame, *extra_columns: str, reduced: bool = False
    ) -> DataFrame:
        """Return one row per combination of variant and `extra_columns`, with member attributes."""
        eligible = with_derived_sources(staging.filter(self.admits()))
        variants = (
            eligible
            if reduced
            else distinct_with_barrier(eligible, *self.sources, *extra_columns)
        )
        return variants.withColumns(
            {**self.derive(), "spelling": struct(*self.sources)}
        )

    def members(
        self, staging: DataFrame, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the distinct member identities in each group defined by `group_columns`."""
        variants = self._spelled_members(staging, *group_columns)
        return variants.selectExpr(*group_columns, *self.identity).distinct()

    def build(
        self,
        staging: DataFrame,
        existing: DataFrame | None = None,
        reduced: bool = False,
    ) -> DataFrame:
        """Build the dimension's `columns`, plus each member's staging variants as `spellings`.

        A member has only a few variants. Rows of an `existing` table are retained with their ids.
        Pass `reduced=True` for the output of `reduce_to_distinct_variants` to avoid a shuffle.
        """
        variants = self._spelled_members(staging, *self.wordings, reduced=reduced)
        agg_columns = self.wordings
        if existing is not None:
            variants = variants.unionByName(existing, allowMissingColumns=True)
            agg_columns = (self.id_column, *agg_columns)
        members = variants.groupBy(*self.identity).agg(
            expr("collect_set(spelling) AS spellings"),
            *(expr(f"max({name}) AS {name}") for name in agg_columns),
        )
        members_with_ids = assign_ids(
            members, self.id_column, self.identity, self.zone_by
        )
        return members_with_ids.selectExpr(*self.columns, "spellings")

    def id_lookup(self, dimension_df: DataFrame) -> SkewAwareLookup:
        """Create a variant-to-id lookup from the stored result of `build`.

        Joining on the variant avoids hashing every record, and prevents a business key collision
        from duplicating records or assigning them another member's id.
        """
        return SkewAwareLookup(
            dimension_df.selectExpr("inline(spellings)", self.id_column), self.sources
        )


def with_derived_sources(staging: DataFrame) -> DataFrame:
    """Add `is_emergency`, the only dimension source column that is not raw text."""
    return staging.withColumn("is_emergency", labels.is_emergency())


def reduce_to_distinct_variants(
    staging: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Materialize the distinct variants of the given dimensions in a single scan of staging.

    The result is small but yields the same members as staging. Each row holds one variant of one
    dimension. Its other columns are null, so every other dimension filters it out. The dimensions
    must have no `wordings` and must not share source columns.
    """
    source_columns = [
        [_DERIVED_FROM.get(name, name) for name in dimension.sources]
        for dimension in dimensions
    ]
    width = max(map(len, source_columns))
    stack_args, select_exprs = [], []
    for dimension_index, names in enumerate(source_columns):
        stack_args += [lit(dimension_index), *names, *[lit("")] * (width - len(names))]
        select_exprs += [
            f"IF(col0 = {dimension_index}, col{position}, NULL) AS {name}"
            for position, name in enumerate(names, start=1)
        ]
    variants = staging.select(stack(lit(len(source_columns)), *stack_args)).distinct()
    return materialize(variants).selectExpr(*select_exprs)


@cache
def _hospital_columns() -> dict[str, Column]:
    optional_columns = (
        "permanent_facility_id",
        "hospital_county",
        "hospital_service_area",
    )
    filled_columns = {name: labels.coalesce_unknown(name) for name in optional_columns}
    return {**filled_columns, "hospital_key": business_key(*HOSPITAL.sources)}


@cache
def _patient_columns() -> dict[str, Column]:
    return {
        "age_group": labels.age_label(),
        "patient_key": business_key(*PATIENT.sources),
    }


@cache
def _clinical_columns() -> dict[str, Column]:
    return {
        "apr_severity_code": col("apr_severity_of_illness_code"),
        "severity_label": labels.severity_label(),
        "clinical_key": business_key(*CLINICAL.sources),
    }


@cache
def _payment_columns() -> dict[str, Column]:
    return {
        "payment_typology": col("payment_typology_1"),
        "payer_category": labels.payer_category(),
        "payment_key": md5("payment_typology_1"),
    }


@cache
def _admission_columns() -> dict[str, Column]:
    emergency_flag = encode_flag(col("is_emergency"))
    return {
        "admission_key": business_key(
            "type_of_admission", "patient_disposition", emergency_flag
        )
    }


HOSPITAL = Dimension(
    subject="hospital",
    attributes=(
        "permanent_facility_id string",
        "facility_name string",
        "hospital_county string",
        "hospital_service_area string",
    ),
    sources=(
        "permanent_facility_id",
        "facility_name",
        "hospital_county",
        "hospital_service_area",
    ),
    required="facility_name",
    zone_by="facility_name",
    derive=_hospital_columns,
    empty_is_missing=True,
)

# Each member is a demographic group, not an individual, because the records are de-identified.
PATIENT = Dimension(
    subject="patient",
    attributes=("age_group string", "gender string", "race string", "ethnicity string"),
    sources=("age_group", "gender", "race", "ethnicity"),
    required="age_group",
    zone_by="age_group",
    derive=_patient_columns,
)

CLINICAL = Dimension(
    subject="clinical",
    attributes=(
        "apr_drg_code string",
        "ccsr_diagnosis_code string",
        "apr_severity_code string",
        "ccsr_diagnosis_description string",
        "apr_drg_description string",
        "severity_label string",
    ),
    sources=("apr_drg_code", "ccsr_diagnosis_code", "apr_severity_of_illness_code"),
    required="apr_drg_code",
    zone_by="apr_drg_code",
    derive=_clinical_columns,
    wordings=("ccsr_diagnosis_description", "apr_drg_description"),
)

PAYMENT = Dimension(
    subject="payment",
    attributes=("payment_typology string", "payer_category string"),
    sources=("payment_typology_1",),
    required="payment_typology_1",
    zone_by="payment_typology",
    derive=_payment_columns,
)

ADMISSION = Dimension(
    subject="admission",
    attributes=(
        "type_of_admission string",
        "patient_disposition string",
        "is_emergency boolean",
    ),
    sources=("type_of_admission", "patient_disposition", "is_emergency"),
    required="type_of_admission",
    zone_by="type_of_admission",
    derive=_admission_columns,
)

DIMENSIONS = (HOSPITAL, PATIENT, CLINICAL, PAYMENT, ADMISSION)

# The payer is optional, but every encounter must reference a member of each of these dimensions.
REQUIRED_DIMENSIONS = (HOSPITAL, PATIENT, CLINICAL, ADMISSION)
