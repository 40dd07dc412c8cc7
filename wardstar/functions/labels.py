"""Labelling rules for age bands, severity levels, payer categories and outcomes."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

UNKNOWN = "Unknown"
HIGH_SEVERITY = "High Severity"
LOW_SEVERITY = "Low-Moderate Severity"

# Maps the spelled-out age bands in source extracts to their standard labels.
AGE_LABELS = {
    "0 to 17": "0-17",
    "18 to 29": "18-29",
    "30 to 49": "30-49",
    "50 to 69": "50-69",
    "70 or Older": "70+",
}

# Severity-of-illness codes for each label.
SEVERITY_CODES = {
    HIGH_SEVERITY: ("3", "4"),
    LOW_SEVERITY: ("0", "1", "2"),
}

# Keywords for each payer category. The first matching category takes precedence.
PAYER_KEYWORDS = {
    "Medicare": ("Medicare",),
    "Medicaid": ("Medicaid",),
    "Private": ("Private", "Commercial", "Blue Cross", "Managed Care"),
    "Self-Pay": ("Self",),
    "Government": ("Federal", "State", "Local", "VA", "Corrections"),
}
OTHER_PAYER = "Other"

# Placeholder codes that source extracts use when there was no procedure.
NO_PROCEDURE_CODES = ("", "nan", "NaN", "N/A")


@dataclass(frozen=True)
class OutcomeKeywords:
    """Keywords that identify outcomes in a patient disposition, which can match more than one."""

    death: str = "Expired"
    home: str = "Home"
    nursing: str = "Skilled Nursing"


OUTCOME_KEYWORDS = OutcomeKeywords()


def first_match(rules: Mapping[str, Column], otherwise: Column | str) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule."""
    (label, condition), *rest = rules.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def coalesce_unknown(column: str) -> Column:
    """Replace nulls with `Unknown`, leaving empty strings unchanged."""
    return coalesce(column, lit(UNKNOWN))


def age_label() -> Column:
    """Return the standard age band label. Unmapped values pass through unchanged."""
    age = col("age_group")
    return first_match(
        {label: age == raw_value for raw_value, label in AGE_LABELS.items()}, age
    )


def severity_label() -> Column:
    """Classify severity of illness as high, low-to-moderate or unknown."""
    code = col("apr_severity_of_illness_code")
    return first_match(
        {label: code.isin(*codes) for label, codes in SEVERITY_CODES.items()}, UNKNOWN
    )


def _contains_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(word) for word in words))


def payer_category() -> Column:
    """Classify the primary payer by case-sensitive keyword match; null if the payer is null."""
    payer = col("payment_typology_1")
    rules = {
        category: _contains_any(payer, words)
        for category, words in PAYER_KEYWORDS.items()
    }
    return first_match(rules, when(payer.isNotNull(), OTHER_PAYER))


def is_emergency() -> Column:
    """Check whether the patient came through the emergency department; null if not recorded."""
    return col("emergency_department_indicator") == "Y"


def has_procedure() -> Column:
    """Check whether the procedure code is neither null nor a placeholder."""
    code = col("ccsr_procedure_code")
    return code.isNotNull() & ~code.isin(*NO_PROCEDURE_CODES)


def disposition_contains(words: str, ignore_case: bool = False) -> Column:
    """Check whether the disposition contains the substring `words`; false if it is null.

    `ignore_case` applies to ASCII characters only.
    """
    disposition = col("patient_disposition")
    is_match = (
        disposition.rlike(rf"(?i)\Q{words}\E")
        if ignore_case
        else disposition.contains(words)
    )
    return disposition.isNotNull() & is_match


def exclusive_outcome(words: OutcomeKeywords = OUTCOME_KEYWORDS) -> Column:
    """Map each disposition to exactly one outcome, so a nursing home does not count as home."""
    rules = {
        UNKNOWN: isnull("patient_disposition"),
        "Expired": disposition_contains(words.death, ignore_case=True),
        "Skilled Nursing": disposition_contains(words.nursing, ignore_case=True),
        "Home": disposition_contains(words.home, ignore_case=True),
    }
    return first_match(rules, "Other")
