"""Tests for parsing, labels and rounding against hand-computed values and exact arithmetic."""

import hashlib
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import create_input_df, record, collect_rows
from wardstar.functions import labels
from wardstar.functions.exact import exact_sum, rounded_ratio, cents_to_total_money
from wardstar.model.dimensions import ADMISSION, PAYMENT, with_derived_sources
from wardstar.model.encounters import clean_amounts, clean_integers, with_measures

# (raw amount, parsed value, `unreadable` flag). The malformed inputs are synthetic.
AMOUNT_CASES = [
    ("$1,234.50", "1234.5", False),
    ("-$7.005", "-7.005", False),
    ("1$2,,3.4,5$", "123.45", False),
    ("$.50", "0.5", False),
    (" \t12. \r\n", "12", False),
    ("+1.5E-2", "0.015", False),
    ("0.000000005", "0.00000001", False),
    ("0e999", "0", False),
    ("1e-999999999", "0", False),
    ("1" + "0" * 10_000 + "e-10000", "1", False),
    ("5e-9", "0.00000001", False),
    ("9999999999999.99", "9999999999999.99", False),
    ("-9999999999999.994", "-9999999999999.994", False),
    (None, None, False),
    ("", None, False),
    ("$,", None, False),
    ("9999999999999.995", None, True),
    ("10000000000000.00", None, True),
    ("1e999999999", None, True),
    ("  ", None, True),
    ("NaN", None, True),
    ("(5.00)", None, True),
    ("1.2.34", None, True),
    ("1 2", None, True),
    (".", None, True),
    ("12.34\x00", None, True),
    ("\u0661\u0662.34", None, True),
]

# (raw length of stay, parsed value, `unreadable` flag).
LENGTH_OF_STAY_CASES = [
    ("120 +", 120, False),
    ("120+", 120, False),
    ("0", 0, False),
    ("9", 9, False),
    (" 007\t", 7, False),
    ("-1", -1, False),
    ("2147483647", 2**31 - 1, False),
    (None, None, False),
    ("2147483648", None, True),
    ("", None, True),
    ("+", None, True),
    ("3.0", None, True),
    ("3\x01", None, True),
]


def round_half_up(value: Fraction, scale: int) -> Decimal:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def parse_reference_amount(text: str) -> Decimal | None:
    stripped = text.replace("$", "").replace(",", "").strip(" ")
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", stripped)
        or abs(float(stripped)) > 1e14
    ):
        return None
    amount = Decimal(stripped).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    return amount if abs(round_half_up(Fraction(amount), 2)) < 10**13 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_and_rounds_amounts(spark, configured, ansi):
    with configured({"spark.sql.ansi.enabled": ansi}):
        staging = create_input_df(
            spark, [record(total_costs=text) for text, _, _ in AMOUNT_CASES]
        )
        cleaned = collect_rows(clean_amounts(staging), "total_costs", "unreadable")
        rounded = collect_rows(with_measures(staging), "total_costs")
    assert cleaned == [
        (value and Decimal(value), unreadable) for _, value, unreadable in AMOUNT_CASES
    ]
    assert rounded == [
        (value and round_half_up(Fraction(value), 2),) for _, value, _ in AMOUNT_CASES
    ]


def test_parses_length_of_stay(spark):
    staging = create_input_df(
        spark, [record(length_of_stay=text) for text, _, _ in LENGTH_OF_STAY_CASES]
    )
    cleaned = collect_rows(clean_integers(staging), "length_of_stay", "unreadable")
    assert cleaned == [row[1:] for row in LENGTH_OF_STAY_CASES]


def test_trailing_plus_is_only_valid_for_length_of_stay(spark):
    cleaned = clean_integers(
        create_input_df(
            spark, [record(discharge_year="2021+"), record(discharge_year="+2021")]
        )
    )
    assert collect_rows(cleaned, "discharge_year", "unreadable") == [
        (None, True),
        (2021, False),
    ]


def test_total_and_daily_costs_are_exact_for_random_amounts(spark):
    rng = random.Random(1)
    cases = [
        (
            "".join(rng.choices("00112345555789999..,$-e ", k=rng.randint(1, 9))),
            rng.randint(-1, 9),
        )
        for _ in range(5000)
    ]
    expected = []
    for text, stay_days in cases:
        amount = parse_reference_amount(text)
        daily_cost = (
            None
            if amount is None or stay_days <= 0
            else round_half_up(Fraction(amount) / stay_days, 2)
        )
        expected.append(
            (None if amount is None else round_half_up(Fraction(amount), 2), daily_cost)
        )
    staging = create_input_df(
        spark,
        [
            record(total_costs=text, length_of_stay=stay_days)
            for text, stay_days in cases
        ],
    )
    assert (
        collect_rows(with_measures(staging), "total_costs", "cost_per_day") == expected
    )


def test_daily_cost_uses_unrounded_total(spark):
    measures = with_measures(
        create_input_df(spark, [record(total_costs="10.005", length_of_stay=2)])
    )
    assert collect_rows(measures, "total_costs", "cost_per_day") == [
        (Decimal("10.01"), Decimal("5.00"))
    ]


@pytest.mark.parametrize(
    ("label", "column", "expected"),
    [
        (
            labels.age_label,
            "age_group",
            {"0 to 17": "0-17", "70 or Older": "70+", "70 or older": "70 or older"},
        ),
        (
            labels.severity_label,
            "apr_severity_of_illness_code",
            {
                "0": "Low-Moderate Severity",
                "4": "High Severity",
                "5": "Unknown",
                None: "Unknown",
            },
        ),
        (
            labels.payer_category,
            "payment_typology_1",
            {
                "Medicaid Managed Care": "Medicaid",
                "State Self Plan": "Self-Pay",
                "medicare": "Other",
                None: None,
            },
        ),
        (
            labels.has_procedure,
            "ccsr_procedure_code",
            {None: False, "N/A": False, "NAN": True, " ": True},
        ),
        (
            labels.is_emergency,
            "emergency_department_indicator",
            {"Y": True, "y": False, None: None},
        ),
        (
            labels.exclusive_outcome,
            "patient_disposition",
            {
                "Skilled Nursing Home": "Skilled Nursing",
                "EXPIRED at home": "Expired",
                "": "Other",
                None: "Unknown",
            },
        ),
    ],
)
def test_labels(spark, label, column, expected):
    staging = create_input_df(spark, [record(**{column: value}) for value in expected])
    assert (
        dict(collect_rows(staging.select(column, label().alias("label")))) == expected
    )


def test_business_keys_skip_nulls_except_for_payer(spark):
    staging = create_input_df(
        spark,
        [
            record(patient_disposition=None, payment_typology_1=""),
            record(
                patient_disposition="é",
                emergency_department_indicator=None,
                payment_typology_1=None,
            ),
        ],
    )
    keys = with_derived_sources(staging).select(
        ADMISSION.business_key(), PAYMENT.business_key()
    )
    first_admission_key, empty_payer_key, second_admission_key = (
        hashlib.md5(text.encode()).hexdigest()
        for text in ("Emergencyt", "", "Emergencyé")
    )
    assert collect_rows(keys) == [
        (first_admission_key, empty_payer_key),
        (second_admission_key, None),
    ]


def test_ratios_are_rounded_once_with_ties_away_from_zero(spark):
    rng = random.Random(2)
    pairs = [
        (2300, 80),
        (10_000, 2_000_100),
        (-1, 200),
        (1, -200),
        (-1, 1000),
        (10**30 + 1, 10**25),
    ]
    pairs += [
        (rng.randint(-999, 999), rng.choice([-400, -8, 3, 7, 200])) for _ in range(300)
    ]
    decimal_pairs = [(Decimal(n), Decimal(d)) for n, d in [*pairs, (1, 0)]]
    df = spark.createDataFrame(decimal_pairs, "n decimal(38,0), d decimal(38,0)")
    *quotients, div_by_zero_result = (
        value for (value,) in collect_rows(df.select(rounded_ratio("n", "d", 2)))
    )
    assert list(map(repr, quotients)) == [
        repr(float(round_half_up(Fraction(n, d), 2))) for n, d in pairs
    ]
    assert div_by_zero_result is None


def test_sums_stay_exact_beyond_64_bits(spark):
    cents = spark.range(20_000).select((lit(10**15 - 1) - col("id")).alias("cents"))
    expected = Decimal(sum(10**15 - 1 - n for n in range(20_000))).scaleb(-2)
    assert collect_rows(cents.agg(cents_to_total_money(exact_sum("cents")))) == [
        (expected,)
    ]
