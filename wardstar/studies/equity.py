"""Racial disparities in length of stay: adjusted gaps and their statistical uncertainty."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, least, lit, xxhash64

from wardstar.model.totals import Totals
from wardstar.operators.grouping import sum_columns, with_group_sums
from wardstar.operators.least_squares import fit_factors
from wardstar.sources.scratch import materialize
from wardstar.studies.case_mix import CLINICAL_STRATUM

STAY_FACTORS = (
    "race",
    "severity_label",
    "age_group",
    "type_of_admission",
    "payer_category",
)

_REGRESSION_SCHEMA = pa.schema(
    {
        "race": pa.string(),
        "total_cases": pa.int64(),
        "is_reference": pa.bool_(),
        "extra_days": pa.float64(),
        "std_error": pa.float64(),
    }
)

_STAYS_PER_SLICE = 1024


def case_mix_adjusted_equity(totals: Totals, min_cases: int = 100) -> DataFrame:
    """Compute length-of-stay gaps by race: raw, case-mix adjusted and adjusted within facility."""
    facility_stratum = (*CLINICAL_STRATUM, "facility_name")
    cell_totals = totals.by("race", *facility_stratum).where("stays > 0")
    cell_totals = with_group_sums(
        cell_totals, facility_stratum, "local", "stays", "days"
    )
    stratum_totals = cell_totals.groupBy("race", *CLINICAL_STRATUM).agg(
        *sum_columns("stays", "days"),
        expr("sum(days - stays * (local_days / local_stays)) AS local_excess"),
    )
    race_totals = (
        with_group_sums(stratum_totals, CLINICAL_STRATUM, "peer", "stays", "days")
        .groupBy("race")
        .agg(
            *sum_columns("stays", "days", "local_excess"),
            expr("sum(days - stays * (peer_days / peer_stays)) AS clinical_excess"),
        )
    )
    return (
        with_group_sums(race_totals, [], "all", "stays", "days")
        .where(isnotnull("race") & (col("stays") >= min_cases))
        .selectExpr(
            "race",
            "stays AS total_cases",
            "days / stays AS avg_los",
            "days / stays - all_days / all_stays AS raw_gap",
            "clinical_excess / stays AS clinical_gap",
            "local_excess / stays AS within_facility_gap",
        )
    )


def _make_resampler(num_resamples: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build an `applyInPandas` function that bootstraps one slice of a group's stay histogram.

    Resample 0 is the observed data.
    """

    def resample(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("length_of_stay")
        observed = histogram.stays.to_numpy()
        rng = np.random.default_rng(int(histogram.seed.iloc[0]) % 2**64)
        counts = np.vstack(
            [observed, rng.poisson(observed, (num_resamples, len(observed)))]
        )
        return pd.DataFrame(
            {
                "race": histogram.race.iloc[0],
                "severity_label": histogram.severity_label.iloc[0],
                "resample": np.arange(num_resamples + 1),
                "stays": counts.sum(axis=1),
                "days": counts @ histogram.length_of_stay.to_numpy(np.int64),
            }
        )

    return resample


def equity_gap_intervals(
    totals: Totals, min_cases: int = 100, num_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for length-of-stay gaps by race and severity.

    Each gap is relative to all patients of the same severity.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006), which gives each encounter a
    Poisson(1) weight. The weights of a group's n encounters with the same length of stay sum to
    Poisson(n), so resampling only needs the length-of-stay histogram.
    """
    group_keys = ("race", "severity_label")
    resampled = (
        totals.by(*group_keys, "length_of_stay")
        .where("stays > 0")
        .selectExpr(
            *group_keys,
            "length_of_stay",
            "stays",
            f"length_of_stay div {_STAYS_PER_SLICE} AS slice",
        )
        .withColumn("seed", xxhash64(lit(seed), "slice", *group_keys))
        .groupBy(*group_keys, "slice")
        .applyInPandas(
            _make_resampler(num_resamples),
            "race string, severity_label string, resample int, stays long, days long",
        )
        .groupBy(*group_keys, "resample")
        .agg(*sum_columns("stays", "days"))
    )
    gap = expr("try_divide(days, stays) - try_divide(peer_days, peer_stays)")
    with_peers = with_group_sums(
        resampled, ["severity_label", "resample"], "peer", "stays", "days"
    )
    gaps = with_peers.withColumn("gap", gap)
    intervals = gaps.groupBy(*group_keys).agg(
        expr(
            "min_by(struct(stays, peer_stays - stays AS rest, gap), resample) AS observed"
        ),
        expr(
            "percentile(gap, array(0.025, 0.975)) FILTER (WHERE resample > 0) AS bounds"
        ),
    )
    has_min_cases = least("observed.stays", "observed.rest") >= min_cases
    return intervals.where(isnotnull("race") & has_min_cases).selectExpr(
        *group_keys,
        "observed.stays AS total_cases",
        "observed.gap AS los_gap",
        "bounds[0] AS gap_low",
        "bounds[1] AS gap_high",
    )


def adjusted_stay_regression(totals: Totals) -> DataFrame:
    """Estimate length-of-stay differences by race, controlling for the other `STAY_FACTORS`.

    Fits ordinary least squares with classical standard errors, using the most frequent race as
    the reference level. Differences that are not identifiable due to collinearity are null.
    """
    cell_stats = (
        totals.by(*STAY_FACTORS, "length_of_stay")
        .where("stays > 0 AND race IS NOT NULL")
        .selectExpr(
            *STAY_FACTORS,
            "stays AS weight",
            "days AS total",
            "DOUBLE(days) * length_of_stay AS squares",
        )
    )
    fit = fit_factors(materialize(cell_stats), STAY_FACTORS)
    cases_by_race = fit.levels("race")
    ref_race = min(
        cases_by_race, key=lambda race: (-cases_by_race[race], race), default=None
    )
    rows = []
    for race, cases in cases_by_race.items():
        estimate = (
            (0.0, None) if race == ref_race else fit.difference("race", race, ref_race)
        )
        rows.append(
            dict(
                zip(
                    _REGRESSION_SCHEMA.names, (race, cases, race == ref_race, *estimate)
                )
            )
        )
    return cell_stats.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _REGRESSION_SCHEMA)
    )
