"""Anomaly scores for prioritising encounters in coding and billing audits."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.operators.grouping import with_large_group_sums
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.together import run_concurrently
from wardstar.sources.scratch import materialize
from wardstar.studies.case_mix import CLINICAL_STRATUM

# Maps peer group keys to the log-scaled measures scored within that group.
MEASURE_PEER_GROUPS = {
    CLINICAL_STRATUM: ("cost", "stay", "daily_cost"),
    ("facility_name",): ("markup",),
}

# Code columns scored by their rarity within the encounter's diagnosis group.
CODE_COLUMNS = {"diagnosis": "ccsr_diagnosis_code", "procedure": "procedure_code"}

# Prior weight, in encounters, for shrinking a peer group's mean and variance to the global values.
PRIOR_CASES = 20

MIN_VARIANCE = 1e-4


def _signed_log(expr: str) -> str:
    """Return SQL for a signed log1p, so zero and negative amounts are kept and score as outliers."""
    return f"signum({expr}) * log1p(abs({expr}))"


def _build_features(encounters: DataFrame) -> DataFrame:
    """Materialize the encounter columns needed for scoring and add the log-scaled measures."""
    projected_df = encounters.selectExpr(
        "record_id",
        "facility_name",
        *CLINICAL_STRATUM,
        "ccsr_diagnosis_code",
        "IF(has_procedure, ccsr_procedure_code, NULL) AS procedure_code",
        "length_of_stay",
        "charge_cents",
        "cost_cents",
    )
    log_cost = _signed_log("cost_cents / 100")
    log_charges = _signed_log("charge_cents / 100")
    log_stay = _signed_log("length_of_stay")
    return materialize(projected_df).selectExpr(
        "*",
        f"{log_cost} AS cost",
        f"{log_stay} AS stay",
        f"{log_cost} - {log_stay} AS daily_cost",
        f"{log_charges} - {log_cost} AS markup",
    )


def _compute_peer_stats(features: DataFrame, peers: tuple[str, ...]) -> SkewAwareLookup:
    """Compute `<measure>_mean` and `<measure>_variance` per peer group, shrunk to global values."""
    measures = MEASURE_PEER_GROUPS[peers]
    moments = {
        f"{name}_{moment}": F.expr(aggregate)
        for name in measures
        for moment, aggregate in (
            ("n", f"count({name})"),
            ("sum", f"coalesce(sum({name}), 0)"),
            ("squares", f"coalesce(sum({name} * {name}), 0)"),
        )
    }
    moments_df = features.groupBy(*peers).agg(
        *(expr.alias(name) for name, expr in moments.items())
    )
    stat_exprs = []
    for name in measures:
        mean, mean_square = (
            f"({name}_{moment} + {PRIOR_CASES} * try_divide(all_{name}_{moment}, all_{name}_n))"
            f" / ({name}_n + {PRIOR_CASES})"
            for moment in ("sum", "squares")
        )
        stat_exprs += [
            f"{mean} AS {name}_mean",
            f"greatest({mean_square} - pow({mean}, 2), {MIN_VARIANCE}) AS {name}_variance",
        ]
    with_totals_df = with_large_group_sums(moments_df, [], "all", *moments)
    return SkewAwareLookup(with_totals_df.selectExpr(*peers, *stat_exprs), peers)


def _compute_rarity_scores(features: DataFrame, name: str) -> SkewAwareLookup:
    """Compute `<name>_score` as ln(highest code count / this code's count) per diagnosis group."""
    keys = ("apr_drg_code", CODE_COLUMNS[name])
    score_expr = (
        f"ln(max(count) OVER (PARTITION BY apr_drg_code) / count) AS {name}_score"
    )
    return SkewAwareLookup(
        materialize(features.groupBy(*keys).count().selectExpr(*keys, score_expr)), keys
    )


def billing_anomaly_scores(encounters: DataFrame) -> DataFrame:
    """Score how unlikely each encounter is relative to a typical encounter in its peer groups.

    Six features each contribute a log-likelihood ratio, 0 for a typical or unknown value: cost,
    stay and daily cost within diagnosis group and severity; charge-to-cost ratio within the
    hospital; and diagnosis and procedure within the diagnosis group. `anomaly_score` is their sum
    and `main_reason` names the largest contributor, so that an auditor knows where to look.
    """
    features = _build_features(encounters)
    lookups = run_concurrently(
        features.sparkSession,
        *(
            partial(_compute_peer_stats, features, peers)
            for peers in MEASURE_PEER_GROUPS
        ),
        *(partial(_compute_rarity_scores, features, name) for name in CODE_COLUMNS),
    )
    enriched_df = features
    for lookup in lookups:
        enriched_df = lookup.attach(enriched_df)

    measures = [name for names in MEASURE_PEER_GROUPS.values() for name in names]
    deviation_exprs = (
        f"coalesce(pow({name} - {name}_mean, 2) / (2 * {name}_variance), 0) AS {name}_score"
        for name in measures
    )
    feature_names = [*measures, *CODE_COLUMNS]
    score_columns = [f"{name}_score" for name in feature_names]
    reason_clauses = " ".join(
        f"WHEN {name}_score THEN '{name}'" for name in feature_names
    )
    return enriched_df.selectExpr("*", *deviation_exprs).selectExpr(
        "record_id",
        "facility_name",
        "apr_drg_code",
        f"{' + '.join(score_columns)} AS anomaly_score",
        f"CASE greatest({', '.join(score_columns)}) {reason_clauses} END AS main_reason",
        *score_columns,
    )
