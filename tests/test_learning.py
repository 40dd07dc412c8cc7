"""Tests that each model outperforms a simple baseline on the held-out year."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_results_equal,
    load_encounters,
    create_input_df,
    write_input_rows,
    record,
    make_records,
    collect_rows,
    run_sql,
)
from wardstar.crosscheck import load_sql_statements
from wardstar.learning import linear, queries
from wardstar.learning.linear import FactorModel, fit_model
from wardstar.learning.models import COST_TASK, MORTALITY_TASK, LENGTH_OF_STAY_TASK
from wardstar.model.encounters import build_labelled_encounters
from wardstar.operators.factors import limit_levels
from wardstar.sources.store import TableStore
from wardstar.sources.tables import DISCHARGES


@pytest.fixture(scope="module")
def encounters(sample_data):
    return load_encounters(
        sample_data,
        "record_id, year, severity_label, stay, lower(patient_disposition) AS disposition,"
        " died AS death, cost::DOUBLE AS cost, charges::DOUBLE AS charges",
    )


def collect_model_effects(model: FactorModel) -> pd.DataFrame:
    return (
        model.effects.toArrow().to_pandas().set_index(["factor", "value"]).sort_index()
    )


def split(predictions_df, eligible: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Assert that exactly the eligible rows were scored; return the training and held-out sets."""
    scored = predictions_df.toArrow().to_pandas()
    assert sorted(scored.record_id) == sorted(
        eligible.record_id
    ) and scored.notna().all(axis=None)
    scored = scored.merge(eligible, on="record_id")
    assert scored.held_out.equals(scored.year == scored.year.max())
    return scored[~scored.held_out], scored[scored.held_out]


def test_mortality_model_is_calibrated_and_beats_severity_baseline(
    spark, sample_data, encounters
):
    training, held_out = split(
        queries.mortality_risk_model(spark, sample_data), encounters
    )

    def log_loss(risk: pd.Series) -> float:
        return -np.log(np.where(held_out.died, risk, 1 - risk)).mean()

    assert (training.died == training.death).all()
    assert training.risk.between(0, 1, inclusive="neither").all()
    assert training.risk.mean() == pytest.approx(training.died.mean(), rel=0.02)
    baseline_risk = held_out.severity_label.map(
        training.groupby("severity_label").died.mean()
    )
    assert log_loss(held_out.risk) < 0.97 * log_loss(baseline_risk)


def test_destination_model_beats_severity_baseline(spark, sample_data, encounters):
    survivors = encounters[~encounters.disposition.str.contains("expired", na=True)]
    training, held_out = split(
        queries.discharge_destination_model(spark, sample_data), survivors
    )
    class_probs = held_out[["p_nursing", "p_home", "p_other"]].to_numpy()
    labels = np.select(
        [
            held_out.disposition.str.contains(text)
            for text in ("skilled nursing", "home")
        ],
        [0, 1],
        2,
    )

    assert (
        np.array(["Skilled Nursing", "Home", "Other"])[labels] == held_out.destination
    ).all()
    assert (class_probs > 0).all() and np.allclose(
        class_probs.sum(axis=1), 1, rtol=1e-9
    )
    class_frequencies = training.groupby("severity_label").destination.value_counts(
        normalize=True
    )
    baseline_probs = class_frequencies[
        list(zip(held_out.severity_label, held_out.destination))
    ]
    model_probs = class_probs[np.arange(len(labels)), labels]
    assert -np.log(model_probs).mean() < 0.97 * -np.log(baseline_probs).mean()


def test_stay_model_beats_severity_baseline_and_predictions_match_after_reload(
    spark, sample_data, encounters, tmp_path
):
    predictions_df = queries.stay_model(spark, sample_data, str(tmp_path))
    training, held_out = split(predictions_df, encounters[encounters.stay > 0])
    baseline_stay = held_out.severity_label.map(
        training.groupby("severity_label").stay.median()
    )
    mae = (held_out.predicted_stay - held_out.stay).abs().mean()
    assert mae < 0.95 * (baseline_stay - held_out.stay).abs().mean()

    reloaded_model = FactorModel.load(
        TableStore(spark, tmp_path), LENGTH_OF_STAY_TASK.name
    )
    encounters_df = build_labelled_encounters(
        DISCHARGES.read(spark, sample_data)
    ).where("length_of_stay > 0")
    assert_results_equal(
        LENGTH_OF_STAY_TASK.predict(reloaded_model, encounters_df, "record_id"),
        predictions_df.select("record_id", "predicted_stay"),
    )


def test_cost_model_beats_ratio_baseline_and_imputes_all_missing_costs(
    spark, sample_data, encounters
):
    estimates = queries.missing_cost_model(spark, sample_data).toArrow().to_pandas()
    labelled = encounters[(encounters.cost > 0) & (encounters.charges > 0)]
    training, latest = (
        labelled[(labelled.year == labelled.year.max()) == is_latest]
        for is_latest in (False, True)
    )
    held_out = estimates[estimates.role == "held_out"].merge(
        latest, on="record_id", how="outer"
    )
    baseline_cost = held_out.charges * training.cost.sum() / training.charges.sum()

    assert (held_out.total_costs.astype(float) == held_out.cost).all()
    mae = (held_out.predicted_cost - held_out.cost).abs().mean()
    assert mae < 0.9 * (baseline_cost - held_out.cost).abs().mean()
    assert (estimates.predicted_cost > 0).all() and np.isfinite(
        estimates.predicted_cost
    ).all()
    missing_cost_records = run_sql(
        f"SELECT record_id FROM ({load_sql_statements()['typed_discharges']})"
        " WHERE cost IS NULL AND charges > 0 AND facility_name <> ''"
        " AND age_group || apr_drg_code || type_of_admission IS NOT NULL",
        sample_data,
    )
    assert sorted(estimates.record_id[estimates.role == "missing"]) == sorted(
        missing_cost_records["record_id"].to_pylist()
    )


def test_logistic_fit_reaches_penalised_optimum_regardless_of_partitioning(
    spark, small_data
):
    encounters_df = build_labelled_encounters(DISCHARGES.read(spark, small_data))
    encounters_df = encounters_df.withColumn(
        "died", encounters_df.patient_disposition.eqNullSafe("Expired")
    )
    model, is_held_out = MORTALITY_TASK.train(encounters_df)
    repartitioned_model, _ = MORTALITY_TASK.train(encounters_df.repartition(5))
    pd.testing.assert_frame_equal(
        collect_model_effects(model),
        collect_model_effects(repartitioned_model),
        rtol=0,
        atol=1e-10,
    )

    scored = MORTALITY_TASK.predict(
        model, encounters_df.where(~is_held_out), "apr_drg_code", "died"
    ).toPandas()
    gradient = (scored.died - scored.risk).groupby(scored.apr_drg_code).sum()
    effects = collect_model_effects(model).loc["apr_drg_code"].death
    assert np.allclose(
        gradient, MORTALITY_TASK.penalty * effects[gradient.index], atol=1e-4
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    training_rows = [
        *make_records(30, length_of_stay=2),
        *make_records(30, length_of_stay=8, apr_drg_code="202", discharge_year=None),
    ]
    held_out_sets = (
        [record(discharge_year=2023)],
        make_records(50, discharge_year=2023, length_of_stay=99, facility_name="New"),
    )
    first_model, second_model = (
        LENGTH_OF_STAY_TASK.train(
            build_labelled_encounters(
                create_input_df(spark, training_rows + held_out_rows)
            )
        )[0]
        for held_out_rows in held_out_sets
    )
    pd.testing.assert_frame_equal(
        collect_model_effects(first_model), collect_model_effects(second_model)
    )


def test_high_cardinality_factor_gets_one_effect_per_level(spark):
    encounters_df = spark.range(6000 * 21).selectExpr(
        "concat('Site ', id % 6000) AS facility_name",
        "IF(id % 2 = 0, 2, 20) AS length_of_stay",
        "IF(id < 6000, 2023, 2022) AS discharge_year",
        "'101' AS apr_drg_code",
        "'2' AS apr_severity_code",
        "'70+' AS age_group",
    )
    model, is_held_out = LENGTH_OF_STAY_TASK.train(encounters_df)
    predictions = collect_rows(
        LENGTH_OF_STAY_TASK.predict(
            model, encounters_df.where(is_held_out), "length_of_stay"
        )
    )
    geometric_mean = np.sqrt(2 * 20)
    shrinkage_factor = 20 / (20 + LENGTH_OF_STAY_TASK.penalty)
    expected = [
        geometric_mean * (stay / geometric_mean) ** shrinkage_factor
        for stay, _ in predictions
    ]
    assert len(predictions) == 6000
    assert [days for _, days in predictions] == pytest.approx(expected, rel=1e-3)


def test_high_cardinality_facility_names_and_ids_are_fitted_in_one_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(
        linear._Fit, "converged", lambda fit: pytest.fail("Took further passes.")
    )
    cells_df = spark.range(3000).selectExpr(
        "concat('Site ', id) AS facility_name",
        "STRING(nullif(id, 7)) AS permanent_facility_id",
        "STRING(id % 8) AS region",
        "explode(array('Medicare', 'Private')) AS payer_category",
        "100 + 1000000 div (id + 1) AS y_count",
        "pmod(hash(id), 100) / -50 AS mean",
    )
    cells_df = cells_df.selectExpr("*", "y_count * mean AS y_sum")
    model = fit_model(
        cells_df, COST_TASK.factors, ["y"], COST_TASK.penalty, logistic=False
    )

    scored = model.score(cells_df, COST_TASK.factors).toPandas()
    effects = collect_model_effects(model).y
    for factor in COST_TASK.factors:
        gradient = (
            (scored.y_sum - scored.y_count * scored.y).groupby(scored[factor]).sum()
        )
        assert np.allclose(
            gradient, COST_TASK.penalty * effects[factor][gradient.index], atol=1e-3
        )


def test_limit_levels_caps_jointly_solved_levels_by_max_entries(spark):
    levels = pd.DataFrame(
        {"factor": "id", "value": [str(site) for site in range(5000)]}
    )
    # The intercept takes one matrix entry; each level adds an intercept cross term and a diagonal.
    assert len(limit_levels(spark.range(5000), levels, max_entries=9001)) == 4500


@pytest.mark.parametrize("logistic", [False, True])
def test_backfitting_converges_to_joint_solution(spark, logistic):
    cells_df = spark.range(40).selectExpr(
        "nullif(id % 8, 7) AS site",
        "id % 5 AS code",
        "2 AS y_count",
        "pmod(hash(id), 3) AS y_sum",
    )
    joint_effects, backfitted_effects = (
        collect_model_effects(
            fit_model(cells_df, ["site", "code"], ["y"], 30.0, logistic, joint_levels)
        )
        for joint_levels in (100, 4)
    )
    assert len(joint_effects) == 14
    pd.testing.assert_frame_equal(backfitted_effects, joint_effects, rtol=0, atol=1e-3)


@pytest.mark.parametrize(
    "query",
    [
        queries.mortality_risk_model,
        queries.discharge_destination_model,
        queries.stay_model,
    ],
)
def test_model_scores_with_empty_training_set(spark, tmp_path, query):
    write_input_rows(tmp_path, DISCHARGES, [record(gender=None)])
    ((_, is_held_out, _, *scores),) = collect_rows(query(spark, str(tmp_path)))
    assert is_held_out and all(0 < score < np.inf for score in scores)
