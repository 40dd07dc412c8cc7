"""Train each model on the landed discharges in a data directory, save it and score the records.

Models are saved under `output`, or in the shared scratch space by default. Rows from the latest
year are flagged as `held_out`: they are scored but excluded from training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wardstar.functions.labels import (
    OUTCOME_KEYWORDS,
    UNKNOWN,
    disposition_contains,
    exclusive_outcome,
)
from wardstar.learning.models import (
    COST_TASK,
    DESTINATION_TASK,
    MORTALITY_TASK,
    LENGTH_OF_STAY_TASK,
    PredictionTask,
)
from wardstar.model.encounters import (
    filter_eligible_records,
    build_labelled_encounters,
    with_labels,
)
from wardstar.sources.store import TableStore
from wardstar.sources.tables import DISCHARGES


def _read_labelled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_encounters(DISCHARGES.read(spark, data_dir))


def _train_and_score(
    task: PredictionTask, df: DataFrame, outcome_col: str, output: str | None
) -> DataFrame:
    model, is_held_out = task.train(df)
    model.save(TableStore.at(df.sparkSession, output), task.name)
    return task.predict(
        model,
        df.withColumn("held_out", is_held_out),
        "record_id",
        "held_out",
        outcome_col,
    )


def mortality_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each encounter's mortality risk from its condition, severity and demographics."""
    df = _read_labelled_encounters(spark, data_dir).withColumn(
        "died", disposition_contains(OUTCOME_KEYWORDS.death)
    )
    return _train_and_score(MORTALITY_TASK, df, "died", output)


def discharge_destination_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each survivor's chances of going home, to skilled nursing or elsewhere, to plan capacity."""
    df = _read_labelled_encounters(spark, data_dir).withColumn(
        "destination", exclusive_outcome()
    )
    survivors_df = df.filter(~col("destination").isin(UNKNOWN, "Expired"))
    return _train_and_score(DESTINATION_TASK, survivors_df, "destination", output)


def stay_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each encounter's typical length of stay, a finer benchmark than severity alone."""
    df = _read_labelled_encounters(spark, data_dir).filter("length_of_stay > 0")
    return _train_and_score(LENGTH_OF_STAY_TASK, df, "length_of_stay", output)


def missing_cost_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute costs for records excluded from the fact table only because their cost is missing.

    The estimates quantify the spend omitted from reports. Held-out rows are included to evaluate
    accuracy. All estimates are saved to a separate table and never loaded into the fact table.
    """
    store = TableStore.at(spark, output)
    eligible_df = with_labels(filter_eligible_records(DISCHARGES.read(spark, data_dir)))
    billed_df = eligible_df.filter("charge_cents > 0")
    has_positive_cost = col("cost_cents") > 0
    model, is_held_out = COST_TASK.train(billed_df.filter(has_positive_cost))
    model.save(store, COST_TASK.name)

    role = when(isnull("cost_cents"), "missing").when(
        has_positive_cost & is_held_out, "held_out"
    )
    scoring_df = billed_df.withColumn("role", role).filter("role IS NOT NULL")
    estimates_df = COST_TASK.predict(
        model, scoring_df, "record_id", "role", "total_costs", "charge_cents"
    )
    return store.save("cost_estimates", estimates_df.drop("charge_cents"))
