"""Features, labels and prediction expressions for each model. Inputs are labelled encounters."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardstar.learning.linear import FactorModel, fit_model
from wardstar.operators.grouping import sum_columns
from wardstar.sources.scratch import materialize


@dataclass(frozen=True)
class PredictionTask:
    """Configuration for training and scoring a model.

    Attributes:
        name: The table that the model is saved to.
        factors: The categorical feature columns.
        labels: The SQL label expression for each output. Rows with a null label are excluded.
        predictions: The SQL expression for each prediction column, in terms of the outputs.
        penalty: The L2 regularisation strength.
        logistic: Whether to use logistic regression, with 0/1 labels and log-odds outputs.
    """

    name: str
    factors: tuple[str, ...]
    labels: Mapping[str, str]
    predictions: Mapping[str, str]
    penalty: float
    logistic: bool = False

    def train(self, df: DataFrame) -> tuple[FactorModel, Column]:
        """Train on all but the latest year, and return the model and the holdout predicate.

        The input is scanned only once, as the latest year is taken from the aggregated cells.
        """
        agg_exprs = {
            f"{output}_{aggregate}": F.expr(f"{aggregate}({label})")
            for output, label in self.labels.items()
            for aggregate in ("count", "sum")
        }
        grouped = df.groupBy("discharge_year", *self.factors)
        yearly_df = materialize(
            grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        latest_year = yearly_df.agg(F.max("discharge_year")).first()[0]
        is_held_out = coalesce(col("discharge_year") == latest_year, lit(False))
        cells_df = (
            yearly_df.filter(~is_held_out)
            .groupBy(*self.factors)
            .agg(*sum_columns(*agg_exprs))
        )
        model = fit_model(
            cells_df, self.factors, list(self.labels), self.penalty, self.logistic
        )
        return model, is_held_out

    def predict(
        self, model: FactorModel, df: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Score each row and return `passthrough_cols` followed by the prediction columns."""
        scored_df = model.score(
            df.select(*dict.fromkeys((*passthrough_cols, *self.factors))), self.factors
        )
        predictions = (f"{sql} AS {name}" for name, sql in self.predictions.items())
        return scored_df.selectExpr(*passthrough_cols, *predictions)


def _sigmoid_sql(log_odds: str) -> str:
    """Build a SQL sigmoid, clipping the log odds so the probability never rounds to 0 or 1."""
    return f"(1 / (1 + exp(-least(greatest({log_odds}, -30), 30))))"


# No model uses race or ethnicity. Columns known only after a model's outcome are also excluded, to
# avoid target leakage.
_CONDITION_FACTORS = ("apr_drg_code", "apr_severity_code", "age_group")

MORTALITY_TASK = PredictionTask(
    name="mortality_model",
    factors=(
        *_CONDITION_FACTORS,
        "apr_risk_of_mortality",
        "gender",
        "type_of_admission",
    ),
    labels={"death": "INT(died)"},
    predictions={"risk": _sigmoid_sql("death")},
    penalty=8.0,
    logistic=True,
)

# Two sequential binary classifiers: discharged home, and if not, discharged to skilled nursing.
DESTINATION_TASK = PredictionTask(
    name="destination_model",
    factors=(*_CONDITION_FACTORS, "facility_name", "gender"),
    labels={
        "home": "INT(destination = 'Home')",
        "nursing": "INT(nullif(destination, 'Home') = 'Skilled Nursing')",
    },
    predictions={
        "p_home": _sigmoid_sql("home"),
        "p_nursing": f"{_sigmoid_sql('-home')} * {_sigmoid_sql('nursing')}",
        "p_other": f"{_sigmoid_sql('-home')} * {_sigmoid_sql('-nursing')}",
    },
    penalty=8.0,
    logistic=True,
)

# Log-transform the label to predict the typical stay and limit the influence of very long stays.
LENGTH_OF_STAY_TASK = PredictionTask(
    name="stay_model",
    factors=(*_CONDITION_FACTORS, "facility_name"),
    labels={"log_stay": "ln(length_of_stay)"},
    predictions={"predicted_stay": "exp(log_stay)"},
    penalty=5.0,
)

# Clip the cost-to-charge ratio to [1/50, 50]; more extreme values are treated as data entry errors.
COST_TASK = PredictionTask(
    name="cost_model",
    factors=("facility_name", "permanent_facility_id", "region", "payer_category"),
    labels={
        "log_cost_ratio": "ln(least(greatest(cost_cents / charge_cents, 1 / 50), 50))"
    },
    predictions={"predicted_cost": "charge_cents / 100 * exp(log_cost_ratio)"},
    penalty=1.0,
)
