"""Ridge-penalised linear and logistic models on categorical columns, stored as plain tables.

A model has one coefficient (effect) per factor level, regardless of cardinality. Analysts can
inspect it directly, and scoring is one lookup per factor plus a sum, with no per-row feature vector.

Levels are fitted jointly, by Newton steps on their sparse normal equations. This matters for nearly
collinear factors, such as facility name and ID, which would converge very slowly if fitted one at
a time. The size of the system is capped, so the lowest-weight (tail) levels beyond the cap are
*backfitted* in Spark, one factor at a time. Both kinds of step minimise the same loss, so the split
affects the convergence path but not the optimum.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, size, when

from wardstar.operators.factors import (
    SparseEquations,
    limit_levels,
    compute_level_weights,
    with_positions,
)
from wardstar.operators.joins import SkewAwareLookup
from wardstar.operators.together import map_concurrently, union_all
from wardstar.sources.scratch import materialize
from wardstar.sources.store import TableStore

INTERCEPT = "(intercept)"

MAX_JOINT_LEVELS = 1 << 18

# A small penalty keeps the intercept finite when an outcome never occurs or the input is empty.
_INTERCEPT_PENALTY = 0.01

# A fit has converged when the relative decrease in loss over a full pass is below this threshold.
_TOLERANCE = 1e-7

# Per-cell loss at `score`, with its negative gradient (`pull`) and second derivative (`curvature`).
_LINEAR_LOSS_EXPRS = {
    "loss": "pow(total - weight * score, 2) / weight / 2",
    "pull": "total - weight * score",
    "curvature": "double(weight)",
}
_LOGISTIC_LOSS_EXPRS = {
    "loss": "weight * (greatest(score, 0) + log1p(exp(-abs(score)))) - total * score",
    "pull": "total - weight / (1 + exp(-score))",
    "curvature": "weight / (2 + 2 * cosh(score))",
}


@dataclass(frozen=True)
class FactorModel:
    """A fitted model whose `effects` table has `factor`, a string `value` and a column per output."""

    effects: DataFrame

    @property
    def outputs(self) -> list[str]:
        """The names of the columns added by `score`."""
        return self.effects.drop("factor", "value").columns

    def score(self, df: DataFrame, factors: Sequence[str]) -> DataFrame:
        """Add each output as its intercept plus the row's level effects. Unseen levels add zero."""

        def build_lookup(factor: str) -> SkewAwareLookup:
            aliases = (f"{output} AS _{factor}_{output}" for output in self.outputs)
            factor_df = self.effects.where(col("factor") == factor)
            return SkewAwareLookup(
                factor_df.selectExpr(f"value AS _{factor}", *aliases), [f"_{factor}"]
            )

        def build_score_expr(output: str) -> str:
            terms = (f"coalesce(_{factor}_{output}, 0)" for factor in factors)
            return " + ".join([f"{intercept[output]}D", *terms]) + f" AS {output}"

        intercept = self.effects.where(col("factor") == INTERCEPT).first()
        joined_df = df.withColumns(
            {f"_{name}": col(name).cast("string") for name in factors}
        )
        for lookup in map_concurrently(df.sparkSession, build_lookup, factors):
            joined_df = lookup.attach(joined_df)
        return joined_df.selectExpr(*df.columns, *map(build_score_expr, self.outputs))

    def save(self, store: TableStore, name: str) -> None:
        """Save the model as a table, overwriting any existing one."""
        store.save(name, self.effects)

    @classmethod
    def load(cls, store: TableStore, name: str) -> "FactorModel":
        """Load a saved model."""
        return cls(store.read(name))


@dataclass(frozen=True)
class _Fit:
    """Optimiser state for a single output.

    `joint` holds the effects of the intercept and the jointly fitted `levels`. For each factor in
    `tails`, a cell stores its level's effect in `<factor>_effect`, or null if it is fitted jointly.
    """

    cells: DataFrame
    levels: pd.DataFrame
    tails: Sequence[str]
    penalty: float
    terms: dict[str, str]
    joint: np.ndarray

    @property
    def _penalties(self) -> np.ndarray:
        return np.array([_INTERCEPT_PENALTY, *[self.penalty] * len(self.levels)])

    def _scored(self, joint_score: str | None = None) -> DataFrame:
        effects_array = (
            f"from_json('{json.dumps(self.joint.tolist())}', 'array<double>')"
        )
        sum_expr = f"aggregate(positions, 0D, (sum, position) -> sum + {effects_array}[position])"
        tail_effects = (f"coalesce({factor}_effect, 0)" for factor in self.tails)
        return (
            self.cells.withColumn("joint_score", expr(joint_score or sum_expr))
            .withColumn("score", expr(" + ".join(["joint_score", *tail_effects])))
            .withColumns({name: expr(term) for name, term in self.terms.items()})
        )

    @cached_property
    def loss(self) -> float:
        l2_terms = (
            f"coalesce(pow({name}_effect, 2) / {name}_cells, 0)" for name in self.tails
        )
        cell_loss_expr = f"loss + {self.penalty / 2} * ({' + '.join(['0', *l2_terms])})"
        (total_cell_loss,) = (
            self._scored().selectExpr(f"coalesce(sum({cell_loss_expr}), 0)").first()
        )
        return total_cell_loss + self._penalties @ self.joint**2 / 2

    def _descend(self, apply_step: Callable[[float], "_Fit"]) -> "_Fit":
        """Run a backtracking line search, halving the step until the loss no longer increases."""
        step_size = 1.0
        while (candidate := apply_step(step_size)).loss > self.loss * (1 + _TOLERANCE):
            step_size /= 2
        return candidate

    def solved(self, joint_score: str | None = None) -> "_Fit":
        """Solve for the joint effects using a quadratic loss approximation at the given scores."""
        working_df = self._scored(joint_score).selectExpr(
            "positions",
            "curvature AS weight",
            "curvature * joint_score + pull AS total",
        )
        return replace(
            self,
            joint=SparseEquations.of(working_df, self.levels).solve(self._penalties),
        )

    def with_joint_step(self) -> "_Fit":
        step = self.solved().joint - self.joint
        return self._descend(
            lambda step_size: replace(self, joint=self.joint + step_size * step)
        )

    def with_tail_step(self, factor: str) -> "_Fit":
        effect_col = f"{factor}_effect"
        penalty = self.penalty
        newton_expr = f"(sum(pull) - {penalty} * max({effect_col})) / (sum(curvature) + {penalty}) AS step"
        steps_df = (
            self._scored()
            .groupBy(factor)
            .agg(expr(newton_expr), count("*").alias("n_cells"))
        )
        cells_df = materialize(
            SkewAwareLookup(materialize(steps_df), [factor]).attach(self.cells)
        )

        def apply_step(step_size: float) -> "_Fit":
            updates = {
                effect_col: cells_df[effect_col] + step_size * cells_df.step,
                f"{factor}_cells": cells_df.n_cells,
            }
            return replace(
                self, cells=cells_df.withColumns(updates).drop("step", "n_cells")
            )

        return self._descend(apply_step)

    def converged(self) -> "_Fit":
        fit = self
        while True:
            previous_fit, fit = fit, fit.with_joint_step()
            for factor in self.tails:
                fit = fit.with_tail_step(factor)
            if not previous_fit.loss - fit.loss > _TOLERANCE * fit.loss:
                return fit

    def effects(self) -> DataFrame:
        """Return `factor`, `value` and `effect` for the intercept and every level."""
        joint_effects = {
            "factor": [INTERCEPT, *self.levels.factor],
            "value": pa.array(
                [None, *self.levels["value"]], pa.string(), from_pandas=True
            ),
            "effect": self.joint,
        }
        tail_dfs = (
            self.cells.selectExpr(f"'{name}'", f"STRING({name})", f"{name}_effect")
            .toDF(*joint_effects)
            .dropna(subset="effect")
            for name in self.tails
        )
        return union_all(
            [
                self.cells.sparkSession.createDataFrame(pa.table(joint_effects)),
                *tail_dfs,
            ]
        )


def fit_model(
    cells_df: DataFrame,
    factors: Sequence[str],
    outputs: Sequence[str],
    penalty: float,
    logistic: bool,
    max_joint_levels: int = MAX_JOINT_LEVELS,
) -> FactorModel:
    """Fit each output to labels pre-aggregated per cell as `<output>_count` and `<output>_sum`.

    Every level gets an effect; up to `max_joint_levels` of the highest-weight levels are fitted
    jointly. The penalty is not scaled by sample size, so its influence shrinks with more data.
    """
    weights_df = compute_level_weights(
        cells_df.withColumn("weight", col(f"{outputs[0]}_count")), factors
    )
    top_levels = weights_df.limit(max_joint_levels).toArrow().to_pandas()
    levels, tail_factors = limit_levels(cells_df, top_levels), []
    if len(top_levels) == max_joint_levels or len(levels) < len(top_levels):
        cardinalities = dict(weights_df.groupBy("factor").count().collect())
        tail_factors = [
            name
            for name in factors
            if cardinalities[name] > (levels.factor == name).sum()
        ]
    for name in tail_factors:
        indexed_df = with_positions(cells_df, levels[levels.factor == name])
        is_tail_level = size("positions") == 1
        initial_cols = {
            f"{name}_effect": when(is_tail_level, 0.0),
            f"{name}_cells": lit(1),
        }
        cells_df = indexed_df.withColumns(initial_cols).drop("positions")
    encoded_df = materialize(
        with_positions(cells_df, levels).drop(*set(factors).difference(tail_factors))
    )

    def fit_output(output: str) -> DataFrame:
        train_df = encoded_df.selectExpr(
            "*", f"{output}_count AS weight", f"{output}_sum AS total"
        )
        loss_exprs = _LOGISTIC_LOSS_EXPRS if logistic else _LINEAR_LOSS_EXPRS
        zeros = np.zeros(len(levels) + 1)
        initial_fit = _Fit(
            train_df.where("weight > 0"),
            levels,
            tail_factors,
            penalty,
            loss_exprs,
            zeros,
        )
        # Start logistic fits from each cell's smoothed log odds. The linear loss is quadratic, so
        # its starting point does not matter.
        fit = initial_fit.solved(
            "ln((total + 0.5D) / (weight - total + 0.5D))" if logistic else "0D"
        )
        if logistic or tail_factors:
            fit = fit.converged()
        return fit.effects().withColumn("output", lit(output))

    grouped_effects = union_all(
        map_concurrently(cells_df.sparkSession, fit_output, outputs)
    ).groupBy("factor", "value")
    pivoted_df = (
        grouped_effects.pivot("output", list(outputs)).max("effect").fillna(0.0)
    )
    return FactorModel(materialize(pivoted_df))
