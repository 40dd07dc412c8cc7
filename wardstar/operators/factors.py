"""Normal equations for regressions on categorical columns, or *factors*.

Each value of a factor is a *level* with its own coefficient. Observations are pre-aggregated into
weighted *cells*, and every pass over them runs in Spark. Only the equations are collected to the
driver, bounded by `MAX_LEVELS` for a dense matrix and `MAX_ENTRIES` for a sparse one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr

MAX_LEVELS = 4096
MAX_ENTRIES = 1 << 21

# The sparse solver stops when the squared residual falls to this fraction of its initial value.
_RESIDUAL_SHARE = 1e-22


def compute_level_weights(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return each level's `factor`, string `value` and total `weight`, by descending weight."""
    string_cells = cells.selectExpr(
        "weight", *(f"STRING({name}) AS {name}" for name in factors)
    )
    return (
        string_cells.unpivot("weight", None, "factor", "value")
        .groupBy("factor", "value")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(desc("weight"), "factor", "value")
    )


def with_positions(cells: DataFrame, levels: pd.DataFrame) -> DataFrame:
    """Add `positions`, the feature indices: 0 for the intercept and i + 1 for the i-th level.

    `levels` must be small enough to broadcast.
    """
    indexed_levels = levels.assign(
        position=np.arange(1, len(levels) + 1, dtype=np.int32)
    )
    df, positions = cells, ["0"]
    for factor, factor_levels in indexed_levels.groupby("factor"):
        positions.append(f"_{factor}_position")
        values = pa.array(factor_levels["value"], pa.string())
        arrow_table = pa.table(
            {"_value": values, positions[-1]: factor_levels.position.to_numpy()}
        )
        lookup = broadcast(df.sparkSession.createDataFrame(arrow_table))
        df = df.join(lookup, expr(f"STRING({factor}) <=> _value"), "left").drop(
            "_value"
        )
    positions_expr = f"array_compact(array({', '.join(positions)})) AS positions"
    return df.selectExpr(*cells.columns, positions_expr)


def _explode_level_pairs(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per pair `j` <= `i` of its `positions`."""
    exploded = cells.withColumn("i", explode("positions"))
    return exploded.withColumn("j", explode("positions")).where("j <= i")


def limit_levels(
    cells: DataFrame, levels: pd.DataFrame, max_entries: int = MAX_ENTRIES
) -> pd.DataFrame:
    """Keep as many leading levels as fit in `max_entries` sparse entries or in a dense matrix."""
    if len(levels) <= MAX_LEVELS:
        return levels
    pairs = (
        _explode_level_pairs(with_positions(cells, levels)).select("i", "j").distinct()
    )
    entry_counts = pairs.groupBy("i").count().toArrow().sort_by("i")["count"].to_numpy()
    return levels.head(
        max(MAX_LEVELS, (entry_counts.cumsum()[1:] <= max_entries).sum())
    )


@dataclass(frozen=True)
class SparseEquations:
    """The lower triangle (`j` <= `i`) of X'WX in sparse coordinate format, and X'Wy."""

    i: np.ndarray
    j: np.ndarray
    weights: np.ndarray
    moments: np.ndarray

    @classmethod
    def of(cls, cells: DataFrame, levels: pd.DataFrame) -> "SparseEquations":
        """Build equations from cells with `positions`, a `weight` and the weighted `total` of y."""
        entries = _explode_level_pairs(cells).groupBy("i", "j").sum("weight", "total")
        i, j, weights, totals = (
            column.to_numpy() for column in entries.toArrow().columns
        )
        moments = np.zeros(len(levels) + 1)
        moments[i[j == 0]] = totals[j == 0]
        return cls(i, j, weights, moments)

    def gram(self) -> np.ndarray:
        """Return X'WX as a dense matrix."""
        gram = np.zeros((len(self.moments), len(self.moments)))
        gram[self.i, self.j] = gram[self.j, self.i] = self.weights
        return gram

    def solve(self, penalties: np.ndarray) -> np.ndarray:
        """Solve for the coefficients, given a positive ridge penalty for each position."""
        if len(penalties) > MAX_LEVELS + 1:
            return self._conjugate_gradients(penalties)
        gram = self.gram()
        gram[np.diag_indices_from(gram)] += penalties
        return np.linalg.solve(gram, self.moments)

    def _conjugate_gradients(self, penalties: np.ndarray) -> np.ndarray:
        size = len(penalties)
        off_diagonal = self.j < self.i
        diagonal = penalties + np.bincount(
            self.i[~off_diagonal], self.weights[~off_diagonal], size
        )
        i = self.i[off_diagonal].astype(np.intp)
        j = self.j[off_diagonal].astype(np.intp)
        weights = self.weights[off_diagonal]

        def matvec(vector: np.ndarray) -> np.ndarray:
            lower = np.bincount(i, weights * vector[j], size)
            return diagonal * vector + lower + np.bincount(j, weights * vector[i], size)

        solution = np.zeros(size)
        residual = self.moments.copy()
        direction = residual / diagonal
        error = residual @ direction
        tolerance = _RESIDUAL_SHARE * error
        while error > tolerance:
            product = matvec(direction)
            step_size = error / (direction * product).sum()
            solution += step_size * direction
            residual -= step_size * product
            error, previous_error = (residual**2 / diagonal).sum(), error
            direction = residual / diagonal + error / previous_error * direction
        return solution


def build_normal_equations(
    cells: DataFrame, levels: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Build X'WX and X'Wy from cells with `positions`, a `weight` and the weighted `total` of y."""
    equations = SparseEquations.of(cells, levels)
    return equations.gram(), equations.moments
