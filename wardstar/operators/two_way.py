"""Two-way fixed effects for models with too many levels to build the normal equations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from wardstar.operators.grouping import collect_bounded
from wardstar.sources.scratch import cached, materialize

# Only vectors with one value per stratum are collected to the driver or broadcast.
MAX_STRATA = 1_000_000
MAX_ITERATIONS = 10_000

_CELLS_PER_PARTITION = 200_000
_RESIDUAL_TOLERANCE = 1e-12


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    weights: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, iterating until every `residual / weight` is within tolerance."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / weights
    for _ in range(max_iterations):
        if np.abs(preconditioned).max(initial=0) <= _RESIDUAL_TOLERANCE:
            return solution
        product = matvec(direction)
        rho = residual @ preconditioned
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        preconditioned = residual / weights
        direction = preconditioned + (residual @ preconditioned) / rho * direction
    raise ArithmeticError(f"No convergence within {max_iterations} iterations.")


def fit_two_way_effects(
    cells: DataFrame, max_strata: int = MAX_STRATA, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit `value = effect(unit) + effect(stratum)` and return `unit`, `n` and `effect`.

    `cells` must be materialized, with `unit`, a non-null string `stratum`, and the count `n` and
    sum `total` of each cell's values. Unit cardinality is unbounded; strata must come from a code
    list. Effects are identified only up to a constant within each connected component of units
    linked by shared strata.

    A unit's effect is its mean minus the weighted mean of its stratum effects, so it can be
    eliminated by substitution. The conjugate gradient method solves for the stratum effects, with
    one pass over the cached cells per iteration. Exceeding either limit raises an error.
    """
    spark = cells.sparkSession
    strata = collect_bounded(cells.select("stratum").distinct(), max_strata, "strata")
    positions = np.arange(strata.num_rows)
    indexed_strata = spark.createDataFrame(
        strata.sort_by("stratum").append_column("position", [positions])
    )
    unit_window = Window.partitionBy("unit")

    def with_values(df: DataFrame, values: np.ndarray) -> DataFrame:
        vector_df = spark.createDataFrame(
            pa.table({"position": positions, "value": values})
        )
        return df.join(broadcast(vector_df), "position")

    def sum_by_stratum(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Demean `value` within each unit and return its weighted sum and count per stratum."""
        unit_mean = F.sum(expr("n * value")).over(unit_window) / F.sum("n").over(
            unit_window
        )
        centred_df = df.withColumn("centred", col("value") - unit_mean)
        sums = centred_df.groupBy("position").agg(
            expr("sum(n * centred) AS sum"), expr("sum(n) AS n")
        )
        table = sums.toArrow().sort_by("position")
        return table["sum"].to_numpy(), table["n"].to_numpy()

    # AQE does not coalesce cached partitions, and each one costs a task per iteration.
    n_partitions = 2 + cells.count() // _CELLS_PER_PARTITION
    partitioned_df = cells.join(broadcast(indexed_strata), "stratum").repartition(
        n_partitions, "unit"
    )
    with cached(
        partitioned_df.drop("stratum").sortWithinPartitions("unit")
    ) as cached_df:
        rhs, counts = sum_by_stratum(cached_df.withColumn("value", expr("total / n")))
        solution = _conjugate_gradients(
            lambda values: sum_by_stratum(with_values(cached_df, values))[0],
            rhs,
            counts,
            max_iterations,
        )
        unit_groups = with_values(cached_df, solution).groupBy("unit")
        return materialize(
            unit_groups.agg(
                expr("sum(n) AS n"), expr("sum(total - n * value) / sum(n) AS effect")
            )
        )
