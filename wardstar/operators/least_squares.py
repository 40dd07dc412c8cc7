"""Ordinary least squares on categorical factors, with classical standard errors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wardstar.operators.factors import (
    MAX_LEVELS,
    build_normal_equations,
    compute_level_weights,
    with_positions,
)
from wardstar.operators.grouping import collect_bounded

_RANK_TOLERANCE = 1e-13
_CONTRAST_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FactorFit:
    """A fitted model with an intercept and one coefficient per level.

    The model is overparameterized, so only the estimable contrasts from `difference` are meaningful.
    """

    positions: dict[tuple[str, str | None], int]
    counts: np.ndarray
    coefficients: np.ndarray
    inverse: np.ndarray
    undetermined: np.ndarray
    residual_variance: float | None

    def levels(self, factor: str) -> dict[str | None, int]:
        """Return the observation count for each level of the factor."""
        return {
            level: int(self.counts[position])
            for (name, level), position in self.positions.items()
            if name == factor
        }

    def difference(
        self, factor: str, level: str, baseline: str
    ) -> tuple[float | None, float | None]:
        """Return the effect of `level` relative to `baseline`, and its standard error.

        Either value is None if it cannot be estimated.
        """
        contrast = np.zeros(len(self.counts))
        (
            contrast[self.positions[factor, level]],
            contrast[self.positions[factor, baseline]],
        ) = (1, -1)
        scaled = contrast / np.sqrt(self.counts)
        null_space_ratio = np.linalg.norm(scaled @ self.undetermined) / np.linalg.norm(
            scaled
        )
        if null_space_ratio > _CONTRAST_TOLERANCE:
            return None, None
        effect = float(contrast @ self.coefficients)
        if self.residual_variance is None:
            return effect, None
        return effect, float(
            np.sqrt(self.residual_variance * contrast @ self.inverse @ contrast)
        )


def fit_factors(
    cells: DataFrame, factors: Sequence[str], max_levels: int = MAX_LEVELS
) -> FactorFit:
    """Fit OLS to materialized cells with their observations' `weight`, `total` and sum of `squares`.

    The normal equations are solved by eigendecomposition, which also detects confounded factors.
    Memory use is quadratic in the number of levels, so exceeding `max_levels` raises `ValueError`.
    """
    levels = collect_bounded(
        compute_level_weights(cells, factors), max_levels, "levels"
    ).to_pandas()
    gram, moments = build_normal_equations(with_positions(cells, levels), levels)
    (sum_squares,) = cells.selectExpr("coalesce(sum(squares), 0)").first()

    counts = gram.diagonal().clip(min=1)
    scale = np.sqrt(np.outer(counts, counts))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / scale)
    nonzero = eigenvalues > _RANK_TOLERANCE * len(counts)
    inverse = (
        (eigenvectors[:, nonzero] / eigenvalues[nonzero])
        @ eigenvectors[:, nonzero].T
        / scale
    )
    coefficients = inverse @ moments

    residual_dof = gram[0, 0] - nonzero.sum()
    variance = (
        max(sum_squares - coefficients @ moments, 0.0) / residual_dof
        if residual_dof > 0
        else None
    )
    positions = {
        key: i for i, key in enumerate(zip(levels.factor, levels["value"]), start=1)
    }
    return FactorFit(
        positions, counts, coefficients, inverse, eigenvectors[:, ~nonzero], variance
    )
