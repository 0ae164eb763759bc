"""Ridge penalty selection by walk-forward validation, in a single pass over the examples.

Both a ridge fit and its squared error on held-out rows can be computed from the moments of the rows involved,
so one pass aggregates the moments per calendar quarter. All fitting and validation then runs on a few small
matrices, regardless of the number of examples, labels and penalties.
"""

import math
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
from pyspark.sql import DataFrame

from stationcast.models.matrices import Matrices, Moments, total
from stationcast.models.regression import FitResult, design_array_sql, solve_ridge

PENALTIES = tuple(10.0**power for power in range(-2, 7))


@dataclass(frozen=True)
class PenaltySearchResult:
    """The result for one label: validation RMSE by penalty, validation row count, and the best penalty and its fit."""

    errors: Mapping[float, float | None]
    rows: int
    penalty: float
    fit: FitResult


def _compute_quarterly_moments(
    examples: DataFrame,
    inputs: Sequence[str],
    labels: Collection[str],
    partitions: int | None,
) -> list[Moments]:
    """Return the moments of the inputs and labels for each non-empty quarter, in chronological order."""

    def compute_moments(matrix: np.ndarray) -> dict[float, Moments]:
        complete_rows = matrix[~np.isnan(matrix).any(axis=1)]
        values = complete_rows[:, :-1]
        quarters = complete_rows[:, -1]
        return {
            quarter: Moments.of(values[quarters == quarter])
            for quarter in np.unique(quarters).tolist()
        }

    design_sql = design_array_sql(
        inputs, [*labels, "4 * year(time) + quarter(time)"], "double"
    )
    moments = Matrices.of(examples, design_sql, partitions).sum(compute_moments) or {}
    return [moments[quarter] for quarter in sorted(moments)]


def _sum_squared_errors(fit: FitResult, held_out: Moments, label_index: int) -> float:
    """Return the sum of squared errors on held-out rows: residual scatter plus row count times squared bias."""
    if not fit.model:
        return math.inf
    coefficients = list(fit.model.coefficients.values())
    weights = np.zeros(len(held_out.mean))
    weights[: len(coefficients)], weights[label_index] = coefficients, -1
    bias = weights @ held_out.mean + fit.model.intercept
    return float(
        max(weights @ held_out.scatter @ weights, 0) + held_out.count * bias**2
    )


def search_penalties(
    examples: DataFrame,
    inputs: Sequence[str],
    labels: Mapping[Hashable, str],
    penalties: Collection[float] = PENALTIES,
    folds: int = 4,
    partitions: int | None = None,
) -> dict[Hashable, PenaltySearchResult]:
    """Evaluate each penalty on each of the last ``folds`` quarters, training on all examples before that quarter.

    ``labels`` maps model names to label columns. Examples missing any label are dropped. The rest are assigned to
    quarters by ``time``, which must be when their labels became known. Ties go to the penalty closest to 1 on a
    log scale, which is also the fallback when the examples span too few quarters to validate.
    """
    if (
        folds < 1
        or not penalties
        or not all(0 < penalty < math.inf for penalty in penalties)
    ):
        raise ValueError(
            "A search needs at least one fold, and one or more penalties above 0"
        )
    quarterly_moments = _compute_quarterly_moments(
        examples, inputs, labels.values(), partitions
    )
    splits = list(
        zip(accumulate(quarterly_moments), quarterly_moments[1:], strict=False)
    )[-folds:]
    n_rows = sum(held_out.count for _, held_out in splits)
    candidates = sorted(set(penalties))
    sse = {name: dict.fromkeys(candidates, 0.0) for name in labels}
    for penalty, (train, held_out) in product(candidates, splits):
        for index, (name, fit) in enumerate(
            solve_ridge(train, inputs, labels, penalty).items(), start=len(inputs)
        ):
            sse[name][penalty] += _sum_squared_errors(fit, held_out, index)

    def select_and_refit(name: Hashable) -> PenaltySearchResult:
        best = min(
            candidates, key=lambda penalty: (sse[name][penalty], abs(math.log(penalty)))
        )
        rmse = {
            penalty: math.sqrt(error_sum / n_rows) if n_rows else None
            for penalty, error_sum in sse[name].items()
        }
        return PenaltySearchResult(
            rmse,
            n_rows,
            best,
            solve_ridge(total(quarterly_moments), inputs, labels, best)[name],
        )

    return {name: select_and_refit(name) for name in labels}
