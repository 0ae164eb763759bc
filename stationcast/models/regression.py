"""Fit multiple ridge and logistic regressions on shared inputs with few passes over the data.

With only a few dozen inputs, a single pass can compute the full Hessian. Ridge regression then needs
one pass for any number of labels, and logistic regression about a dozen for all events, whereas a
first-order solver needs hundreds per label on highly collinear inputs such as calendar features.
"""

import logging
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stationcast.models.linear import LinearModel
from stationcast.models.matrices import Matrices, Moments
from stationcast.operators.samples import array_sql

_log = logging.getLogger(__name__)

# Newton's method has converged when the expected loss reduction per example falls below this threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class FitResult:
    """The training example count, and either the fitted model or the failure reason."""

    model: LinearModel | None = None
    examples: int = 0
    failure: str | None = None


_NO_EXAMPLES_RESULT = FitResult(failure="there are no training examples")


def design_array_sql(
    inputs: Sequence[str], labels: Sequence[str], numeric_type: str
) -> str:
    """Build a SQL array expression of the inputs, with nulls replaced by 0, followed by the labels."""
    expressions = [*(f"coalesce({name}, 0)" for name in inputs), *labels]
    return array_sql(f"{numeric_type}({expression})" for expression in expressions)


def _build_fit_result(
    inputs: Sequence[str], coefs: np.ndarray, intercept: float, examples: int
) -> FitResult:
    if not np.isfinite([*coefs, intercept]).all():
        return FitResult(None, examples, "its coefficients are not finite")
    return FitResult(
        LinearModel(float(intercept), dict(zip(inputs, coefs.tolist(), strict=True))),
        examples,
    )


def solve_ridge(
    moments: Moments | None,
    inputs: Sequence[str],
    names: Iterable[Hashable],
    alpha: float = 1.0,
) -> dict[Hashable, FitResult]:
    """Solve a ridge regression for each of ``names``. ``moments`` covers the inputs followed by those labels."""
    if moments is None:
        return dict.fromkeys(names, _NO_EXAMPLES_RESULT)
    n_inputs = len(inputs)
    scatter = moments.scatter
    mean = moments.mean
    fits = {}
    for index, name in enumerate(names, start=n_inputs):
        try:
            coefs = np.linalg.solve(
                scatter[:n_inputs, :n_inputs] + alpha * np.eye(n_inputs),
                scatter[:n_inputs, index],
            )
            fits[name] = _build_fit_result(
                inputs, coefs, mean[index] - mean[:n_inputs] @ coefs, moments.count
            )
        except np.linalg.LinAlgError as exc:
            fits[name] = FitResult(
                None, moments.count, f"its equations cannot be solved: {exc}"
            )
    return fits


def fit_ridge(
    examples: DataFrame,
    inputs: Sequence[str],
    label_sets: Sequence[Mapping[Hashable, str]],
    alpha: float = 1.0,
    partitions: int | None = None,
) -> dict[Hashable, FitResult]:
    """Fit a ridge regression per label, minimising summed squared error plus ``alpha`` times the squared coefficients.

    Each of ``label_sets`` maps model names to label columns, and is fitted on the rows that have
    all of its labels. The intercept is not penalised.
    """
    n_inputs = len(inputs)
    label_cols = [column for labels in label_sets for column in labels.values()]
    index_sets = [
        [
            *range(n_inputs),
            *(n_inputs + label_cols.index(name) for name in labels.values()),
        ]
        for labels in label_sets
    ]

    def compute_moments(matrix: np.ndarray) -> dict[int, Moments | None]:
        subsets = (matrix[:, indices] for indices in index_sets)
        return {
            index: Moments.of(subset[~np.isnan(subset).any(axis=1)])
            for index, subset in enumerate(subsets)
        }

    moments = (
        Matrices.of(
            examples, design_array_sql(inputs, label_cols, "double"), partitions
        ).sum(compute_moments)
        or {}
    )
    fits_per_set = (
        solve_ridge(moments.get(index), inputs, labels, alpha)
        for index, labels in enumerate(label_sets)
    )
    return {name: fit for fits in fits_per_set for name, fit in fits.items()}


@dataclass
class _NewtonSolver:
    """Solver state for one classifier. Each iterate holds the coefficients on centred inputs, then the intercept."""

    label_index: int
    class_weights: tuple[float, float]
    trial: np.ndarray
    accepted: np.ndarray
    accepted_loss: float = np.inf

    def derivatives(
        self, design: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the weighted log loss, gradient and Hessian of a batch at the trial point."""
        weights = np.where(labels > 0, self.class_weights[1], self.class_weights[0])
        logits = design @ self.trial
        softplus = np.logaddexp(0, logits)
        probabilities = np.exp(logits - softplus)
        weighted_design = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        return {
            "loss": weights @ (softplus - labels * logits),
            "gradient": (weights * (probabilities - labels)) @ design,
            "hessian": weighted_design.T @ weighted_design,
        }

    def advance(self, sums: Mapping[str, np.ndarray], penalty: np.ndarray) -> float:
        """Take a Newton step and return the expected loss reduction. If the loss rose, backtrack and return inf."""
        loss = sums["loss"] + penalty @ self.trial**2 / 2
        if loss > self.accepted_loss:
            self.trial = (self.trial + self.accepted) / 2
            return np.inf
        gradient = sums["gradient"] + penalty * self.trial
        step = np.linalg.solve(sums["hessian"] + np.diag(penalty), gradient)
        if not np.isfinite(step).all():
            raise np.linalg.LinAlgError("a step is not finite")
        self.accepted, self.accepted_loss, self.trial = (
            self.trial,
            loss,
            self.trial - step,
        )
        return gradient @ step / 2


def fit_logistic(
    examples: DataFrame,
    inputs: Sequence[str],
    labels: Mapping[str, str],
    inverse_penalty: float = 1.0,
    max_iterations: int = 1000,
    partitions: int | None = None,
) -> dict[str, FitResult]:
    """Fit an L2-regularised logistic regression per label using Newton's method.

    Minimises class-balanced log loss plus half the squared coefficients divided by ``inverse_penalty``.
    ``labels`` maps model names to binary (0/1) columns. A label with only one class yields a failed fit.
    """
    n_inputs = len(inputs)
    penalty = np.append(np.full(n_inputs, 1 / inverse_penalty), 0)
    # Caching in single precision halves the data read per pass. Sums are still accumulated in double precision.
    with Matrices.of(
        examples, design_array_sql(inputs, list(labels.values()), "float"), partitions
    ).cached() as matrices:
        sums = matrices.sum(
            lambda matrix: {
                "count": len(matrix),
                "columns": matrix.sum(axis=0, dtype=np.float64),
            }
        )
        if sums is None:
            return dict.fromkeys(labels, _NO_EXAMPLES_RESULT)
        count = sums["count"]
        mean = sums["columns"] / sums["count"]
        input_mean = mean[:n_inputs]
        initial_point = np.zeros(n_inputs + 1)
        solvers = {
            name: _NewtonSolver(
                index,
                (0.5 / (1 - mean[index]), 0.5 / mean[index]),
                initial_point,
                initial_point,
            )
            for index, name in enumerate(labels, start=n_inputs)
            if 0 < mean[index] < 1
        }
        active = dict(solvers)
        fits = dict.fromkeys(
            labels, FitResult(None, count, "its training examples lack a class")
        )

        def compute_derivatives(matrix: np.ndarray) -> dict[str, dict[str, np.ndarray]]:
            design = np.column_stack(
                [matrix[:, :n_inputs] - input_mean, np.ones(len(matrix))]
            )
            return {
                name: solver.derivatives(design, matrix[:, solver.label_index])
                for name, solver in active.items()
            }

        for _ in range(max_iterations):
            if not active:
                break
            for name, derivatives in matrices.sum(compute_derivatives).items():
                try:
                    if active[name].advance(derivatives, penalty) < TOLERANCE * count:
                        del active[name]
                except np.linalg.LinAlgError as exc:
                    fits[name] = FitResult(
                        None, count, f"its equations cannot be solved: {exc}"
                    )
                    del active[name], solvers[name]
    if active:
        _log.warning(
            "Stopped after %d iterations before %s converged",
            max_iterations,
            ", ".join(active),
        )
    for name, solver in solvers.items():
        fits[name] = _build_fit_result(
            inputs,
            solver.trial[:-1],
            solver.trial[-1] - input_mean @ solver.trial[:-1],
            count,
        )
    return fits
