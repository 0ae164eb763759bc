"""Multi-horizon ridge regression for the hourly targets, with all models fitted or evaluated in a single pass.

An example is a pair of readings from one station, exactly ``horizon`` hours apart. Pairs are never materialized.
Readings are grouped into series by city and second of the hour, so each series has at most one row per hour
however often the station reports. The series are shuffled and sorted once, then each task pairs its rows for
every horizon and keeps only aggregates.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import starmap

import numpy as np
from pyspark.sql import functions as F

from stationcast.grains import HOURLY
from stationcast.models import linear, regression
from stationcast.models.features import FeatureSet
from stationcast.models.linear import LinearModel, LinearModels, ModelKey
from stationcast.models.matrices import Matrices, Moments, Summary, total
from stationcast.models.regression import FitResult
from stationcast.operators.series import POSITION, Series
from stationcast.operators.windows import Windows

LONGEST_HORIZON = 48

_HOURLY_SERIES = Series(keys=("city", "second_of_hour"), block_span=None)

# Matrix column layout: input features first, then targets.
_INPUTS = slice(-len(HOURLY.targets))
_MEASURES = slice(-len(HOURLY.targets), None)

# Maps each horizon to the row indices of its pairs: (earlier input rows, later target rows).
type _Pairs = Mapping[int, tuple[np.ndarray, np.ndarray]]


def hourly_model_keys(max_horizon: int = LONGEST_HORIZON) -> list[ModelKey]:
    if max_horizon < 1:
        raise ValueError(
            f"The longest horizon must be at least 1 hour, not {max_horizon}"
        )
    return [
        ModelKey(HOURLY.name, target, horizon)
        for horizon in range(1, max_horizon + 1)
        for target in HOURLY.targets
    ]


def _iter_pair_batches(
    matrices: Iterator[np.ndarray], horizons: Sequence[int]
) -> Iterator[tuple[np.ndarray, _Pairs]]:
    """Yield each batch of rows with its pair indices by horizon.

    The first input column holds the hours since the previous row. Trailing rows carry over to the next batch.
    """
    carryover, max_horizon = None, max(horizons)
    for matrix in matrices:
        rows = matrix if carryover is None else np.vstack([carryover, matrix])
        # No pair spans a gap longer than the maximum horizon, so cap the gaps to keep the hour lookup array small.
        row_hours = max_horizon + np.cumsum(
            np.minimum(rows[:, 0], max_horizon + 1)
        ).astype(np.intp)
        pairs = {}
        unique_hours, first_idx = np.unique(row_hours, return_index=True)
        hour_to_row = np.full(row_hours[-1] + 1, -1)
        hour_to_row[unique_hours] = first_idx
        for horizon in horizons:
            input_idx = hour_to_row[row_hours[-len(matrix) :] - horizon]
            matched_idx = np.flatnonzero(input_idx >= 0)
            if len(matched_idx):
                pairs[horizon] = input_idx[matched_idx], matched_idx + (
                    len(rows) - len(matrix)
                )
        yield rows[:, 1:], pairs
        carryover = rows[-max_horizon:]


def _moments_by_horizon(rows: np.ndarray, pairs: _Pairs) -> dict[int, Moments]:
    """Compute the joint moments of the earlier rows' inputs and the later rows' targets for each horizon.

    Most rows start a pair at most horizons, so the Gram matrix of the inputs is computed once and each dense
    horizon subtracts its unpaired rows. A sparse horizon, where most rows are unpaired, is computed directly.
    The input-target cross products for all dense horizons come from a single matrix multiplication.
    """
    origin = rows[0]
    inputs, targets = rows[:, _INPUTS] - origin[_INPUTS], rows[:, _MEASURES].T.copy()
    shift = inputs.mean(axis=0)
    inputs -= shift
    input_sums = inputs.sum(axis=0)
    gram = inputs.T @ inputs
    is_finite = np.isfinite(gram).all()
    dense_horizons = [
        horizon
        for horizon, (input_idx, _) in pairs.items()
        if is_finite and 2 * len(input_idx) >= len(rows)
    ]
    aligned_targets = np.zeros((len(dense_horizons), *targets.shape))
    target_moments = {}
    for horizon, horizon_targets in zip(dense_horizons, aligned_targets, strict=True):
        input_idx, target_idx = pairs[horizon]
        actual = targets.take(target_idx, axis=1)
        target_moments[horizon] = Moments.of(actual.T)
        for target, centred in zip(
            horizon_targets, actual - target_moments[horizon].mean[:, None], strict=True
        ):
            target[input_idx] = centred
    cross_products = (aligned_targets.reshape(-1, len(rows)) @ inputs).reshape(
        len(dense_horizons), len(targets), len(input_sums)
    )

    def compute_moments(
        horizon: int, input_idx: np.ndarray, target_idx: np.ndarray
    ) -> Moments:
        if horizon not in target_moments:
            return Moments.of(
                np.hstack([rows[input_idx, _INPUTS], rows[target_idx, _MEASURES]])
            )
        count = len(input_idx)
        dense_idx = dense_horizons.index(horizon)
        unpaired = np.delete(inputs, input_idx, axis=0)
        mean = (input_sums - unpaired.sum(axis=0)) / count
        scatter = gram - unpaired.T @ unpaired - count * np.outer(mean, mean)
        cross = cross_products[dense_idx] - np.outer(
            aligned_targets[dense_idx].sum(axis=1), mean
        )
        means = np.concatenate(
            [origin[_INPUTS] + shift + mean, target_moments[horizon].mean]
        )
        return Moments(
            count,
            means,
            np.block([[scatter, cross.T], [cross, target_moments[horizon].scatter]]),
        )

    return {
        horizon: compute_moments(horizon, *indices)
        for horizon, indices in pairs.items()
    }


def _errors_by_horizon(
    weights: Mapping[int, np.ndarray], rows: np.ndarray, pairs: _Pairs
) -> dict[int, dict]:
    """Sum the errors for each horizon. Rows are scored before indexing to avoid copying the inputs per horizon."""
    inputs = rows[:, _INPUTS].T.copy()
    targets = rows[:, _MEASURES].T.copy()

    def sum_errors(
        horizon_weights: np.ndarray, input_idx: np.ndarray, target_idx: np.ndarray
    ) -> dict[str, Moments | np.ndarray]:
        actual = targets.take(target_idx, axis=1)
        errors = (
            (horizon_weights[:-1].T @ inputs).take(input_idx, axis=1)
            + horizon_weights[-1, :, None]
            - actual
        )
        return {
            "actual": Moments.of(actual.T),
            "absolute": np.abs(errors).sum(axis=1),
            "squared": np.square(errors).sum(axis=1),
            "unchanged": np.abs(targets.take(input_idx, axis=1) - actual).sum(axis=1),
        }

    return {
        horizon: sum_errors(weights[horizon], *indices)
        for horizon, indices in pairs.items()
    }


class HourPairs:
    """Training and test examples for models of an hourly target whose horizon is in hours rather than rows."""

    def __init__(self, features: FeatureSet, keys: Collection[ModelKey]) -> None:
        self.features, self.keys = features, list(keys)
        self.horizons = sorted({key.horizon for key in keys})

    def fit(self) -> dict[ModelKey, FitResult]:
        """Fit a model for each key on the pairs in the training split."""
        input_cols = linear.model_inputs(self.features.rows(), HOURLY)
        moments = self._sum("train", input_cols, _moments_by_horizon)
        fits = {
            horizon: regression.solve_ridge(
                moments.get(horizon), input_cols, HOURLY.targets
            )
            for horizon in self.horizons
        }
        return {key: fits[key.horizon][key.task] for key in self.keys}

    def scores(self, models: LinearModels) -> dict[ModelKey, dict]:
        """Return each model's test pair count ``n``, error metrics and no-change ``persistence_mae``, in scaled units."""
        input_cols = linear.input_names(models.values())

        def build_weight_matrix(horizon: int) -> np.ndarray:
            horizon_models = (
                models.get(ModelKey(HOURLY.name, name, horizon), LinearModel(0.0, {}))
                for name in HOURLY.targets
            )
            return np.column_stack(
                [model.as_vector(input_cols) for model in horizon_models]
            )

        weights = {horizon: build_weight_matrix(horizon) for horizon in self.horizons}
        error_sums = self._sum("test", input_cols, partial(_errors_by_horizon, weights))

        def compute_metrics(key: ModelKey) -> dict:
            if key.horizon not in error_sums:
                return {"n": 0}
            stats = error_sums[key.horizon]
            idx = HOURLY.targets.index(key.task)
            n = stats["actual"].count
            ss_tot = stats["actual"].scatter[idx, idx]
            ss_res = stats["squared"][idx]
            return {
                "n": n,
                "mae": stats["absolute"][idx] / n,
                "rmse": np.sqrt(ss_res / n),
                "r2": 1 - ss_res / ss_tot if ss_tot else 0.0,
                "persistence_mae": stats["unchanged"][idx] / n,
            }

        return {key: key._asdict() | compute_metrics(key) for key in models}

    def _sum(
        self,
        split: str,
        input_cols: Sequence[str],
        summarise: Callable[[np.ndarray, _Pairs], dict[int, Summary]],
    ) -> dict[int, Summary]:
        """Apply ``summarise`` to each batch of rows and pairs in a split, and sum the results by horizon."""
        features, horizons = self.features, self.horizons
        second_of_hour = F.expr("60 * minute(time) + extract(SECOND FROM time)")
        df = (
            features.stored_rows(split)
            .drop(POSITION)
            .withColumn("second_of_hour", second_of_hour)
        )
        windows = Windows(
            df,
            _HOURLY_SERIES,
            length=1,
            horizon=0,
            lookahead=1,
            derive=features.derive,
            tasks=features.tasks,
        )
        # Give the first row of each series a gap above the maximum horizon so that pairs never cross series.
        gap_sql = f"coalesce((time - {windows.ago('time', 1)}) DIV INTERVAL 1 HOUR, {horizons[-1] + 1})"
        series_df = windows.select(
            {"gap": gap_sql} | {name: name for name in (*input_cols, *HOURLY.targets)}
        )
        array_sql = regression.design_array_sql(
            ["gap", *input_cols], HOURLY.targets, "double"
        )
        matrices = Matrices.of(
            series_df.sortWithinPartitions(*_HOURLY_SERIES.keys, "time"),
            array_sql,
            features.tasks,
        )

        def summarise_partition(
            batches: Iterator[np.ndarray],
        ) -> dict[int, Summary] | None:
            return total(starmap(summarise, _iter_pair_batches(batches, horizons)))

        summary_bytes = 8 * len(horizons) * (len(input_cols) + len(HOURLY.targets)) ** 2
        return matrices.sum_partitions(summarise_partition, summary_bytes) or {}
