"""Tests that hour-pair aggregates match a brute-force reference without repeating input products for each horizon."""

from itertools import starmap

import numpy as np
import pytest

from stationcast.models import hour_pairs
from stationcast.models.matrices import Moments, total

HORIZONS = [1, 2, 7, 48]


def make_hourly_series(steps):
    """Generate rows of: hours since the previous row, four inputs (one constant, one far from 0) and five measures."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(900, 9)) * [0, *[1] * 8] + [0.1, 1e6, *[0] * 7]
    return np.column_stack([rng.choice(steps, len(values)), values])


def brute_force_pairs(rows, horizon):
    by_hour = dict(zip(np.cumsum(rows[:, 0]), rows[:, 1:], strict=True))
    hours = [hour for hour in by_hour if hour + horizon in by_hour]
    return np.array([by_hour[hour] for hour in hours]), np.array(
        [by_hour[hour + horizon][4:] for hour in hours]
    )


def build_pair_batches(rows):
    return hour_pairs._iter_pair_batches(iter(np.split(rows, [400, 401])), HORIZONS)


@pytest.mark.parametrize("steps", [[1], [1] * 9 + [3], [1, 2, 5, 20]])
def test_moments_match_brute_force(steps):
    rows = make_hourly_series(steps)
    actual = total(starmap(hour_pairs._moments_by_horizon, build_pair_batches(rows)))
    for horizon in HORIZONS:
        origins, targets = brute_force_pairs(rows, horizon)
        expected = Moments.of(np.hstack([origins[:, :4], targets]))
        assert actual[horizon].count == expected.count
        assert not actual[horizon].scatter[0].any()
        np.testing.assert_allclose(
            actual[horizon].mean, expected.mean, rtol=1e-12, atol=1e-12
        )
        np.testing.assert_allclose(
            actual[horizon].scatter, expected.scatter, rtol=1e-9, atol=1e-7
        )


def test_dense_series_computes_only_measure_moments_per_horizon(monkeypatch):
    widths, original_of = set(), Moments.of
    monkeypatch.setattr(
        Moments, "of", lambda matrix: widths.add(matrix.shape[1]) or original_of(matrix)
    )
    hour_pairs._moments_by_horizon(
        *next(build_pair_batches(make_hourly_series([1] * 9 + [3])))
    )
    assert widths == {5}


@pytest.mark.parametrize("steps", [[1], [1, 2, 5, 20]])
def test_errors_match_brute_force_without_copying_rows(steps):
    class NoFancyIndexArray(np.ndarray):
        def __getitem__(self, index):
            assert not isinstance(index, np.ndarray)
            return np.asarray(self)[index]

    rows = make_hourly_series(steps)
    weights = {
        horizon: np.random.default_rng(horizon).normal(size=(5, 5))
        for horizon in HORIZONS
    }
    actual = total(
        hour_pairs._errors_by_horizon(weights, batch.view(NoFancyIndexArray), pairs)
        for batch, pairs in build_pair_batches(rows)
    )
    for horizon, coefficients in weights.items():
        origins, targets = brute_force_pairs(rows, horizon)
        errors = origins[:, :4] @ coefficients[:-1] + coefficients[-1] - targets
        expected = {
            "absolute": np.abs(errors),
            "squared": errors**2,
            "unchanged": np.abs(origins[:, 4:] - targets),
        }
        assert actual[horizon]["actual"].count == len(targets)
        for name, values in expected.items():
            np.testing.assert_allclose(
                actual[horizon][name], values.sum(axis=0), rtol=1e-12
            )


def test_all_horizons_share_one_input_matrix_product():
    operand_shapes = []

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            return np.asarray(self) @ other

        def __rmatmul__(self, other):
            operand_shapes.append(self.shape)
            return other @ np.asarray(self)

    rows, pairs = next(build_pair_batches(make_hourly_series([1] * 9 + [3])))
    assert list(hour_pairs._moments_by_horizon(rows.view(MatmulSpy), pairs)) == HORIZONS
    assert operand_shapes.count((len(rows), 4)) == 2


def test_pairs_do_not_span_gaps_longer_than_max_horizon():
    rows = make_hourly_series([1, 1, 1, 5, 47, 48, 49, 10**12])
    actual = total(starmap(hour_pairs._moments_by_horizon, build_pair_batches(rows)))
    for horizon in HORIZONS:
        _, targets = brute_force_pairs(rows, horizon)
        assert actual[horizon].count == len(targets)
        np.testing.assert_allclose(
            actual[horizon].mean[4:], targets.mean(axis=0), atol=1e-12
        )
