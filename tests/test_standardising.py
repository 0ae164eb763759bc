"""Tests that an epoch standardises its selected samples using only one copy of the data."""

import tracemalloc

import numpy as np

from stationcast.models import training
from stationcast.models.matrices import Moments
from stationcast.models.network import DAILY_NETWORK


def test_selected_samples_are_standardised_with_single_copy():
    rng = np.random.default_rng(8)
    matrix = np.hstack(
        [rng.integers(9, size=(2000, 4)), rng.normal(3, 2, (2000, 134))]
    ).astype(np.float32)
    problem = training._Problem(
        DAILY_NETWORK, training.TrainingSettings(), 8, Moments.of(matrix[:, 4:])
    )
    indices = rng.permutation(len(matrix))
    selected = matrix[indices]
    scaled = (
        selected[:, 4:] - problem.moments.mean.astype(np.float32)
    ) * problem.gain.astype(np.float32)
    tracemalloc.start()
    try:
        actual = problem.parts(matrix, indices)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_equal(
        actual,
        (selected[:, 1:4], scaled[:, :103], scaled[:, 103:125], selected[:, -9:]),
    )
    np.testing.assert_equal(matrix[indices], selected)
    assert peak_bytes < 1.5 * matrix.nbytes
