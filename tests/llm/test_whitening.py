"""All vectors in this file are synthetic."""

import math

import numpy as np
import pytest

from stationcast.llm import whitening
from stationcast.llm.whitening import Whitening, whiten
from stationcast.models import matrices
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import with_clashing_columns


def embeddings(spark, vectors, num_partitions=3):
    vector_list = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return create_small_df(
        spark, enumerate(vector_list), "vec_id long, embedding array<double>"
    ).repartition(num_partitions)


def whitened(df):
    return [row.whitened for row in df.orderBy("vec_id").collect()]


def make_rows_with_stddevs(stddevs, num_rows, seed=0):
    """Return centred rows with exactly ``stddevs`` along random orthogonal directions, and those directions."""
    rng = np.random.default_rng(seed)
    scores = np.linalg.qr(
        np.column_stack([np.ones(num_rows), rng.normal(size=(num_rows, len(stddevs)))])
    ).Q[:, 1:]
    directions = np.linalg.qr(rng.normal(size=(len(stddevs), len(stddevs)))).Q
    return scores * math.sqrt(num_rows) * stddevs @ directions, directions


def test_components_match_numpy_svd(spark, monkeypatch):
    monkeypatch.setattr(matrices, "GATHERED_BYTES", 1)
    vectors = np.random.default_rng(1).normal(size=(900, 13)) * np.arange(1, 14) + 1e6
    vectors[:300] = vectors[0]
    df = embeddings(spark, vectors)
    model = Whitening.fit(df, max_components=5)
    scores, singular_values, directions = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signs = np.sign((model.components * directions[:5]).sum(axis=1))
    np.testing.assert_allclose(
        model.components, signs[:, None] * directions[:5], atol=1e-12
    )
    np.testing.assert_allclose(
        model.explained,
        (singular_values**2 / (singular_values**2).sum())[:5],
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        whitened(model.transform(df)), 30 * signs * scores[:, :5], atol=1e-8
    )
    assert model.identity_error(df) < 1e-12
    assert model.identity_error(embeddings(spark, 2 * vectors)) == pytest.approx(3)


def test_recovers_components_below_covariance_matrix_precision(spark):
    stddevs = np.logspace(0, -11, 12)
    vectors, directions = make_rows_with_stddevs(stddevs, 500)
    assert abs(np.linalg.eigvalsh(np.cov(vectors.T))[0]) > 100 * stddevs[-1] ** 2
    df = embeddings(spark, vectors)
    model = Whitening.fit(df)
    np.testing.assert_allclose(np.sqrt(model.variances), stddevs, rtol=1e-4)
    np.testing.assert_allclose(
        np.abs(model.components @ directions.T), np.eye(12), atol=1e-4
    )
    assert model.identity_error(df) < 1e-4


def test_drops_zero_variance_directions(spark):
    independent = np.random.default_rng(2).normal(size=(200, 3))
    vectors = np.column_stack(
        [
            np.full(200, 1e5 + 0.1),
            independent,
            independent[:, 0],
            independent.sum(axis=1),
            np.zeros(200),
        ]
    )
    for inputs, rank in (vectors, 3), (vectors[:3], 2):
        actual = np.array(whitened(whiten(embeddings(spark, inputs))))
        np.testing.assert_allclose(
            actual.T @ actual / len(inputs), np.eye(rank), atol=1e-9
        )


def test_invalid_vectors_map_to_null_and_are_excluded_from_fit(spark):
    valid = [[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0], [0.0, -2.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = with_clashing_columns(embeddings(spark, valid + invalid)).selectExpr(
        "*", "0 AS whitened"
    )
    result_df = whiten(df)
    actual = whitened(result_df)
    assert result_df.columns == df.columns and actual[4:] == [None] * len(invalid)
    np.testing.assert_allclose(
        actual[:4],
        math.sqrt(2) * np.array([[0, 1], [0, -1], [1, 0], [-1, 0]]),
        atol=1e-12,
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None], [None]), ([[0.1, 7.0]], [[]]), ([[0.1, 7.0]] * 7, [[]] * 7)],
)
def test_zero_variance_input_has_no_components(spark, vectors, expected):
    assert whitened(whiten(embeddings(spark, vectors))) == expected


def test_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="too long"):
        Whitening.fit(embeddings(spark, [[1.0, 2.0, 3.0]]))
