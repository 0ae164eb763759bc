"""Reloaded models must produce the same output on new rows as the originals. All texts and vectors are synthetic."""

import numpy as np
import pytest

from stationcast.llm import quality_classifier
from stationcast.llm.subwords import HashingSettings, SubwordModel
from stationcast.llm.whitening import Whitening
from stationcast.runtime import local
from stationcast.runtime.local import create_small_df
from tests.llm.corpora import documents, random_text


def embeddings(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def test_classifier_round_trip_preserves_hashing_and_scores(spark, tmp_path):
    rng = np.random.default_rng(0)
    path = str(tmp_path / "models [1]" / "quality.npz")
    parameters = (
        rng.normal(size=shape).astype(np.float32) for shape in ((97, 4), (2, 4), 2)
    )
    model = SubwordModel(HashingSettings(buckets=97, ngram_lengths=(3, 5)), *parameters)
    quality_classifier.save(spark, model, path)
    loaded = quality_classifier.load(spark, path)
    docs = documents(spark, [(1, random_text(1, 40)), (2, None), (3, "é")], 1)
    assert loaded.hashing == model.hashing
    assert (
        quality_classifier.score(docs, loaded).collect()
        == quality_classifier.score(docs, model).collect()
    )


@pytest.mark.parametrize("count", [0, 40])
def test_whitening_round_trip_preserves_transform(spark, tmp_path, count):
    train_df = embeddings(
        spark, np.random.default_rng(1).normal(size=(count, 3)).tolist()
    )
    model = Whitening.fit(train_df, max_components=2)
    path = str(tmp_path / "whitening.npz")
    model.save(spark, path)
    loaded = Whitening.load(spark, path)
    test_df = embeddings(spark, [[1.0, 2.0, 3.0], None, [4.0]])
    assert (loaded.count, loaded.total_variance) == (count, model.total_variance)
    assert loaded.transform(test_df).collect() == model.transform(test_df).collect()


def test_rejects_missing_existing_wrong_type_and_oversized_files(
    spark, tmp_path, monkeypatch
):
    model = SubwordModel.untrained(HashingSettings(buckets=50), 4, 2, seed=0)
    path = str(tmp_path / "model.npz")
    with pytest.raises(FileNotFoundError, match="no quality classifier"):
        quality_classifier.load(spark, path)
    quality_classifier.save(spark, model, path)
    with pytest.raises(FileExistsError):
        quality_classifier.save(spark, model, path)
    with pytest.raises(ValueError, match="holds no whitening"):
        Whitening.load(spark, path)
    monkeypatch.setattr(local, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        quality_classifier.load(spark, path)
