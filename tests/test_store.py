"""Tests that saved models are isolated from other models, earlier saves and failed writes in the same store."""

import json
from functools import partial

import numpy as np
import pytest

from stationcast.grains import DAILY
from stationcast.models.catalog import ModelCatalog, CatalogEntry
from stationcast.models.examples import model_keys
from stationcast.models.features import FeatureSet
from stationcast.models.linear import LinearModel
from stationcast.models.network import DAILY_NETWORK
from stationcast.models.regression import FitResult
from stationcast.models.store import ModelStore
from stationcast.models.training import TrainingSettings, train_network
from stationcast.plans import linear as jobs
from stationcast.runtime import files, local
from stationcast.runtime.local import run_concurrently
from tests.builders import day, reading, write_observations
from tests.support import assert_same_rows, records

RAIN, SNOW, WIND = model_keys(DAILY, ["rain", "snow", "wind"], 0)

# The deep branch initially outputs zero, so embeddings are only updated from a shard's second step onwards.
FAST_TRAINING_SETTINGS = TrainingSettings(epochs=1, shards=2, batch_size=16)


def write_two_stations(folder, second_latitude, has_snow, names="AB"):
    rows = [
        reading(
            DAILY,
            city,
            day(n),
            latitude=latitude,
            precipitation_sum=n % 3,
            rain_sum=n % 3 * (not has_snow),
        )
        | {"wind_speed_10m_max": latitude / 5 + n % 4}
        for city, latitude in zip(names, (40.0, second_latitude), strict=True)
        for n in range(-40, 15)
    ]
    return write_observations(folder, DAILY, rows)


def get_model_statuses(spark, folder):
    return {
        row.task: (row.status, row.saved_in)
        for row in jobs.list_saved_models(spark, folder).collect()
    }


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    return FeatureSet.from_observations(
        spark, write_two_stations(tmp_path_factory.mktemp("pair"), 60.0, True), DAILY
    )


def test_reused_store_produces_same_models_as_new_store(
    spark, small_dir, awkward_dir, tmp_path
):
    reused_dir = str(tmp_path / "used")
    new_dir = str(tmp_path / "new")
    jobs.train_and_save(ModelStore(spark, reused_dir), awkward_dir, [WIND])
    old_rows = records(
        jobs.evaluate_saved_models(spark, small_dir, model_dir=reused_dir)
    )
    for folder in reused_dir, new_dir:
        jobs.train_and_save(
            ModelStore(spark, folder),
            small_dir,
            jobs.WEEK_AHEAD_KEYS + jobs.NEXT_DAY_RAIN_KEYS,
        )
    expected = ModelStore(spark, new_dir).all_linear()
    actual = ModelStore(spark, reused_dir).all_linear()
    assert len(expected) == 50 and actual.keys() == {*expected, WIND}
    for key, model in expected.items():
        assert dict(actual[key].terms()) == pytest.approx(dict(model.terms()), abs=1e-7)
    new_rows = records(jobs.evaluate_saved_models(spark, small_dir, model_dir=new_dir))
    assert_same_rows(
        jobs.evaluate_saved_models(spark, small_dir, model_dir=reused_dir),
        new_rows + old_rows,
        tolerance=1e-7,
    )


def test_failed_task_keeps_previous_model_and_scaler(spark, tmp_path):
    snow_dir = write_two_stations(tmp_path / "snowy", 60.0, True)
    no_snow_dir = write_two_stations(tmp_path / "dry", 80.0, False)
    folder = str(tmp_path / "models")
    score = partial(jobs.score_linear_models, spark, snow_dir, model_dir=folder)
    jobs.train_daily_linear_tasks(spark, snow_dir, folder, tasks=["snow", "wind"])
    previous_scores = records(score(tasks=["snow"]))
    summary = jobs.train_daily_linear_tasks(
        spark, no_snow_dir, folder, tasks=["snow", "wind"]
    )
    assert dict(summary.select("task", "status").collect()) == {
        "snow": "failed",
        "wind": "ok",
    }
    assert get_model_statuses(spark, folder) == {"snow": ("kept", 1), "wind": ("ok", 2)}
    assert_same_rows(score().filter("task = 'snow'"), previous_scores)
    models = map(ModelStore(spark, folder).feature_model, (SNOW, WIND))
    assert [
        model.scaler.statistics["latitude"].std for model in models
    ] == pytest.approx([10, 20])


def test_interrupt_before_commit_leaves_store_unchanged(
    spark, features, tmp_path, monkeypatch
):
    folder = str(tmp_path / "models")
    publish = files.publish_json
    ModelStore(spark, folder).save_linear(
        {WIND: FitResult(LinearModel(1.0, {"latitude": 2.0}), 5)}, features.model
    )
    other_model = FeatureSet.from_observations(
        spark, write_two_stations(tmp_path / "other", 80.0, True), DAILY
    ).model
    fits = {
        WIND: FitResult(LinearModel(3.0, {"latitude": 4.0}), 5),
        RAIN: FitResult(failure="it has one class"),
    }

    def interrupt_on_commit(session, path, value):
        if "commits" in path:
            raise KeyboardInterrupt
        publish(session, path, value)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "publish_json", interrupt_on_commit)
        ModelStore(spark, folder).save_linear(fits, other_model)
    snapshot = ModelStore(spark, folder)
    assert get_model_statuses(spark, folder) == {"wind": ("ok", 1)}

    assert ModelStore(spark, folder).save_linear(fits, other_model) == {
        WIND: fits[WIND].model
    }
    assert get_model_statuses(spark, folder) == {
        "wind": ("ok", 2),
        "rain": ("failed", None),
    }
    assert snapshot.all_linear()[WIND].intercept == 1 and snapshot.feature_model(
        WIND
    ).is_like(features.model)


def test_feature_models_are_deduplicated_unless_category_ids_differ(
    spark, features, tmp_path
):
    store = ModelStore(spark, tmp_path)
    fit = FitResult(LinearModel(0.0, {}), 1)
    identical_dir, renamed_dir = (
        write_two_stations(tmp_path / names, 60.0, True, names)
        for names in ("AB", "AC")
    )
    store.save_linear({WIND: fit}, features.model)
    store.save_linear(
        {RAIN: fit}, FeatureSet.from_observations(spark, identical_dir, DAILY).model
    )
    store.save_linear(
        {SNOW: fit}, FeatureSet.from_observations(spark, renamed_dir, DAILY).model
    )
    assert store.feature_model(RAIN) is store.feature_model(WIND)
    assert not store.feature_model(SNOW).is_like(store.feature_model(WIND))
    assert len(list((tmp_path / "models" / "features").iterdir())) == 2


def test_concurrent_commits_preserve_all_models(spark, tmp_path, monkeypatch):
    keys = model_keys(DAILY, ["wind"], *range(6))
    folder = str(tmp_path)
    publish = files.publish_json
    run_concurrently(
        spark,
        *(
            partial(ModelCatalog(spark, folder).commit, {key: CatalogEntry("w", "f")})
            for key in keys
        ),
    )

    def publish_with_conflict(session, path, value):
        monkeypatch.undo()
        publish(
            session,
            path,
            [row for row in value if row["task"] != "snow"] + [RAIN._asdict()],
        )
        publish(session, path, value)

    monkeypatch.setattr(files, "publish_json", publish_with_conflict)
    ModelCatalog(spark, folder).commit({SNOW: CatalogEntry("w", "f")})
    catalog = ModelCatalog(spark, folder)
    assert (catalog.version, set(catalog.entries)) == (8, {*keys, RAIN, SNOW})


def test_rejects_tampered_coefficients(spark, features, tmp_path):
    ModelStore(spark, tmp_path).save_linear(
        {WIND: FitResult(LinearModel(1.0, {}), 1)}, features.model
    )
    (model_path,) = (tmp_path / "models" / "linear").glob("*.json")
    model_path.with_name(f".{model_path.name}.crc").unlink()
    model_path.write_text(json.dumps([[*WIND, 2.0, []]]))
    with pytest.raises(ValueError, match="was changed"):
        ModelStore(spark, tmp_path).all_linear()


def test_rejects_oversized_model_state_before_loading(
    spark, small_dir, features, monkeypatch
):
    monkeypatch.setattr(local, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="training state are too many"):
        train_network(features, DAILY_NETWORK, "unused", FAST_TRAINING_SETTINGS)
    with pytest.raises(ValueError, match="daily network are too many"):
        ModelStore(spark, small_dir).network(DAILY)
