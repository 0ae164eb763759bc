"""Tests for network scoring against a per-unit reference, and for training, early stopping and resuming."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from stationcast.grains import DAILY, HOURLY
from stationcast.models import training
from stationcast.models.features import FeatureSet
from stationcast.models.network import DAILY_NETWORK, Network
from stationcast.models.training import TrainingSettings, train_network
from stationcast.operators.encoding import Dictionary
from stationcast.sources.tables import read_table
from tests.support import Expected, frame


class ReferenceNetwork:
    """Reference implementation that applies the weights table directly, one unit at a time."""

    def __init__(self, expected, name):
        weights = expected.connection.sql(
            f"FROM network_weights WHERE network = '{name}' ORDER BY unit"
        ).df()
        self.layers = dict(list(weights.groupby("layer")))

    def dense(self, layer, inputs, is_normalised=False):
        outputs = []
        for unit in self.layers[layer].itertuples():
            linear = inputs @ unit.weights + unit.bias
            normalised = (linear - unit.norm_mean) / np.sqrt(
                unit.norm_var + 1e-5
            ) * unit.norm_gain + unit.norm_shift
            outputs.append(np.maximum(normalised, 0) if is_normalised else linear)
        return np.column_stack(outputs)

    def embed(self, name, ids):
        layer = self.layers[f"embed_{name}"]
        embeddings = dict(zip(layer.unit, layer.weights))
        return np.array(
            [
                embeddings.get(int(category_id), 0 * layer.weights.iloc[0])
                for category_id in ids
            ]
        )


def predict_daily(network, source):
    """Return the network's nine outputs for each daily test sample in ``source``."""
    summary = source.frame("daily_window_summary").query("split == 'test'")
    wide = source.frame("daily_wide_features").query("split == 'test'")
    embeddings = [
        network.embed(name, summary[f"{name}_id"])
        for name in ("city", "country", "season")
    ]
    hidden = np.hstack(
        [*embeddings, *(np.stack(summary[name]) for name in summary.columns[6:])]
    )
    hidden = network.dense("deep2", network.dense("deep1", hidden, True), True)
    outputs = network.dense("output", hidden) + network.dense(
        "wide", wide.iloc[:, 3:].to_numpy(float)
    )
    return pd.DataFrame(
        outputs, pd.MultiIndex.from_frame(summary[["city", "time"]]), DAILY.targets
    )


def training_mean_and_std(daily_df):
    train_df = daily_df[pd.to_datetime(daily_df.time) < "2024-01-01"].select_dtypes(
        "number"
    )
    return train_df.mean(), train_df.std(ddof=0)


@pytest.fixture(scope="module")
def daily(expected):
    return predict_daily(ReferenceNetwork(expected, "daily"), expected)


@pytest.fixture(scope="module")
def hourly(small_dir):
    source = Expected(small_dir)
    network = ReferenceNetwork(source, "hourly")
    groups = source.frame("hourly_feature_groups")
    last_step = source.frame("hourly_last_step_features").query("split == 'test'")
    samples = last_step.merge(
        groups.rename(columns={"time": "last_input_time"}),
        on=["city", "last_input_time"],
    )
    ids, numerical, cyclical, flags = (
        np.stack(samples[name]) for name in groups.columns[3:7]
    )
    embedding_inputs = zip(
        ("city", "country", "code", "month", "hour", "season", "period"),
        (
            *ids.T,
            numerical[:, 28],
            numerical[:, 30],
            samples.season_id,
            samples.period_id,
        ),
    )
    hidden = np.hstack(
        [
            numerical,
            cyclical,
            flags,
            *(network.embed(*pair) for pair in embedding_inputs),
        ]
    )
    for layer in ("deep1", "deep2", "deep3"):
        hidden = network.dense(layer, hidden, True)
    fused = network.dense(
        "fusion",
        np.hstack([hidden, network.dense("wide", np.stack(samples.wide), True)]),
    )
    outputs = network.dense("output", np.maximum(fused, 0))
    return pd.DataFrame(
        outputs, pd.MultiIndex.from_frame(samples[["city", "time"]]), HOURLY.targets
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda weights: weights.where("layer <> 'embed_season'"),
            "embed_season is absent",
        ),
        (
            lambda weights: weights.where("layer <> 'deep2' OR unit <> 3"),
            "deep2 has 31 units",
        ),
        (
            lambda weights: weights.selectExpr(
                "* EXCEPT (weights)", "slice(weights, 1, 117) AS weights"
            ),
            "width",
        ),
    ],
)
def test_rejects_malformed_weights(spark, small_dir, damage, message):
    with pytest.raises(ValueError, match=message):
        Network.from_table(
            damage(read_table(spark, small_dir, "network_weights")), DAILY_NETWORK
        )


def forecast_errors(predictions, samples, grain, get_last_input):
    """Return per-target absolute errors for the forecast and the training-mean and persistence baselines."""
    test_df = samples[samples.split == "test"]
    actual = np.stack(test_df.targets)
    pivoted = predictions.pivot(index=["city", "time"], columns="target")
    np.testing.assert_allclose(
        pivoted["actual"][list(grain.targets)], actual, atol=1e-9
    )
    train_mean = np.stack(samples[samples.split == "train"].targets).mean(axis=0)
    forecasts = (
        pivoted["predicted"][list(grain.targets)].to_numpy(),
        train_mean,
        get_last_input(test_df),
    )
    return [
        pd.DataFrame(np.abs(actual - forecast), columns=grain.targets)
        for forecast in forecasts
    ]


def test_training_resumes_exactly_and_keeps_best_epoch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    features = FeatureSet.from_observations(spark, awkward_dir, DAILY)
    # The values are noise, so a high learning rate overfits quickly.
    settings = TrainingSettings(
        epochs=30, patience=3, batch_size=16, learning_rate=0.05, dropout=0.05, shards=4
    )
    run_epoch, snapshots = training._run_epoch, []

    def run_epoch_with_interrupt(matrices, problem, progress):
        snapshots.append(problem.finish(progress.state["parameters"]))
        if len(snapshots) == 3:
            raise KeyboardInterrupt
        run_epoch(matrices, problem, progress)

    uninterrupted = train_network(
        features, DAILY_NETWORK, str(tmp_path / "whole"), settings
    )
    monkeypatch.setattr(training, "_run_epoch", run_epoch_with_interrupt)
    with pytest.raises(KeyboardInterrupt):
        train_network(features, DAILY_NETWORK, str(tmp_path / "stopped"), settings)
    resumed = train_network(
        features, DAILY_NETWORK, str(tmp_path / "stopped"), settings
    )
    del snapshots[2]
    best_epoch = 1 + int(np.argmin([loss for _, _, loss in uninterrupted.history]))
    assert resumed.history == uninterrupted.history
    assert len(snapshots) - 1 == len(uninterrupted.history) == best_epoch + 3 < 30
    np.testing.assert_equal(
        resumed.network.parameters, snapshots[best_epoch].parameters
    )
    retrained = train_network(
        features, DAILY_NETWORK, str(tmp_path / "whole"), replace(settings, epochs=1)
    )
    assert len(retrained.history) == 1


def test_weights_depend_on_data_and_settings_but_not_parallelism(
    spark, awkward_dir, tmp_path, monkeypatch
):
    features = FeatureSet.from_observations(spark, awkward_dir, DAILY)

    def train(feature_set, folder, cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        return train_network(
            feature_set,
            DAILY_NETWORK,
            str(tmp_path / folder),
            TrainingSettings(epochs=1),
        ).history

    assert train(features, "one", 1) == train(replace(features), "five", 5)
    perturbed_df = features.stored.withColumn(
        "rain_sum", F.expr("rain_sum + IF(time = DATE '2023-10-01', 1e-5, 0)")
    )
    train(replace(features, stored=perturbed_df), "one", 1)
    assert len(list((tmp_path / "one").iterdir())) == 2


def test_every_city_has_an_embedding_and_unused_embeddings_stay_zero(
    spark, awkward_dir, tmp_path
):
    features = FeatureSet.from_observations(spark, awkward_dir, DAILY)
    cities_df = features.model.encoder.dictionaries["city"].entries
    shifted_df = cities_df.select(
        "category", F.expr("category_id + 600000 AS category_id")
    )
    features.model.encoder.dictionaries["city"] = Dictionary(shifted_df, 600_003)
    settings = TrainingSettings(epochs=1, batch_size=16, shards=2)
    network = train_network(features, DAILY_NETWORK, str(tmp_path), settings).network
    embeddings = Network.from_table(network.to_table(spark), DAILY_NETWORK).parameters[
        "embed_city", "weights"
    ]
    assert len(embeddings) == 600_003
    assert np.flatnonzero(embeddings.any(axis=1)).tolist() == [600_001, 600_002]


def test_embedding_is_averaged_only_over_shards_that_used_it():
    first_shard = training._RowSums.of(np.full((3, 1), 2.0), np.array([1.0, 1.0, 0.0]))
    second_shard = training._RowSums.of(np.full((3, 1), 6.0), np.array([0.0, 3.0, 0.0]))
    assert (first_shard + second_shard).averaged_into(
        np.full((3, 1), 9.0)
    ).ravel().tolist() == [2, 5, 9]
