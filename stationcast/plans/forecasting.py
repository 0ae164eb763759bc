"""Inference jobs that apply saved models to future periods and newly downloaded data.

With a ``model_dir``, these jobs fit nothing and fail if a model, dictionary or statistic is missing.
Otherwise they use the models in ``data_dir``, first fitting any missing feature model and saving it to ``output_dir``.
Daily jobs blend using ``weights``, or the weights saved in ``weights_dir``; see :mod:`stationcast.plans.members`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.grains import DAILY, HOURLY
from stationcast.models.features import FeatureModel, FeatureSet, Period
from stationcast.models.linear import ModelKey
from stationcast.models.network import Network
from stationcast.models.store import ModelStore, get_grain, network_key
from stationcast.operators import samples
from stationcast.operators.cleaning import clean
from stationcast.plans.ingest import parsed_payloads
from stationcast.plans.members import (
    MEMBER_WEIGHTS,
    DailyEnsemble,
    Weights,
    blend_weights,
)
from stationcast.plans.networks import physical_hours
from stationcast.plans.streams import stream_latest_windows
from stationcast.runtime.local import run_concurrently
from stationcast.runtime.scratch import materialize
from stationcast.sources import archive
from stationcast.sources.tables import Output
from stationcast.streaming import latest

__all__ = [
    "forecast_next_day",
    "forecast_next_hour",
    "forecast_streamed_hours",
    "predict_daily_history",
    "predict_new_downloads",
]


@dataclass(frozen=True)
class _Job:
    """Input directory, model store and output location of an inference job."""

    data_dir: str
    store: ModelStore
    output: Output
    may_fit: bool

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        model_dir: str | None,
    ) -> "_Job":
        return cls(
            data_dir,
            ModelStore(spark, model_dir or data_dir),
            Output(spark, output_dir),
            not model_dir,
        )

    def features(self, model_keys: Sequence[ModelKey]) -> FeatureSet:
        """Build the feature set for ``data_dir`` with a saved feature model, fitting one only if none exists."""
        spark = self.output.spark
        grain = get_grain(model_keys[0])
        saved_model = self._saved_model(model_keys)
        feature_set = FeatureSet.from_observations(
            spark, self.data_dir, grain, model=saved_model
        )
        if saved_model:
            return feature_set
        feature_set.model.save(spark, self.output.folder)
        return FeatureSet(
            feature_set.stored,
            FeatureModel.load(spark, self.output.folder, grain),
            feature_set.is_derived,
        )

    def feature_model(self, model_keys: Sequence[ModelKey]) -> FeatureModel:
        """Return the feature model used by :meth:`features`, reading observations only if none is saved yet."""
        return self._saved_model(model_keys) or self.features(model_keys).model

    def _saved_model(self, model_keys: Sequence[ModelKey]) -> FeatureModel | None:
        feature_models = [
            self.store.feature_model(key, is_required=not self.may_fit)
            for key in model_keys
        ]
        load_args = self.output.spark, self.output.folder, get_grain(model_keys[0])
        if all(feature_models):
            return feature_models[0]
        return FeatureModel.load(*load_args) if FeatureModel.is_in(*load_args) else None


def _to_forecast_rows(predictions_df: DataFrame, horizon: str) -> DataFrame:
    non_key_columns_expr = "* EXCEPT (city, country, time)"
    return predictions_df.selectExpr(
        "city",
        "country",
        "time AS last_input_time",
        f"time + INTERVAL {horizon} AS time",
        non_key_columns_expr,
    )


def _forecast_next_hour(network: Network, feature_set: FeatureSet) -> DataFrame:
    """Forecast the next hour per station. The result is empty if there were no training rows to fit the scaler."""
    scored_df = network.score(
        samples.network_inputs(
            feature_set.latest_windows(), HOURLY, {"country": "country"}
        )
    )
    forecast_df = _to_forecast_rows(physical_hours(scored_df, feature_set), "1 HOUR")
    return (
        forecast_df if feature_set.model.scaler.training_rows else forecast_df.limit(0)
    )


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    weights: Weights = MEMBER_WEIGHTS,
    weights_dir: str | None = None,
) -> DataFrame:
    """Generate each station's ensemble forecast and event probabilities for the day after its last observation."""
    job = _Job.open(spark, data_dir, output_dir, model_dir)
    ensemble = DailyEnsemble.load(
        job.store, job.features, blend_weights(spark, weights, weights_dir)
    )
    return job.output.write(
        "next_day_forecast",
        _to_forecast_rows(
            ensemble.predict(ensemble.features.latest_windows()), "1 DAY"
        ),
    )


def forecast_next_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate each station's forecast and event probabilities for one hour after its last reading."""
    job = _Job.open(spark, data_dir, output_dir, model_dir)
    forecast_df = _forecast_next_hour(
        job.store.network(HOURLY), job.features([network_key(HOURLY)])
    )
    return job.output.write("next_hour_forecast", forecast_df)


def forecast_streamed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Stream new hourly readings, then forecast the next hour using only each station's window in the state table.

    Reruns with the same ``output_dir`` read only new files. Missing values are imputed within the
    window, so a station that lacks a measure in all 24 readings gets no forecast.
    """
    job = _Job.open(spark, data_dir, output_dir, model_dir)
    network = job.store.network(HOURLY)

    def update_and_clean_windows() -> DataFrame:
        stream_latest_windows(spark, data_dir, job.output.folder)
        return materialize(
            clean(latest.open_state_table(spark, job.output.folder).read(), HOURLY),
            "cleaned-windows",
        )

    feature_set = FeatureSet(
        *run_concurrently(
            spark,
            update_and_clean_windows,
            partial(job.feature_model, [network_key(HOURLY)]),
        )
    )
    return job.output.write(
        "streamed_hour_forecast", _forecast_next_hour(network, feature_set)
    )


def predict_daily_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    period: Period = Period(),
    weights: Weights = MEMBER_WEIGHTS,
    weights_dir: str | None = None,
) -> DataFrame:
    """Generate ensemble forecasts for every day of ``period`` in a raw, cleaned or feature table.

    Each forecast uses a lookback window of the seven preceding rows, which may start before the period.
    """
    job = _Job.open(spark, data_dir, output_dir, model_dir)
    ensemble = DailyEnsemble.load(
        job.store, job.features, blend_weights(spark, weights, weights_dir)
    )
    predictions_df = ensemble.predict(
        ensemble.features.tested_on(period).unsplit_windows()
    )
    return job.output.write(
        "daily_history_predictions", period.restrict(predictions_df)
    )


def predict_new_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    period: Period = Period(),
    weights: Weights = MEMBER_WEIGHTS,
    weights_dir: str | None = None,
) -> DataFrame:
    """Clean a batch of archive payloads in isolation and generate ensemble forecasts for its days in ``period``."""
    job = _Job.open(spark, data_dir, output_dir, model_dir)

    def load_cleaned_batch() -> DataFrame:
        readings_df = archive.deduplicate_readings(
            parsed_payloads(spark, data_dir, DAILY), DAILY
        )
        return materialize(
            clean(materialize(readings_df, "delivery"), DAILY, keep_position=True),
            "cleaned-delivery",
        )

    def build_batch_features(model_keys: Sequence[ModelKey]) -> FeatureSet:
        return FeatureSet(
            *run_concurrently(
                spark, load_cleaned_batch, partial(job.feature_model, model_keys)
            )
        )

    ensemble = DailyEnsemble.load(
        job.store, build_batch_features, blend_weights(spark, weights, weights_dir)
    )
    predictions_df = ensemble.predict(ensemble.features.unsplit_windows())
    return job.output.write("delivery_predictions", period.restrict(predictions_df))
