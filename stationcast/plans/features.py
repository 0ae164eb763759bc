"""Jobs that build feature tables, category dictionaries and scaler statistics."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.grains import DAILY, HOURLY, KEY_COLUMNS
from stationcast.models.features import FeatureModel, FeatureSet, FeatureSettings
from stationcast.models.linear import model_inputs
from stationcast.operators import features, profiling, samples
from stationcast.operators.cleaning import fill_constant
from stationcast.operators.encoding import CategoryEncoder
from stationcast.operators.reshape import (
    in_split,
    numeric_columns,
    sample_rows,
    with_split,
)
from stationcast.operators.scaling import Scaler, column_statistics
from stationcast.plans.inputs import cleaned, current
from stationcast.runtime.local import run_concurrently, create_small_df
from stationcast.runtime.scratch import materialize
from stationcast.sources.tables import Output, read_observations

__all__ = [
    "build_daily_features",
    "build_hourly_features",
    "calendar_features",
    "category_dictionaries",
    "daily_derived_features",
    "daily_feature_quality",
    "daily_model_inputs",
    "encode_hourly_categories",
    "hourly_condition_flags",
    "hourly_feature_groups",
    "hourly_physical_features",
    "minmax_scale_daily",
    "restore_daily_features",
    "sample_training_rows",
    "scaler_statistics",
    "split_hourly_by_time",
]

_log = logging.getLogger(__name__)

_PHYSICS_FEATURES = (
    "wind_chill",
    "heat_index",
    "solid_precip",
    "gust_factor",
    "wind_u",
    "wind_v",
)


def write_features(feature_set: FeatureSet, output: Output) -> DataFrame:
    """Write the feature table per split, its ordered column manifest, and the fitted model."""
    spark = output.spark
    grain_name = feature_set.grain.name
    features_df, _ = run_concurrently(
        spark,
        partial(output.write_splits, f"{grain_name}_features", feature_set.rows),
        partial(feature_set.model.save, spark, output.folder),
    )
    manifest_rows = [
        (position, *column)
        for position, column in enumerate(features_df.dtypes, start=1)
    ]
    manifest_df = create_small_df(
        spark, manifest_rows, "position int, column_name string, column_type string"
    )
    output.report(f"{grain_name}_feature_columns", manifest_df)
    if features_df.filter("split = 'test'").isEmpty():
        _log.warning(
            "No %s rows from %s on: there is nothing to test",
            grain_name,
            feature_set.model.settings.test_start,
        )
    return features_df


def build_daily_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build and write the 43 daily feature columns, fitting the encoder and scaler on the training split."""
    return write_features(
        FeatureSet.from_observations(spark, data_dir, DAILY, settings),
        Output(spark, output_dir),
    )


def build_hourly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build and write the 67 hourly feature columns, fitting the encoder and scaler on the training split."""
    return write_features(
        FeatureSet.from_observations(spark, data_dir, HOURLY, settings),
        Output(spark, output_dir),
    )


def restore_daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inverse-transform daily features to category names and physical units, using only the saved feature model."""
    feature_set = FeatureSet.from_observations(spark, data_dir, DAILY)
    model_dir = Output(spark, output_dir).folder
    feature_set.model.save(spark, model_dir)
    model = FeatureModel.load(spark, model_dir, DAILY)
    columns = (
        *KEY_COLUMNS,
        "split",
        "latitude",
        "longitude",
        *DAILY.measures,
        *model.encoder.id_columns,
    )
    return model.encoder.decode(
        model.scaler.inverse_transform(feature_set.rows().selectExpr(*columns))
    )


def daily_feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each split of the numeric daily features for missing values, infinities and constant columns."""
    features_df = FeatureSet.from_observations(spark, data_dir, DAILY).rows()
    return profiling.quality_report(
        features_df.selectExpr("split", *numeric_columns(features_df)), by=["split"]
    )


def daily_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 daily input features for linear models, excluding labels and columns that leak them."""
    features_df = FeatureSet.from_observations(spark, data_dir, DAILY).rows()
    input_columns = model_inputs(features_df, DAILY)
    return fill_constant(
        features_df.selectExpr(*KEY_COLUMNS, "split", *input_columns), input_columns
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar parts, season, period of day and their cyclical encodings from hourly timestamps."""
    return features.with_calendar_features(
        read_observations(spark, data_dir, HOURLY).select(*KEY_COLUMNS).distinct(),
        HOURLY,
    )


def hourly_physical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wind chill, heat index, solid precipitation, gust factor and wind components from uncleaned readings."""
    return features.with_derived(
        current(spark, data_dir, HOURLY), HOURLY, _PHYSICS_FEATURES
    ).select(*KEY_COLUMNS, *_PHYSICS_FEATURES)


def hourly_condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive unscaled threshold flags, ordinal levels and the severity index from cleaned hourly readings."""
    feature_names = [
        name for name in features.HOURLY_FEATURES if name not in _PHYSICS_FEATURES
    ]
    return features.with_derived(
        cleaned(spark, data_dir, HOURLY), HOURLY, feature_names
    ).selectExpr(*KEY_COLUMNS, *feature_names)


def daily_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive unscaled flags, levels, range, snow and feels-like temperature from cleaned daily readings."""
    return features.with_derived(cleaned(spark, data_dir, DAILY), DAILY).selectExpr(
        *KEY_COLUMNS, *features.DAILY_FEATURES
    )


def split_hourly_by_time(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Assign each cleaned hourly reading to the training or test split by timestamp."""
    return with_split(cleaned(spark, data_dir, HOURLY), settings.test_start)


def sample_training_rows(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of the cleaned hourly training rows for quick experiments."""
    return sample_rows(
        cleaned(spark, data_dir, HOURLY).filter(in_split("train")), fraction, seed
    )


def _fit_hourly_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CategoryEncoder]:
    non_key_categories = (name for name in HOURLY.categories if name not in KEY_COLUMNS)
    categories_df = materialize(
        cleaned(spark, data_dir, HOURLY).select(*KEY_COLUMNS, *non_key_categories),
        "categories",
    )
    return categories_df, CategoryEncoder.fit(
        categories_df.filter(in_split("train")), HOURLY.categories
    )


def category_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the dictionaries that map cities, countries and codes in hourly readings to dense ids."""
    _, encoder = _fit_hourly_encoder(spark, data_dir)
    encoder.save(Output(spark, output_dir).path("dictionaries"))
    return encoder.to_table()


def encode_hourly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the city, country and code of cleaned hourly readings as ids; values unseen in training map to -1."""
    categories_df, encoder = _fit_hourly_encoder(spark, data_dir)
    return encoder.transform(categories_df)


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save training statistics of hourly coordinates and measures for both scaling methods."""
    train_df = cleaned(spark, data_dir, HOURLY).filter(in_split("train"))
    statistics_df = column_statistics(
        train_df, ("latitude", "longitude", *HOURLY.quantities)
    )
    return Output(spark, output_dir).report("scaler_statistics", statistics_df)


def minmax_scale_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale cleaned daily values using the training ranges, and save those for the inverse transform."""
    cleaned_df = materialize(cleaned(spark, data_dir, DAILY), "cleaned-daily")
    scaler = Scaler.fit(
        cleaned_df.filter(in_split("train")),
        ("latitude", "longitude", *DAILY.measures),
        "minmax",
    )
    Output(spark, output_dir).report("scaler_statistics", scaler.to_table(spark))
    return with_split(scaler.transform(cleaned_df))


def hourly_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each hourly feature row into the ordered arrays used as model inputs."""
    features_df = FeatureSet.from_observations(spark, data_dir, HOURLY).rows()
    group_exprs = samples.feature_groups(HOURLY, features_df.columns)
    return features_df.selectExpr(
        *KEY_COLUMNS,
        "split",
        *(f"{sql} AS {name}" for name, sql in group_exprs.items()),
    )
