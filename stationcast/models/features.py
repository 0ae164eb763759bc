"""Feature pipeline: calendar and derived features, category encoding and scaling, fitted on training data only."""

import logging
import posixpath
from dataclasses import astuple, dataclass, replace
from datetime import date
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import TEST_START, Grain
from stationcast.operators import features
from stationcast.operators.cleaning import clean
from stationcast.operators.encoding import CategoryEncoder
from stationcast.operators.reshape import in_split, estimate_task_count, with_split
from stationcast.operators.scaling import Scaler
from stationcast.operators.series import POSITION, Series, top_n_per_group
from stationcast.operators.windows import Windows
from stationcast.runtime import files
from stationcast.runtime.local import run_concurrently, create_small_df
from stationcast.runtime.scratch import materialize
from stationcast.runtime.session import set_huge_method_limit
from stationcast.sources.cleaned import read_cleaned
from stationcast.sources.tables import Output, has_table, read_observations, read_table

_log = logging.getLogger(__name__)

_SETTINGS_SCHEMA = "scaled array<string>, test_start date, cyclical boolean, derived boolean, scaling string"


@dataclass(frozen=True)
class FeatureSettings:
    """Feature configuration: test start date, optional stages and scaling method ('standard' or 'minmax')."""

    test_start: date = TEST_START
    cyclical: bool = True
    derived: bool = True
    scaling: str = "standard"


def _model_path(folder: str, grain: Grain) -> str:
    return posixpath.join(folder, f"{grain.name}_feature_model")


def _build_unfitted_features(
    df: DataFrame, grain: Grain, settings: FeatureSettings
) -> DataFrame:
    calendar_df = features.with_calendar_features(df, grain, settings.cyclical)
    return (
        features.with_derived(calendar_df, grain) if settings.derived else calendar_df
    )


@dataclass(frozen=True, eq=False)
class FeatureModel:
    """Fitted transformer from cleaned rows to the 43 daily or 67 hourly feature columns."""

    grain: Grain
    settings: FeatureSettings
    encoder: CategoryEncoder
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        cleaned_df: DataFrame,
        grain: Grain,
        settings: FeatureSettings = FeatureSettings(),
    ) -> "FeatureModel":
        """Fit the encoder and scaler on the training split. Flags, levels and calendar parts are not scaled."""
        train_df = cleaned_df.filter(in_split("train", settings.test_start))
        features_df = _build_unfitted_features(train_df, grain, settings)
        continuous_cols = (
            name
            for name in features.DERIVED_FEATURES[grain.name]
            if not name.startswith("is_") and not name.endswith("_level")
        )
        candidate_cols = (
            "latitude",
            "longitude",
            *grain.quantities,
            *continuous_cols,
            *features.cyclical_parts(grain),
        )
        scaled_cols = [name for name in candidate_cols if name in features_df.columns]
        encoder, scaler = run_concurrently(
            cleaned_df.sparkSession,
            partial(
                CategoryEncoder.fit,
                train_df,
                [name for name in grain.categories if name in cleaned_df.columns],
            ),
            partial(Scaler.fit, features_df, scaled_cols, settings.scaling),
        )
        if not scaler.training_rows:
            _log.warning(
                "No %s rows before %s: scaled features will be null",
                grain.name,
                settings.test_start,
            )
        return cls(grain, settings, encoder, scaler)

    def transform(self, cleaned_df: DataFrame) -> DataFrame:
        """Compute the features. Categories are encoded first, while rows are narrow, but the ID columns come last."""
        set_huge_method_limit(cleaned_df.sparkSession)
        encoded_df = self.encoder.transform(cleaned_df)
        features_df = self.scaler.transform(
            _build_unfitted_features(encoded_df, self.grain, self.settings)
        )
        id_cols = self.encoder.id_columns
        return (
            features_df.selectExpr(f"* EXCEPT ({', '.join(id_cols)})", *id_cols)
            if id_cols
            else features_df
        )

    @property
    def scales(self) -> np.ndarray:
        """The offset and divisor of each scaled column."""
        return np.array(
            list(map(self.scaler.offset_and_divisor, self.scaler.columns)), float
        )

    @cached_property
    def digest(self) -> str:
        """Hash of the settings, category IDs and scales. Scales use ten digits, as refits may differ beyond that."""
        scales = [f"{round(value, 12) + 0:.10g}" for value in self.scales.flat]
        return files.digest(
            self.grain.name,
            self.settings,
            self.scaler.columns,
            scales,
            self.encoder.checksum,
        )

    def is_like(self, other: "FeatureModel") -> bool:
        """Return whether the category IDs match and the scales are within tolerance, as for two fits on the same data."""
        return (
            self.scaler.columns == other.scaler.columns
            and np.allclose(
                self.scales, other.scales, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            and self.encoder.checksum == other.encoder.checksum
        )

    @staticmethod
    def is_in(spark: SparkSession, folder: str, grain: Grain) -> bool:
        return files.exists(spark, _model_path(folder, grain))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the settings, scaler statistics and encoder dictionaries to the grain's subfolder of ``folder``."""
        output = Output(spark, _model_path(folder, self.grain))
        settings_row = (list(self.scaler.columns), *astuple(self.settings))
        run_concurrently(
            spark,
            partial(
                output.report,
                "feature_settings",
                create_small_df(spark, [settings_row], _SETTINGS_SCHEMA),
            ),
            partial(output.report, "scaler_statistics", self.scaler.to_table(spark)),
            partial(self.encoder.save, output.path("dictionaries")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, grain: Grain) -> "FeatureModel":
        path = _model_path(folder, grain)
        scaled_cols, *setting_values = read_table(
            spark, path, "feature_settings"
        ).first()
        settings = FeatureSettings(*setting_values)
        encoder, scaler = run_concurrently(
            spark,
            partial(
                CategoryEncoder.load,
                spark,
                posixpath.join(path, "dictionaries"),
                grain.categories,
            ),
            lambda: Scaler.from_table(
                read_table(spark, path, "scaler_statistics"),
                scaled_cols,
                settings.scaling,
            ),
        )
        return cls(grain, settings, encoder, scaler)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date.min
    end: date = date.max

    def restrict(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self == Period()
            else df.filter(in_split("test", self.start) & in_split("train", self.end))
        )


@dataclass(frozen=True)
class FeatureSet:
    """A stored DataFrame and its fitted feature model.

    Features only need a projection, so they are recomputed from cleaned rows on demand rather than stored
    and shuffled. ``is_derived`` is True if the stored rows already contain the features.
    """

    stored: DataFrame
    model: FeatureModel
    is_derived: bool = False

    @classmethod
    def fit(
        cls,
        cleaned_df: DataFrame,
        grain: Grain,
        settings: FeatureSettings = FeatureSettings(),
    ) -> "FeatureSet":
        return cls(cleaned_df, FeatureModel.fit(cleaned_df, grain, settings))

    @classmethod
    def from_observations(
        cls,
        spark: SparkSession,
        folder: str,
        grain: Grain,
        settings: FeatureSettings = FeatureSettings(),
        model: FeatureModel | None = None,
    ) -> "FeatureSet":
        """Load the grain's cleaned table from ``folder``, falling back to its raw table, then its feature table.

        Raw rows are cleaned once and materialized. Unless a saved ``model`` is given, one is fitted with ``settings``.
        """
        cleaned_df = read_cleaned(spark, folder, grain)
        if cleaned_df is None:
            has_raw = has_table(spark, folder, f"{grain.name}_observations")
            if not has_raw and has_table(spark, folder, f"{grain.name}_features"):
                return cls._from_features(spark, folder, grain, model)
            df = clean(
                read_observations(spark, folder, grain), grain, keep_position=True
            )
            cleaned_df = materialize(df, f"cleaned-{grain.name}")
        return cls(cleaned_df, model) if model else cls.fit(cleaned_df, grain, settings)

    @classmethod
    def _from_features(
        cls, spark: SparkSession, folder: str, grain: Grain, model: FeatureModel | None
    ) -> "FeatureSet":
        has_saved_model = FeatureModel.is_in(spark, folder, grain)
        source_model = (
            FeatureModel.load(spark, folder, grain)
            if has_saved_model or not model
            else model
        )
        feature_set = cls(
            read_table(spark, folder, f"{grain.name}_features").drop("split"),
            source_model,
            is_derived=True,
        )
        return feature_set.under(model or source_model)

    def under(self, model: FeatureModel) -> "FeatureSet":
        """Swap in another feature model. Stored features cannot be recomputed, so they require an equivalent model."""
        if model is self.model:
            return self
        if self.is_derived and not model.is_like(self.model):
            raise ValueError(
                f"The stored {self.grain.name} features have other ids or scales than the models expect"
            )
        return replace(self, model=model)

    @cached_property
    def tasks(self) -> int:
        """The estimated number of Spark tasks for processing the features."""
        return estimate_task_count(self.stored)

    @property
    def grain(self) -> Grain:
        return self.model.grain

    def tested_on(self, period: Period) -> "FeatureSet":
        """Return a copy with ``period`` as the test split, keeping the current test start if ``period`` has none."""
        test_start = (
            self.model.settings.test_start if period.start == date.min else period.start
        )
        model = replace(
            self.model, settings=replace(self.model.settings, test_start=test_start)
        )
        return replace(
            self, stored=Period(end=period.end).restrict(self.stored), model=model
        )

    def rows(self, split: str | None = None) -> DataFrame:
        """Return the feature table, or its 'train' or 'test' split, with ``split`` as the last column."""
        return with_split(
            self.derive(self.stored_rows(split).drop(POSITION)),
            self.model.settings.test_start,
        )

    def windows(
        self, split: str | None = None, length: int | None = None, horizon: int = 1
    ) -> Windows:
        """Return sliding windows over the features, partitioned by city and split."""
        return Windows(
            with_split(self.stored_rows(split), self.model.settings.test_start),
            Series.of(self.grain).within("split"),
            self.grain.window_length if length is None else length,
            horizon,
            derive=self.derive,
            tasks=self.tasks,
        )

    def unsplit_windows(self) -> Windows:
        """Return sliding windows over each city's full series, for inference rather than evaluation."""
        length = self.grain.window_length
        return Windows(
            self.stored,
            Series.of(self.grain),
            length,
            derive=self.derive,
            tasks=self.tasks,
        )

    def latest_windows(self) -> Windows:
        """Return each city's latest full window. It has no target yet, so it is keyed by its last input's time."""
        length = self.grain.window_length
        latest_df = top_n_per_group(
            self.stored.drop(POSITION), ["city"], [F.desc("time")], length
        )
        return Windows(
            latest_df, Series(block_span=None), length, horizon=0, derive=self.derive
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Return the features for a subset of the stored rows."""
        return df if self.is_derived else self.model.transform(df)

    def cleaned_rows(self, split: str | None = None) -> DataFrame:
        df = self.stored_rows(split)
        if self.is_derived:
            return self.model.scaler.inverse_transform(df).select(
                *self.grain.cleaned_columns
            )
        return df

    def training_fingerprint(self) -> str:
        """Return a hash of the training data, feature settings and scaling parameters."""
        checksum = F.bit_xor(F.xxhash64(*self.grain.cleaned_columns))
        train_stats = self.stored_rows("train").agg(F.count("*"), checksum).first()
        return files.digest(
            *train_stats,
            self.model.settings,
            [f"{value:.6g}" for value in self.model.scales.flat],
        )

    def stored_rows(self, split: str | None) -> DataFrame:
        return (
            self.stored.filter(in_split(split, self.model.settings.test_start))
            if split
            else self.stored
        )
