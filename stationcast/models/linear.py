"""Serialization, scoring and feature importance for fitted linear models."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.functions.numeric import double_literal, quoted, ratio_or_zero
from stationcast.grains import (
    WEATHER_CODE,
    DAILY,
    EVENT_TASKS,
    HOURLY,
    VALUE_TASKS,
    Grain,
)
from stationcast.operators.reshape import numeric_columns, require_columns
from stationcast.operators.scaling import column_statistics
from stationcast.runtime.local import collect_bounded, create_small_df

INTERCEPT = "intercept"
MAX_COEFFICIENTS = 100_000

# Maps each of the ten linear baseline tasks to its label column.
TASKS = EVENT_TASKS | VALUE_TASKS

# Non-label columns that would cause target leakage.
LEAKAGE_COLUMNS = {
    DAILY.name: ("rain_sum", "snow_sum", "is_heavy_rain", "precipitation_level"),
    HOURLY.name: (
        WEATHER_CODE,
        "rain",
        "snowfall",
        "precipitation",
        "precipitation_intensity",
        "solid_precip",
        "is_snow",
    ),
}


def model_inputs(features_df: DataFrame, grain: Grain) -> list[str]:
    """Return the numeric feature columns in schema order, excluding labels and leakage columns."""
    return [
        name
        for name in numeric_columns(features_df)
        if name not in (*TASKS.values(), *LEAKAGE_COLUMNS[grain.name])
    ]


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per input column, in input order."""

    intercept: float
    coefficients: Mapping[str, float]

    @property
    def score(self) -> str:
        """SQL expression for the prediction, or the log odds for an event task. Null inputs are treated as 0."""
        terms = (
            f"{double_literal(value)} * coalesce({quoted(name)}, 0)"
            for name, value in self.coefficients.items()
        )
        return " + ".join([double_literal(self.intercept), *terms])

    def terms(self) -> list[tuple[str, float]]:
        return [*self.coefficients.items(), (INTERCEPT, self.intercept)]

    def as_vector(self, input_cols: Sequence[str]) -> np.ndarray:
        """Return the coefficients for ``input_cols``, which must include all model inputs, followed by the intercept."""
        return np.array(
            [*(self.coefficients.get(name, 0.0) for name in input_cols), self.intercept]
        )


class ModelKey(NamedTuple):
    """Identifies a model by grain, task and horizon. The horizon is in hours for hourly targets, otherwise in rows."""

    grain: str
    task: str
    horizon: int

    @property
    def label(self) -> str:
        """The name of this model's label column in the examples table."""
        return f"label_{self.task}_{self.horizon}"

    @property
    def counts_hours(self) -> bool:
        return self.grain == HOURLY.name and self.task in HOURLY.targets

    @property
    def counts_rows(self) -> bool:
        return self.task in TASKS and not self.counts_hours

    @property
    def column(self) -> str:
        """The feature column that the model predicts."""
        return self.task if self.counts_hours else TASKS[self.task]


type LinearModels = Mapping[ModelKey, LinearModel]


def to_table(spark: SparkSession, models: LinearModels) -> DataFrame:
    """Return a DataFrame with one row per model and feature; ``position`` preserves the input order."""
    rows = [
        (*key, *term, position)
        for key, model in models.items()
        for position, term in enumerate(model.terms())
    ]
    schema = "grain string, task string, horizon int, feature string, coefficient double, position int"
    return create_small_df(spark, rows, schema)


def from_table(coefficients_df: DataFrame) -> dict[ModelKey, LinearModel]:
    """Load models from a (task, feature, coefficient) table. The grain defaults to daily and the horizon to 0."""
    defaults = {"grain": DAILY.name, "horizon": 0, "position": 0}
    rows = [
        defaults | row.asDict()
        for row in collect_bounded(coefficients_df, MAX_COEFFICIENTS, "coefficients")
    ]
    terms: dict[ModelKey, dict[str, float]] = {}
    for row in sorted(rows, key=lambda row: (row["position"], row["feature"])):
        terms.setdefault(ModelKey(*map(row.get, ModelKey._fields)), {})[
            row["feature"]
        ] = row["coefficient"]
    return {
        key: LinearModel(terms[key].pop(INTERCEPT, 0.0), terms[key])
        for key in sorted(terms)
    }


def input_names(models: Iterable[LinearModel]) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.coefficients))


def require_input_columns(
    features_df: DataFrame, models: Iterable[LinearModel]
) -> None:
    require_columns(
        features_df,
        dict.fromkeys(input_names(models)),
        "the features of the linear models",
    )


def score(df: DataFrame, models: LinearModels, keep: Collection[str]) -> DataFrame:
    """Score ``df``, returning one row per model and input row with a non-null label, output as ``actual``.

    Event tasks get a ``probability`` and a binary ``predicted``; value tasks get ``predicted`` and ``error``.
    All models are evaluated in a single projection, without Python UDFs.
    """
    require_input_columns(df, models.values())
    score_exprs = (
        f"{model.score} AS score{index}" for index, model in enumerate(models.values())
    )
    stack_args = (
        f"{key.task!r}, {key.horizon}, double({key.label}), score{index}"
        for index, key in enumerate(models)
    )
    is_event = f"task IN {tuple(EVENT_TASKS)}"
    return (
        df.selectExpr("*", *score_exprs)
        .selectExpr(
            *keep,
            f"stack({len(models)}, {', '.join(stack_args)}) AS (task, horizon, actual, score)",
        )
        .filter("actual IS NOT NULL")
        .selectExpr(
            *keep,
            "task",
            "horizon",
            "actual",
            f"IF({is_event}, double(score > 0), score) AS predicted",
            f"IF({is_event}, 1 / (1 + exp(-score)), NULL) AS probability",
            f"IF({is_event}, NULL, actual - score) AS error",
        )
    )


def feature_importance(coefficients_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Rank each task's features by |coefficient| times training standard deviation, normalized within the task."""
    slopes_df = coefficients_df.filter(F.col("feature") != INTERCEPT).select(
        "task", "feature", "coefficient"
    )
    feature_cols = [
        row.feature
        for row in collect_bounded(
            slopes_df.select("feature").distinct(), MAX_COEFFICIENTS, "features"
        )
    ]
    require_columns(
        train_df, dict.fromkeys(feature_cols), "the features of the linear models"
    )
    std_df = column_statistics(train_df, sorted(feature_cols)).select("feature", "std")
    raw_importance = F.abs("coefficient") * F.col("std")
    task_window = Window.partitionBy("task")
    rank_window = task_window.orderBy(F.round("importance", 9).desc(), "feature")
    return (
        slopes_df.join(std_df, "feature", "left")
        .withColumn(
            "importance",
            ratio_or_zero(raw_importance, F.sum(raw_importance).over(task_window)),
        )
        .select(
            "task",
            "feature",
            "coefficient",
            "std",
            "importance",
            F.row_number().over(rank_window).alias("place"),
        )
    )
