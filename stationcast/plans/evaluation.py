"""Evaluation of published forecasts against observations, and analysis of training history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.calendar import month_start
from stationcast.grains import (
    AMOUNT_TASKS,
    DAILY,
    EVENT_TASKS,
    HOURLY,
    TASK_COLUMNS,
    VALUE_TASKS,
)
from stationcast.operators import forecasts, metrics
from stationcast.operators.calibration import compute_reliability_curve
from stationcast.operators.histogram import residual_histogram
from stationcast.operators.history import with_early_stopping
from stationcast.operators.lookup import join_large
from stationcast.plans.inputs import (
    cleaned,
    read_cleaned_for_forecasts,
    read_hourly_predictions,
)
from stationcast.sources.tables import Output, read_table

__all__ = [
    "align_daily_forecasts",
    "approx_error_quantiles",
    "approx_event_auc",
    "confusion_matrices",
    "daily_residual_histogram",
    "early_stopping_report",
    "evaluate_hourly_forecasts",
    "event_class_report",
    "event_metrics",
    "event_reliability",
    "forecast_skill_by_country",
    "forecast_summary",
    "hourly_residual_histogram",
    "regression_metrics",
    "residual_statistics",
]

_REGRESSION_TASKS = VALUE_TASKS | AMOUNT_TASKS
_TASK_KEYS = ("model", "task")
_EVENT_KEYS = ("model", "event")


def _load_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = forecasts.pivot_tasks(
        read_table(spark, data_dir, "daily_forecasts"), _REGRESSION_TASKS
    )
    return forecasts.join_actuals(
        forecasts_df,
        read_cleaned_for_forecasts(spark, data_dir, DAILY),
        _REGRESSION_TASKS,
    )


def _load_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = read_table(spark, data_dir, "daily_forecasts")
    return forecasts.join_event_actuals(
        forecasts_df, read_cleaned_for_forecasts(spark, data_dir, DAILY)
    )


def _load_hourly_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.join_hourly_actuals(
        read_hourly_predictions(spark, data_dir),
        read_cleaned_for_forecasts(spark, data_dir, HOURLY),
    )


def align_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join published daily forecasts to cleaned observations on station and day."""
    forecasts_df = forecasts.pivot_tasks(read_table(spark, data_dir, "daily_forecasts"))
    return forecasts.join_actuals(
        forecasts_df, read_cleaned_for_forecasts(spark, data_dir, DAILY), TASK_COLUMNS
    )


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise predictions per model and task, as a sanity check that needs no observations."""
    forecasts_df = forecasts.get_valid_forecasts(
        read_table(spark, data_dir, "daily_forecasts")
    )
    return metrics.prediction_summary(forecasts_df, _TASK_KEYS, list(EVENT_TASKS))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per daily model and regression task."""
    return metrics.regression_metrics(_load_value_pairs(spark, data_dir), _TASK_KEYS)


def residual_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and spread of each daily model's residuals, alongside statistics of the underlying values."""
    return metrics.residual_statistics(_load_value_pairs(spark, data_dir), _TASK_KEYS)


def daily_residual_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a residual histogram per daily model and task."""
    return residual_histogram(_load_value_pairs(spark, data_dir), _TASK_KEYS, bins)


def forecast_skill_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily model's skill against a previous-day persistence baseline, per country and month."""
    forecasts_df = forecasts.pivot_tasks(
        read_table(spark, data_dir, "daily_forecasts"), _REGRESSION_TASKS
    )
    actuals_df = forecasts.get_actuals_with_baselines(
        cleaned(spark, data_dir, DAILY, keep_position=True), _REGRESSION_TASKS
    )
    pairs_df = forecasts.unpivot_task_pairs(
        join_large(forecasts_df, actuals_df), _REGRESSION_TASKS, extra=["baseline"]
    )
    monthly_pairs_df = pairs_df.withColumn("month_start", month_start(F.col("time")))
    return metrics.skill_over_baseline(
        monthly_pairs_df, ("country", "month_start", *_TASK_KEYS)
    )


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily model's classification metrics for rain, snow and severe events, including exact ROC AUC."""
    return metrics.event_metrics(_load_event_pairs(spark, data_dir), _EVENT_KEYS)


def approx_event_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model, event and month, with a guaranteed error bound."""
    monthly_pairs_df = _load_event_pairs(spark, data_dir).withColumn(
        "month_start", month_start(F.col("time"))
    )
    return metrics.approximate_auc(monthly_pairs_df, (*_EVENT_KEYS, "month_start"))


def event_reliability(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a reliability curve (observed frequency by predicted probability) per model and event."""
    return compute_reliability_curve(
        _load_event_pairs(spark, data_dir), _EVENT_KEYS, bins
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives per model and event."""
    return metrics.confusion_matrix(_load_event_pairs(spark, data_dir), _EVENT_KEYS)


def event_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for both classes of each event, and their averages."""
    return metrics.classification_report(
        _load_event_pairs(spark, data_dir), _EVENT_KEYS
    )


def evaluate_hourly_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate published hourly forecasts in physical units, per measure and overall."""
    metrics_df = metrics.target_metrics(_load_hourly_pairs(spark, data_dir), "measure")
    return Output(spark, output_dir).report("hourly_evaluation", metrics_df)


def hourly_residual_histogram(
    spark: SparkSession, data_dir: str, bins: int = 60, clip_quantile: float = 0.99
) -> DataFrame:
    """Compute a histogram of hourly residuals per measure, clipping outliers into the outermost bins."""
    return residual_histogram(
        _load_hourly_pairs(spark, data_dir), ["measure"], bins, clip_quantile
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of hourly errors per measure and hour of day."""
    pairs_df = _load_hourly_pairs(spark, data_dir).withColumn("hour", F.hour("time"))
    return metrics.error_quantiles(pairs_df, ["measure", "hour"])


def early_stopping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply early stopping to the training history to find each run's running best, stopping epoch and best epoch."""
    patience = F.when(F.col("run").startswith(DAILY.name), DAILY.patience).otherwise(
        HOURLY.patience
    )
    return with_early_stopping(
        read_table(spark, data_dir, "training_history"), patience
    )
