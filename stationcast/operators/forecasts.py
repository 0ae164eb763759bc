"""Post-process delivered forecasts into physical values and join them to actuals."""

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions import probability
from stationcast.functions.numeric import clamp, finite
from stationcast.grains import (
    DAILY,
    EVENT_TASKS,
    HOURLY,
    KEY_COLUMNS,
    TASK_COLUMNS,
    Bounds,
)
from stationcast.operators.features import with_derived
from stationcast.operators.lookup import join_large
from stationcast.operators.series import Series
from stationcast.operators.windows import Windows
from stationcast.runtime.local import collect_bounded

# The linear model outputs event probabilities; the deep model outputs only amounts.
LINEAR, DEEP = "linear", "deep"
ENSEMBLE_MEMBERS = (LINEAR, DEEP)

PROBABILITY_DECIMALS = 9

# Clipping bounds for hourly forecasts. Temperatures are not clipped.
HOURLY_LIMITS: dict[str, Bounds] = {
    "precipitation": (0, None),
    "wind_speed_10m": (0, None),
    "relative_humidity_2m": (0, 100),
}


def get_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Filter a (city, time, model, task, value) table to finite values and deduplicate it."""
    finite_df = forecasts.filter("abs(value) < double('inf')")
    return finite_df.groupBy(*KEY_COLUMNS, "model", "task").agg(
        F.max("value").alias("value")
    )


def pivot_tasks(
    forecasts: DataFrame,
    tasks: Collection[str] = tuple(TASK_COLUMNS),
    by: Collection[str] = KEY_COLUMNS,
) -> DataFrame:
    """Pivot to one row per city, time and model, with each task's finite value in its own column.

    The aggregation also deduplicates, and leaves a tenth of the rows to shuffle and join.
    """
    finite_df = forecasts.filter(F.col("task").isin(*tasks)).filter(
        "abs(value) < double('inf')"
    )
    task_aggs = (
        F.expr(f"max(IF(task = '{task}', value, NULL)) AS {task}") for task in tasks
    )
    return finite_df.groupBy(*by, "model").agg(*task_aggs)


def unpivot_tasks(wide_df: DataFrame, tasks: Collection[str]) -> DataFrame:
    """Unpivot task columns into (task, value) rows, dropping nulls. The inverse of :func:`pivot_tasks`."""
    return wide_df.unpivot(
        [*KEY_COLUMNS, "model"], list(tasks), "task", "value"
    ).filter("value IS NOT NULL")


def event_probabilities(
    get_prediction: Callable[[str], Column], method: str = "threshold"
) -> dict[str, Column]:
    """Return each daily event's probability. ``get_prediction`` maps a task to the model's predicted value."""
    return {
        "rain": probability.amount_probability(get_prediction("rain_sum"), method),
        "snow": probability.amount_probability(get_prediction("snow_sum"), method),
        "severe": probability.severe_probability(
            *map(get_prediction, ("temp_range", "wind", "precipitation"))
        ),
    }


def with_event_probabilities(wide_df: DataFrame) -> DataFrame:
    """Filter to the two ensemble members and set each event column to a probability for both."""
    is_deep = F.col("model") == DEEP
    probabilities = {
        event: F.round(
            F.when(is_deep, derived_prob).otherwise(clamp(F.col(event), 0, 1)),
            PROBABILITY_DECIMALS,
        )
        for event, derived_prob in event_probabilities(F.col).items()
    }
    return wide_df.filter(F.col("model").isin(*ENSEMBLE_MEMBERS)).withColumns(
        probabilities
    )


def get_actuals(
    cleaned_df: DataFrame, tasks: Collection[str], prefix: str = "actual_"
) -> DataFrame:
    """Return the actuals for each city and day: country and one ``<prefix><task>`` column per task."""
    daily_df = with_derived(cleaned_df, DAILY, [TASK_COLUMNS[task] for task in tasks])
    return daily_df.selectExpr(
        *KEY_COLUMNS,
        "country",
        *(f"double({TASK_COLUMNS[task]}) AS {prefix}{task}" for task in tasks),
    )


def get_actuals_with_baselines(
    cleaned_df: DataFrame, tasks: Collection[str]
) -> DataFrame:
    """Return actuals as in :func:`get_actuals`, with the previous day's values as ``baseline_<task>``.

    Days with no observation on the previous day are dropped.
    """
    task_columns = {task: TASK_COLUMNS[task] for task in tasks}
    derive = partial(with_derived, grain=DAILY, names=task_columns.values())
    windows = Windows(cleaned_df, Series.of(DAILY), length=2, horizon=0, derive=derive)
    pairs = windows.select(
        {"country": "country", "days_apart": f"datediff(time, {windows.first('time')})"}
        | {f"actual_{task}": name for task, name in task_columns.items()}
        | {
            f"baseline_{task}": windows.first(name)
            for task, name in task_columns.items()
        }
    )
    return pairs.filter("days_apart = 1").drop("days_apart")


def unpivot_task_pairs(
    joined_df: DataFrame, tasks: Collection[str], extra: Collection[str] = ()
) -> DataFrame:
    """Unpivot to one row per predicted task, with ``predicted``, ``actual`` and a column per ``extra`` prefix."""
    prefixes = ["actual", *extra]
    stack_args = ", ".join(
        f"'{task}', {task}, " + ", ".join(f"{prefix}_{task}" for prefix in prefixes)
        for task in tasks
    )
    stack_expr = (
        f"stack({len(tasks)}, {stack_args}) AS (task, predicted, {', '.join(prefixes)})"
    )
    pairs = joined_df.selectExpr(*KEY_COLUMNS, "model", "country", stack_expr).filter(
        "predicted IS NOT NULL"
    )
    return pairs.selectExpr(
        *KEY_COLUMNS, "model", "task", "country", "predicted", *prefixes
    )


def join_actuals(
    wide_df: DataFrame, cleaned_df: DataFrame, tasks: Collection[str]
) -> DataFrame:
    """Inner join forecasts to actuals on city and day, and unpivot to one row per task."""
    return unpivot_task_pairs(
        join_large(wide_df, get_actuals(cleaned_df, tasks)), tasks
    )


def to_event_pairs(pairs: DataFrame) -> DataFrame:
    """Copy ``predicted`` to ``probability`` and replace it with the predicted class label."""
    event_prob = F.col("predicted")
    return pairs.withColumns(
        {"probability": event_prob, "predicted": probability.predict_event(event_prob)}
    )


def join_event_actuals(forecasts: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return the probability, predicted label and actual label for each ensemble member and ``event``."""
    pairs = join_actuals(
        with_event_probabilities(pivot_tasks(forecasts)), cleaned_df, EVENT_TASKS
    )
    return to_event_pairs(pairs).withColumnRenamed("task", "event")


def target_scales(target_scalers: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the (mean, std) of each hourly target from a (measure, mean, std) table."""
    hourly_scalers = target_scalers.filter(F.col("measure").isin(*HOURLY.targets))
    rows = collect_bounded(hourly_scalers, len(HOURLY.targets), "target scalers")
    scales = {row.measure: (row.mean, row.std) for row in rows}
    missing = [name for name in HOURLY.targets if name not in scales]
    if missing:
        raise ValueError(f"No target scaler for {', '.join(missing)}")
    return scales


def deduplicate_hourly_forecasts(forecasts: DataFrame) -> DataFrame:
    """Deduplicate a table of ``z_<target>`` columns by city and time, assuming duplicates are identical."""
    return forecasts.groupBy(*KEY_COLUMNS).agg(
        *(F.expr(f"max(z_{name}) AS z_{name}") for name in HOURLY.targets)
    )


def clip_to_hourly_limits(value: Column, measure: str) -> Column:
    """Clip the forecast of an hourly measure to its ``HOURLY_LIMITS``."""
    return clamp(value, *HOURLY_LIMITS.get(measure, ()))


def postprocess_hourly(
    standardised_df: DataFrame,
    scales: Mapping[str, tuple[float, float]],
    method: str = "threshold",
    keep: Collection[str] = KEY_COLUMNS,
) -> DataFrame:
    """Unscale ``z_<target>`` to ``pred_<target>``, clip to physical limits and add three event probabilities."""
    values = [
        clip_to_hourly_limits(
            finite(F.col(f"z_{name}")) * scales[name][1] + scales[name][0], name
        )
        for name in HOURLY.targets
    ]
    pred_columns = (
        value.alias(f"pred_{name}")
        for name, value in zip(HOURLY.targets, values, strict=True)
    )
    return standardised_df.select(*keep, *pred_columns).withColumns(
        {
            "prob_rain": probability.amount_probability(
                F.col("pred_precipitation"), method
            ),
            "prob_freezing": probability.freezing_probability(
                F.col("pred_temperature_2m")
            ),
            "prob_windy": probability.windy_probability(
                F.col("pred_wind_speed_10m"), method
            ),
        }
    )


def join_hourly_actuals(predictions: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return one row per city, time and ``measure`` that has both a prediction and a cleaned reading."""
    stack_args = ", ".join(f"'{name}', pred_{name}, {name}" for name in HOURLY.targets)
    stack_expr = (
        f"stack({len(HOURLY.targets)}, {stack_args}) AS (measure, predicted, actual)"
    )
    return (
        join_large(predictions, cleaned_df)
        .selectExpr(*KEY_COLUMNS, stack_expr)
        .filter("predicted IS NOT NULL")
    )


def join_predictions(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join predictions on city and time. Rows without enough history for a window get nulls."""
    return join_large(df, predictions, how="left")
