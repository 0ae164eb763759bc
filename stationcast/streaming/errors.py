"""Monthly error metrics per model, updated incrementally as forecasts and observations arrive in any order."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.calendar import month_start
from stationcast.grains import BOUNDS, KEY_COLUMNS, MEASURED_TASKS
from stationcast.operators import forecasts
from stationcast.operators.lookup import join_large
from stationcast.operators.reshape import union_all
from stationcast.operators.series import get_latest_records
from stationcast.sources.monthly import MonthlyTable
from stationcast.streaming.runner import (
    CITY_BUCKETS,
    is_batch_committed,
    append_to_history,
    get_affected_days,
)

_GROUP_KEYS = ("model", "task", "month_start")
_SUM_EXPRESSIONS = {"n": "1", "total": "error", "absolute": "abs(error)"}


def union_streams(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """Union forecasts and observations into one stream in which only forecasts have a non-null ``model``.

    A stream-stream join would need unbounded state and could not retract a joined row
    when its observation is revised.
    """
    monitored = predictions.filter(F.col("task").isin(*MEASURED_TASKS)).select(
        *KEY_COLUMNS, "model", "task", "value"
    )
    return union_all(
        [
            monitored,
            observations.select(*KEY_COLUMNS, "fetched_at", *MEASURED_TASKS.values()),
        ]
    )


def _error_sums(combined: DataFrame) -> DataFrame:
    """Sum errors per model, task and month against the latest observations, ignoring out-of-range values.

    ``sign`` is part of the join key and weights each error: 1 adds it and -1 retracts it.
    """
    actuals = (
        F.when(F.col(name).between(*BOUNDS[name]), F.col(name)).alias(f"actual_{task}")
        for task, name in MEASURED_TASKS.items()
    )
    join_keys = [*KEY_COLUMNS, "sign"]
    observations = get_latest_records(
        combined.filter("model IS NULL"), join_keys
    ).select(*join_keys, *actuals)
    joined = join_large(
        forecasts.pivot_tasks(combined, MEASURED_TASKS, join_keys),
        observations,
        join_keys,
    )
    errors = [
        (F.col(task) - F.col(f"actual_{task}")).alias(task) for task in MEASURED_TASKS
    ]
    return (
        joined.unpivot(["model", "time", "sign"], errors, "task", "error")
        .filter("error IS NOT NULL")
        .groupBy("model", "task", month_start(F.col("time")).alias("month_start"))
        .agg(
            *(
                F.expr(f"sum(sign * {term}) AS {name}")
                for name, term in _SUM_EXPRESSIONS.items()
            )
        )
    )


def _open_error_sums_table(spark: SparkSession, folder: str) -> MonthlyTable:
    return MonthlyTable(spark, posixpath.join(folder, "errors"), time=None)


def read_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample count, bias and MAE per model, task and month."""
    return (
        _open_error_sums_table(spark, folder)
        .read()
        .selectExpr(*_GROUP_KEYS, "n", "total / n AS bias", "absolute / n AS mae")
    )


def apply_batch(
    combined: DataFrame, batch_id: int, folder: str, city_buckets: int = CITY_BUCKETS
) -> None:
    """Retract the previous errors and add the recomputed ones for each station day affected by the batch."""
    sums_table = _open_error_sums_table(combined.sparkSession, folder)
    if is_batch_committed(sums_table, batch_id):
        return
    _, affected_rows = get_affected_days(
        append_to_history(
            combined.withColumn("batch", F.lit(batch_id)),
            batch_id,
            folder,
            city_buckets,
        )
    )
    sums = _error_sums(
        affected_rows.selectExpr(
            "*", f"explode(IF(batch < {batch_id}, array(1, -1), array(1))) AS sign"
        )
    )
    if sums_table.version:
        sums = (
            sums.unionByName(sums_table.read())
            .groupBy(*_GROUP_KEYS)
            .agg(*(F.sum(name).alias(name) for name in _SUM_EXPRESSIONS))
        )
    sums_table.replace(sums.filter("n > 0"), batch=batch_id)
