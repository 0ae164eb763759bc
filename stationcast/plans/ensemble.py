"""Jobs that blend the supplied linear and deep forecasts and convert predicted amounts to probabilities."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.probability import predict_event
from stationcast.grains import (
    AMOUNT_TASKS,
    DAILY,
    EVENT_TASKS,
    KEY_COLUMNS,
    MEASURED_TASKS,
)
from stationcast.operators import ensemble, forecasts
from stationcast.operators.forecasts import DEEP, ENSEMBLE_MEMBERS
from stationcast.operators.lookup import join_large
from stationcast.operators.reshape import (
    repartition_by_size,
    time_literal,
    union_labelled,
)
from stationcast.plans import inputs
from stationcast.runtime.scratch import materialize
from stationcast.sources.tables import Output, read_table

__all__ = [
    "blend_daily_forecasts",
    "blend_with_custom_member",
    "ensemble_weights",
    "evaluate_daily_ensemble",
    "member_event_probabilities",
    "postprocess_hourly_forecasts",
    "sigmoid_event_probabilities",
]


def _load_member_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both ensemble members' forecast values and probabilities, with one column per task."""
    return forecasts.with_event_probabilities(
        forecasts.pivot_tasks(read_table(spark, data_dir, "daily_forecasts"))
    )


def member_event_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily model's probability of rain, snow and severe weather.

    The deep model's probabilities are derived from its predicted amounts.
    """
    probabilities_df = forecasts.unpivot_tasks(
        _load_member_forecasts(spark, data_dir), EVENT_TASKS
    )
    predictions_df = probabilities_df.withColumn(
        "predicted", predict_event(F.col("value"))
    )
    return predictions_df.withColumnsRenamed({"task": "event", "value": "probability"})


def sigmoid_event_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily and hourly predicted amounts and wind to probabilities using the sigmoid method."""
    forecasts_df = read_table(spark, data_dir, "daily_forecasts")
    amounts_df = forecasts.pivot_tasks(
        forecasts_df.filter(F.col("model") == DEEP), AMOUNT_TASKS
    )
    probabilities = forecasts.event_probabilities(F.col, "sigmoid")
    hourly_predictions_df = inputs.read_hourly_predictions(spark, data_dir, "sigmoid")

    def unpivot_events(df: DataFrame, events: Mapping[str, Column]) -> DataFrame:
        id_columns = ["city", F.col("time").cast("timestamp_ntz").alias("time")]
        long_df = df.unpivot(
            id_columns,
            [prob.alias(event) for event, prob in events.items()],
            "event",
            "probability",
        )
        return long_df.filter("probability IS NOT NULL")

    daily_df = unpivot_events(
        amounts_df, {event: probabilities[event] for event in ("rain", "snow")}
    )
    hourly_df = unpivot_events(
        hourly_predictions_df,
        {event: F.col(f"prob_{event}") for event in ("rain", "windy")},
    )
    return union_labelled("grain", {"daily": daily_df, "hourly": hourly_df})


def postprocess_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert standardised hourly outputs to valid physical values and rain, frost and wind probabilities."""
    return inputs.read_hourly_predictions(spark, data_dir)


def _compute_skill_weights(pairs_df: DataFrame) -> DataFrame:
    return ensemble.skill_weights(ensemble.member_scores(pairs_df), ENSEMBLE_MEMBERS)


def ensemble_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save blending weights from each member's forecast skill, for every weighting method."""
    observed_df = inputs.read_cleaned_for_forecasts(spark, data_dir, DAILY)
    pairs_df = forecasts.join_actuals(
        _load_member_forecasts(spark, data_dir), observed_df, ensemble.TASKS
    )
    return Output(spark, output_dir).report(
        "ensemble_weights", _compute_skill_weights(pairs_df)
    )


class BlendResult(NamedTuple):
    """Member, blended and (where available) ``actual`` values, with the (task, model, weight) rows used."""

    rows: DataFrame
    weights: list[Row]


def skill_blend(
    spark: SparkSession,
    data_dir: str,
    value_method: str = "r2",
    event_method: str = "f1",
    weights_dir: str | None = None,
) -> BlendResult:
    """Blend the supplied forecasts using the weights in ``weights_dir`` or, by default, their own measured skill."""
    actuals_df = forecasts.get_actuals(
        inputs.read_cleaned_for_forecasts(spark, data_dir, DAILY), ensemble.TASKS
    )
    joined_df = materialize(
        join_large(_load_member_forecasts(spark, data_dir), actuals_df, how="left"),
        "members",
    )
    pairs_df = forecasts.unpivot_task_pairs(joined_df, ensemble.TASKS)
    if weights_dir:
        candidate_weights_df = read_table(spark, weights_dir, "ensemble_weights")
    else:
        candidate_weights_df = _compute_skill_weights(
            pairs_df.filter("actual IS NOT NULL")
        )
    weights = ensemble.choose_weights(candidate_weights_df, value_method, event_method)
    blended_df = ensemble.blend(
        pairs_df.withColumnRenamed("predicted", "value"),
        weights,
        show=ENSEMBLE_MEMBERS,
        keep=["actual"],
    )
    complete_df = blended_df.filter(F.col("members") == len(ENSEMBLE_MEMBERS)).drop(
        "members"
    )
    return BlendResult(
        complete_df.withColumn(
            "blended", F.round("blended", forecasts.PROBABILITY_DECIMALS)
        ),
        weights,
    )


def blend_daily_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    value_method: str = "r2",
    event_method: str = "f1",
    weights_dir: str | None = None,
) -> DataFrame:
    """Blend the supplied forecasts using skill-weighted means and soft voting, and write the result.

    Values are weighted by 'r2', 'mae', 'rmse' or 'equal', and events by 'f1' or 'equal'. Pass the
    output of :func:`ensemble_weights` as ``weights_dir`` to use skill measured on an earlier period.
    """
    blended_df = skill_blend(
        spark, data_dir, value_method, event_method, weights_dir
    ).rows.drop("actual")
    predicted_event = F.when(
        F.col("task").isin(*EVENT_TASKS), predict_event(F.col("blended"))
    )
    return Output(spark, output_dir).write(
        "blended_forecasts", blended_df.withColumn("predicted", predicted_event)
    )


def evaluate_daily_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare both members with their blend on the same days, and report the improvement from blending."""
    blended_df = materialize(
        skill_blend(spark, data_dir)
        .rows.filter("actual IS NOT NULL")
        .drop(*KEY_COLUMNS),
        "blended",
    )
    return Output(spark, output_dir).report(
        "ensemble_evaluation",
        ensemble.compare_with_members(blended_df, ENSEMBLE_MEMBERS),
    )


def blend_with_custom_member(
    spark: SparkSession, data_dir: str, member: ensemble.Member = ensemble.persistence
) -> DataFrame:
    """Average the supplied forecasts with a custom model; the default is persistence (the previous day's observation).

    ``member`` is a function or transformer that maps cleaned daily rows to (city, time, task, value).
    """
    forecasts_df = read_table(spark, data_dir, "daily_forecasts").filter(
        F.col("model").isin(*ENSEMBLE_MEMBERS)
    )
    forecasts_df = forecasts_df.filter(F.col("task").isin(*MEASURED_TASKS))
    custom_df = ensemble.run_member(
        "custom", member, inputs.cleaned(spark, data_dir, DAILY)
    )
    row_count, *date_range = forecasts_df.selectExpr(
        "count(*)", "min(time)", "max(time)"
    ).first()
    # The custom member reads all days, but can only be blended within the supplied forecasts' date range.
    is_in_range = (
        F.col("time").between(*map(time_literal, date_range))
        if date_range[0]
        else F.lit(False)
    )
    custom_df = materialize(custom_df.filter(is_in_range | F.isnull("time")), "member")
    # Groups have only a few rows, so map-side aggregation would just hold a scan task's entire input in memory.
    wide_df = forecasts.pivot_tasks(
        repartition_by_size(forecasts_df, row_count, KEY_COLUMNS), MEASURED_TASKS
    )
    members_df = forecasts.unpivot_tasks(wide_df, MEASURED_TASKS).unionByName(custom_df)
    blended_df = ensemble.blend(
        repartition_by_size(members_df, row_count + custom_df.count(), KEY_COLUMNS),
        show=["custom"],
    )
    return blended_df.filter("members > 1 OR custom_value IS NULL")
