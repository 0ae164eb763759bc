"""Jobs that validate and clean raw observations, either end to end or one cleaning step at a time."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import DAILY, HOURLY, KEY_COLUMNS, Grain
from stationcast.operators import cleaning, profiling
from stationcast.operators.series import Series
from stationcast.plans import inputs
from stationcast.runtime.local import run_concurrently, create_small_df
from stationcast.sources.cleaned import RawTable, write_cleaned
from stationcast.sources.tables import Output, read_observations

__all__ = [
    "carry_hourly_gaps",
    "clean_daily_observations",
    "clean_hourly_observations",
    "clip_daily_ranges",
    "drop_hourly_noise_columns",
    "drop_incomplete_daily_rows",
    "fill_daily_gaps",
    "floor_hourly_negatives",
    "interpolate_hourly_gaps",
    "validate_daily_observations",
    "validate_hourly_observations",
    "zero_fill_hourly_amounts",
]


def _clean(
    spark: SparkSession, data_dir: str, grain: Grain, output_dir: str | None
) -> DataFrame:
    """Write the cleaned table, including any extra non-noise columns, and two data quality reports.

    Report metrics are collected during the write, so they need no additional pass over the data.
    """
    raw_table = RawTable.open(spark, data_dir, grain)
    output = Output(spark, output_dir)
    metrics = Observation()
    drop_noise = partial(
        profiling.drop_noise,
        raw_table.rows,
        keep=(*grain.cleaned_columns, "fetched_at"),
    )
    (pruned_df, noise_columns), source = run_concurrently(
        spark, drop_noise, partial(raw_table.record_in, output)
    )
    extra_columns = [
        name
        for name in pruned_df.columns
        if name not in (*grain.reading_types, "fetched_at")
    ]
    cleaned_df = write_cleaned(
        cleaning.clean(pruned_df, grain, extra=extra_columns, counters=metrics),
        grain,
        output,
        source,
    )
    repair_counts = dict(metrics.get)
    missing_counts = dict(
        zip(
            [*grain.measures, *extra_columns],
            json.loads(repair_counts.pop("missing")),
            strict=True,
        )
    )
    _write_reports(output, grain, missing_counts, repair_counts, noise_columns)
    return cleaned_df.selectExpr(*grain.cleaned_columns)


def _write_reports(
    output: Output,
    grain: Grain,
    missing_counts: Mapping[str, int],
    repair_counts: Mapping[str, int],
    noise_columns: Mapping[str, str],
) -> None:
    spark = output.spark
    missing_df = create_small_df(
        spark, missing_counts.items(), "column_name string, missing bigint"
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in repair_counts),
            "noise_columns map<string, string>",
        ]
    )
    summary_df = create_small_df(
        spark, [(*repair_counts.values(), list(noise_columns.items()))], schema
    )
    run_concurrently(
        spark,
        partial(output.report, f"{grain.name}_missing_values", missing_df),
        partial(output.report, f"{grain.name}_repairs", summary_df),
    )


def clean_daily_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the daily table: drop noise columns, fill gaps per city, drop incomplete rows and clip values."""
    return _clean(spark, data_dir, DAILY, output_dir)


def clean_hourly_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the hourly table using the same rules as the daily table."""
    return _clean(spark, data_dir, HOURLY, output_dir)


def _validate(
    spark: SparkSession, data_dir: str, grain: Grain, output_dir: str | None
) -> DataFrame:
    """Write each distinct row to the ``verdict=passed`` or ``verdict=quarantined`` partition in one pass."""
    validated_df = cleaning.validate(read_observations(spark, data_dir, grain), grain)
    verdict = F.expr(
        "IF(size(missing_required) + size(out_of_range) = 0, 'passed', 'quarantined')"
    )
    labelled_df = validated_df.withColumn("verdict", verdict)
    written_df = Output(spark, output_dir).write(
        f"validated_{grain.name}", labelled_df, ["verdict"]
    )
    return written_df.filter("verdict = 'quarantined'").select(
        *KEY_COLUMNS, "fetched_at", "missing_required", "out_of_range"
    )


def validate_hourly_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine hourly rows with missing required measures or out-of-range values, and return the reasons."""
    return _validate(spark, data_dir, HOURLY, output_dir)


def validate_daily_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine daily rows with missing required measures or out-of-range values, and return the reasons."""
    return _validate(spark, data_dir, DAILY, output_dir)


def drop_hourly_noise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop garbled, constant and empty columns from the raw hourly table, always keeping keys and measures."""
    raw_df = read_observations(spark, data_dir, HOURLY)
    return profiling.drop_noise(raw_df, keep=(*HOURLY.cleaned_columns, "fetched_at"))[0]


def _fill_hourly(spark: SparkSession, data_dir: str, fill_rule: str) -> DataFrame:
    """Select the hourly measures that use ``fill_rule`` and fill their missing values."""
    columns = cleaning.columns_for_fill_rule(fill_rule, HOURLY.measures)

    def fill_gaps(df: DataFrame, series: Series) -> DataFrame:
        return cleaning.fill_by_rule(df.select(*KEY_COLUMNS, *columns), series, columns)

    return cleaning.get_latest_readings(
        read_observations(spark, data_dir, HOURLY), HOURLY, fill_gaps
    )


def interpolate_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing hourly temperatures, cloud cover and radiation, with no other repairs."""
    return _fill_hourly(spark, data_dir, "interpolate")


def carry_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing hourly humidity, pressure, wind and weather code values."""
    return _fill_hourly(spark, data_dir, "carry")


def zero_fill_hourly_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing hourly precipitation, rain and snowfall with zero."""
    return _fill_hourly(spark, data_dir, "zero")


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing daily values using each measure's fill rule, without dropping rows or clipping values."""
    fill_gaps = partial(cleaning.fill_by_rule, columns=DAILY.measures)
    return cleaning.get_latest_readings(
        read_observations(spark, data_dir, DAILY), DAILY, fill_gaps
    )


def drop_incomplete_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop daily readings with any missing measure, for consumers that must not use imputed values."""
    return cleaning.drop_incomplete(inputs.current(spark, data_dir, DAILY))


def floor_hourly_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip negative hourly amounts, wind speed, cloud cover and radiation to 0, preserving nulls."""
    return cleaning.clip_negatives(inputs.current(spark, data_dir, HOURLY))


def clip_daily_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip daily readings to their physical ranges, preserving nulls."""
    return cleaning.clip_ranges(inputs.current(spark, data_dir, DAILY))
