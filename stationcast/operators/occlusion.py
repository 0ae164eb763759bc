"""Occlusion feature importance for any windowed model: mask groups of inputs and measure the change in output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.numeric import double_literal, quoted, ratio_or_zero
from stationcast.grains import KEY_COLUMNS
from stationcast.operators.reshape import replace_columns, require_columns
from stationcast.operators.scaling import column_statistics
from stationcast.operators.windows import Windows

# Maps each factor (feature group) name to its feature columns.
type Factors = Mapping[str, Sequence[str]]

DAILY_FACTORS = {
    "temperature": (
        "temperature_2m_max",
        "temperature_2m_min",
        "temperature_2m_mean",
        "temperature_range",
        "feels_like_temperature",
        "is_freezing",
        "is_hot_day",
    ),
    "precipitation": (
        "precipitation_sum",
        "rain_sum",
        "snow_sum",
        "precipitation_level",
        "is_rainy",
        "is_heavy_rain",
        "is_snowy",
    ),
    "wind": ("wind_speed_10m_max", "wind_level", "is_windy"),
    "radiation": ("shortwave_radiation_sum", "radiation_level", "is_sunny"),
    "season": (
        "month",
        "quarter",
        "day_of_year",
        "week_of_year",
        "month_sin",
        "month_cos",
        "day_of_year_sin",
        "day_of_year_cos",
    ),
    "latitude": ("latitude", "is_high_latitude"),
}

# Column holding the 1-based index of the factor that a variant masks; 0 is the unmasked baseline.
OCCLUDED_FACTOR = "hidden"


def occlude_factors(
    windows: Windows, factors: Factors, training_df: DataFrame
) -> Windows:
    """Expand each window into an unmasked baseline and one variant per factor.

    Each variant replaces that factor's columns with their means in ``training_df``. Variants are
    generated after the shuffle, so each row is shuffled only once.
    """
    factor_ids_by_column: dict[str, list[str]] = {}
    for factor_id, columns in enumerate(factors.values(), start=1):
        for name in columns:
            factor_ids_by_column.setdefault(name, []).append(str(factor_id))
    require_columns(
        training_df, dict.fromkeys(factor_ids_by_column), "the features to hide"
    )
    means = {
        row.feature: row.mean
        for row in column_statistics(training_df, list(factor_ids_by_column)).collect()
    }
    mask_exprs = {
        name: f"IF({OCCLUDED_FACTOR} IN ({', '.join(factor_ids)}), {double_literal(means.get(name))}, {quoted(name)})"
        for name, factor_ids in factor_ids_by_column.items()
    }

    def explode_variants(df: DataFrame) -> DataFrame:
        return replace_columns(
            df.withColumn(
                OCCLUDED_FACTOR, F.explode(F.lit(list(range(len(factors) + 1))))
            ),
            mask_exprs,
        )

    return windows.then(explode_variants, variants=[OCCLUDED_FACTOR])


def compute_occlusion_importance(
    scored_df: DataFrame, predictions: Mapping[str, Column], factors: Factors
) -> DataFrame:
    """Compute occlusion importance for each factor and each task in ``predictions``.

    Returns the sample count ``n``, the mean absolute change from the baseline as ``mean_shift``, and
    its share of the task's total as ``importance``.
    """
    variants = scored_df.select(
        *KEY_COLUMNS,
        F.struct(
            OCCLUDED_FACTOR, F.array(*predictions.values()).alias("results")
        ).alias("variant"),
    )
    by_sample = variants.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("variant"))["results"].alias("variants")
    )
    mean_shifts = (
        by_sample.selectExpr(
            "variants[0] AS whole",
            f"posexplode(slice(variants, 2, {len(factors)})) AS (factor, own)",
        )
        .selectExpr("whole", "factor", "posexplode(own) AS (task, value)")
        .groupBy("task", "factor")
        .agg(
            F.count("*").alias("n"),
            F.expr("avg(abs(value - whole[task])) AS mean_shift"),
        )
    )
    name_columns = {
        "task": F.lit(list(predictions))[F.col("task")],
        "factor": F.lit(list(factors))[F.col("factor")],
    }
    importance = ratio_or_zero(
        F.col("mean_shift"), F.sum("mean_shift").over(Window.partitionBy("task"))
    )
    return mean_shifts.withColumn("importance", importance).withColumns(name_columns)
