"""Data profiling reports. Each runs in a single aggregation pass, optionally per group."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from stationcast.functions.calendar import is_on_the_hour, seconds_between
from stationcast.functions.numeric import is_above, is_below, quoted
from stationcast.grains import BOUNDS, KEY_COLUMNS, Bounds
from stationcast.operators.cleaning import nullify_non_finite, bounded_columns
from stationcast.operators.lookup import join_large
from stationcast.operators.reshape import (
    drop_duplicate_columns,
    is_floating,
    is_orderable,
    unpivot_groups,
)
from stationcast.operators.series import Series, top_n_per_group

NON_ASCII_THRESHOLD = 0.3

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Maps each ranking to its measure and sort direction (1 for descending, -1 for ascending).
EXTREME_RANKINGS = {
    "hottest": ("temperature_2m_max", 1),
    "coldest": ("temperature_2m_min", -1),
    "wettest": ("precipitation_sum", 1),
    "windiest": ("wind_speed_10m_max", 1),
}

# Maps each difference column to an hourly aggregate and the daily column it should match.
RECONCILIATION_CHECKS = {
    "temp_max_diff": ("max(temperature_2m)", "temperature_2m_max"),
    "temp_min_diff": ("min(temperature_2m)", "temperature_2m_min"),
    "temp_mean_diff": ("avg(temperature_2m)", "temperature_2m_mean"),
    "precipitation_diff": ("sum(precipitation)", "precipitation_sum"),
    "rain_diff": ("sum(rain)", "rain_sum"),
    "wind_max_diff": ("max(wind_speed_10m)", "wind_speed_10m_max"),
}


def _orderable_value_sql(field: StructField) -> str:
    """Return an orderable SQL expression for the field, treating NaN as null."""
    name = quoted(field.name)
    if is_floating(field):
        return f"nanvl({name}, NULL)"
    return name if is_orderable(field) else f"string({name})"


def _is_constant(field: StructField) -> Column:
    """Check for a single distinct value by comparing min and max, which avoids a distinct count."""
    return F.expr(
        f"coalesce(min({_orderable_value_sql(field)}) = max({_orderable_value_sql(field)}), false)"
    )


def _non_ascii_ratio(field: StructField) -> Column:
    if not isinstance(field.dataType, StringType):
        return F.expr("double(NULL)")
    name = quoted(field.name)
    non_ascii_length = rf"IF(octet_length({name}) = length({name}), 0, length(regexp_replace({name}, r'\p{{ASCII}}+', '')))"
    return F.expr(
        f"coalesce(try_divide(sum({non_ascii_length}), sum(length({name}))), 0)"
    )


def _aggregate_per_column(
    rows: DataFrame,
    by: Sequence[str],
    label: str,
    aggregates: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *(value.alias(field) for field, value in fields.items()),
        )
        for name, fields in aggregates.items()
    ]
    return (
        rows.groupBy(*by)
        .agg(F.array(*structs).alias("_columns"))
        .select(*by, F.inline("_columns"))
    )


def _fields(rows: DataFrame, by: Sequence[str]) -> list[StructField]:
    return [field for field in rows.schema if field.name not in by]


def noise_report(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag uninformative columns with a ``reason`` of 'garbled', 'constant' or 'empty'. Other columns get null."""
    aggregates = {
        field.name: {
            "filled": F.expr(f"count({_orderable_value_sql(field)})"),
            "non_ascii_share": _non_ascii_ratio(field),
            "is_constant": _is_constant(field),
        }
        for field in _fields(rows, by)
    }
    reason = (
        F.when(F.col("non_ascii_share") > NON_ASCII_THRESHOLD, "garbled")
        .when(F.col("is_constant"), "constant")
        .when(F.col("filled") == 0, "empty")
    )
    return (
        _aggregate_per_column(rows, by, "column_name", aggregates)
        .withColumn("reason", reason)
        .drop("is_constant")
    )


def drop_noise(
    rows: DataFrame, keep: Collection[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Drop duplicate columns and any noise columns not in ``keep``. Also return each dropped noise column's reason."""
    rows = drop_duplicate_columns(rows)
    candidate_cols = [quoted(name) for name in rows.columns if name not in keep]
    if not candidate_cols:
        return rows, {}
    report_df = noise_report(rows.select(*candidate_cols)).filter("reason IS NOT NULL")
    reasons = {row.column_name: row.reason for row in report_df.collect()}
    return rows.drop(*reasons), reasons


def missing_profile(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the columns that contain null or NaN by their number of missing values."""
    structs = [
        F.struct(
            F.expr(f"count({_orderable_value_sql(field)}) - count(*) AS shortfall"),
            F.lit(field.name).alias("name"),
        )
        for field in _fields(rows, by)
    ]
    ranked_df = rows.groupBy(*by).agg(
        F.count("*").alias("_rows"), F.sort_array(F.array(*structs)).alias("_ranked")
    )
    return (
        ranked_df.select(
            *by, "_rows", F.posexplode("_ranked").alias("_index", "_entry")
        )
        .filter("_entry.shortfall < 0")
        .selectExpr(
            *map(quoted, by),
            "_entry.name AS column_name",
            "-_entry.shortfall AS missing",
            "-100 * _entry.shortfall / _rows AS missing_percent",
            "_index + 1 AS place",
        )
    )


def outlier_counts(
    rows: DataFrame, by: Sequence[str] = (), bounds: Mapping[str, Bounds] = BOUNDS
) -> DataFrame:
    """Count the values strictly ``below`` and ``above`` each measure's bounds, omitting measures with no outliers."""
    aggregates = {
        name: {
            "below": F.count_if(is_below(F.col(name), low)),
            "above": F.count_if(is_above(F.col(name), high)),
        }
        for name, (low, high) in bounded_columns(rows, bounds).items()
    }
    counts_df = _aggregate_per_column(rows, by, "measure", aggregates)
    return counts_df.withColumn("outliers", F.expr("below + above")).filter(
        "outliers > 0"
    )


def quality_report(
    rows: DataFrame, by: Sequence[str] = (), label: str = "column_name"
) -> DataFrame:
    """Count missing and infinite values per column, and flag constant columns."""
    aggregates = {
        field.name: {
            "row_count": F.expr("count(*)"),
            "missing": F.expr(f"count(*) - count({_orderable_value_sql(field)})"),
            "infinite": F.expr(
                f"count_if(abs({quoted(field.name)}) = double('inf'))"
                if is_floating(field)
                else "0L"
            ),
            "is_constant": _is_constant(field),
        }
        for field in _fields(rows, by)
    }
    return _aggregate_per_column(rows, by, label, aggregates)


def dataset_summary(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Report row count, station count and time range, with each measure's mean and population standard deviation."""
    common_stats = {
        "row_count": F.count("*"),
        "cities": F.count_distinct("city"),
        "first_time": F.min("time").cast("timestamp_ntz"),
        "last_time": F.max("time").cast("timestamp_ntz"),
    }
    aggregates = {
        name: common_stats | {"mean": F.avg(name), "std": F.stddev_pop(name)}
        for name in measures
    }
    return _aggregate_per_column(rows, by, "measure", aggregates)


def coverage_report(rows: DataFrame, series: Series) -> DataFrame:
    """Report the row count, distinct timestamp count, time range and longest gap of each series.

    The longest gap falls either within a block or between two consecutive blocks.
    """
    time = F.col(series.time)
    time_counts_df = rows.groupBy(
        *series.keys, time.cast("timestamp_ntz").alias(series.time)
    ).count()
    previous_time = F.lag(time).over(
        Window.partitionBy(*series.block_keys).orderBy(time)
    )
    block_stats_df = (
        series.fitted_to(rows)
        .with_blocks(time_counts_df)
        .withColumn("gap", seconds_between(previous_time, time))
        .groupBy(*series.block_keys)
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("distinct_times"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.max("gap").alias("gap"),
        )
    )
    previous_end = F.lag("last_time").over(
        Window.partitionBy(*series.keys).orderBy("first_time")
    )
    return (
        block_stats_df.withColumn(
            "gap", F.greatest("gap", seconds_between(previous_end, F.col("first_time")))
        )
        .groupBy(*series.keys)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("distinct_times").alias("distinct_times"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )


def class_balance(rows: DataFrame, events: Mapping[str, str]) -> DataFrame:
    """Compute the row count, share and balanced class weight for each event and label."""
    labels_df = unpivot_groups(
        rows,
        [],
        "event",
        {event: {"label": F.col(column)} for event, column in events.items()},
    )
    counts_df = labels_df.groupBy("event", "label").agg(F.count("*").alias("row_count"))
    window = Window.partitionBy("event")
    row_count = F.col("row_count")
    total = F.sum("row_count").over(window)
    num_classes = F.count("*").over(window)
    return counts_df.withColumns(
        {"share": row_count / total, "weight": total / (num_classes * row_count)}
    )


def extreme_days(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` station days for each ranking in ``EXTREME_RANKINGS``, ignoring out-of-bounds values."""
    candidates = {}
    for ranking, (name, sign) in EXTREME_RANKINGS.items():
        value = F.col(name)
        candidates[ranking] = {
            "reading": F.when(value.between(*BOUNDS[name]), value),
            "sign": F.lit(sign),
        }
    readings_df = unpivot_groups(
        daily_df, ["city", "country", "time"], "ranking", candidates
    ).filter("reading IS NOT NULL")
    top_df = top_n_per_group(
        readings_df,
        ["ranking"],
        [F.expr("sign * reading").desc(), "time", "city"],
        top_n,
    )
    return top_df.select("ranking", "place", "city", "country", "time", "reading")


def approximate_profile(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile each measure's finite values: exact count and range, approximate cardinality and quantiles."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        return {
            "n": F.count(value),
            "minimum": F.min(value),
            "maximum": F.max(value),
            "distinct_values": F.hll_sketch_estimate(F.hll_sketch_agg(value_hash)),
            "levels": F.percentile_approx(value, [0.01, 0.5, 0.99], QUANTILE_ACCURACY),
        }

    # Keep measures in wide format: above 128 groups per task, sketches fall back to sort-based aggregation.
    aggregates = {name: build_aggregates(F.col(name)) for name in measures}
    profile_df = _aggregate_per_column(
        nullify_non_finite(rows, measures), by, "measure", aggregates
    ).filter("n > 0")
    quantile_cols = {
        name: F.col("levels")[index] for index, name in enumerate(("p01", "p50", "p99"))
    }
    return profile_df.withColumns(quantile_cols).drop("levels")


def reconcile_grains(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute each hourly aggregate minus its daily value, for days with all 24 on-the-hour readings."""
    hourly_agg_df = (
        hourly_df.filter(is_on_the_hour(F.col("time")))
        .groupBy("city", F.col("time").cast("date").alias("time"))
        .agg(
            F.count("*").alias("hours"),
            *(
                F.expr(sql).alias(name)
                for name, (sql, _) in RECONCILIATION_CHECKS.items()
            ),
        )
        .filter("hours = 24")
    )
    diff_exprs = (
        f"{name} - {column} AS {name}"
        for name, (_, column) in RECONCILIATION_CHECKS.items()
    )
    return join_large(hourly_agg_df, daily_df).selectExpr(*KEY_COLUMNS, *diff_exprs)
