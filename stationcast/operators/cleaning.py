"""Deduplicate, impute and clip raw readings to one complete, physically valid row per station and time."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stationcast.functions.numeric import finite, is_above, is_below, quoted
from stationcast.grains import BOUNDS, CODE_MEASURES, Bounds, Grain
from stationcast.operators.gaps import IS_FILLED, fill_gaps
from stationcast.operators.reshape import (
    floating_columns,
    numeric_columns,
    replace_columns,
    require_columns,
)
from stationcast.operators.series import (
    POSITION,
    Series,
    get_latest_records,
    deduplicate_series,
)
from stationcast.runtime.local import run_concurrently

# Gap-filling rules, matched by keywords in the column name. The first match applies, and the default is
# interpolation. Codes are categorical and cannot be averaged, so they are carried forward.
FILL_RULES = (
    ("interpolate", ("temperature",)),
    ("zero", ("precipitation", "rain", "snowfall")),
    ("carry", ("wind", "pressure", "humidity", *CODE_MEASURES)),
)

# Columns whose names contain one of these keywords cannot be negative.
NON_NEGATIVE_KEYWORDS = (
    "precipitation",
    "rain",
    "snowfall",
    "wind_speed",
    "cloud_cover",
    "shortwave_radiation",
)

_HAS_FINITE_COORDINATES = (
    "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
)


def get_fill_rule(column: str) -> str:
    """Return the fill rule for ``column``: 'interpolate', 'zero' or 'carry'."""
    matches = (
        rule
        for rule, keywords in FILL_RULES
        if any(keyword in column for keyword in keywords)
    )
    return next(matches, "interpolate")


def columns_for_fill_rule(rule: str, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` whose fill rule is ``rule``."""
    return [name for name in columns if get_fill_rule(name) == rule]


def non_negative_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name in numeric_columns(rows)
        if any(keyword in name for keyword in NON_NEGATIVE_KEYWORDS)
    ]


def bounded_columns(
    rows: DataFrame, bounds: Mapping[str, Bounds] = BOUNDS
) -> dict[str, Bounds]:
    return {name: bounds[name] for name in numeric_columns(rows) if name in bounds}


def nullify_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null, so downstream steps handle only one kind of missing value."""
    float_cols = {
        name: quoted(name) for name in floating_columns(rows) if name in columns
    }
    return replace_columns(
        rows,
        {
            name: f"IF(abs({c}) < double('inf'), {c}, NULL)"
            for name, c in float_cols.items()
        },
    )


def get_latest_readings(
    raw: DataFrame,
    grain: Grain,
    transform: Callable[[DataFrame, Series], DataFrame] = lambda rows, series: rows,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest download per station and time, with missing values normalised to null, and apply ``transform``."""
    selected_df = raw.selectExpr(
        *grain.cleaned_columns, *map(quoted, extra), "fetched_at"
    )
    readings_df = nullify_non_finite(selected_df, [*grain.measures, *extra])
    return deduplicate_series(
        readings_df,
        grain,
        lambda rows, series: transform(rows.drop("fetched_at"), series),
    )


def fill_constant(
    rows: DataFrame, columns: Sequence[str], value: float = 0
) -> DataFrame:
    """Replace null and NaN in ``columns`` with ``value``."""
    return rows.fillna(value, [quoted(name) for name in columns])


def fill_by_rule(
    rows: DataFrame, series: Series, columns: Sequence[str], **options: Any
) -> DataFrame:
    """Fill the numeric ``columns`` according to :func:`get_fill_rule`, passing ``options`` to :func:`fill_gaps`."""
    numeric_cols = [name for name in numeric_columns(rows) if name in columns]
    filled_df = fill_gaps(
        rows,
        series,
        columns_for_fill_rule("interpolate", numeric_cols),
        columns_for_fill_rule("carry", numeric_cols),
        **options,
    )
    return fill_constant(filled_df, columns_for_fill_rule("zero", numeric_cols))


def drop_incomplete(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns`` (all columns by default).

    ``dropna`` builds a single predicate over all columns, from which the optimizer derives a
    variant for every subset of aliased columns. Separate predicates keep planning time linear.
    """
    float_cols = floating_columns(rows)
    required_cols = rows.columns if columns is None else columns
    exprs = (
        f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        for name in required_cols
    )
    return rows.filter(" AND ".join(f"{expr} IS NOT NULL" for expr in exprs) or "true")


def clip_negatives(rows: DataFrame) -> DataFrame:
    """Clip negative precipitation, wind speed, cloud cover and radiation values to 0."""
    return clip_ranges(rows, dict.fromkeys(non_negative_columns(rows), (0, None)))


def clip_ranges(rows: DataFrame, bounds: Mapping[str, Bounds] = BOUNDS) -> DataFrame:
    """Clip numeric columns to their ``bounds``. NaN must already have been replaced with null."""
    clip_exprs = {}
    for name, (low, high) in bounded_columns(rows, bounds).items():
        limits = [
            (op, limit) for op, limit in (("<", low), (">", high)) if limit is not None
        ]
        if limits:
            when_clauses = " ".join(
                f"WHEN {quoted(name)} {op} {limit} THEN {limit}" for op, limit in limits
            )
            clip_exprs[name] = f"CASE {when_clauses} ELSE {quoted(name)} END"
    return replace_columns(rows, clip_exprs)


def clip_to_physical_limits(rows: DataFrame) -> DataFrame:
    """Apply :func:`clip_negatives` and :func:`clip_ranges` in a single projection."""
    return clip_ranges(
        rows, dict.fromkeys(non_negative_columns(rows), (0, None)) | BOUNDS
    )


def clean(
    raw: DataFrame,
    grain: Grain,
    keep_position: bool = False,
    extra: Sequence[str] = (),
    counters: Observation | None = None,
) -> DataFrame:
    """Deduplicate revisions, fill gaps, drop rows that are still incomplete, and clip values, in that order.

    Args:
        keep_position: Also return row numbers, provided they remain contiguous. An unfillable measure drops
            a whole station, but rows with invalid coordinates are dropped individually and can leave gaps.
        extra: Additional columns to return; numeric ones are also filled.
        counters: Collects the counts of rows read and dropped and of values floored and clipped, plus
            ``missing``, a JSON list of missing-value counts for each measure and extra column.
    """
    value_cols = [*grain.measures, *extra]
    missing_flags = (
        {name: f"_missing{index}" for index, name in enumerate(value_cols)}
        if counters
        else {}
    )

    def flag_and_fill(rows: DataFrame, series: Series) -> DataFrame:
        flagged_df = rows.selectExpr(
            "*",
            *(
                f"{quoted(name)} IS NULL AS {flag}"
                for name, flag in missing_flags.items()
            ),
        )
        return fill_by_rule(
            flagged_df,
            series,
            value_cols,
            keep_position=keep_position,
            required=grain.measures,
        )

    latest_df, has_position_gaps = run_concurrently(
        raw.sparkSession,
        lambda: get_latest_readings(raw, grain, flag_and_fill, extra),
        lambda: keep_position
        and not raw.filter(f"NOT coalesce({_HAS_FINITE_COORDINATES}, false)").isEmpty(),
    )
    filled_df = latest_df.withColumn(
        IS_FILLED, F.expr(f"{IS_FILLED} AND {_HAS_FINITE_COORDINATES}")
    )
    if counters:
        missing_counts = (
            F.array(*map(F.count_if, missing_flags.values()))
            .cast("string")
            .alias("missing")
        )
        filled_df = filled_df.observe(
            counters, *_repair_counters(filled_df), missing_counts
        )
    cleaned_df = clip_to_physical_limits(
        filled_df.filter(IS_FILLED).drop(IS_FILLED, *missing_flags.values())
    )
    return cleaned_df.drop(POSITION) if has_position_gaps else cleaned_df


def _repair_counters(filled_df: DataFrame) -> list[Column]:
    """Build aggregates over the gap-filled rows that count what :func:`clean` will drop, floor and clip."""
    non_negative_cols = non_negative_columns(filled_df)
    below_zero = [f"{quoted(name)} < 0" for name in non_negative_cols]
    bounds = bounded_columns(filled_df).items()
    too_low = [
        f"{name} < {low}"
        for name, (low, _) in bounds
        if low is not None and name not in non_negative_cols
    ]
    too_high = [f"{name} > {high}" for name, (_, high) in bounds if high is not None]

    def count_violations(conditions: Iterable[str]) -> str:
        per_row = " + ".join(f"IF({condition}, 1, 0)" for condition in conditions)
        return f"coalesce(sum(IF({IS_FILLED}, {per_row}, 0)), 0)"

    return [
        F.expr("count(*) AS rows_read"),
        F.expr(f"count(IF({IS_FILLED}, NULL, 1)) AS rows_dropped"),
        F.expr(f"{count_violations(below_zero)} AS values_floored"),
        F.expr(f"{count_violations(too_low + too_high)} AS values_clipped"),
    ]


def validate(raw: DataFrame, grain: Grain) -> DataFrame:
    """Deduplicate rows and add ``missing_required`` and ``out_of_range``, sorted arrays of the failing column names."""
    require_columns(
        raw,
        grain.reading_types | {"fetched_at": "timestamp_ntz"},
        f"{grain.name} observations",
    )
    finite_values = {name: finite(F.col(name)) for name in grain.quantities}

    def list_failing_columns(conditions: Mapping[str, Column]) -> Column:
        names_csv = F.concat_ws(
            ",", *(F.when(conditions[name], name) for name in sorted(conditions))
        )
        return F.when(names_csv != "", F.split(names_csv, ",")).otherwise(F.array())

    out_of_range = {
        name: is_below(finite_values[name], low) | is_above(finite_values[name], high)
        for name, (low, high) in BOUNDS.items()
        if name in finite_values
    }
    return get_latest_records(raw, keys=("city", "time", "fetched_at")).withColumns(
        {
            "missing_required": list_failing_columns(
                {name: finite_values[name].isNull() for name in grain.required}
            ),
            "out_of_range": list_failing_columns(out_of_range),
        }
    )
