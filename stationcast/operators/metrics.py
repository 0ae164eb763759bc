"""Forecast evaluation metrics. Inputs have ``actual`` and ``predicted`` columns, plus ``probability`` for events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.numeric import ratio_or_zero
from stationcast.functions.probability import predict_event
from stationcast.operators.lookup import Lookup
from stationcast.operators.profiling import QUANTILE_ACCURACY
from stationcast.operators.ranking import SLICE, sum_preceding, with_range_slices
from stationcast.operators.reshape import replace_columns, unpivot_groups, union_all
from stationcast.runtime.local import create_small_df
from stationcast.runtime.scratch import materialize

OVERALL = "overall"
EPSILON = 1e-9

# The cells of a confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def regression_aggregates() -> dict[str, Column]:
    """Return aggregates for n, mse, mae, rmse, r2 (0 for constant actuals) and mape (over non-zero actuals)."""
    mse = "avg((actual - predicted) * (actual - predicted))"
    metric_exprs = {
        "n": "count(predicted)",
        "mse": mse,
        "mae": "avg(abs(actual - predicted))",
        "rmse": f"sqrt({mse})",
        "r2": f"IF(min(actual) = max(actual), 0, 1 - try_divide({mse}, var_pop(actual)))",
        "mape": f"100 * avg(IF(abs(actual) > {EPSILON}, abs((actual - predicted) / actual), NULL))",
    }
    return {name: F.expr(sql) for name, sql in metric_exprs.items()}


def confusion_aggregates() -> dict[str, Column]:
    """Return a count aggregate for each of the four ``CONFUSION_CELLS``."""
    return {
        name: F.expr(f"count_if(actual = {a} AND predicted = {p})")
        for name, (a, p) in CONFUSION_CELLS.items()
    }


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class. Each is 0 if its denominator is 0."""
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def regression_metrics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n, mae, rmse, r2 and mape per group."""
    return pairs.groupBy(*by).agg(*_alias_columns(regression_aggregates())).drop("mse")


def target_metrics(
    pairs: DataFrame, target: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Compute n, mse, mae, rmse and r2 per ``target``, plus an 'overall' row with a null r2.

    Per-target ``weights`` add ``weighted_mse``, which is normalised by the row count, not the sum of weights.
    """
    aggregates = regression_aggregates()
    del aggregates["mape"]
    if weights:
        weight = F.coalesce(
            *(
                F.when(F.col(target) == name, float(value))
                for name, value in weights.items()
            )
        )
        pairs = pairs.withColumn("weight", weight)
        aggregates["weighted_mse"] = F.expr(
            "avg(weight * (actual - predicted) * (actual - predicted))"
        )
    # An all-null row affects no metric, but ensures the rollup emits the overall row for empty input.
    padded_df = union_all(
        [pairs, create_small_df(pairs.sparkSession, [(None,)], f"{target} string")]
    )
    rollup_df = padded_df.rollup(target).agg(
        *_alias_columns(aggregates), F.grouping(target).alias("is_overall")
    )
    overrides = {
        "r2": "IF(is_overall = 1, NULL, r2)",
        target: f"coalesce({target}, '{OVERALL}')",
    }
    return replace_columns(rollup_df.filter("is_overall = 1 OR n > 0"), overrides).drop(
        "is_overall"
    )


def residual_statistics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of actual, predicted and error, and the error range."""
    moments = {
        f"{name}_{statistic}": aggregate(name)
        for name in ("actual", "predicted", "error")
        for statistic, aggregate in (("mean", F.avg), ("std", F.stddev_pop))
    }
    statistics = (
        {"n": F.count("*")}
        | moments
        | {"error_min": F.min("error"), "error_max": F.max("error")}
    )
    return (
        pairs.withColumn("error", F.expr("actual - predicted"))
        .groupBy(*by)
        .agg(*_alias_columns(statistics))
    )


def error_quantiles(
    pairs: DataFrame, by: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the absolute error, as columns such as ``p50``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    quantile_agg = F.percentile_approx(
        F.expr("abs(predicted - actual)"), quantiles, QUANTILE_ACCURACY
    )
    quantiles_df = pairs.groupBy(*by).agg(
        F.count("*").alias("n"), quantile_agg.alias("levels")
    )
    return quantiles_df.selectExpr(
        *by,
        "n",
        *(f"levels[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)),
    )


def skill_over_baseline(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the skill score: the relative reduction in mean absolute error versus the ``baseline`` column."""
    errors = pairs.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(abs(predicted - actual)) AS mae"),
        F.expr("avg(abs(baseline - actual)) AS baseline_mae"),
    )
    return errors.withColumn(
        "skill", F.expr(f"IF(baseline_mae < {EPSILON}, NULL, 1 - mae / baseline_mae)")
    )


def confusion_matrix(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the confusion matrix as four rows per group, including zero counts."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts = pairs.groupBy(*by).agg(*_alias_columns(confusion_aggregates()))
    return counts.selectExpr(
        *by, f"stack(4, {stack_args}) AS (actual, predicted, row_count)"
    )


def classification_report(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for each class present, plus 'macro' and 'weighted' averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    counts = pairs.groupBy(*by).agg(*_alias_columns(confusion_aggregates()))
    counts_by_class = {"0": (tn, fn, fp), "1": (tp, fp, fn)}
    metrics_by_class = {
        label: precision_recall_f1(class_tp, class_fp, class_fn)
        | {"support": class_tp + class_fn, "seen": class_tp + class_fp + class_fn}
        for label, (class_tp, class_fp, class_fn) in counts_by_class.items()
    }
    per_class_df = unpivot_groups(counts, by, "class", metrics_by_class).filter(
        "seen > 0"
    )
    weighted_df = per_class_df.selectExpr(
        "*", "stack(3, class, 1L, 'macro', 1L, 'weighted', support) AS (label, share)"
    )
    means = (
        F.expr(f"sum(share * {name}) / sum(share) AS {name}")
        for name in ("precision_score", "recall", "f1")
    )
    return weighted_df.groupBy(*by, "label").agg(
        *means, F.sum("support").alias("support")
    )


def _with_wins(
    steps: DataFrame, by: Sequence[str], order: str, own_wins: Column
) -> DataFrame:
    """Add ``wins``, the concordant pair count: ``own_wins`` plus the row's positives times all preceding negatives."""
    preceding_negatives = sum_preceding("negatives", by, order).cast("double")
    return steps.withColumn("wins", own_wins + F.col("positives") * preceding_negatives)


def _label_counts() -> dict[str, Column]:
    return {
        "positives": F.expr("count_if(actual = 1)"),
        "negatives": F.expr("count_if(actual = 0)"),
    }


# Probability range slices are further split at the edges of this many equal-width bins.
_AUC_RANK_BINS = 2**14

_ROUNDING_TOLERANCE = 1e-12
_TIE_CREDIT_SQL = "double(positives) * negatives / 2"
_TOTAL_PAIRS_SQL = "double(sum(positives)) * sum(negatives)"


def event_metrics(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n, positives, accuracy, positive-class precision, recall and F1, and exact ROC AUC per group.

    Tied probabilities are aggregated first, then ranked within range slices, so no group is sorted
    in a single task. Slices are hash partitioned, which balances the load only if there are many
    small slices. ``auc`` is null if either class is absent.
    """
    count_aggs = _label_counts() | confusion_aggregates()
    sum_aggs = [F.sum(name).alias(name) for name in (*count_aggs, "wins")]
    counts_df = with_range_slices(
        pairs.groupBy(*by, "probability").agg(*_alias_columns(count_aggs)),
        by,
        "probability",
    )
    counts_df = counts_df.withColumn(
        SLICE,
        F.expr(
            f"{SLICE} + floor({_AUC_RANK_BINS} * least(greatest(probability, 0), 1))"
        ),
    )
    # Sorting is fastest when the first sort key resolves most comparisons, so the slice precedes the group keys.
    slice_totals = (
        _with_wins(counts_df, [SLICE, *by], "probability", F.expr(_TIE_CREDIT_SQL))
        .groupBy(SLICE, *by)
        .agg(*sum_aggs)
    )
    group_totals = (
        _with_wins(slice_totals, by, SLICE, F.col("wins")).groupBy(*by).agg(*sum_aggs)
    )
    return group_totals.select(
        *by,
        F.expr("positives + negatives AS n"),
        "positives",
        F.expr("try_divide(tp + tn, positives + negatives) AS accuracy"),
        *_alias_columns(precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))),
        F.expr("try_divide(wins, double(positives) * negatives) AS auc"),
    )


def approximate_auc(
    pairs: DataFrame, by: Sequence[str], bins: int = 2048, tolerance: float = 0.01
) -> DataFrame:
    """Approximate ROC AUC from a histogram of probabilities, with a guaranteed error bound in ``max_error``.

    The only error comes from distinct probabilities in the same bin, which are treated as ties and count
    half. Groups whose error bound exceeds ``tolerance`` are recomputed exactly in a second pass.
    """
    is_mixed = F.expr("min(probability) < max(probability) AS is_mixed")
    grouped_by_bin = pairs.groupBy(
        *by, F.floor(F.col("probability") * bins).alias("bin")
    )
    bin_counts = _with_wins(
        grouped_by_bin.agg(*_alias_columns(_label_counts()), is_mixed),
        by,
        "bin",
        F.expr(_TIE_CREDIT_SQL),
    )
    estimates = bin_counts.groupBy(*by).agg(
        F.expr("sum(positives + negatives) AS n"),
        F.expr("sum(positives) AS positives"),
        F.expr(f"try_divide(sum(wins), {_TOTAL_PAIRS_SQL}) AS auc"),
        F.expr(
            f"try_divide(sum(IF(is_mixed, {_TIE_CREDIT_SQL}, 0)), {_TOTAL_PAIRS_SQL}) + {_ROUNDING_TOLERANCE} AS max_error"
        ),
    )
    estimates = materialize(estimates, "auc")
    exceeds_tolerance = F.coalesce(F.col("max_error") > tolerance, F.lit(False))
    imprecise_groups = estimates.filter(exceeds_tolerance).select(*by)
    if imprecise_groups.isEmpty():
        return estimates
    exact_metrics = event_metrics(
        Lookup.stored(imprecise_groups).join(pairs, by, ["probability"], "left_semi"),
        by,
    )
    exact_auc = exact_metrics.select(
        *by, "n", "positives", "auc", F.lit(_ROUNDING_TOLERANCE).alias("max_error")
    )
    return estimates.filter(~exceeds_tolerance).unionByName(exact_auc)


def prediction_summary(
    forecasts: DataFrame, by: Sequence[str], events: Sequence[str]
) -> DataFrame:
    """Summarise ``value`` per group, with the count and rate of positive predictions for tasks in ``events``."""
    predicted_label = F.when(F.col("task").isin(*events), predict_event(F.col("value")))
    statistics = {
        "n": F.count("value"),
        "mean": F.avg("value"),
        "std_sample": F.stddev_samp("value"),
        "std_population": F.stddev_pop("value"),
        "minimum": F.min("value"),
        "maximum": F.max("value"),
        "positives": F.sum(predicted_label),
        "positive_rate": F.avg(predicted_label),
    }
    return forecasts.groupBy(*by).agg(*_alias_columns(statistics))
