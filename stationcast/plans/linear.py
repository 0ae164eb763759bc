"""Training, scoring, evaluation, feature importance and backtesting jobs for the linear baseline."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import (
    DAILY,
    EVENT_TASKS,
    GRAINS,
    HOURLY,
    KEY_COLUMNS,
    TEST_START,
    VALUE_TASKS,
    Grain,
)
from stationcast.models import linear
from stationcast.models.catalog import CatalogEntry
from stationcast.models.examples import Examples, model_keys
from stationcast.models.features import FeatureSet, FeatureSettings, Period
from stationcast.models.hour_pairs import LONGEST_HORIZON, HourPairs, hourly_model_keys
from stationcast.models.linear import LinearModel, LinearModels, ModelKey
from stationcast.models.regression import FitResult
from stationcast.models.store import ModelStore, get_grain
from stationcast.operators import metrics
from stationcast.operators.reshape import in_split, union_all
from stationcast.plans.inputs import cleaned
from stationcast.runtime.local import run_concurrently, create_small_df
from stationcast.runtime.scratch import materialize
from stationcast.sources.tables import Output

__all__ = [
    "backtest_ridge_by_quarter",
    "evaluate_hours_ahead",
    "evaluate_linear_models",
    "evaluate_saved_models",
    "fit_next_day_rain",
    "fit_week_ahead_ridge",
    "linear_feature_importance",
    "list_saved_models",
    "score_linear_models",
    "train_daily_linear_tasks",
    "train_hourly_event_models",
]

WEEK_AHEAD_KEYS = model_keys(DAILY, VALUE_TASKS, *range(1, 8))
NEXT_DAY_RAIN_KEYS = model_keys(DAILY, ["rain"], 1)
NEXT_HOUR_EVENT_KEYS = model_keys(HOURLY, EVENT_TASKS, 1)

# Types of the non-metric report columns.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ("grain", "task", "measure", "status", "failure", "weights", "features"),
        "string",
    ),
    **dict.fromkeys(
        ("n", "examples", "train_rows", "test_rows", "test_positives"), "bigint"
    ),
    **dict.fromkeys(("horizon", "saved_in"), "int"),
}

# Models grouped by shared feature model, each group paired with its feature set.
type Cohorts = Sequence[tuple[FeatureSet, LinearModels]]


def train_and_save(
    store: ModelStore,
    data_dir: str,
    keys: Sequence[ModelKey],
    sample_fraction: float = 1.0,
) -> tuple[Examples | HourPairs, dict[ModelKey, FitResult], LinearModels]:
    """Fit and save models of one grain and type. Return their examples, fit results and the reloaded models.

    ID encodings and scalers are always refitted, so the result doesn't depend on the store's existing contents.
    """
    features = FeatureSet.from_observations(store.spark, data_dir, get_grain(keys[0]))
    examples = (
        HourPairs(features, keys)
        if keys[0].counts_hours
        else Examples(features, keys, 1, sample_fraction)
    )
    fits, _ = run_concurrently(
        store.spark, examples.fit, partial(store.keep_features, features.model)
    )
    return examples, fits, store.save_linear(fits, features.model)


def _evaluate_models(
    spark: SparkSession, cohorts: Cohorts, period: Period
) -> dict[ModelKey, dict]:
    """Compute each model's test metrics in the scaled units of its own feature model."""
    evaluations = []
    for features, models in cohorts:
        for counts_hours, examples_cls in (False, Examples), (True, HourPairs):
            if subset := {
                key: model
                for key, model in models.items()
                if key.counts_hours == counts_hours
            }:
                evaluations.append(
                    partial(
                        examples_cls(features.tested_on(period), subset).scores, subset
                    )
                )
    return {
        key: scores
        for result in run_concurrently(spark, *evaluations)
        for key, scores in result.items()
    }


def _records_to_df(
    spark: SparkSession, records: Iterable[Mapping], columns: Sequence[str]
) -> DataFrame:
    schema = ", ".join(
        f"{name} {_COLUMN_TYPES.get(name, 'double')}" for name in columns
    )
    return create_small_df(
        spark, ([*map(record.get, columns)] for record in records), schema
    )


def _train_and_test(
    store: ModelStore,
    data_dir: str,
    keys: Sequence[ModelKey],
    sample_fraction: float,
    columns: Sequence[str],
) -> DataFrame:
    """Train and evaluate models and return a per-task summary. The stored summary also includes failure reasons."""
    examples, fits, models = train_and_save(store, data_dir, keys, sample_fraction)
    # Score failed tasks with an empty model, only to count their test examples.
    scores_by_key = examples.scores(
        {key: models.get(key, LinearModel(0.0, {})) for key in keys}
    )

    def summarise(key: ModelKey) -> dict:
        scores, fit = scores_by_key[key], fits[key]
        counts = {
            "train_rows": fit.examples,
            "test_rows": scores["n"],
            "test_positives": scores.get("positives", 0),
        }
        outcome = (
            scores | {"status": "ok"}
            if fit.model
            else {"status": "failed", "failure": fit.failure}
        )
        return key._asdict() | counts | outcome

    summary_df = _records_to_df(
        store.spark,
        map(summarise, keys),
        [*ModelKey._fields, "status", "failure", *columns],
    )
    return store.report("training_summary", summary_df).select(
        "task", "status", *columns
    )


def train_daily_linear_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[str] = tuple(linear.TASKS),
    skip_events: bool = False,
    skip_values: bool = False,
    horizon: int = 0,
    sample_fraction: float = 1.0,
) -> DataFrame:
    """Fit, save and evaluate the daily event classifiers and value regressors, and summarise each task.

    ``horizon`` 0 takes the label from the current row, and 1 from the next row. A task that cannot be fitted is
    reported as 'failed' and doesn't stop the others. Other models in ``output_dir`` are left unchanged, as is
    any previously saved model for a failed task.
    """
    selected_tasks = [
        task
        for task in tasks
        if not (skip_events if task in EVENT_TASKS else skip_values)
    ]
    columns = ("train_rows", "test_rows", "accuracy", "f1", "auc", "mae", "rmse", "r2")
    keys = model_keys(DAILY, selected_tasks, horizon)
    return _train_and_test(
        ModelStore(spark, output_dir), data_dir, keys, sample_fraction, columns
    )


def train_hourly_event_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_fraction: float = 1.0,
) -> DataFrame:
    """Fit, save and evaluate classifiers for rain, snow and severe conditions in the next hourly row."""
    columns = ("train_rows", "test_rows", "test_positives", "accuracy", "f1", "auc")
    return _train_and_test(
        ModelStore(spark, output_dir),
        data_dir,
        NEXT_HOUR_EVENT_KEYS,
        sample_fraction,
        columns,
    )


def fit_next_day_rain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the next-day rain classifier, and return its predicted probability for every test day."""
    examples, _, models = train_and_save(
        ModelStore(spark, output_dir), data_dir, NEXT_DAY_RAIN_KEYS
    )
    if not models:
        return create_small_df(
            spark,
            [],
            "city string, time date, actual int, probability double, predicted int",
        )
    predictions = examples.predictions(models)
    return predictions.selectExpr(
        *KEY_COLUMNS,
        "int(actual) AS actual",
        "probability",
        "int(predicted) AS predicted",
    )


def fit_week_ahead_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizons: int = 7
) -> DataFrame:
    """Fit a ridge model per value task and horizon in one pass, save the models and return their coefficients."""
    store = ModelStore(spark, output_dir)
    _, fits, models = train_and_save(
        store, data_dir, model_keys(DAILY, VALUE_TASKS, *range(1, horizons + 1))
    )
    rows = [
        (key.task, key.horizon, feature, fits[key].examples, coefficient)
        for key, model in models.items()
        for feature, coefficient in model.terms()
    ]
    schema = (
        "task string, horizon int, feature string, examples bigint, coefficient double"
    )
    return store.report("week_ahead_coefficients", create_small_df(spark, rows, schema))


def _backtest_fold(days: DataFrame, start: date, end: date) -> tuple | None:
    """Refit the ID encodings, scaler and model on days before ``start``, and evaluate from ``start`` to ``end``."""
    features = FeatureSet.fit(
        days.filter(in_split("train", end)), DAILY, FeatureSettings(test_start=start)
    )
    key = ModelKey(DAILY.name, "temp_mean", 1)
    examples = Examples(features, [key])
    fit = examples.fit()[key]
    if not fit.model:
        return None
    unscale = partial(features.model.scaler.unscale, column=VALUE_TASKS[key.task])
    unscaled_columns = {name: unscale(F.col(name)) for name in ("actual", "predicted")}
    unscaled_df = examples.predictions({key: fit.model}).withColumns(unscaled_columns)
    scores: Row = metrics.regression_metrics(unscaled_df, by=[]).first()
    return (
        (start, fit.examples, scores.n, scores.mae, scores.rmse, scores.r2)
        if scores.n
        else None
    )


def backtest_ridge_by_quarter(
    spark: SparkSession, data_dir: str, year: int = TEST_START.year
) -> DataFrame:
    """Backtest the next-day temperature model with an expanding training window, refitting before each quarter."""
    days = materialize(cleaned(spark, data_dir, DAILY), "cleaned-daily")
    starts = [*(date(year, month, 1) for month in (1, 4, 7, 10)), date(year + 1, 1, 1)]
    folds = run_concurrently(
        spark,
        *(partial(_backtest_fold, days, *bounds) for bounds in zip(starts, starts[1:])),
    )
    schema = "fold_start date, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double"
    return create_small_df(spark, filter(None, folds), schema)


def _load_saved_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    grain: Grain,
    tasks: Collection[str],
    horizon: int | None,
) -> Cohorts:
    """Load the selected models and their features. Models in ``data_dir`` must cover all tasks if none are named."""
    store = ModelStore(spark, model_dir or data_dir)
    models = store.linear(grain, tasks if tasks or model_dir else linear.TASKS, horizon)
    return store.cohorts(store.features_to_score(data_dir, list(models)), models)


def score_linear_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    tasks: Collection[str] = (),
    horizon: int | None = None,
    grain: Grain = DAILY,
    period: Period = Period(),
) -> DataFrame:
    """Score the test split, or ``period``, with saved linear models and write the predictions partitioned by task.

    By default, every saved task is scored at its shortest horizon. ``actual`` is the ground-truth label.
    """
    cohorts = _load_saved_models(spark, data_dir, model_dir, grain, tasks, horizon)
    scored_df = union_all(
        Examples(features.tested_on(period), models).predictions(models)
        for features, models in cohorts
    )
    predictions = scored_df.select(
        *KEY_COLUMNS, "task", "country", "actual", "predicted", "probability", "error"
    )
    return Output(spark, output_dir).write("linear_predictions", predictions, ["task"])


def evaluate_linear_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    tasks: Collection[str] = (),
    horizon: int | None = None,
    grain: Grain = DAILY,
    period: Period = Period(),
) -> DataFrame:
    """Report evaluation metrics, in scaled units, for the models that :func:`score_linear_models` would apply."""
    results = _evaluate_models(
        spark,
        _load_saved_models(spark, data_dir, model_dir, grain, tasks, horizon),
        period,
    )
    metric_names = (
        "mae",
        "rmse",
        "r2",
        "mape",
        "accuracy",
        "precision_score",
        "recall",
        "f1",
        "auc",
    )
    report = _records_to_df(
        spark,
        (scores for scores in results.values() if scores["n"]),
        ["task", "n", *metric_names],
    )
    return Output(spark, output_dir).report("linear_evaluation", report)


def _train_or_load_models(
    store: ModelStore, data_dir: str, keys: Sequence[ModelKey], is_trained: bool
) -> Cohorts:
    """Return the available models for ``keys`` with their features, training them first unless ``is_trained``."""
    if not is_trained:
        examples, _, models = train_and_save(store, data_dir, keys)
        return store.cohorts(examples.features, models)
    if not (
        models := {
            key: model for key, model in store.all_linear().items() if key in keys
        }
    ):
        raise ValueError(
            f"No linear model for {keys[0].task} or the like ({keys[0].grain}) in {store.folder}"
        )
    return store.cohorts(store.features_to_score(data_dir, list(models)), models)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Evaluate every linear model in ``model_dir`` at its own grain and horizon, in scaled units.

    Without ``model_dir``, the week-ahead, next-day rain and next-hour event models are first trained and saved to
    ``output_dir``. Use :func:`evaluate_linear_models` or :func:`score_linear_models` to select specific models.
    """
    output = ModelStore(spark, output_dir)
    store = ModelStore(spark, model_dir) if model_dir else output
    keys = (
        list(store.all_linear())
        if model_dir
        else WEEK_AHEAD_KEYS + NEXT_DAY_RAIN_KEYS + NEXT_HOUR_EVENT_KEYS
    )
    if not keys:
        raise ValueError(f"No linear model in {model_dir}")

    def evaluate(group: Sequence[ModelKey]) -> Iterable[dict]:
        return _evaluate_models(
            spark,
            _train_or_load_models(store, data_dir, group, is_trained=bool(model_dir)),
            period,
        ).values()

    keys_by_grain = filter(
        None, ([key for key in keys if key.grain == grain.name] for grain in GRAINS)
    )
    records = (
        scores
        for result in run_concurrently(
            spark, *(partial(evaluate, group) for group in keys_by_grain)
        )
        for scores in result
    )
    columns = (*ModelKey._fields, "n", "mae", "rmse", "r2", "accuracy", "f1", "auc")
    return output.report(
        "saved_model_evaluation", _records_to_df(spark, records, columns)
    )


def evaluate_hours_ahead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    longest_horizon: int = LONGEST_HORIZON,
    period: Period = Period(),
) -> DataFrame:
    """Report the forecast error per hourly measure and horizon, compared with a persistence baseline.

    Errors are in physical units, and ``skill`` is the relative reduction in MAE from ``persistence_mae``.
    Without ``model_dir``, a ridge model per measure and horizon is first trained and saved to ``output_dir``.
    """
    output = ModelStore(spark, output_dir)
    store = ModelStore(spark, model_dir) if model_dir else output
    cohorts = _train_or_load_models(
        store, data_dir, hourly_model_keys(longest_horizon), is_trained=bool(model_dir)
    )
    scalers = {
        key: features.model.scaler for features, models in cohorts for key in models
    }
    error_metrics = ("mae", "rmse", "persistence_mae")

    def unscale_errors(key: ModelKey, scores: dict) -> dict:
        _, divisor = scalers[key].offset_and_divisor(key.column)
        return (
            scores
            | {"measure": key.task}
            | {name: divisor * scores[name] for name in error_metrics if name in scores}
        )

    records = (
        unscale_errors(*item)
        for item in _evaluate_models(spark, cohorts, period).items()
    )
    report = _records_to_df(
        spark, records, ["measure", "horizon", "n", "r2", *error_metrics]
    )
    skill = 1 - F.try_divide("mae", "persistence_mae")
    return output.report("hours_ahead_evaluation", report.withColumn("skill", skill))


def list_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models saved in a directory, with their artifacts and latest training status.

    ``status`` is 'ok', 'failed', or 'kept' if the latest training run failed and an earlier model is still in use.
    """
    entries = ModelStore(spark, data_dir).catalog.entries
    rows = (
        key._asdict() | asdict(entry) | {"status": entry.status}
        for key, entry in entries.items()
    )
    return _records_to_df(
        spark, rows, [*ModelKey._fields, "status", *asdict(CatalogEntry())]
    )


def input_importance(
    store: ModelStore, features: FeatureSet, models: LinearModels
) -> DataFrame:
    """Compute :func:`linear.feature_importance` for models of different tasks, each on its own feature set."""
    tables = (
        (linear.to_table(store.spark, group), feature_set)
        for feature_set, group in store.cohorts(features, models)
    )
    return union_all(
        linear.feature_importance(coefficients, feature_set.rows("train"))
        for coefficients, feature_set in tables
    )


def linear_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    horizon: int | None = None,
    grain: Grain = DAILY,
) -> DataFrame:
    """Rank each saved linear model's features by relative importance."""
    store = ModelStore(spark, model_dir or data_dir)
    models = store.linear(grain, horizon=horizon)
    return input_importance(
        store, store.features_to_score(data_dir, list(models)), models
    )
