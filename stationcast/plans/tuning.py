"""Ridge penalty tuning and probability calibration for the linear models."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast.grains import DAILY, EVENT_TASKS, KEY_COLUMNS, VALUE_TASKS, Grain
from stationcast.models.examples import Examples, model_keys
from stationcast.models.features import FeatureSet
from stationcast.models.penalties import PENALTIES, search_penalties
from stationcast.models.store import ModelStore
from stationcast.operators import calibration
from stationcast.operators.reshape import union_all
from stationcast.runtime.local import create_small_df
from stationcast.sources.tables import Output

__all__ = ["calibrate_event_models", "tune_ridge_penalties"]


def tune_ridge_penalties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[str] = tuple(VALUE_TASKS),
    horizon: int = 1,
    penalties: Collection[float] = PENALTIES,
    folds: int = 4,
) -> DataFrame:
    """Tune each daily value model's ridge penalty, save the best models, and return every trial.

    Uses expanding-window cross-validation over the last ``folds`` training quarters. ``validation_rmse`` is the
    error across all folds in physical units, or null if there is only one quarter. ID encodings and scalers are
    fitted on the whole training split. Test rows are held out, so evaluation of the saved models stays unbiased.
    """
    if invalid_tasks := [task for task in tasks if task not in VALUE_TASKS]:
        raise ValueError(
            f"Only value tasks have a ridge penalty, not {', '.join(invalid_tasks)}"
        )
    store = ModelStore(spark, output_dir)
    keys = model_keys(DAILY, tasks, horizon)
    features = FeatureSet.from_observations(spark, data_dir, DAILY)
    examples = Examples(features, keys)
    labels = {key: key.label for key in keys}
    train_df = examples.rows("train", examples.inputs)
    searches = search_penalties(
        train_df,
        examples.inputs,
        labels,
        list(map(float, penalties)),
        folds,
        features.tasks,
    )
    store.save_linear(
        {key: search.fit for key, search in searches.items()}, features.model
    )

    trials = []
    for key, search in searches.items():
        _, divisor = features.model.scaler.offset_and_divisor(key.column)
        for penalty, rmse in search.errors.items():
            unscaled_rmse = None if rmse is None else divisor * rmse
            trials.append(
                (
                    key.task,
                    horizon,
                    penalty,
                    search.rows,
                    unscaled_rmse,
                    penalty == search.penalty,
                )
            )
    schema = "task string, horizon int, penalty double, validation_rows bigint, validation_rmse double, chosen boolean"
    return store.report("penalty_trials", create_small_df(spark, trials, schema))


def calibrate_event_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    tasks: Sequence[str] = tuple(EVENT_TASKS),
    horizon: int | None = None,
    grain: Grain = DAILY,
    bins: int = 100,
) -> DataFrame:
    """Calibrate the saved classifiers' probabilities to observed event rates, and return them for every test row.

    Classifiers are fitted with balanced class weights, so they overpredict rare events. A monotonic calibration
    curve per task is fitted on the training split and maps ``probability`` to ``calibrated``, which is null for
    a task without training rows. The job also writes the curves and the test Brier scores before and after.
    Check those first: a curve fitted on a few hundred rows, or on other seasons, can worsen calibration.
    """
    if not tasks or any(task not in EVENT_TASKS for task in tasks):
        raise ValueError(
            f"Choose events from {', '.join(EVENT_TASKS)}; got {list(tasks)}"
        )
    store = ModelStore(spark, model_dir or data_dir)
    output = Output(spark, output_dir)
    models = store.linear(grain, tasks, horizon)
    cohorts = store.cohorts(store.features_to_score(data_dir, list(models)), models)

    def score_split(split: str) -> DataFrame:
        prediction_dfs = (
            Examples(features, group).predictions(group, split)
            for features, group in cohorts
        )
        return union_all(prediction_dfs).selectExpr(
            *KEY_COLUMNS, "task", "int(actual) AS actual", "probability"
        )

    curves = output.report(
        "calibration_curves",
        calibration.fit_calibration_curves(score_split("train"), ["task"], bins),
    )
    calibrated_df = output.write(
        "calibrated_probabilities", calibration.calibrate(score_split("test"), curves)
    )
    output.report(
        "calibration_gain", calibration.calibration_gain(calibrated_df, ["task"])
    )
    return calibrated_df
