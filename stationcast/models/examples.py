"""Labelled examples for training and evaluating linear models across tasks and horizons."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.grains import EVENT_TASKS, VALUE_TASKS, Grain
from stationcast.models import linear, regression
from stationcast.models.features import FeatureSet
from stationcast.models.linear import LinearModels, ModelKey
from stationcast.models.regression import FitResult
from stationcast.operators import metrics
from stationcast.operators.reshape import sample_rows, union_all
from stationcast.operators.samples import array_sql
from stationcast.runtime.local import run_concurrently

_log = logging.getLogger(__name__)


def model_keys(grain: Grain, tasks: Collection[str], *horizons: int) -> list[ModelKey]:
    if not tasks or any(task not in linear.TASKS for task in tasks):
        raise ValueError(
            f"Choose tasks from {', '.join(linear.TASKS)}; got {list(tasks)}"
        )
    return [
        ModelKey(grain.name, task, horizon) for horizon in horizons for task in tasks
    ]


class Examples:
    """Feature rows as model inputs, with one label per model key taken from the row ``horizon`` steps ahead.

    A row is included only if it ends a full window of ``history`` rows. Training uses ``sample_fraction`` of the rows.
    """

    def __init__(
        self,
        features: FeatureSet,
        keys: Collection[ModelKey],
        history: int = 1,
        sample_fraction: float = 1.0,
    ) -> None:
        self.features = features
        self.keys = list(keys)
        self.history = history
        self.sample_fraction = sample_fraction
        self.horizons = sorted({key.horizon for key in keys})
        self.inputs = linear.model_inputs(features.rows(), features.grain)

    def rows(self, split: str, inputs: Sequence[str]) -> DataFrame:
        """Return the inputs and labels of a split.

        Labels are null where the series ends before the horizon. ``later`` maps each horizon to the target
        row's time and country.
        """
        windows = replace(
            self.features.windows(split, self.history, self.horizons[0]),
            lookahead=self.horizons[-1],
        )
        labels = {
            key.label: windows.ahead(key.column, key.horizon) for key in self.keys
        }
        target_exprs = (
            windows.ahead("struct(time, country)", horizon) for horizon in self.horizons
        )
        targets_by_horizon = f"map_from_arrays({array_sql(map(str, self.horizons))}, {array_sql(target_exprs)})"
        return windows.select(
            {name: name for name in inputs} | labels | {"later": targets_by_horizon}
        )

    def fit(self) -> dict[ModelKey, FitResult]:
        """Fit a model for each key on the training split. Event tasks must use the shortest horizon."""
        train_df = sample_rows(self.rows("train", self.inputs), self.sample_fraction)
        event_labels = {key: key.label for key in self.keys if key.task in EVENT_TASKS}
        value_keys = [key for key in self.keys if key not in event_labels]
        value_labels = [
            {key: key.label for key in value_keys if key.horizon == horizon}
            for horizon in self.horizons
        ]
        fit_kwargs = {
            "examples": train_df,
            "inputs": self.inputs,
            "partitions": self.features.tasks,
        }
        jobs = (
            [partial(regression.fit_logistic, labels=event_labels, **fit_kwargs)]
            if event_labels
            else []
        )
        jobs += (
            [partial(regression.fit_ridge, label_sets=value_labels, **fit_kwargs)]
            if any(value_labels)
            else []
        )
        fits = {
            key: fit
            for result in run_concurrently(train_df.sparkSession, *jobs)
            for key, fit in result.items()
        }
        for key, fit in fits.items():
            if fit.failure:
                _log.warning(
                    "The %s model of %s at horizon %d failed: %s", *key, fit.failure
                )
        return {key: fits[key] for key in self.keys}

    def predictions(self, models: LinearModels, split: str = "test") -> DataFrame:
        """Score a split with :func:`linear.score`, including the target row's city, time and country."""
        scored_df = linear.score(
            self._rows_for(models, split), models, keep=("city", "later")
        )
        with_target_df = scored_df.withColumn("later", F.expr("later[horizon]"))
        return with_target_df.selectExpr("city", "later.*", "* EXCEPT (city, later)")

    def evaluate(self, models: LinearModels) -> DataFrame:
        """Compute regression and event metrics per task and horizon. Each task type scores only its own models."""
        test_df = self._rows_for(models, "test")
        metric_dfs = []
        for tasks, metric_fn in (
            (VALUE_TASKS, metrics.regression_metrics),
            (EVENT_TASKS, metrics.event_metrics),
        ):
            if task_models := {
                key: model for key, model in models.items() if key.task in tasks
            }:
                metric_dfs.append(
                    metric_fn(
                        linear.score(test_df, task_models, keep=()), ["task", "horizon"]
                    )
                )
        return union_all(metric_dfs)

    def scores(self, models: LinearModels) -> dict[ModelKey, dict]:
        """Collect :meth:`evaluate` by model key. For a model without test examples, the only metric is ``n`` = 0."""
        results = {
            (row.task, row.horizon): row.asDict()
            for row in self.evaluate(models).collect()
        }
        return {
            key: key._asdict() | results.get((key.task, key.horizon), {"n": 0})
            for key in models
        }

    def _rows_for(self, models: LinearModels, split: str) -> DataFrame:
        required_inputs = linear.input_names(models.values())
        if not set(required_inputs) <= set(self.inputs):
            linear.require_input_columns(self.features.rows(), models.values())
        return self.rows(split, required_inputs)
