"""File-based model store in which each model is saved independently of the others.

models/commits/<number>.json     every model's artifacts and status; the latest commit is current
models/features/<digest>-<id>/   encoding dictionaries and scaling parameters, shared only when digests match
models/linear/<digest>.json      the coefficients of one training run, in input order
models/networks/<id>/            the weights table of one network
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.grains import GRAINS, Grain
from stationcast.models import linear
from stationcast.models.catalog import ModelCatalog, CatalogEntry
from stationcast.models.features import FeatureModel, FeatureSet
from stationcast.models.linear import LinearModel, LinearModels, ModelKey
from stationcast.models.lineup import Lineup
from stationcast.models.network import ARCHITECTURES, Network
from stationcast.models.regression import FitResult
from stationcast.models.training import TrainedNetwork
from stationcast.runtime import files
from stationcast.runtime.local import run_concurrently
from stationcast.sources.tables import Output, has_table, read_table

_LINEAR = "linear_coefficients"
_NETWORKS = "network_weights"
_HISTORY = "training_history"

_NETWORK_TASK = "network"


def network_key(grain: Grain) -> ModelKey:
    return ModelKey(grain.name, _NETWORK_TASK, 1)


def get_grain(key: ModelKey) -> Grain:
    return next(grain for grain in GRAINS if grain.name == key.grain)


class ModelStore(Output):
    """Stores linear models by grain, task and horizon, and one network per grain, each with its own feature model.

    Reads see a snapshot of the folder from when the store was opened or last saved to. Tables of externally
    supplied models in the folder are the fallback for any model that was not trained there.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self._part = partial(self.path, "models")
        self.catalog = ModelCatalog(spark, self._part("commits"))
        self._features, self._coefficients = cache(self._read_features), cache(
            self._read_coefficients
        )
        self._kept: dict[FeatureModel, str] = {}

    def all_linear(self) -> LinearModels:
        artifacts = {
            key: name
            for key in self.catalog.entries
            if (name := self._entry(key).weights)
        }
        trained = {
            key: self._coefficients(name)[key]
            for key, name in artifacts.items()
            if key.task != _NETWORK_TASK
        }
        return dict(sorted((self._supplied_linear | trained).items()))

    def linear(
        self, grain: Grain, tasks: Collection[str] = (), horizon: int | None = None
    ) -> LinearModels:
        """Return one model per task (default: all saved tasks) at ``horizon`` (default: each task's shortest)."""
        grain_models = {
            key: model
            for key, model in self.all_linear().items()
            if key.grain == grain.name
        }
        matching_keys = [
            key
            for key in grain_models
            if key.counts_rows and horizon in (None, key.horizon)
        ]
        key_by_task = {key.task: key for key in sorted(matching_keys, reverse=True)}
        if (
            missing_tasks := [task for task in tasks if task not in key_by_task]
        ) or not key_by_task:
            scope = (
                grain.name if horizon is None else f"{grain.name}, horizon {horizon}"
            )
            raise ValueError(
                f"No linear model for {', '.join(missing_tasks) or 'any task'} ({scope}) in {self.folder}"
            )
        return {
            key_by_task[task]: grain_models[key_by_task[task]]
            for task in tasks or key_by_task
        }

    def has_network(self, grain: Grain) -> bool:
        if self._entry(network_key(grain)).weights:
            return True
        return (
            has_table(self.spark, self.folder, _NETWORKS)
            and not self.network_weights(grain).isEmpty()
        )

    def network_weights(self, grain: Grain) -> DataFrame:
        name = self._entry(network_key(grain)).weights
        weights_df = read_table(
            self.spark, self._part("networks", name) if name else self.folder, _NETWORKS
        )
        return weights_df.filter(F.col("network") == grain.name)

    def network(self, grain: Grain) -> Network:
        """Load the grain's network with its saved architecture. Supplied weights use the full-size architecture."""
        weights_df = self.network_weights(grain)
        arch_row = (
            weights_df.select("architecture").first()
            if "architecture" in weights_df.columns
            else None
        )
        return Network.from_table(
            weights_df, ARCHITECTURES[arch_row.architecture if arch_row else grain.name]
        )

    def feature_model(
        self, key: ModelKey, is_required: bool = False
    ) -> FeatureModel | None:
        """Return the feature model (id encodings and scaling parameters) that a model was trained with.

        Supplied models use the one that a feature job wrote to the folder, if any. If it is missing and
        ``is_required`` is set, raise FileNotFoundError naming the missing artifact.
        """
        if name := self._entry(key).features:
            return self._features(self._part("features", name), get_grain(key))
        should_load = is_required or FeatureModel.is_in(
            self.spark, self.folder, get_grain(key)
        )
        return self._features(self.folder, get_grain(key)) if should_load else None

    def features_to_score(self, data_dir: str, keys: Sequence[ModelKey]) -> FeatureSet:
        """Build scoring features from ``data_dir`` for models of one grain, using the first model's feature model.

        If any model has no feature model, a new one is fitted to the data instead and serves as their fallback.
        """
        saved = [self.feature_model(key) for key in keys]
        return FeatureSet.from_observations(
            self.spark,
            data_dir,
            get_grain(keys[0]),
            model=saved[0] if all(saved) else None,
        )

    def as_trained(self, features: FeatureSet, key: ModelKey) -> FeatureSet:
        """Return ``features`` with the id encodings and scaling that the given model was trained with."""
        return features.under(self.feature_model(key) or features.model)

    def cohorts(
        self, features: FeatureSet, models: LinearModels
    ) -> list[tuple[FeatureSet, LinearModels]]:
        """Group the models by feature model, and pair each group with ``features`` encoded by that feature model."""
        groups: dict[FeatureModel, dict[ModelKey, LinearModel]] = {}
        for key, model in models.items():
            groups.setdefault(self.feature_model(key) or features.model, {})[
                key
            ] = model
        return [
            (features.under(feature_model), group)
            for feature_model, group in groups.items()
        ]

    def lineup(
        self, features: FeatureSet, models: LinearModels, beside: ModelKey | None = None
    ) -> Lineup:
        """Reparameterise the models to score in one pass over ``features``, encoded for model ``beside`` if given."""
        feature_models = {
            key: self.feature_model(key) or features.model for key in models
        }
        return Lineup.of(
            self.as_trained(features, beside) if beside else features,
            models,
            feature_models,
        )

    def keep_features(self, model: FeatureModel) -> str:
        """Save a feature model, deduplicated by digest, and return its artifact name. Safe to call during a fit."""
        if model not in self._kept:
            saved_names = (
                entry.features
                for entry in self.catalog.entries.values()
                if entry.features
            )
            name = next(
                (name for name in saved_names if name.startswith(model.digest)), None
            )
            if not name:
                name = f"{model.digest}-{uuid.uuid4().hex[:8]}"
                model.save(self.spark, self._part("features", name))
            self._kept[model] = name
        return self._kept[model]

    def save_linear(
        self, fits: Mapping[ModelKey, FitResult], feature_model: FeatureModel
    ) -> LinearModels:
        """Save the fitted models, their feature model and any failures in one commit. Return the reloaded models."""
        entries = {key: CatalogEntry(failure=fit.failure) for key, fit in fits.items()}
        if fitted := {key: fit for key, fit in fits.items() if fit.model}:
            records = [
                [*key, fit.model.intercept, list(fit.model.coefficients.items())]
                for key, fit in fitted.items()
            ]
            name = files.digest(records)
            if not files.exists(
                self.spark, path := self._part("linear", f"{name}.json")
            ):
                files.publish_json(self.spark, path, records)
            entries |= {
                key: CatalogEntry(name, self.keep_features(feature_model), fit.examples)
                for key, fit in fitted.items()
            }
        self.catalog.commit(entries)
        return {
            key: self._coefficients(self._entry(key).weights)[key] for key in fitted
        }

    def save_network(
        self, trained: TrainedNetwork, feature_model: FeatureModel
    ) -> None:
        """Commit a network with its feature model, then add its losses to the training history table."""
        arch_name = next(
            name
            for name, arch in ARCHITECTURES.items()
            if arch == trained.network.architecture
        )
        weights_df = trained.network.to_table(self.spark).withColumn(
            "architecture", F.lit(arch_name)
        )
        name = uuid.uuid4().hex
        history_df = trained.history_table(self.spark)
        write_weights = partial(
            Output(self.spark, self._part("networks", name)).write,
            _NETWORKS,
            weights_df,
        )
        _, features_name = run_concurrently(
            self.spark, write_weights, partial(self.keep_features, feature_model)
        )
        self.catalog.commit(
            {
                network_key(feature_model.grain): CatalogEntry(
                    name, features_name, trained.examples
                )
            }
        )
        self.replace_parts(_HISTORY, history_df, ["run"])

    def _entry(self, key: ModelKey) -> CatalogEntry:
        return self.catalog.entries.get(key, CatalogEntry())

    @cached_property
    def _supplied_linear(self) -> dict[ModelKey, LinearModel]:
        if not has_table(self.spark, self.folder, _LINEAR):
            return {}
        return linear.from_table(read_table(self.spark, self.folder, _LINEAR))

    def _read_features(self, folder: str, grain: Grain) -> FeatureModel:
        return FeatureModel.load(self.spark, folder, grain)

    def _read_coefficients(self, name: str) -> LinearModels:
        records = files.read_json(
            self.spark, path := self._part("linear", f"{name}.json")
        )
        if files.digest(records) != name:
            raise ValueError(f"{path} was changed after it was saved")
        return {
            ModelKey(*key): LinearModel(intercept, dict(coefs))
            for *key, intercept, coefs in records
        }
