"""Versioned catalog of each saved model's weights, feature model and latest training status.

Weights and feature models are immutable and written under new names. They only become visible through a commit
record, which lists every model in the folder and is published atomically. An interrupted training run is therefore
committed either in full or not at all, and a model is never paired with another model's feature scaling.
Commit records are retained, so any model can be rolled back to an earlier version without copying data.
"""

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from stationcast.models.linear import ModelKey
from stationcast.runtime import files
from stationcast.runtime.local import create_small_df

# On a local file system a rename overwrites an existing file, so serialize commits across this process's threads.
_commit_lock = Lock()

_SCHEMA = "grain string, task string, horizon int, weights string, features string, examples long, failure string"


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for one model.

    Attributes:
        weights, features: The names of the model's two artifacts; None if it was never trained successfully.
        examples: The number of examples the weights were fitted on.
        failure: Why the latest training run failed, if it did. Any artifacts are then from an earlier run.
        saved_in: The version of the commit that added the artifacts.
    """

    weights: str | None = None
    features: str | None = None
    examples: int = 0
    failure: str | None = None
    saved_in: int | None = None

    @property
    def status(self) -> str:
        if not self.failure:
            return "ok"
        return "kept" if self.weights else "failed"


class ModelCatalog:
    """A snapshot of the latest commit in ``folder``. Later commits by other runs do not affect it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.version, self.entries = self._newest()

    def commit(self, updates: Mapping[ModelKey, CatalogEntry]) -> None:
        """Commit a training run on top of the latest version, retrying on conflict to preserve concurrent commits."""
        with _commit_lock:
            while not self._try_to_commit(updates):
                continue

    def restore(
        self, version: int, predicate: Callable[[ModelKey], bool]
    ) -> list[ModelKey]:
        """Roll back the models matching ``predicate`` and their feature scaling to ``version``, in a new commit."""
        restored = {
            key: entry
            for key, entry in self.at(version).items()
            if entry.weights and predicate(key)
        }
        if not restored:
            raise ValueError(f"Commit {version} in {self._folder} has no such model")
        self.commit(
            {key: replace(entry, failure=None) for key, entry in restored.items()}
        )
        return list(restored)

    def at(self, version: int) -> dict[ModelKey, CatalogEntry]:
        """Return the entries as of commit ``version``."""
        if not files.exists(self._spark, path := self._path(version)):
            raise ValueError(f"There is no commit {version} in {self._folder}")
        record = files.read_json(self._spark, path)
        return {
            ModelKey(*map(fields.pop, ModelKey._fields)): CatalogEntry(**fields)
            for fields in record
        }

    def history(self) -> DataFrame:
        """Return the entries of every commit up to this snapshot, with a ``version`` column."""
        if not self.version:
            return create_small_df(self._spark, [], f"{_SCHEMA}, version int")
        records = self._spark.read.json(
            files.literal(self._folder), _SCHEMA, multiLine=True, mode="FAILFAST"
        )
        versioned_df = records.selectExpr(
            "*", "int(substring_index(_metadata.file_name, '.', 1)) AS version"
        )
        return versioned_df.filter(f"version <= {self.version}")

    def _path(self, version: int) -> str:
        return posixpath.join(self._folder, f"{version:010}.json")

    def _try_to_commit(self, updates: Mapping[ModelKey, CatalogEntry]) -> bool:
        latest_version, entries = self._newest()
        version = latest_version + 1
        for key, update in updates.items():
            if update.failure:
                entries[key] = replace(
                    entries.get(key, CatalogEntry()), failure=update.failure
                )
            else:
                entries[key] = replace(update, saved_in=version)
        record = [
            key._asdict() | asdict(entry) for key, entry in sorted(entries.items())
        ]
        path = self._path(version)
        try:
            files.publish_json(self._spark, path, record)
        except FileExistsError:
            if not files.exists(self._spark, path):
                raise
            return False
        self.version, self.entries = version, entries
        return True

    def _newest(self) -> tuple[int, dict[ModelKey, CatalogEntry]]:
        file_names = files.list_names(self._spark, self._folder)
        if not file_names:
            return 0, {}
        version = int(file_names[-1].removesuffix(".json"))
        return version, self.at(version)
