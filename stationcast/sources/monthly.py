"""A month-partitioned table with atomic commits.

An update writes the affected partitions to a new directory, then publishes a small commit record
listing every partition's current directories. Readers use the latest commit, so a failure at any point
leaves either the old or the new version, and unaffected partitions are neither read nor rewritten. Files
are never overwritten. :class:`Retention` deletes superseded data written by its own run, and
:meth:`MonthlyTable.superseded` lists leftovers from earlier runs for manual cleanup.
"""

import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.functions.calendar import month_start
from stationcast.operators.lookup import join_large
from stationcast.runtime import files
from stationcast.runtime.session import batched_file_listing

_PARTITION_COLUMN = "in_part"
_DEFAULT_PARTITION = "all"

_retention: ContextVar["Retention | None"] = ContextVar("retention", default=None)


class MonthlyTable:
    """A single writer's view of the table at ``path``.

    Args:
        time: The column whose month determines a row's partition; it must not be null. If None, the
            table has a single partition.
        city_buckets: The number of hash buckets on ``city`` per month, so that updating a few stations
            doesn't rewrite the whole month. An existing table keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str | None = "time",
        city_buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.time = time
        commits = files.list_names(spark, posixpath.join(path, "commits"))
        self._commit: dict[str, Any] = {
            "version": 0,
            "buckets": city_buckets,
            "parts": {},
            "written": {},
            "note": {},
        }
        if commits:
            self._commit = files.read_json(
                spark, posixpath.join(path, "commits", commits[-1])
            )

    @property
    def version(self) -> int:
        """The number of committed updates; 0 if the table does not exist yet."""
        return self._commit["version"]

    @property
    def note(self) -> Mapping[str, Any]:
        """Metadata about the last update's input, committed atomically with its rows."""
        return self._commit["note"]

    @property
    def last_parts(self) -> list[str]:
        """The partitions written by the last update."""
        return list(self._commit["written"])

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. Their count is bounded by months times buckets."""
        return [row[0] for row in df.select(self._part()).distinct().collect()]

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the current data directories of the partitions in ``parts`` (default: all)."""
        partition_dirs = self._commit["parts"]
        selected_parts = (
            partition_dirs if parts is None else set(parts) & partition_dirs.keys()
        )
        return [
            posixpath.join(self.path, folder)
            for part in sorted(selected_parts)
            for folder in partition_dirs[part]
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        return self._scan(self.folders(parts))

    def read_last(self) -> DataFrame:
        """Read the rows written by the last update."""
        return self._scan(self._last_folders())

    def append(self, df: DataFrame, **note: Any) -> None:
        self.replace(df, (), **note)

    def replace(
        self, df: DataFrame, parts: Collection[str] | None = None, **note: Any
    ) -> None:
        """Atomically drop the partitions in ``parts`` (default: all) and add the rows of ``df``."""
        data_dir = posixpath.join("data", uuid.uuid4().hex)
        target_path = posixpath.join(self.path, data_dir)
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._part())
        if self.time:
            # Rebalancing coalesces small partitions and splits large ones. Sorting enables data skipping by time.
            partitioned_df = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).sortWithinPartitions(_PARTITION_COLUMN, self.time)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(target_path)
        names = files.list_names(self.spark, target_path)
        written_dirs = {
            name.removeprefix(f"{_PARTITION_COLUMN}="): posixpath.join(data_dir, name)
            for name in names
        }
        previous_dirs = self._commit["parts"]
        partition_dirs = {
            part: previous_dirs[part]
            for part in previous_dirs
            if parts is not None and part not in parts
        }
        for part, folder in written_dirs.items():
            partition_dirs[part] = [*partition_dirs.get(part, []), folder]
        update = {
            "schema": df.schema.jsonValue(),
            "parts": partition_dirs,
            "written": written_dirs,
            "note": note,
        }
        commit = self._commit | update | {"version": self.version + 1}
        files.publish_json(
            self.spark,
            posixpath.join(self.path, "commits", f"{commit['version']:010}.json"),
            commit,
        )
        self._commit = commit
        if retention := _retention.get():
            retention.after_update(self, self._last_folders())

    def upsert(
        self,
        df: DataFrame,
        stale_keys_df: DataFrame,
        parts: Collection[str],
        **note: Any,
    ) -> None:
        """Within ``parts``, delete the stored rows whose keys are in ``stale_keys_df`` and insert ``df``."""
        if self.version:
            df = df.unionByName(
                join_large(
                    self.read(parts), stale_keys_df, stale_keys_df.columns, "left_anti"
                )
            )
        self.replace(df, parts, **note)

    def compact(self, max_folders: int = 32) -> None:
        """Rewrite each partition that appends have fragmented into more than ``max_folders`` directories."""
        fragmented_parts = [
            part
            for part, folders in self._commit["parts"].items()
            if len(folders) > max_folders
        ]
        if fragmented_parts:
            self.replace(self.read(fragmented_parts), fragmented_parts, **self.note)

    def superseded(self) -> list[str]:
        """List data directories the current version doesn't reference. Safe to delete once no job is using them."""
        referenced_dirs = set(map(posixpath.dirname, self.folders()))
        data_root = posixpath.join(self.path, "data")
        folders = (
            posixpath.join(data_root, name)
            for name in files.list_names(self.spark, data_root)
        )
        return [folder for folder in folders if folder not in referenced_dirs]

    def _last_folders(self) -> list[str]:
        return [
            posixpath.join(self.path, folder)
            for folder in self._commit["written"].values()
        ]

    def _part(self) -> Column:
        month = (
            month_start(F.col(self.time)).cast("string")
            if self.time
            else F.lit(_DEFAULT_PARTITION)
        )
        num_buckets = self._commit["buckets"]
        return (
            month
            if num_buckets == 1
            else F.concat_ws("_", month, F.pmod(F.xxhash64("city"), F.lit(num_buckets)))
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not self.version:
            raise FileNotFoundError(f"No table was committed at {self.path}")
        with batched_file_listing(self.spark):
            return self.spark.read.schema(
                StructType.fromJson(self._commit["schema"])
            ).parquet(*folders)


class Retention:
    """A retention policy that deletes directories written under it once unreferenced for ``versions`` commits.

    The delay lets readers of a recent version finish. Directories from other runs are never deleted.
    """

    def __init__(self, versions: int) -> None:
        if versions < 1:
            raise ValueError("At least the current version must be kept")
        self.versions = versions
        self._last_used: dict[str, dict[str, int]] = {}

    @contextmanager
    def applied(self) -> Iterator[None]:
        token = _retention.set(self)
        try:
            yield
        finally:
            _retention.reset(token)

    def after_update(self, table: MonthlyTable, written_dirs: Sequence[str]) -> None:
        last_used = self._last_used.setdefault(table.path, {})
        last_used |= dict.fromkeys(
            [*written_dirs, *(last_used.keys() & table.folders())], table.version
        )
        expired_dirs = [
            folder
            for folder, version in last_used.items()
            if version <= table.version - self.versions
        ]
        for folder in expired_dirs:
            del last_used[folder]
        unused_parent_dirs = set(map(posixpath.dirname, expired_dirs)) - set(
            map(posixpath.dirname, last_used)
        )
        for folder in (*expired_dirs, *unused_parent_dirs):
            fs, hadoop_path = files.locate(table.spark, folder)
            fs.delete(hadoop_path, True)
