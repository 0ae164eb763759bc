"""Streaming file access from Python tasks to a folder identified by a Spark (Hadoop) path.

Python tasks cannot use the JVM's file systems. The driver therefore resolves any mount table to the underlying
store, and tasks use Arrow's client for that store, with the endpoint and credentials from Spark's Hadoop
configuration.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from stationcast.runtime import files

_S3_SCHEMES = ("s3", "s3a")
_OTHER_SCHEMES = ("file", "hdfs", "gs")

# Maps Arrow's S3 options to the corresponding Hadoop config keys under "fs.s3a".
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


def _s3_options(get_conf: Callable[[str], str | None], bucket: str) -> dict[str, str]:
    """Build Arrow's S3 options from the Hadoop configuration. Per-bucket settings override global ones."""
    options = {
        option: get_conf(f"fs.s3a.bucket.{bucket}.{key}") or get_conf(f"fs.s3a.{key}")
        for option, key in _S3_SETTINGS.items()
    }
    return {option: value for option, value in options.items() if value}


def _behind_mounts(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` through any mount table. It is created first, as only existing paths can be resolved."""
    filesystem, path = files.locate(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.resolvePath(path).toUri().toASCIIString()


@dataclass(frozen=True)
class TaskFolder:
    uri: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        """Resolve ``folder`` on the driver, failing fast with ``ValueError`` if tasks cannot access its store."""
        uri = (
            folder
            if urlsplit(folder).scheme in _S3_SCHEMES
            else _behind_mounts(spark, folder)
        )
        parts = urlsplit(uri)
        if parts.scheme in _S3_SCHEMES:
            return cls(
                uri, _s3_options(spark._jsc.hadoopConfiguration().get, parts.netloc)
            )
        if parts.scheme not in _OTHER_SCHEMES:
            raise ValueError(
                f"Tasks cannot stream files at {uri}; use {', '.join(_S3_SCHEMES + _OTHER_SCHEMES)}"
            )
        return cls(uri)

    def locate(self, name: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and path for the file ``name`` in this folder."""
        parts = urlsplit(self.uri)
        if parts.scheme in _S3_SCHEMES:
            filesystem = fs.S3FileSystem(**self.s3_options)
            folder = parts.netloc + unquote(parts.path)
        else:
            filesystem, folder = fs.FileSystem.from_uri(self.uri)
        return filesystem, posixpath.join(folder, name)
