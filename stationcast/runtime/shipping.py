"""Distribute this package to executors so that their Python workers can import it."""

import io
import posixpath
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from stationcast.runtime import files, scratch

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and ship them to the executors, once per application.

    Skipped if the package was imported from a zip, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = posixpath.join(
            scratch.new_scratch_path(spark, "code"), f"{_PACKAGE_DIR.name}-sources.zip"
        )
        files.write_bytes_atomic(spark, path, buffer.getvalue())
        fs, hadoop_path = files.locate(spark, path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
        _shipped_app_ids.add(sc.applicationId)
