"""Distribute the library to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
import os
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from chartloom.runtime.filesystem import Location
from chartloom.runtime.scratch import get_run_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_lock = Lock()


def _build_library_zip(spark: SparkSession) -> str:
    """Zip the library's modules into the shared run directory and return the archive's URI."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    zip_location = Location(
        spark, f"{get_run_folder(spark).path}/{_PACKAGE_DIR.name}-modules.zip"
    )
    zip_location.create(buffer.getvalue())
    return zip_location.uri()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors. Call this before creating a UDF.

    In local mode, adding it to the workers' PYTHONPATH is enough. If the library was itself imported from
    an archive, it was already distributed with `--py-files`.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        if sc.master.partition("[")[0] == "local":
            paths = [sc.environment.get("PYTHONPATH"), str(_PACKAGE_DIR.parent)]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            sc.addPyFile(_build_library_zip(spark))
        _shipped_app_ids.add(sc.applicationId)
