"""Distribute this package to executors for jobs that use Python workers."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from wattledger.runtime.scratch import create_temp_folder

_PACKAGE = Path(__file__).parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on every executor, once per application."""
    with _LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        folder = create_temp_folder(spark, "code")
        path = f"{folder.location}/{_PACKAGE.name}-modules.zip"
        folder.publish_bytes(path, _zip_package())
        spark.sparkContext.addPyFile(path)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
