"""Distribute this library to the executors for the few steps that run Python on them."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.storage.locations import unique_name
from tillhouse.storage.scratch import scratch_folder

_SHIPPING_LOCK = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application.

    Skipped if the library was imported from an archive, since spark-submit has already distributed it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_location = (
            scratch_folder(spark, "code") / f"{package_dir.name}-{unique_name()}.zip"
        )
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.qualified_path)
        _shipped_contexts.add(sc)
