"""Distribute the library to executors so their Python workers can import it."""

import io
import zipfile
from contextvars import Context
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tierwise.sources.storage import resolve_hadoop_path, scratch_folder, write_file

_PACKAGE = Path(__file__).parent
_ARCHIVE = "tierwise-sources.zip"
_SHIPPING_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to all current and future executors, once per application.

    No-op if the library was loaded from a ``--py-files`` archive, which executors already have.
    """
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if not _PACKAGE.is_dir() or any(
            file.endswith(_ARCHIVE) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE.parent))

        # An empty Context has no scratch scope, so the directory lasts until the application ends.
        path = f"{Context().run(scratch_folder, spark)}/{_ARCHIVE}"
        write_file(spark, path, buffer.getvalue())
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
