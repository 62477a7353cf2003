"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from casewatch.scratch import create_work_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    sc.addPyFile(
        create_work_folder(spark, "code").write_bytes(_ARCHIVE, buffer.getvalue())
    )
