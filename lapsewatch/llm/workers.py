"""Makes this package importable in the executors' Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import lapsewatch

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, as ``--py-files`` would.

    A package that was itself submitted that way (it lies in an archive, not in a
    folder) is there already.
    """
    folder = os.path.dirname(os.path.abspath(lapsewatch.__file__))
    context = spark.sparkContext
    if context.applicationId in _SHIPPED or not os.path.isdir(folder):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="lapsewatch-package-"), "lapsewatch")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))
    _SHIPPED.add(context.applicationId)
