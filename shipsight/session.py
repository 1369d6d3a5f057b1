"""Making this package importable by the session's Python workers.

Pandas UDFs and stateful pandas functions are unpickled on executors, which
import this package there. It is zipped once per session on the machine that
starts the job, and ``addPyFile`` serves the archive to every executor, so no
folder has to be shared for it.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_FLAG = "spark.shipsight.shipped"


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on every executor (once)."""
    if spark.conf.get(_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="shipsight-package-"), "shipsight.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_FLAG, "true")
