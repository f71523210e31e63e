"""Makes this package importable in Python workers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame

import signalgrade

_served: set[str] = set()


def workers(df: DataFrame) -> SparkContext:
    """Context of ``df``, after its driver has once served this package's source to the workers.

    Functions and broadcast values refer to the package by name, and executors need not have it
    installed.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _served:
        folder = tempfile.mkdtemp(prefix="signalgrade-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        package = Path(signalgrade.__file__).parent
        context.addPyFile(shutil.make_archive(f"{folder}/signalgrade-source", "zip", package.parent, package.name))
        _served.add(context.applicationId)
    return context
