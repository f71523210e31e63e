"""Results that grow part by part, each part written exactly once.

A part is a folder ``<name>-<attempt>`` that counts once Spark has marked it complete.  A repeated
write of a complete part does nothing, and an attempt that was cut short is never read or touched
again, so a job that stops at any point can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def complete_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of every complete part under ``root``, by name."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        path = status.getPath()
        if "-" in path.getName() and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            found.setdefault(path.getName().rpartition("-")[0], f"{root}/{path.getName()}")
    return found


def write_part(df: DataFrame, root: str, name: str) -> None:
    """Write part ``name`` unless it is complete already."""
    if name not in complete_parts(df.sparkSession, root):
        df.write.parquet(f"{root}/{name}-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All complete parts together; an empty table if there are none."""
    paths = complete_parts(spark, root).values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
