"""Joins with key tables whose size is only known once they have been computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrade.operators.relational import materialize

BROADCAST_ROWS = 500_000


def sized(df: DataFrame) -> DataFrame:
    """Compute a narrow table once; mark it for broadcast if it has few enough rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def drop_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``keys``; rows with a null key stay."""
    return df.join(sized(keys.select(key).distinct()), key, "left_anti").select(*df.columns)
