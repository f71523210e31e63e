"""Exact nearest-rank percentiles without gathering a group's values in one place.

Selection by refinement: at each level the value range is cut into buckets and rows are
counted per (group, target, bucket) with partial aggregation; a window over the buckets of
each target (bounded by the bucket count, not by rows) finds the bucket holding the wanted
rank and the rank left inside it.  The next level looks only at rows of those buckets with
buckets 1024 times finer.  The last level counts rows per distinct value inside the final
buckets and picks the value, so no task ever sorts a group's rows, however hot the group.
The result is the smallest value ``h`` with at least ``p`` of the group's values ``<= h``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SPLIT = 1024


def _locate(counts: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Per (keys, _name): the bucket where the cumulative count first reaches ``_r``."""
    w = Window.partitionBy(*keys, "_name").orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_hi", F.sum("_c").over(w))
    hit = cum.where((F.col("_hi") >= F.col("_r")) & (F.col("_hi") - F.col("_c") < F.col("_r")))
    return hit.select(*keys, "_name", F.col(bucket).alias("_tb"),
                      (F.col("_r") - (F.col("_hi") - F.col("_c"))).alias("_r"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float],
                      names: Sequence[str], bucket_width: float, levels: int = 2) -> DataFrame:
    """One row per group with the nearest-rank percentile of ``value`` for each ``p``.

    ``df`` is read once per level; when it is expensive to compute, materialise it first.
    """
    names_of, keys = list(keys), ["_group"]
    # As one struct, keys with a null join like any others.
    rows = df.select(F.struct(*names_of).alias("_group"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    targets = None
    for p, name in zip(ps, names):
        t = n.select(*keys, F.lit(name).alias("_name"),
                     F.greatest(F.lit(1).cast("long"), F.ceil(F.lit(p) * F.col("_n"))).alias("_r"))
        targets = t if targets is None else targets.unionByName(t)
    # Each level's buckets are floor(value / width), the same expression for counting and
    # for membership, so float rounding can never move a row between the two.
    width = bucket_width
    bucket = F.floor(F.col("_v") / F.lit(width))
    counts = rows.withColumn("_b", bucket).groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    found = _locate(counts.join(targets, keys, "inner"), keys, "_b")
    for _ in range(levels - 1):
        inside = rows.join(found, keys, "inner").where(bucket == F.col("_tb"))
        width = width / _SPLIT
        bucket = F.floor(F.col("_v") / F.lit(width))
        counts = inside.withColumn("_b", bucket).groupBy(*keys, "_name", "_r", "_b").agg(
            F.count(F.lit(1)).alias("_c"))
        found = _locate(counts, keys, "_b")
    # Last level: count per distinct value inside the final bucket and pick the rank.
    inside = rows.join(found, keys, "inner").where(bucket == F.col("_tb"))
    values = inside.groupBy(*keys, "_name", "_r", "_v").agg(F.count(F.lit(1)).alias("_c"))
    picked = _locate(values, keys, "_v")
    wide = picked.groupBy(*keys).pivot("_name", list(names)).agg(F.first("_tb"))
    return wide.select(*[F.col("_group")[k].alias(k) for k in names_of], *names)
