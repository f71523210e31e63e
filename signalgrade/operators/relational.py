"""Generic relational helpers: current versions, date windows, first-per-key, top-k lists.

They take column names, never table knowledge, and compile to built-in Spark operators.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_rows(df: DataFrame, flag: str = "is_current") -> DataFrame:
    """Keep the live version of replicated rows; a NULL flag drops the row."""
    return df.where(F.col(flag))


def date_between(df: DataFrame, date_col: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose date lies in ``[start, end]``; either bound may be open (None)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end))
    return df.where(cond)


def month_to_date(df: DataFrame, date_col: str, as_of: dt.date) -> DataFrame:
    """Rows from the first of ``as_of``'s calendar month up to ``as_of``."""
    return date_between(df, date_col, as_of.replace(day=1), as_of)


def trailing_days(df: DataFrame, date_col: str, days: int, as_of: dt.date) -> DataFrame:
    """Rows dated ``as_of - days`` .. ``as_of`` inclusive (``days + 1`` dates)."""
    return date_between(df, date_col, as_of - dt.timedelta(days=days), as_of)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def ordering(cols: Sequence[str | Column], descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions with NULLs last; names in ``descending`` sort high to low."""
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        elif c in descending:
            out.append(F.col(c).desc_nulls_last())
        else:
            out.append(F.col(c).asc_nulls_last())
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "_rank") -> DataFrame:
    """One row per key: the first by ``order``.

    ``row_number() == 1`` lets Catalyst insert a WindowGroupLimit before the shuffle, so
    only each task's local winners are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def tie_break(df: DataFrame, first: Sequence[Column], skip: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending, NULLs last: a total order."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]
    return list(first) + rest


def first_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
            rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows per key by ``order`` with their 1-based rank.

    A pure ``row_number`` filter: Catalyst adds a partial WindowGroupLimit before the
    shuffle, so a hot key sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def collect_ranked(df: DataFrame, keys: Sequence[str], rank: str, item: Column,
                   out: str) -> DataFrame:
    """Gather ``item`` per key into an array ordered by the integer column ``rank``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), item.alias("v"))))
    return df.groupBy(*keys).agg(F.transform(pairs, lambda p: p["v"]).alias(out))


def row_counts(df: DataFrame, out: str, part_rows: int = 500_000) -> DataFrame:
    """Distinct rows of ``df`` and how often each occurs, as ``out``.

    Rows are spread before they are counted.  Few rows repeat, so counting them where they are
    read would hold nearly all rows of an input split in one task's memory.  Parts grow to five
    times ``part_rows`` before there are more than 200 of them, since up to that many Spark writes
    shuffled rows straight to files and needs no memory to sort them.
    """
    rows = df.count()
    parts = max(min(rows // part_rows + 1, 200), rows // (5 * part_rows))
    return df.repartition(parts, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    For an intermediate that several branches of one plan consume: the expensive input is
    scanned and aggregated once, lineage is cut, and a lost executor costs a re-read of the
    checkpoint files instead of a recomputation.  The folder comes from the cluster's
    ``spark.checkpoint.dir`` setting.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
