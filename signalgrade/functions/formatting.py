"""Display figures: Indian digit grouping and compact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inserts a comma after every digit followed by pairs of digits and a final group of three,
# giving Indian grouping (1,00,000).
INDIAN_GROUPING = r"(\d)(?=(\d\d)*\d{3}$)"


def indian_number(n: Column) -> Column:
    return F.regexp_replace(n.cast("long").cast("string"), INDIAN_GROUPING, "$1,")


def compact_pct(pct: Column) -> Column:
    """One decimal, or none when the value is whole ('97.7', '100')."""
    return F.when(pct == F.floor(pct), F.floor(pct).cast("string")) \
        .otherwise(F.format_string("%.1f", pct))
