"""Long-to-wide alignment of fields over dates.

Alignment of long input is one conditional aggregate per (series, date), not
a chain of full outer joins: one exchange whatever the number of fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefer_source(df: DataFrame, preferred: str, keys: Sequence[str] = ("series_id", "field", "obs_date"),
                  value: str = "value") -> DataFrame:
    """One value per key: the preferred source when present, else the smallest source name."""
    rank = F.struct((F.col("source") != F.lit(preferred)).alias("p"), F.col("source").alias("s"))
    return df.groupBy(*keys).agg(F.min_by(F.col(value), rank).alias(value))


def to_wide(df: DataFrame, fields: Sequence[str], index: Sequence[str] = ("series_id", "obs_date"),
            column: str = "field", value: str = "value", strict: bool = True) -> DataFrame:
    """One column per field; with ``strict`` a cell given two values fails the job."""
    aggs = []
    for f in fields:
        hit = F.col(column) == F.lit(f)
        picked = F.max(F.when(hit, F.col(value)))
        if strict:
            dup = F.count(F.when(hit, F.lit(1))) > 1
            picked = F.when(dup, F.raise_error(F.lit(f"duplicate cell for field {f}"))).otherwise(picked)
        aggs.append(picked.alias(f))
    return df.where(F.col(column).isin(list(fields))).groupBy(*index).agg(*aggs)


def align(df: DataFrame, fields: Sequence[str], how: str = "outer", anchor: str | None = None,
          index: Sequence[str] = ("series_id", "obs_date")) -> DataFrame:
    """Wide table over dates of any field (outer), of the anchor (left) or of all (inner)."""
    wide = to_wide(df, fields, index=index, strict=False)
    if how == "outer":
        return wide
    if how == "left":
        return wide.where(F.col(anchor or fields[0]).isNotNull())
    if how == "inner":
        cond = F.lit(True)
        for f in fields:
            cond = cond & F.col(f).isNotNull()
        return wide.where(cond)
    raise ValueError("how must be outer, left or inner")
