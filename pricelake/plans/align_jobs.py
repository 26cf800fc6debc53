"""Jobs that lay settled fields side by side: alignment and pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import align
from pricelake.operators.settle import settle
from pricelake.plans.sql import SETTLED_CTE, with_ctes
from pricelake.tables import read_table

FIELDS = ("cash", "3month", "stock")
PREFERRED_SOURCE = "cash_settlement"


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "quotes").where(F.col("field").isin(list(FIELDS)))
    return align.prefer_source(settle(quotes, deal_by=("series_id", "obs_date")), PREFERRED_SOURCE)


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, 3-month and stock side by side over dates where any of them is settled."""
    return align.align(_fields(spark, data_dir), FIELDS, "outer").select("series_id", "obs_date", *FIELDS)


def align_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, 3-month and stock over the dates of the cash field only."""
    return align.align(_fields(spark, data_dir), FIELDS, "left", anchor="cash").select(
        "series_id", "obs_date", *FIELDS)


def align_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, 3-month and stock over dates where all three are settled."""
    return align.align(_fields(spark, data_dir), FIELDS, "inner").select("series_id", "obs_date", *FIELDS)


_ALIGN_BASE = with_ctes(SETTLED_CTE) + """
, chosen AS (
  SELECT series_id, field, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, field, obs_date
                                 ORDER BY source <> 'cash_settlement', source) AS rn
    FROM settled WHERE field IN ('cash', '3month', 'stock')) t WHERE rn = 1),
wide AS (
  SELECT series_id, obs_date,
         max(value) FILTER (WHERE field = 'cash') AS cash,
         max(value) FILTER (WHERE field = '3month') AS "3month",
         max(value) FILTER (WHERE field = 'stock') AS stock
  FROM chosen GROUP BY series_id, obs_date)
"""

ALIGN_OUTER_SQL = _ALIGN_BASE + "SELECT * FROM wide"
ALIGN_LEFT_SQL = _ALIGN_BASE + "SELECT * FROM wide WHERE cash IS NOT NULL"
ALIGN_INNER_SQL = _ALIGN_BASE + (
    "SELECT * FROM wide WHERE cash IS NOT NULL AND \"3month\" IS NOT NULL AND stock IS NOT NULL")


def to_wide(spark: SparkSession, data_dir: str, source: str = "fix_grid",
            fields: tuple[str, ...] = ("am", "pm", "mid")) -> DataFrame:
    """Settled quotes of one source pivoted to one column per field; duplicate cells fail."""
    quotes = read_table(spark, data_dir, "quotes").where(F.col("source") == source)
    return align.to_wide(settle(quotes), fields).select("series_id", "obs_date", *fields)


TO_WIDE_SQL = with_ctes(SETTLED_CTE) + """
SELECT series_id, obs_date,
       max(value) FILTER (WHERE field = 'am') AS am,
       max(value) FILTER (WHERE field = 'pm') AS pm,
       max(value) FILTER (WHERE field = 'mid') AS mid
FROM settled WHERE source = 'fix_grid' AND field IN ('am', 'pm', 'mid')
GROUP BY series_id, obs_date
"""
