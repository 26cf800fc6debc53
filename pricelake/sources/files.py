"""Histories stored as files: CSV exports read back into observations.

A CSV history is a small file per instrument (a header whose quoted names may
hold commas, then ISO date, CNY mean and USD mean).  The file is read whole
(``wholetext``), so each data line keeps its line number as ``row_pos`` even
when the file would otherwise be split between tasks; files are read in
parallel, one task per group of files.  The id of the file comes from its
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.feeds import csv_lines, csv_observations

HISTORY_COLUMNS = ("payload_id", "field", "obs_date", "value", "row_pos")


def read_csv_history(spark: SparkSession, paths: str | list[str], id_pattern: str = r"([^/]+?)(?:\.\w+)?$") -> DataFrame:
    """Observations of CSV history files: one row per data line and price column.

    ``id_pattern`` is a regex whose first group, found in the file path, is the
    file's id (a number, returned as ``payload_id``).  Lines that end early
    give nulls for their missing cells; a line whose date does not read is
    dropped.
    """
    files = (spark.read.text(paths, wholetext=True)
             .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path")))
    rows = files.select(F.regexp_extract("path", id_pattern, 1).try_cast("long").alias("payload_id"),
                        F.lit(None).cast("string").alias("series_id"),
                        F.posexplode(csv_lines(F.col("text"))).alias("row_pos", "_l"))
    return csv_observations(rows).select(*HISTORY_COLUMNS)
