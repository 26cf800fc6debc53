"""A Parquet table in parts, of which Spark's writer overwrites only those that change."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.sources import sinks

PART = "_part"   # partition column; what it is made from stays in the files


def current_query(spark: SparkSession) -> str:
    """Id of the streaming query whose micro-batch runs now (kept in its checkpoint), or ''."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


class StoredTable:
    """Rows below ``root``, partitioned by a value such as their source or month."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self._stored = T.StructType([*schema.fields, T.StructField(PART, T.StringType())])

    def _all(self, spark: SparkSession) -> DataFrame:
        if not sinks.path_exists(spark, self.root):
            return spark.createDataFrame([], self._stored)
        return spark.read.schema(self._stored).parquet(self.root)

    def read(self, spark: SparkSession, parts: list[str] | None = None) -> DataFrame:
        """Rows of the listed parts, or of all."""
        rows = self._all(spark)
        return (rows if parts is None else rows.where(F.col(PART).isin(parts))).select(*self.schema.fieldNames())

    def _with_part(self, df: DataFrame, part: str | Column) -> DataFrame:
        part = F.col(part) if isinstance(part, str) else part
        return df.select(*self.schema.fieldNames(), F.coalesce(part.cast("string"), F.lit("none")).alias(PART))

    def _overwrite(self, rows: DataFrame) -> None:
        (rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.root))

    def update(self, spark: SparkSession, epoch: int, df: DataFrame, part: str | Column) -> None:
        """Overwrite the parts that ``df`` has rows in, as micro-batch ``epoch`` of the running query.

        ``df`` may read this table: its rows are written beside it first.  If
        the overwriting is cut short, the replayed micro-batch finishes it from
        these rows.
        """
        staged = f"{self.root}.staged/{current_query(spark) or uuid.uuid4().hex}-{epoch}"
        new = not sinks.path_exists(spark, f"{staged}/_SUCCESS")
        if new:
            self._with_part(df, part).write.mode("overwrite").parquet(staged)
        self._overwrite(spark.read.schema(self._stored).parquet(staged))
        if new:
            sinks.remove(spark, staged)

    def replace(self, spark: SparkSession, df: DataFrame, part: str | Column) -> list[str]:
        """Make ``df``, which must not read this table, all its rows; returns the parts that changed, vanished ones included.

        The rows are written beside the table once.  Parts are then compared by
        the count and the sum of row hashes, so only changed ones are overwritten.
        """
        staged = f"{self.root}.staged/{uuid.uuid4().hex}"
        self._with_part(df, part).write.parquet(staged)
        rows = spark.read.schema(self._stored).parquet(staged)
        marks = lambda table: {r[0]: tuple(r[1:]) for r in table.groupBy(PART).agg(
            F.count("*"), F.sum(F.xxhash64(*self.schema.fieldNames()).cast("decimal(38,0)"))).collect()}
        old, new = marks(self._all(spark)), marks(rows)
        changed = [p for p in new if new[p] != old.get(p)]
        if changed:
            self._overwrite(rows.where(F.col(PART).isin(changed)))
        gone = [p for p in old if p not in new]
        for folder in {r[0] for r in self._all(spark).where(F.col(PART).isin(gone)).select("_metadata.file_path").distinct().collect()} if gone else ():
            # A part without rows is an empty file in its folder.
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(folder.rsplit("/", 1)[0])
        sinks.remove(spark, staged)
        return sorted([*changed, *gone])
