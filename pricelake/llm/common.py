"""Pieces shared by the corpus operators: text columns as bytes, written tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.session import shared_dir

# Words are runs of anything but ASCII white space (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one written table, below the cluster's shared folder."""
    return f"{shared_dir(spark)}/pricelake/llm/{name}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: what follows never recomputes ``df``, even if
    executors are lost, and row ids assigned before the write stay fixed.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``_number``, the place of each row from 1 when sorted by ``order``.

    Rows are sorted in ranges and written; only the ranges' sizes are summed
    up in one place.  ``df`` must be free of the columns ``_place``, ``_range``
    and ``_before``.
    """
    rows = write_once(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_place", F.monotonically_increasing_id()), name)
    within = F.col("_place").bitwiseAND(F.lit(2 ** 33 - 1))
    sizes = rows.groupBy(F.shiftright("_place", 33).alias("_range")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (rows.join(starts, F.shiftright("_place", 33) == F.col("_range"))
            .select(*df.columns, (F.col("_before") + within + 1).alias("_number")))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column, nulls as empty texts.

    ``bytes.split()`` and ``bytes.lower()`` know ASCII only, which is how the
    corpus operators define words and case.
    """
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def map_texts(df: DataFrame, columns: dict[str, str | Column], per_text: Callable[[bytes], tuple],
              result: str) -> DataFrame:
    """Apply ``per_text`` to the text of every row.

    ``columns`` names the columns carried along and, last, the text column,
    which is replaced by the fields of ``result`` (a DDL list).  Only these
    columns are read, so extra columns of ``df`` never clash.
    """
    narrow = df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()])
    keep = narrow.columns[:-1]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1])
    schema = f"{fields}, {result}" if fields else result
    names = [part.strip().split(" ")[0] for part in result.split(",")]
    types = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "int": pa.int32()}
    kinds = [types[part.strip().split(" ")[1]] for part in result.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [per_text(b) for b in as_bytes(batch.column(len(keep)))]
            made = zip(*rows) if rows else [()] * len(names)
            arrays = [pa.array(list(values), type=kind) for values, kind in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + arrays, keep + names)

    return narrow.mapInArrow(run, schema)


def keep_rows(df: DataFrame, text: str, keeps: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """Rows of ``df``, all columns untouched, whose text passes ``keeps``."""
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keeps(as_bytes(batch.column(place))), type=pa.bool_()))

    return df.mapInArrow(run, df.schema)
