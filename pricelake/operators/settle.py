"""Settled values: one usable value per series and day.

Feeds land the same key many times (look-back overlap, revisions, repeated
batches).  The settled value of a (series, date) is the usable value (not null,
not NaN) of the row read last, ordered by ``(fetched_at, batch_id, row_pos)``.
Rows equal in ``(batch_id, row_pos)`` are copies, so the choice is unique.

The reduction is a ``max_by`` by a struct, which Spark computes over sorted rows.
The reads are dealt by series first, so what is sorted at once is one shuffle
partition and not all rows of a scan task: Parquet packs tens of millions of
these rows into one file split.  The number of partitions follows the size of
the table, so a task's memory does not, whatever number the session is set to.
Windows over a series then need no exchange and no sort of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.tables import stored_bytes

SERIES_KEYS = ("source", "series_id", "field")
ARRIVAL = ("fetched_at", "batch_id", "row_pos")
BYTES_PER_PARTITION = 4 << 20   # of Parquet files: about 600,000 reads, which take some 100 MB when sorted


def usable(col: str | Column) -> Column:
    """True when a value is neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def arrival_order(cols: Sequence[str] = ARRIVAL) -> Column:
    """A sortable struct of the arrival columns (earlier < later)."""
    return F.struct(*[F.col(c) for c in cols])


def _dealt(quotes: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The named and the arrival columns, rows alike in ``by`` in one partition."""
    rows = quotes.select(*dict.fromkeys([*cols, *ARRIVAL]))
    parts = (stored_bytes(quotes) or 0) // BYTES_PER_PARTITION
    # A table with less than a partition for each core is left to the session's number, which adaptive execution lowers.
    return rows.repartition(parts, *by) if parts > quotes.sparkSession.sparkContext.defaultParallelism else rows.repartition(*by)


def settle(quotes: DataFrame, keys: Sequence[str] = SERIES_KEYS,
           date: str = "obs_date", value: str = "value", deal_by: Sequence[str] | None = None) -> DataFrame:
    """One row per (keys, date) holding the latest usable value.

    ``deal_by`` names those of these columns (by default ``keys``) that later
    steps group by, which then need no exchange.
    """
    return (_dealt(quotes.where(usable(value)), [*keys, date, value], deal_by or keys)
            .groupBy(*keys, date)
            .agg(F.max_by(F.col(value), arrival_order()).alias(value)))


def latest_rows(quotes: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                date: str = "obs_date", cols: Sequence[str] = ("value",)) -> DataFrame:
    """One row per (keys, date): the columns of the row read last, value as stored."""
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), arrival_order()).alias("_row")
    return (_dealt(quotes, [*keys, date, *cols], keys).groupBy(*keys, date).agg(picked)
            .select(*keys, date, *[F.col(f"_row.{c}").alias(c) for c in cols]))
