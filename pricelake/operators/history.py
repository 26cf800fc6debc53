"""History merges: how a landed batch is folded into a stored history.

Each feed revises its past differently, so each has a merge rule.  All rules
here are *selections*: every surviving row is one of the input rows, chosen by
a key and an order on the arrival columns ``(fetched_at, batch_id, row_pos)``.
Selections of that kind are associative and idempotent, which is what makes
them safe for incremental refresh: merging a history with a batch gives the
same rows as merging all batches at once, in any order, any number of times.

Row order never decides a winner implicitly: every choice is an explicit
``min_by``/``max_by`` over an arrival struct, planned as a partial aggregate
before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.settle import ARRIVAL, arrival_order, usable

KEY = ("source", "series_id", "field", "obs_date")
LINEAGE = ("fetched_at", "batch_id", "row_pos")


def split_at(quotes: DataFrame, cutoff: dt.datetime, ts: str = "fetched_at") -> tuple[DataFrame, DataFrame]:
    """Old rows (fetched before ``cutoff``) and new rows (the rest)."""
    cut = F.lit(cutoff).cast("timestamp")
    return quotes.where(F.col(ts) < cut), quotes.where(F.col(ts) >= cut)


def append(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name; columns missing on one side become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def merge_distinct(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Union without exact duplicates over ``cols`` (null = null, NaN = NaN)."""
    return old.select(*cols).unionByName(new.select(*cols)).distinct()


def _pick(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Column,
          newest: bool) -> DataFrame:
    chooser = F.max_by if newest else F.min_by
    row = chooser(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_keep_new(old: DataFrame, new: DataFrame, keys: Sequence[str] = KEY,
                   cols: Sequence[str] = ("value", "batch_id", "row_pos"),
                   within_batch: str = "last") -> DataFrame:
    """Upsert: the row of the latest batch wins whole, null included.

    Inside that batch the last row wins (``within_batch='last'``) or the first.
    """
    if within_batch not in ("first", "last"):
        raise ValueError("within_batch must be 'first' or 'last'")
    pos = F.col("row_pos") if within_batch == "last" else -F.col("row_pos")
    order = F.struct(F.col("fetched_at"), F.col("batch_id"), pos)
    return _pick(old.unionByName(new), keys, cols, order, newest=True)


def merge_keep_old(old: DataFrame, new: DataFrame, keys: Sequence[str] = KEY,
                   cols: Sequence[str] = ("value", "batch_id", "row_pos")) -> DataFrame:
    """Insert-only: the earliest row of a key wins; within a batch the first row."""
    return _pick(old.unionByName(new), keys, cols, arrival_order(), newest=False)


def merge_coalesce(old: DataFrame, new: DataFrame, keys: Sequence[str] = KEY,
                   value: str = "value") -> DataFrame:
    """Cell-level upsert: a usable new value wins, otherwise the stored value stays.

    Each side is reduced to its latest row per key inside one aggregate:
    ``max_by`` skips rows whose ordering is null, so tagging the ordering by
    side gives both latest values without a join.
    """
    tagged = (old.withColumn("_new", F.lit(False))
                 .unionByName(new.withColumn("_new", F.lit(True))))
    order = arrival_order()
    agg = tagged.groupBy(*keys).agg(
        F.max_by(F.col(value), F.when(F.col("_new"), order)).alias("_new_v"),
        F.max_by(F.col(value), F.when(~F.col("_new"), order)).alias("_old_v"))
    merged = F.when(usable("_new_v"), F.col("_new_v")).otherwise(F.col("_old_v"))
    return agg.select(*keys, merged.alias(value))


def merge_distinct_values(old: DataFrame, new: DataFrame,
                          series: Sequence[str] = ("source", "series_id", "field"),
                          date: str = "obs_date", value: str = "value",
                          consecutive_only: bool = False) -> DataFrame:
    """Keep the first arrival of each distinct value per series, whatever its date.

    This drops stale re-reads that repeat an earlier price under a new date.
    With ``consecutive_only`` a row is dropped only when it repeats the value
    of the row just before it in (date, arrival) order.
    """
    both = old.unionByName(new)
    cols = [date, value, "batch_id", "row_pos"]
    if not consecutive_only:
        out = _pick(both, [*series, value], [date, "batch_id", "row_pos"], arrival_order(), newest=False)
        return out.select(*series, *cols)
    # A busy series is split by year; the last value of each year is carried over to the next one.
    both = both.withColumn("_year", F.year(date))
    last = both.groupBy(*series, "_year").agg(F.max_by(F.struct(F.col(value).alias("v")), F.struct(date, *ARRIVAL)).alias("_last"))
    by_year = Window.partitionBy(*series).orderBy("_year")
    carried = last.select(*[F.col(c).alias(f"_{c}_of") for c in (*series, "_year")], F.lag("_last").over(by_year).alias("_carried"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}_of")) for c in (*series, "_year")])
    w = Window.partitionBy(*series, "_year").orderBy(date, *ARRIVAL)
    prev = F.lag(F.struct(F.col(value).alias("v"))).over(w)
    seen = both.withColumn("_prev", prev).join(carried, same).withColumn("_prev", F.coalesce("_prev", "_carried"))
    return seen.where(F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col(value))).select(*series, *cols)


def changed_rows(before: DataFrame, after: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows only in ``after`` (side 'added') or only in ``before`` ('removed').

    Both multiset differences come out of a single aggregate: each row counts
    +1 after and -1 before; non-zero sums are the changes, repeated as often as
    they differ.  Empty output means the table did not change.
    """
    signed = (after.select(*cols, F.lit(1).alias("_s"))
                   .unionByName(before.select(*cols, F.lit(-1).alias("_s"))))
    diff = signed.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    side = F.when(F.col("_d") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return (diff.withColumn("_i", F.explode(F.sequence(F.lit(1), F.abs(F.col("_d")).cast("int"))))
                .select(side.alias("side"), *cols))


def unpublished_rows(current: DataFrame, published: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``current`` not already in ``published``, matching null-safely on ``cols``."""
    cond = reduce(lambda a, b: a & b,
                  [current[c].eqNullSafe(published[c]) for c in cols])
    return current.join(published, cond, "left_anti")


def reconcile_latest(quotes: DataFrame, pairs: Sequence[tuple[str, str]],
                     series: Sequence[str] = ("series_id", "field"), date: str = "obs_date",
                     value: str = "value") -> DataFrame:
    """Copy the single latest row of the leading feed of each mirror pair to the lagging one.

    The latest row of a feed is its usable row with the greatest date (ties by
    arrival).  Only series present in both feeds are compared, and equal
    latest dates copy nothing.  Output rows name their target and origin.
    """
    sources = [s for p in pairs for s in p]
    pair_of = reduce(lambda acc, p: acc.when(F.col("source").isin(p[0], p[1]), F.lit(f"{p[0]}|{p[1]}")),
                     pairs[1:], F.when(F.col("source").isin(pairs[0][0], pairs[0][1]),
                                       F.lit(f"{pairs[0][0]}|{pairs[0][1]}")))
    is_left = reduce(lambda a, b: a | b, [F.col("source") == p[0] for p in pairs])
    latest = (quotes.where(F.col("source").isin(sources) & usable(value))
              .groupBy("source", *series)
              .agg(F.max_by(F.struct(F.col(date).alias("d"), F.col(value).alias("v")),
                            F.struct(F.col(date), *[F.col(c) for c in ARRIVAL])).alias("_l")))
    tagged = latest.withColumn("_pair", pair_of).withColumn("_left", is_left)
    side = F.struct(F.col("source").alias("s"), F.col("_l.d").alias("d"), F.col("_l.v").alias("v"))
    both = (tagged.groupBy("_pair", *series)
            .agg(F.max(F.when(F.col("_left"), side)).alias("a"),
                 F.max(F.when(~F.col("_left"), side)).alias("b"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    a_leads = both.where(F.col("a.d") > F.col("b.d")).select(
        F.col("b.s").alias("target_source"), F.col("a.s").alias("origin_source"), *series,
        F.col("a.d").alias(date), F.col("a.v").alias(value))
    b_leads = both.where(F.col("b.d") > F.col("a.d")).select(
        F.col("a.s").alias("target_source"), F.col("b.s").alias("origin_source"), *series,
        F.col("b.d").alias(date), F.col("b.v").alias(value))
    return a_leads.unionByName(b_leads)


# ---------------------------------------------------------------------------
# Per-source revision rules of the daily refresh
# ---------------------------------------------------------------------------

NEWEST_LAST = "newest_last"        # newest batch wins whole; last row inside it
NEWEST_FIRST = "newest_first"      # newest batch wins whole; first row inside it
OLDEST_FIRST = "oldest_first"      # insert-only: oldest batch, first row
NEWEST_USABLE = "newest_usable"    # newest non-null, non-NaN value; else the newest row
NEWEST_BATCH = "newest_batch"      # full refresh: only the newest batch of the source survives
FIRST_OF_VALUE = "first_of_value"  # first arrival of each value, whatever its date
DISTINCT = "distinct"              # one row per distinct (key, value)

# The revision rule of each feed of the daily refresh; other feeds use DISTINCT.
DEFAULT_RULES = {
    "index_history": NEWEST_FIRST,
    "fix_grid": NEWEST_LAST,
    "cash_settlement": OLDEST_FIRST,
    "dual_currency": OLDEST_FIRST,
    "fix_json": NEWEST_USABLE,
    "bank_metals": NEWEST_BATCH,
    "exchange_summary": FIRST_OF_VALUE,
}

_ROW_COLS = ("obs_date", "value", "unit", "fetched_at", "batch_id", "row_pos")

# Rules whose choice for a day depends only on the rows of that day.
DATE_KEYED = (NEWEST_LAST, NEWEST_FIRST, OLDEST_FIRST, NEWEST_USABLE, DISTINCT)


def history_part(rules: Mapping[str, str] = DEFAULT_RULES, default: str = DISTINCT) -> Column:
    """Storage part of a history row: ``source/year`` under a date-keyed rule, else ``source``.

    A batch under a date-keyed rule can only change the years it carries, so
    those sources are stored by year and only the touched years are rewritten;
    a rule that looks across dates (first of each value, full refresh) needs
    the whole source.
    """
    by_year = F.concat_ws("/", F.col("source"), F.year("obs_date").cast("string"))
    return F.when(_rule_of(rules, default).isin(*DATE_KEYED), by_year).otherwise(F.col("source"))


def mirror_lag(quotes: DataFrame, pairs: Sequence[tuple[str, str]],
               series: Sequence[str] = ("series_id", "field"), date: str = "obs_date",
               value: str = "value") -> DataFrame:
    """Last usable date of each side of every mirror pair, per series, and how far one lags.

    Columns: ``feed_a, feed_b``, the series columns, ``last_a, last_b``,
    ``leader`` (the feed with the later date, null when equal or one side is
    missing) and ``lag_days``.  A series carried by one side only still gets
    a row, with the other side null.  Both steps are aggregates, so a busy
    series is reduced on the map side.
    """
    sources = [src for p in pairs for src in p]
    last = (quotes.where(F.col("source").isin(sources) & usable(value))
            .groupBy("source", *series).agg(F.max(date).alias("_last")))
    rows = []
    for a, b in pairs:
        side = last.where(F.col("source").isin(a, b)).groupBy(*series).agg(
            F.max(F.when(F.col("source") == a, F.col("_last"))).alias("last_a"),
            F.max(F.when(F.col("source") == b, F.col("_last"))).alias("last_b"))
        rows.append(side.select(F.lit(a).alias("feed_a"), F.lit(b).alias("feed_b"), *series, "last_a", "last_b"))
    out = reduce(lambda x, y: x.unionByName(y), rows)
    leader = (F.when(F.col("last_a") > F.col("last_b"), F.col("feed_a"))
              .when(F.col("last_b") > F.col("last_a"), F.col("feed_b")))
    return out.select("*", leader.alias("leader"),
                      F.abs(F.datediff(F.col("last_a"), F.col("last_b"))).alias("lag_days"))


def _rule_of(rules: Mapping[str, str], default: str) -> Column:
    expr = F.lit(default)
    for source, rule in rules.items():
        expr = F.when(F.col("source") == source, F.lit(rule)).otherwise(expr)
    return expr


def apply_revision_rules(quotes: DataFrame, rules: Mapping[str, str] = DEFAULT_RULES,
                         default: str = DISTINCT) -> DataFrame:
    """Surviving history rows under each source's rule, lineage columns kept.

    All selection rules run in one aggregate whose grouping key and ordering
    depend on the row's rule.  Rows are dealt by series and year (or a hash of
    the value) first, so that it sorts one bounded shuffle partition at a time
    and not all rows of a scan task.  The full-refresh rule needs the newest batch per
    source, a one-row-per-source aggregate joined back by broadcast.
    """
    per_row = [r for r in (NEWEST_LAST, NEWEST_FIRST, OLDEST_FIRST, NEWEST_USABLE,
                           FIRST_OF_VALUE, DISTINCT)]
    full_sources = [s for s, r in rules.items() if r == NEWEST_BATCH]
    rule = _rule_of(rules, default)
    df = quotes.select("source", "series_id", "field", *_ROW_COLS).withColumn("_rule", rule)
    across_days = F.col("_rule") == FIRST_OF_VALUE
    near = F.when(across_days, F.pmod(F.hash("value"), F.lit(32))).otherwise(F.year("obs_date"))
    selected = (df.where(F.col("_rule").isin(per_row)).withColumn("_near", near).drop("_rule")
                .repartition("source", "series_id", "field", "_near").withColumn("_rule", rule))

    micros = F.unix_micros(F.col("fetched_at"))
    newest = F.col("_rule").isin(NEWEST_LAST, NEWEST_FIRST, NEWEST_USABLE)
    sign = F.when(newest, F.lit(-1)).otherwise(F.lit(1))
    pos_sign = F.when(F.col("_rule") == NEWEST_FIRST, F.lit(1)).otherwise(sign)
    unusable = F.when((F.col("_rule") == NEWEST_USABLE) & ~usable("value"), 1).otherwise(0)
    order = F.struct(unusable.alias("u"), (micros * sign).alias("t"),
                     (F.col("batch_id") * sign).alias("b"), (F.col("row_pos") * pos_sign).alias("p"))
    g_date = F.when(F.col("_rule") == FIRST_OF_VALUE, F.lit(None).cast("date")).otherwise(F.col("obs_date"))
    value_key = F.when(F.col("_rule").isin(FIRST_OF_VALUE, DISTINCT), F.struct(F.col("value").alias("v")))
    row = F.min_by(F.struct(*[F.col(c) for c in _ROW_COLS]), order).alias("_row")
    picked = (selected.groupBy("source", "series_id", "field", "_near", g_date.alias("_gd"), value_key.alias("_gv"))
              .agg(row)
              .select("source", "series_id", "field", *[F.col(f"_row.{c}").alias(c) for c in _ROW_COLS]))
    # a key read only as null or NaN has no usable row: its value is null
    unread = (_rule_of(rules, default) == NEWEST_USABLE) & ~usable("value")
    picked = picked.withColumn("value", F.when(~unread, F.col("value")))
    if not full_sources:
        return picked
    full = df.where(F.col("source").isin(full_sources)).drop("_rule")
    newest_batch = (full.groupBy("source")
                    .agg(F.max(F.struct("fetched_at", "batch_id")).alias("_nb")))
    kept = (full.join(F.broadcast(newest_batch), "source")
                .where(F.struct("fetched_at", "batch_id") == F.col("_nb"))
                .drop("_nb")
                # copies share the whole row; a table row read into several
                # series or fields shares only its position
                .dropDuplicates(["batch_id", "row_pos", "series_id", "field", "obs_date"]))
    return picked.unionByName(kept.select(*picked.columns))


def newest_batch_rows(quotes: DataFrame, sources: Sequence[str]) -> DataFrame:
    """All rows of the newest batch of each listed source, copies counted once."""
    return apply_revision_rules(quotes.where(F.col("source").isin(list(sources))),
                                {s: NEWEST_BATCH for s in sources}, default=NEWEST_BATCH)


def revisions(quotes: DataFrame) -> DataFrame:
    """Readings whose value differs from the reading before it, numbered from 1 per key.

    Readings of a (source, series, field, date) are compared in order of
    arrival; NaN counts as null and null equals null.  Copies of a row stand
    next to it and never differ.  One window pass; a key holds the re-reads of
    one day.
    """
    key = ["source", "series_id", "field", "obs_date"]
    order = Window.partitionBy(*key).orderBy("fetched_at", "batch_id", "row_pos")
    read = quotes.select(*key, "fetched_at", "batch_id", "row_pos", F.when(usable("value"), F.col("value")).alias("new_value"))
    read = read.withColumn("old_value", F.lag("new_value").over(order)).withColumn("_first", F.row_number().over(order) == 1)
    changed = read.where(~F.col("_first") & ~F.col("new_value").eqNullSafe(F.col("old_value")))
    return changed.select(*key, F.row_number().over(order).alias("revision_no"), "old_value", "new_value",
                          F.col("fetched_at").alias("revised_at"))


def consolidate(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """One value per (series, field, date) over all sources, the series' home source first.

    A reading counts if it is not null, NaN or 0.  Each source is settled to
    its last such reading before sources meet, so a busy series is reduced on
    the map side.  ``spread`` is the largest minus the smallest settled value.
    """
    key = ["series_id", "field", "obs_date"]
    arrival = F.struct("fetched_at", "batch_id", "row_pos")
    settled = (quotes.where(usable("value") & (F.col("value") != 0)).groupBy("source", *key)
               .agg(F.max(arrival).alias("_at"), F.max_by("value", arrival).alias("value")))
    homes = instruments.select("series_id", "home_source")
    settled = settled.join(homes, "series_id", "left").withColumn("_home", F.coalesce(F.col("source") == F.col("home_source"), F.lit(False)))
    best = F.max_by(F.struct("value", "source", "_home"), F.struct("_home", "_at", "source")).alias("_best")
    return (settled.groupBy(*key).agg(best, F.count(F.lit(1)).alias("n_sources"), (F.max("value") - F.min("value")).alias("spread"))
            .select(*key, "_best.value", "_best.source", F.col("_best._home").alias("from_home"), "n_sources", "spread"))


EMPTY_HISTORY = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("series_id", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()), T.StructField("unit", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
])
