"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type; the result has ``node``
    and ``root`` for every node that has a link to another one.  Each pass
    hangs every node's larger neighbours on its smallest neighbour, then every
    node's smaller neighbours likewise, which shortens all paths at once, so
    the passes grow with the logarithm of the longest path.  Only minima are
    aggregated; no neighbour list is built.
    """
    a, b = links.columns
    state = write_once(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct(),
                       "links")
    seen = None
    while True:
        both = state.union(state.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).union(low)
        state = write_once(small.where("node != root").distinct(), "components")
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == seen:
            return state
        seen = mark
