"""Exact top-k per group, ties at the cut included, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], order: str, k: int, item: str,
                    buckets: int = 64) -> DataFrame:
    """Rows whose rank within ``group`` (1 + rows with a larger ``order``) is <= k.

    A plain window over ``group`` would sort each whole group in one task.
    Instead each group is first split by a hash of ``item`` into ``buckets``
    parts and only each part's own top k (with ties) survive: a row beaten by
    k rows of its own part is beaten by at least k rows of the group, so no
    winner is lost.  The final ranking then sees at most about buckets x k
    candidates per group.  Adds the column ``rank``; NULL orders are dropped.
    """
    ranked = df.where(F.col(order).isNotNull())
    part = (F.xxhash64(F.col(item)) % buckets).alias("_part")
    local = Window.partitionBy(*group, "_part").orderBy(F.col(order).desc())
    candidates = (ranked.withColumn("_part", part)
                  .withColumn("_local", F.rank().over(local))
                  .where(F.col("_local") <= k).drop("_part", "_local"))
    final = Window.partitionBy(*group).orderBy(F.col(order).desc())
    return candidates.withColumn("rank", F.rank().over(final).cast("int")).where(F.col("rank") <= k)
