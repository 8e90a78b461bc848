"""Resolve chains of links, such as retries or superseded codes, to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from labelmill.operators.joins import fits_broadcast, skew_join
from labelmill.sources.scratch import materialize

_JUMPS_PER_BROADCAST = 5


def resolve_chains(edges_df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Resolve each node to its terminal node, the first in its chain with no outgoing edge.

    ``edges_df`` has one row per source node, with a non-null target. The result has the columns
    ``source_col``, ``chain_end`` and ``hops``; the last two are null if the chain enters a cycle.

    Uses pointer jumping: each node takes over its successor's pointer, doubling the distance, so
    the iteration count is logarithmic in the longest chain. An unresolved acyclic chain always has
    a node that resolves in the next iteration, so if none does, only cyclic chains remain.
    """
    active_df = edges_df.select(
        F.col(source_col).alias("node"),
        F.col(target_col).alias("reached"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    resolved_df = active_df.limit(0)
    while True:
        progress = Observation()
        counts = F.count_if("ended").alias("ended"), F.count("*").alias("advanced")
        advanced_df = _advance_pointers(active_df, active_df.unionByName(resolved_df))
        materialized_df = materialize(advanced_df.observe(progress, *counts))
        active_df = materialized_df.filter(~F.col("ended"))
        resolved_df = resolved_df.unionByName(materialized_df.filter("ended"))
        if progress.get["ended"] in (0, progress.get["advanced"]):
            break

    return resolved_df.unionByName(active_df).select(
        F.col("node").alias(source_col),
        F.when(F.col("ended"), F.col("reached")).alias("chain_end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def _advance_pointers(active_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    successors_df = pointers_df.select(
        F.col("node").alias("reached"),
        F.struct("reached", "hops", "ended").alias("ahead"),
    )
    # Extra jumps reuse the broadcast, so they are much cheaper than another outer iteration.
    for _ in range(_JUMPS_PER_BROADCAST if fits_broadcast(successors_df) else 1):
        active_df = skew_join(active_df, successors_df, "reached", "left").select(
            "node",
            F.coalesce("ahead.reached", "reached").alias("reached"),
            (F.col("hops") + F.zeroifnull("ahead.hops")).alias("hops"),
            F.coalesce("ahead.ended", F.lit(True)).alias("ended"),
        )
    return active_df
