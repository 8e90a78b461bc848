"""Lookup joins for skewed data, where one join key may account for most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.partitions import shuffle_partitions
from labelmill.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 50_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """True if a DataFrame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    key_counts: DataFrame | None = None,
    broadcast: bool = True,
    hashed: bool = False,
) -> DataFrame:
    """Compute ``df.join(lookup_df, key, how)`` without sending all rows of a hot key to one task.

    ``lookup_df`` has few rows per key but may grow with the data, as deliveries and runs do. It is
    broadcast if it fits. Otherwise, keys with more than ``rows_per_slice`` rows are salted, and
    only their lookup rows are replicated to each salt bucket. Adaptive query execution is not
    enough: by default it skips skew join optimization if the next step groups by the join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass a precomputed ``count``
    of rows per key as ``key_counts`` to save a scan of ``df``. With ``broadcast=False``, the plan
    does not depend on input size.

    ``hashed`` requests a shuffle hash join instead of a sort-merge join. Use it when ``lookup_df``
    is much smaller than ``df``: each task holds only its lookup partition and streams ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup can't be a {how} join")
    if broadcast and fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)

    if key_counts is None:
        key_counts = df.groupBy(key).count()
    hot_keys_df = F.broadcast(_find_hot_keys(key_counts, key, rows_per_slice))
    is_hot_key = F.col(key).eqNullSafe(F.col("_hot_key"))
    num_buckets = F.coalesce("_slices", F.lit(1))
    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted_df = df.join(hot_keys_df, is_hot_key, "left").withColumn(
        "_slice", F.pmod(F.spark_partition_id(), num_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, is_hot_key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if hashed:
        replicated_df = replicated_df.hint("shuffle_hash")
    elif not broadcast:
        replicated_df = replicated_df.hint("merge")
    return (
        salted_df.drop("_hot_key", "_slices")
        .join(replicated_df.drop("_hot_key", "_slices"), [key, "_slice"], how)
        .drop("_slice")
    )


def semi_join_high_match(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``, optimized for when nearly all rows match.

    If ``keys_df`` is too large to broadcast, the unmatched keys may still fit, in which case a
    broadcast anti join avoids shuffling the rows.
    """
    if fits_broadcast(keys_df):
        return skew_join(df, keys_df, key, "left_semi")
    unmatched_keys_df = materialize(
        df.select(key).distinct().join(keys_df, key, "left_anti")
    )
    return skew_join(df.filter(F.isnotnull(key)), unmatched_keys_df, key, "left_anti")


def _find_hot_keys(key_counts: DataFrame, key: str, rows_per_slice: int) -> DataFrame:
    """Return the hottest keys and their salt bucket counts, capped at four per shuffle partition.

    Any key beyond the cap holds less than a quarter of an average partition and is not salted.
    """
    limit = 4 * shuffle_partitions(key_counts.sparkSession)
    num_buckets = F.least(F.ceil(F.col("count") / rows_per_slice), F.lit(limit))
    return (
        key_counts.select(F.col(key).alias("_hot_key"), "count")
        .filter(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(limit)
        .select("_hot_key", num_buckets.cast("int").alias("_slices"))
    )
