"""Run history and retry lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.times import stamp_of
from labelmill.operators import runs
from labelmill.operators.chains import resolve_chains
from labelmill.operators.joins import skew_join
from labelmill.operators.ordering import with_neighbour, with_group_row_number
from labelmill.sources.scratch import materialize
from labelmill.sources.tables import load_table


def list_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's runs with their sequence numbers, timestamps and row counts.

    ``stamp_reused`` flags a run whose directory would collide with a later run in the same second.
    """
    run_log = load_table(spark, data_dir, "run_log")
    ordered = runs.with_run_position(
        runs.distinct_runs(run_log, "dataset_id", "started_at")
    )
    timestamped = ordered.withColumn("stamp", stamp_of(F.col("started_at")))
    numbered = with_group_row_number(timestamped, "dataset_id", "run_no")
    with_next = with_neighbour(numbered, "dataset_id", ["stamp"], "next", offset=1)
    return runs.with_stored_count(
        with_next, load_table(spark, data_dir, "stored_rows")
    ).select(
        "run_id",
        "dataset_id",
        F.col("run_no").cast("int"),
        "stamp",
        F.col("stamp").eqNullSafe(F.col("next.stamp")).alias("stamp_reused"),
        "stored_count",
    )


def trace_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to its first attempt, and flag whether any attempt in the chain succeeded.

    A chain's root is a run whose ``retry_of`` is null or missing from the run log. Runs that lead
    into a cycle have no first attempt and get nulls.
    """
    run_log = load_table(spark, data_dir, "run_log")
    logged = runs.distinct_runs(run_log, "retry_of", "exit_code")
    logged_ids = runs.distinct_runs(run_log).toDF("retry_of")
    retries = skew_join(
        logged.filter(F.isnotnull("retry_of")), logged_ids, "retry_of", "left_semi"
    )
    chains = resolve_chains(retries, "run_id", "retry_of").withColumn(
        "is_retry", F.lit(True)
    )

    is_retry = F.col("is_retry")
    attempts = materialize(
        logged.join(chains, "run_id", "left").select(
            "run_id",
            F.when(is_retry, F.col("chain_end"))
            .otherwise(F.col("run_id"))
            .alias("first_run_id"),
            F.when(is_retry, F.col("hops") + 1)
            .otherwise(1)
            .cast("int")
            .alias("attempt_no"),
            F.col("exit_code").eqNullSafe(0).alias("succeeded"),
        )
    )
    outcomes = attempts.groupBy("first_run_id").agg(
        F.bool_or("succeeded").alias("recovered")
    )
    return skew_join(attempts, outcomes, "first_run_id", "left").select(
        "run_id", "first_run_id", "attempt_no", "recovered"
    )
