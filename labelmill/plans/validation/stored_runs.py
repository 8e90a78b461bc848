"""Batch validation of the stored outputs of all historical runs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.columns import CSV_COLUMNS
from labelmill.functions.csv_text import position_of
from labelmill.functions.literals import literal_array
from labelmill.functions.times import timestamp_to_date
from labelmill.operators import rules, runs
from labelmill.operators.joins import skew_join
from labelmill.plans.validation.suites import get_current_rules
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.stores import VersionedTable
from labelmill.sources.tables import load_table

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = (
    "run_id bigint, started_at timestamp_ntz, rule_type string, column_name string, "
    "observed string, success boolean"
)


def check_stored_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored output's schema drift from the three expected string columns."""
    expected = literal_array(CSV_COLUMNS, "string")
    actual = F.col("stored_schema.column_name")
    common_cols = F.array_intersect(expected, actual)
    mistyped_cols = F.filter(
        common_cols, lambda name: ~rules.stored_type(name).eqNullSafe("string")
    )
    extra_cols = F.filter(actual, lambda name: position_of(expected, name).isNull())
    return (
        load_table(spark, data_dir, "run_log")
        .filter(F.isnotnull("stored_schema"))
        .select(
            "run_id",
            (actual == expected).alias("ordered_match"),
            F.array_join(F.array_except(expected, actual), ",").alias(
                "missing_columns"
            ),
            F.array_join(mistyped_cols, ",").alias("mistyped_columns"),
            F.size(extra_cols).alias("extra_count"),
        )
        .distinct()
    )


def audit_stored_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find outputs with null keys, successful runs with no stored rows, and unlogged outputs.

    The audit is written to ``run_audit``. Findings are logged as warnings and don't fail the job.
    """
    logged_runs = (
        load_table(spark, data_dir, "run_log")
        .groupBy("run_id")
        .agg(F.bool_or(F.col("exit_code").eqNullSafe(0)).alias("succeeded"))
    )
    audit_df = (
        runs.stored_counts(load_table(spark, data_dir, "stored_rows"))
        .join(logged_runs, "run_id", "full")
        .fillna(0, ["stored_count", "null_key_count"])
        .filter((F.col("stored_count") > 0) | F.col("succeeded"))
        .select(
            "run_id",
            F.isnotnull("succeeded").alias("logged"),
            "stored_count",
            "null_key_count",
            (F.col("null_key_count") == 0).alias("not_null_ok"),
            (F.col("stored_count") >= 1).alias("row_count_ok"),
        )
    )
    checks = {
        "stored null keys": ~F.col("not_null_ok"),
        "succeeded but stored nothing": ~F.col("row_count_ok"),
        "left rows but aren't logged": ~F.col("logged"),
    }
    return _store_and_warn(
        audit_df, f"{output_folder(spark, output_dir)}/run_audit", checks
    )


def reconcile_stored_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each successful run's reported row count with its stored row count.

    ``short`` suggests a lost write and ``surplus`` a duplicate write. Both only log a warning. The
    result is written to ``count_reconciliation``.
    """
    successful_runs = load_table(spark, data_dir, "run_log").filter(
        F.col("exit_code") == 0
    )
    reported_df = runs.distinct_runs(
        runs.with_parsed_report(successful_runs), "transformed_count"
    )
    reported_count = F.col("transformed_count")
    stored_count = F.col("stored_count")
    status = (
        F.when(reported_count.isNull(), "unknown")
        .when(stored_count == reported_count, "match")
        .when(stored_count < reported_count, "short")
        .otherwise("surplus")
    )
    reconciled_df = runs.with_stored_count(
        reported_df, load_table(spark, data_dir, "stored_rows")
    ).select(
        "run_id",
        reported_count.alias("claimed_count"),
        stored_count.alias("validated_count"),
        status.alias("status"),
    )
    checks = {
        "stored fewer rows than they kept": F.col("status") == "short",
        "stored more rows than they kept": F.col("status") == "surplus",
    }
    path = f"{output_folder(spark, output_dir)}/count_reconciliation"
    return _store_and_warn(reconciled_df, path, checks)


def _store_and_warn(df: DataFrame, path: str, checks: dict[str, Column]) -> DataFrame:
    observation = Observation()
    counts = [
        F.count_if(condition).alias(message) for message, condition in checks.items()
    ]
    stored_df = write_parquet(df.observe(observation, *counts), path)
    for message, count in observation.get.items():
        if count:
            log.warning("%d runs %s; see %s", count, message, path)
    return stored_df


def validate_runs_by_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each successful run against the current rules of its suite.

    Rules are rows in ``suite_rules``, so adding a suite requires no code changes. A run is blocked
    if it fails any rule that isn't warning-level. Results are written to ``suite_results``.
    """
    metrics_df = runs.output_facts(
        load_table(spark, data_dir, "run_log"),
        load_table(spark, data_dir, "stored_rows"),
    )
    current_rules = get_current_rules(load_table(spark, data_dir, "suite_rules"))
    results_df = (
        skew_join(metrics_df, current_rules, "suite")
        .withColumn("result", rules.evaluate_rule(F.struct(*rules.RULE_COLUMNS)))
        .select("run_id", "suite", "result.*")
        .withColumn(
            "run_blocked", F.bool_or("blocking").over(Window.partitionBy("run_id"))
        )
    )
    stored_df = write_parquet(
        results_df, f"{output_folder(spark, output_dir)}/suite_results"
    )
    return stored_df.select(
        "run_id", "rule_type", "column_name", "success", "run_blocked"
    )


def validation_history_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count checked and failed outputs per day and default rule.

    The report is built from the ``rule_history`` table, which is upserted by ``run_id``.
    Revalidating a run replaces its results; results of runs no longer in the log are retained.
    """
    stored_rows = load_table(spark, data_dir, "stored_rows")
    metrics_df = runs.output_facts(
        load_table(spark, data_dir, "run_log"), stored_rows, ["image_id"]
    )
    results_df = rules.with_rule_results(metrics_df, rules.DEFAULT_SUITE).select(
        "*", "result.*"
    )
    path = f"{output_folder(spark, output_dir)}/rule_history"
    history_df = VersionedTable(spark, path, _HISTORY_SCHEMA).upsert(
        results_df, ["run_id"]
    )
    is_failure = ~F.col("success")
    return history_df.groupBy(
        timestamp_to_date(F.col("started_at")).alias("run_day"),
        "rule_type",
        "column_name",
    ).agg(
        F.count("*").alias("runs_checked"),
        F.count_if(is_failure).alias("runs_failed"),
        runs.last_run(where=is_failure)["run_id"].alias("last_failed_run"),
    )
