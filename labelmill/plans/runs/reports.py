"""Parse and summarize JSON run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.times import timestamp_to_date
from labelmill.operators import runs
from labelmill.operators.cleaning import COUNT_COLUMNS
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table


def parse_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every run's report into the typed table ``run_reports``.

    Reports that aren't a single complete JSON object are quarantined in the ``status=unreadable``
    partition, with their text in ``raw_report``.
    """
    reports = load_table(spark, data_dir, "run_log").select("run_id", "report")
    is_readable = F.col("readable")
    parsed = (
        runs.with_parsed_report(reports)
        .withColumn("raw_report", F.when(~is_readable, F.col("report")))
        .withColumn("status", F.when(is_readable, "readable").otherwise("unreadable"))
        .drop("report")
        .distinct()
    )
    path = f"{output_folder(spark, output_dir)}/run_reports"
    return write_parquet(parsed, path, partition_by=["status"]).drop(
        "raw_report", "status"
    )


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's runs by outcome, and sum the row counts reported by successful runs.

    A report is inconsistent if its input count doesn't equal its output plus filtered counts.
    """
    parsed = runs.with_parsed_report(load_table(spark, data_dir, "run_log"))
    exit_code = F.col("exit_code")
    # Invalid counts can be any 64-bit value, so sum them as decimals to avoid overflow.
    input_count, output_count, filtered_count = counts = [
        F.col(name).cast("decimal(20)") for name in COUNT_COLUMNS
    ]
    is_reported = (exit_code == 0) & (
        input_count + output_count + filtered_count
    ).isNotNull()
    return (
        runs.distinct_runs(parsed, "started_at", "exit_code", *COUNT_COLUMNS)
        .groupBy(timestamp_to_date(F.col("started_at")).alias("run_day"))
        .agg(
            F.count_if(exit_code == 0).alias("succeeded_runs"),
            F.count_if(exit_code != 0).alias("failed_runs"),
            F.count_if(exit_code.isNull()).alias("stopped_runs"),
            F.count_if(is_reported).alias("reported_runs"),
            F.count_if(
                is_reported & (input_count != output_count + filtered_count)
            ).alias("inconsistent_runs"),
            *[
                F.sum(F.when(is_reported, count).otherwise(0))
                .try_cast("bigint")
                .alias(name)
                for name, count in zip(COUNT_COLUMNS, counts)
            ],
        )
    )
