"""Derive run history and per-run metrics from the run log and the stored rows.

Within a dataset, runs are ordered by ``started_at`` and then ``run_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.columns import CSV_NAME_BY_COLUMN, LABEL_COLUMNS
from labelmill.functions.json_text import is_json_object, value_of_type
from labelmill.operators.cleaning import COUNT_COLUMNS
from labelmill.operators.evaluation import with_pushdown_barrier
from labelmill.operators.ordering import with_position
from labelmill.operators.rules import null_counts_fact

REPORTED_COUNTS = (*COUNT_COLUMNS, "validated_count")

_REPORT_SCHEMA = (
    "success variant, timestamp variant, output_path variant, error variant, "
    "sample_rows array<string>, "
    f"statistics struct<{', '.join(f'{name} variant' for name in REPORTED_COUNTS)}>"
)


def distinct_runs(run_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run with the given columns, deduplicating repeated log entries."""
    return run_log.select("run_id", *columns).distinct()


def successful_runs(run_log: DataFrame, *columns: str) -> DataFrame:
    """Return the ``distinct_runs`` with exit code 0."""
    return distinct_runs(run_log.filter(F.col("exit_code") == 0), *columns)


def with_run_position(runs: DataFrame) -> DataFrame:
    """Add a ``position`` column that numbers each dataset's runs consecutively."""
    return with_position(runs, ["dataset_id", "started_at", "run_id"])


def last_run(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the latest run's ``started_at``, ``run_id`` and ``columns``."""
    run = F.struct("started_at", "run_id", *columns)
    return F.max(run if where is None else F.when(where, run))


def last_run_per_dataset(runs: DataFrame) -> DataFrame:
    """Return the ``started_at`` and ``run_id`` of each dataset's latest run in ``runs``."""
    latest_runs = runs.groupBy("dataset_id").agg(last_run().alias("last"))
    return latest_runs.select("dataset_id", "last.*")


def latest_successful_runs(run_log: DataFrame) -> DataFrame:
    """Return each dataset's latest run with exit code 0."""
    return last_run_per_dataset(run_log.filter(F.col("exit_code") == 0))


def stored_counts(stored_rows: DataFrame) -> DataFrame:
    """Compute ``stored_count`` and ``null_key_count`` for each run that stored rows."""
    return stored_rows.groupBy("run_id").agg(
        F.count("*").alias("stored_count"),
        F.count_if(F.isnull("image_id")).alias("null_key_count"),
    )


def with_stored_count(runs: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Add each run's ``stored_count``, defaulting to 0 for runs with no rows."""
    row_counts = stored_counts(stored_rows).drop("null_key_count")
    return runs.join(row_counts, "run_id", "left").fillna(0, ["stored_count"])


def output_facts(
    run_log: DataFrame, stored_rows: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Compute validation metrics for each successful run, counting nulls only in ``columns``."""
    runs = successful_runs(
        run_log, "dataset_id", "started_at", "suite", "stored_schema"
    )
    counts = stored_rows.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.isnull(c)).alias(c) for c in columns],
    )
    return runs.join(counts, "run_id", "left").select(
        *runs.columns,
        F.zeroifnull("row_count").alias("row_count"),
        null_counts_fact(
            {CSV_NAME_BY_COLUMN[c]: F.zeroifnull(c) for c in columns}
        ).alias("null_counts"),
    )


def with_parsed_report(runs: DataFrame) -> DataFrame:
    """Parse the JSON ``report`` into typed columns and add a ``readable`` flag.

    A malformed report yields null for every field. A field with the wrong JSON type yields null in
    its own column only.
    """
    report = F.col("report")
    parse_expr = F.when(is_json_object(report), F.from_json(report, _REPORT_SCHEMA))
    parsed = F.col("_parsed")
    columns = {
        "readable": parsed.isNotNull(),
        "success": value_of_type(parsed["success"], "boolean"),
        "reported_at": value_of_type(parsed["timestamp"], "string"),
        **{
            name: value_of_type(parsed["statistics"][name], "bigint")
            for name in REPORTED_COUNTS
        },
        "sample_count": F.array_size(parsed["sample_rows"]),
        "output_path": value_of_type(parsed["output_path"], "string"),
        "error": value_of_type(parsed["error"], "string"),
    }
    return (
        with_pushdown_barrier(runs, "_parsed", parse_expr)
        .withColumns(columns)
        .drop("_parsed")
    )
