"""Validate a single dataset and record the results in a shared validation report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import QualityGateError, UnknownSuiteError
from labelmill.functions.literals import literal_dataframe
from labelmill.operators import rules
from labelmill.plans.validation.suites import SuiteStore
from labelmill.sources import files
from labelmill.sources.parquet import read_parquet, write_parquet
from labelmill.sources.run_folders import DEFAULT_ROOT, RunFolders
from labelmill.sources.tables import load_table

_REPORT_SCHEMA = (
    "suite string, dataset_path string, validated_at timestamp, rule_type string, "
    "column_name string, observed string, success boolean, blocking boolean, run_name string"
)


@dataclass(frozen=True)
class Verdict:
    """The per-rule results of one validation run. Truthy unless a blocking rule failed."""

    run_name: str
    results: list[dict]

    @property
    def failed(self) -> list[dict]:
        """The results of all failed rules, including warning-level rules."""
        return [result for result in self.results if not result["success"]]

    @property
    def success(self) -> bool:
        return not any(result["blocking"] for result in self.results)

    def __bool__(self) -> bool:
        return self.success

    def __str__(self) -> str:
        details = "".join(
            "; {rule_type}({column_name}) observed {observed}".format(**result)
            for result in self.failed
        )
        failure_summary = f"{len(self.failed)} of {len(self.results)}"
        return f"Run {self.run_name} failed {failure_summary} rules{details}"

    def raise_if_blocked(self) -> None:
        """Enforce the quality gate: raise ``QualityGateError`` if a blocking rule failed."""
        if not self.success:
            raise QualityGateError(str(self))


class ValidationReport:
    """The stored rule results of all validations under an output root."""

    def __init__(self, spark: SparkSession, root: str = DEFAULT_ROOT):
        self.spark = spark
        self.path = f"{root}/validation_report"

    def record(self, run_name: str, results_df: DataFrame) -> DataFrame:
        """Overwrite the run's partition with its results and return the stored rows."""
        return write_parquet(
            results_df,
            f"{self.path}/run_name={files.validate_path_component(run_name)}",
        )

    def results(self) -> DataFrame:
        """Return the stored results, one row per run and rule."""
        if not files.exists(self.spark, self.path):
            return literal_dataframe(self.spark, [], _REPORT_SCHEMA)
        return self.spark.read.schema(_REPORT_SCHEMA).parquet(self.path)

    def summary(self) -> DataFrame:
        """Return one row per run with its checked and failed rule counts and overall status."""
        return (
            self.results()
            .groupBy("run_name", "suite", "dataset_path", "validated_at")
            .agg(
                F.count("*").alias("rules_checked"),
                F.count_if(~F.col("success")).alias("rules_failed"),
                (~F.bool_or("blocking")).alias("success"),
            )
        )


def validate_dataset(
    spark: SparkSession,
    path: str,
    suite: str | None = None,
    *,
    root: str = DEFAULT_ROOT,
    run_name: str | None = None,
) -> Verdict:
    """Validate a Parquet dataset against a saved suite and add the results to the report.

    If ``suite`` is omitted, the default suite is set up and used. Rule failures don't raise.
    """
    df = read_parquet(spark, path)
    store = SuiteStore(spark, root)
    suite_rules = store.load(suite) if suite else store.set_up_default()
    if not suite_rules:
        raise UnknownSuiteError(f"No suite named {suite!r} is saved under {root}")

    run_name = run_name or RunFolders(spark, root).new_stamp()
    results_df = rules.validate(df, suite_rules)
    metadata = {
        "suite": F.lit(suite or rules.DEFAULT_SUITE_NAME),
        "dataset_path": F.lit(str(path)),
        "validated_at": F.current_timestamp(),
    }
    stored_df = ValidationReport(spark, root).record(
        run_name, results_df.withColumns(metadata)
    )
    return Verdict(
        run_name,
        [row.asDict() for row in stored_df.select(results_df.columns).collect()],
    )


def line_item_suite(columns: Sequence[str]) -> list[rules.Rule]:
    """Build an example suite for a line-item table. It uses every rule type; some rules fail."""
    return [
        rules.ordered_columns(["l_orderkey", "l_partkey", "l_suppkey"]),
        *map(rules.not_null, dict.fromkeys([*columns, "L_ORDERKEY"])),
        rules.row_count(10_000, 1_000_000),
        rules.column_type("l_orderkey", "bigint"),
        *(
            rules.column_type(c, "string")
            for c in ("l_quantity", "l_returnflag", "l_comment")
        ),
    ]


def validate_typed_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    suite: Sequence[rules.Rule] | None = None,
) -> DataFrame:
    """Validate a typed table against a custom suite. An invalid or missing column fails its rule."""
    df = load_table(spark, data_dir, table)
    suite = line_item_suite(df.columns) if suite is None else suite
    return rules.validate(df, suite).drop("blocking")
