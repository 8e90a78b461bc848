"""Persistent storage for named rule suites."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.literals import literal_dataframe
from labelmill.operators.rules import (
    DEFAULT_SUITE,
    DEFAULT_SUITE_NAME,
    RULE_SCHEMA,
    Rule,
)
from labelmill.sources.scratch import output_folder
from labelmill.sources.stores import VersionedTable
from labelmill.sources.tables import load_table

SUITE_SCHEMA = f"suite string, {RULE_SCHEMA}"
RULE_KEY = ("suite", "rule_type", "column_name")


class SuiteStore:
    """Rule suites stored under an output root, one row per rule. Upserts replace the entire row."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._table = VersionedTable(spark, f"{root}/rule_suites", SUITE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the rules of all suites."""
        return self._table.read()

    def upsert(self, rules_df: DataFrame) -> None:
        """Upsert rules from ``rules_df``, which must have at most one row per ``RULE_KEY``."""
        self._table.upsert(rules_df, RULE_KEY)

    def load(self, suite: str) -> list[Rule]:
        """Return a suite's rules, or an empty list if the suite doesn't exist."""
        rows = self.read().filter(F.col("suite") == suite).drop("suite").collect()
        return sorted((Rule(**row.asDict()) for row in rows), key=_rule_key)

    def save(self, suite: str, rules: Sequence[Rule]) -> list[Rule]:
        """Upsert rules into a suite, creating it if needed, and return all of its rules.

        The write is skipped if nothing changed.
        """
        existing = {_rule_key(rule): rule for rule in self.load(suite)}
        merged = existing | {_rule_key(rule): rule for rule in rules}
        if merged != existing:
            rows = [{"suite": suite, **asdict(rule)} for rule in merged.values()]
            self.upsert(literal_dataframe(self.spark, rows, SUITE_SCHEMA))
        return list(merged.values())

    def set_up_default(self) -> list[Rule]:
        """Upsert the six default rules, preserving any other rules in the default suite."""
        return self.save(DEFAULT_SUITE_NAME, DEFAULT_SUITE)


def _rule_key(rule: Rule) -> tuple[str, str]:
    return rule.rule_type, rule.column_name


def get_current_rules(edits_df: DataFrame) -> DataFrame:
    """Return the latest version of each rule in ``suite_rules``, using the store's schema."""
    return (
        edits_df.fillna("", ["column_name"])
        .groupBy(*RULE_KEY)
        .agg(F.max_by(F.struct("params.*", "severity"), "edit_id").alias("saved"))
        .select(*RULE_KEY, "saved.*")
    )


def setup_rule_suites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest ``suite_rules``, then the default suite, and return all stored rules."""
    store = SuiteStore(spark, output_folder(spark, output_dir))
    store.upsert(get_current_rules(load_table(spark, data_dir, "suite_rules")))
    store.set_up_default()
    return store.read().withColumn("column_list", F.array_join("column_list", ","))
