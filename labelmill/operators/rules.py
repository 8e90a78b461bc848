"""Validation rules and the shared logic that evaluates them against an output.

Rules are evaluated against three metrics (the *facts* columns), which fit in a single row:

``stored_schema``
    The output's columns in order, as structs of ``column_name`` and ``type_name``.
``row_count``
    The number of rows in the output.
``null_counts``
    A map from column name to null count.

Any number of rules therefore needs only one scan, and ``evaluate_rule`` works for a single table
as well as for millions of runs or deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.columns import CSV_COLUMNS, CSV_KEY
from labelmill.functions.csv_text import field_at, position_of
from labelmill.functions.literals import literal_array
from labelmill.operators.evaluation import with_pushdown_barrier

_RULE_FIELDS = {
    "rule_type": "string",
    "column_name": "string",
    "column_list": "array<string>",
    "min_value": "bigint",
    "max_value": "bigint",
    "type_name": "string",
    "severity": "string",
}
RULE_COLUMNS = tuple(_RULE_FIELDS)
RULE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _RULE_FIELDS.items())


@dataclass(frozen=True)
class Rule:
    """A validation rule, identified within a suite by ``rule_type`` and ``column_name``.

    A failed rule blocks a run unless its severity is ``warn``.
    """

    rule_type: str
    column_name: str = ""
    column_list: Sequence[str] | None = None
    min_value: int | None = None
    max_value: int | None = None
    type_name: str | None = None
    severity: str | None = "error"


def ordered_columns(names: Sequence[str], severity: str = "error") -> Rule:
    """Require exactly these columns, in this order."""
    return Rule("ordered_columns", column_list=list(names), severity=severity)


def not_null(column: str, severity: str = "error") -> Rule:
    """Require the column to exist and contain no nulls. Empty strings and NaN are not null."""
    return Rule("not_null", column, severity=severity)


def row_count(
    min_value: int | None = None, max_value: int | None = None, severity: str = "error"
) -> Rule:
    """Require a row count within these inclusive bounds. An omitted bound is ignored."""
    return Rule(
        "row_count", min_value=min_value, max_value=max_value, severity=severity
    )


def column_type(column: str, type_name: str, severity: str = "error") -> Rule:
    """Require the column to exist with this Spark SQL type. ``str`` is an alias for ``string``."""
    return Rule("column_type", column, type_name=type_name, severity=severity)


DEFAULT_SUITE_NAME = "parquet_output_suite"
DEFAULT_SUITE = (
    ordered_columns(CSV_COLUMNS),
    not_null(CSV_KEY),
    row_count(min_value=1),
    *(column_type(name, "str") for name in CSV_COLUMNS),
)


def rule_struct(rule_type: str, **fields: Column | str) -> Column:
    """Build a ``rule`` struct matching ``Rule``, taking the given fields from other columns."""
    values = {name: F.lit(value) for name, value in asdict(Rule(rule_type)).items()}
    values |= {
        name: F.col(c) if isinstance(c, str) else c for name, c in fields.items()
    }
    typed_fields = [
        values[name].cast(dtype).alias(name) for name, dtype in _RULE_FIELDS.items()
    ]
    return F.struct(*typed_fields).alias("rule")


def schema_fact(columns: Sequence[tuple[str, str]]) -> Column:
    """Build the ``stored_schema`` array from (name, type) pairs such as ``DataFrame.dtypes``."""
    entries = [{"column_name": name, "type_name": dtype} for name, dtype in columns]
    return literal_array(entries, "struct<column_name string, type_name string>")


def stored_type(name: str | Column) -> Column:
    """Return the type of the first ``stored_schema`` entry with this name, or null if not found."""
    position = position_of(F.col("stored_schema.column_name"), name)
    return field_at(F.col("stored_schema.type_name"), position)


def required_type(type_name: Column) -> Column:
    """Normalize a rule's type name to its Spark SQL equivalent."""
    return F.when(type_name == "str", "string").otherwise(type_name)


def within_bounds(lower_bound: Column, upper_bound: Column) -> Column:
    """Check whether ``row_count`` is within the inclusive bounds. A null bound is ignored."""
    num_rows = F.col("row_count")
    return num_rows.between(
        F.coalesce(lower_bound, num_rows), F.coalesce(upper_bound, num_rows)
    )


def null_counts_fact(counts: Mapping[str, Column]) -> Column:
    """Build the ``null_counts`` map from per-column null counts."""
    entries = [item for name, count in counts.items() for item in (F.lit(name), count)]
    return F.create_map(*entries).cast("map<string, bigint>")


def null_checked_columns(rules: Sequence[Rule]) -> set[str]:
    """Return the columns for which these rules need null counts."""
    return {rule.column_name for rule in rules if rule.rule_type == "not_null"}


def table_facts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute a table's validation metrics, reading only the columns with ``not_null`` rules."""
    # Spark resolves column names case-insensitively, so alias the columns by position.
    aliases = {f"c{index}": name for index, name in enumerate(df.columns)}
    checked_columns = null_checked_columns(rules)
    null_counts = {
        name: F.count_if(F.isnull(c))
        for c, name in aliases.items()
        if name in checked_columns
    }
    return df.toDF(*aliases).agg(
        schema_fact(df.dtypes).alias("stored_schema"),
        F.count("*").alias("row_count"),
        null_counts_fact(null_counts).alias("null_counts"),
    )


def evaluate_rule(rule: Column) -> Column:
    """Evaluate a rule struct against the metrics in the same row.

    Returns a struct of ``rule_type``, ``column_name``, ``observed``, ``success`` and ``blocking``.
    A rule fails instead of raising if its column is missing, its rule type is unknown, or a name or
    type that it compares is null.
    """
    rule_type = rule["rule_type"]
    column = rule["column_name"]
    names = F.col("stored_schema.column_name")
    actual_type = stored_type(column)
    null_count = F.when(
        F.array_contains(names, column), F.try_element_at("null_counts", column)
    )
    names_match = (names == rule["column_list"]) & (names == F.array_compact(names))

    observed = (
        F.when(rule_type == "ordered_columns", F.array_join(names, ","))
        .when(rule_type == "not_null", null_count.cast("string"))
        .when(rule_type == "row_count", F.col("row_count").cast("string"))
        .when(rule_type == "column_type", actual_type)
    )
    success = (
        F.when(rule_type == "ordered_columns", names_match)
        .when(rule_type == "not_null", null_count == 0)
        .when(
            rule_type == "row_count",
            within_bounds(rule["min_value"], rule["max_value"]),
        )
        .when(
            rule_type == "column_type", actual_type == required_type(rule["type_name"])
        )
    ).eqNullSafe(True)
    return F.struct(
        rule_type.alias("rule_type"),
        column.alias("column_name"),
        observed.alias("observed"),
        success.alias("success"),
        (~success & ~rule["severity"].eqNullSafe("warn")).alias("blocking"),
    )


def _rules_to_structs(rules: Sequence[Rule]) -> Column:
    return literal_array(map(asdict, rules), f"struct<{RULE_SCHEMA}>")


def with_rule_results(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode each metrics row into one row per rule, with that rule's ``result``."""
    exploded = metrics.withColumn("rule", F.explode(_rules_to_structs(rules)))
    return exploded.withColumn("result", evaluate_rule(F.col("rule"))).drop("rule")


def with_validation_status(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``passed`` (true if no failure is blocking) to each metrics row."""
    if not rules:
        raise ValueError("A verdict needs at least one rule")
    # Each rule is a constant here, so the optimizer prunes the branches for other rule types.
    structs = _rules_to_structs(rules)
    results = F.array(*[evaluate_rule(structs[index]) for index in range(len(rules))])
    return (
        with_pushdown_barrier(metrics, "results", results)
        .withColumn(
            "failed_rules", F.filter("results", lambda result: ~result["success"])
        )
        .withColumn("passed", ~F.array_contains("failed_rules.blocking", True))
        .drop("results")
    )


def validate(df: DataFrame, rules: Sequence[Rule] = DEFAULT_SUITE) -> DataFrame:
    """Validate a table in a single scan and return one row per rule (see ``evaluate_rule``)."""
    return with_rule_results(table_facts(df, rules), rules).select("result.*")
