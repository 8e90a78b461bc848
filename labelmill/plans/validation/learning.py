"""Infer validation rules by profiling historical deliveries and outputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.functions.keys import not_empty
from labelmill.operators import rules, runs
from labelmill.operators.deliveries import (
    LEARNING_CUTOFF,
    count_per_delivery,
    received_before,
)
from labelmill.operators.joins import skew_join
from labelmill.plans.validation.suites import RULE_KEY, SuiteStore, get_current_rules
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.tables import load_table


def compute_trimmed_range(
    df: DataFrame, group_col: str, trim_divisor: int = 20
) -> DataFrame:
    """Return min and max ``row_count`` per group, trimming ``1 / trim_divisor`` from each tail.

    The result is exact. The window runs over a group's distinct row counts, and a total of n rows
    can produce at most about sqrt(2n) distinct counts.
    """
    row_count_window = Window.partitionBy(group_col).orderBy("row_count")
    trim_count = F.expr(f"total div {trim_divisor}")
    row_count = F.col("row_count")
    cum_count = F.col("up_to")
    return (
        df.groupBy(group_col, "row_count")
        .count()
        .withColumn("up_to", F.sum("count").over(row_count_window))
        .withColumn("total", F.sum("count").over(Window.partitionBy(group_col)))
        .groupBy(group_col)
        .agg(
            F.min(F.when(cum_count > trim_count, row_count)).alias("min_value"),
            F.min(F.when(cum_count >= F.col("total") - trim_count, row_count)).alias(
                "max_value"
            ),
        )
    )


def learn_row_count_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = LEARNING_CUTOFF,
) -> DataFrame:
    """Learn each feed's row-count rule from its accepted deliveries, and apply it to later ones.

    Deliveries before ``cutoff`` form the baseline; the rest are validated. A feed with no accepted
    deliveries defaults to a minimum of one row. Each rule is saved in a suite named after its feed.
    """
    deliveries = load_table(spark, data_dir, "deliveries")
    row_count = F.count_if(not_empty(F.col("image_id"))).alias("row_count")
    counts_df = materialize(
        count_per_delivery(
            load_table(spark, data_dir, "label_rows"), deliveries, row_count
        )
    )
    bounds_df = compute_trimmed_range(
        counts_df.filter(received_before(cutoff) & ~F.col("rejected")), "feed"
    )
    learned_rules = (
        deliveries.select("feed")
        .distinct()
        .join(bounds_df, "feed", "left")
        .select(
            F.col("feed").alias("suite"),
            rules.rule_struct(
                "row_count",
                min_value=F.coalesce("min_value", F.lit(1)),
                max_value="max_value",
            ),
        )
    )
    store = SuiteStore(spark, output_folder(spark, output_dir))
    store.upsert(learned_rules.select("suite", "rule.*"))

    saved_rules = (
        store.read()
        .filter(F.col("rule_type") == "row_count")
        .withColumnRenamed("suite", "feed")
    )
    return skew_join(
        counts_df.filter(~received_before(cutoff)), saved_rules, "feed"
    ).select(
        "delivery_id",
        "feed",
        "row_count",
        "min_value",
        "max_value",
        rules.within_bounds(F.col("min_value"), F.col("max_value")).alias("passed"),
    )


def suggest_rule_suites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_support: float = 0.75,
    size_margin: float = 0.25,
) -> DataFrame:
    """Suggest a rule suite for each dataset based on its successful, non-empty outputs.

    Candidate rules cover the columns and types of the most frequent schema, ``not_null`` on each
    of those columns, and the trimmed row-count range widened by ``size_margin``. Each candidate is
    evaluated against all of those outputs. It is blocking if its pass rate is at least
    ``min_support`` and at least three outputs pass; otherwise it is a warning. A ``not_null`` rule
    below ``min_support`` is dropped because the column is optional.

    ``change`` is ``new``, ``changed`` or ``same`` relative to ``current_suite``, the suite used by
    the dataset's latest successful run. Suggestions are written to ``suggested_rules`` for manual
    review; saved suites are not modified.
    """
    run_log = load_table(spark, data_dir, "run_log")
    metrics_df = runs.output_facts(run_log, load_table(spark, data_dir, "stored_rows"))
    outputs_df = materialize(
        metrics_df.filter((F.col("row_count") > 0) & F.isnotnull("stored_schema"))
    )
    candidates_df = skew_join(
        outputs_df,
        materialize(_build_candidate_rules(outputs_df, size_margin)),
        "dataset_id",
    )
    meets_min_support = F.col("runs_passed") >= min_support * F.col("runs_checked")
    severity = F.when(
        meets_min_support & (F.col("runs_passed") >= 3), "error"
    ).otherwise("warn")
    suggested_df = (
        candidates_df.withColumn(
            "success", rules.evaluate_rule(F.col("rule"))["success"]
        )
        .groupBy("dataset_id", "rule")
        .agg(
            F.count("*").alias("runs_checked"),
            F.count_if("success").alias("runs_passed"),
        )
        .select("dataset_id", "rule.*", "runs_checked", "runs_passed")
        .filter(meets_min_support | (F.col("rule_type") != "not_null"))
        .withColumn("severity", severity)
    )
    diff_df = _compare_with_current(
        suggested_df, run_log, load_table(spark, data_dir, "suite_rules")
    )
    stored_df = write_parquet(
        diff_df, f"{output_folder(spark, output_dir)}/suggested_rules"
    )
    return stored_df.withColumn("column_list", F.array_join("column_list", ","))


def _build_candidate_rules(outputs_df: DataFrame, size_margin: float) -> DataFrame:
    most_common_schema = (
        outputs_df.groupBy("dataset_id", "stored_schema")
        .agg(F.count("*").alias("uses"), runs.last_run().alias("last_use"))
        .groupBy("dataset_id")
        .agg(
            F.max_by("stored_schema", F.struct("uses", "last_use")).alias(
                "stored_schema"
            )
        )
    )
    columns = F.array_distinct(F.array_compact("stored_schema.column_name"))
    table_rules = F.array(
        rules.rule_struct("ordered_columns", column_list="stored_schema.column_name"),
        rules.rule_struct(
            "row_count",
            min_value=F.greatest(
                F.floor(F.col("min_value") * (1 - size_margin)), F.lit(1)
            ),
            max_value=F.ceil(F.col("max_value") * (1 + size_margin)),
        ),
    )
    type_rules = F.transform(
        columns,
        lambda name: rules.rule_struct(
            "column_type", column_name=name, type_name=rules.stored_type(name)
        ),
    )
    null_rules = F.transform(
        columns, lambda name: rules.rule_struct("not_null", column_name=name)
    )
    return most_common_schema.join(
        compute_trimmed_range(outputs_df, "dataset_id"), "dataset_id"
    ).select(
        "dataset_id",
        F.explode(F.concat(table_rules, type_rules, null_rules)).alias("rule"),
    )


def _compare_with_current(
    suggested_df: DataFrame, run_log: DataFrame, edits_df: DataFrame
) -> DataFrame:
    current_suites = (
        run_log.filter(F.col("exit_code") == 0)
        .groupBy("dataset_id")
        .agg(runs.last_run("suite")["suite"].alias("suite"))
    )
    join_key = F.struct(*RULE_KEY).alias("identity")
    rule_params = F.struct(
        "column_list", "min_value", "max_value", rules.required_type(F.col("type_name"))
    )
    saved_rules = get_current_rules(edits_df).select(
        join_key, rule_params.alias("saved")
    )
    change_type = (
        F.when(F.isnull("saved"), "new")
        .when(F.col("saved") == rule_params, "same")
        .otherwise("changed")
    )
    keyed_df = suggested_df.join(current_suites, "dataset_id").select("*", join_key)
    return skew_join(keyed_df, saved_rules, "identity", "left").select(
        *suggested_df.columns,
        F.col("suite").alias("current_suite"),
        change_type.alias("change"),
    )
