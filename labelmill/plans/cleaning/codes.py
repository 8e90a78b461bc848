"""Map retired label codes to their current replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators.chains import resolve_chains
from labelmill.operators.deliveries import filter_keyed_rows
from labelmill.operators.joins import skew_join
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.tables import load_table


def resolve_retired_codes(label_codes: DataFrame) -> DataFrame:
    """Resolve each retired ``label_name`` to its ``final_label``, ``hops`` replacements away.

    ``status`` is ``current`` if the final code is in ``label_codes``, ``unlisted`` if it isn't, and
    ``loop`` if the replacement chain contains a cycle.
    """
    chain_ends = resolve_chains(
        label_codes.filter(F.isnotnull("replaced_by")), "label_name", "replaced_by"
    )
    known_codes = label_codes.select(
        F.col("label_name").alias("chain_end"), F.lit(True).alias("listed")
    )
    status = (
        F.when(F.isnull("chain_end"), "loop")
        .when(F.col("listed"), "current")
        .otherwise("unlisted")
    )
    return skew_join(chain_ends, known_codes, "chain_end", "left").select(
        "label_name",
        F.col("chain_end").alias("final_label"),
        F.col("hops").cast("int"),
        status.alias("status"),
    )


def resolve_retired_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace retired codes and return the resolution for each row that had one.

    Only rows with a valid key are processed, and all of them are written to ``resolved_labels``. A
    code is replaced only if it resolves to a current one; the original is preserved in
    ``retired_label``. Replacement chains are resolved once per code, not per row.
    """
    resolved_codes = materialize(
        resolve_retired_codes(load_table(spark, data_dir, "label_codes"))
    )
    label = F.col("label_name")
    status = F.col("status")
    resolved_rows = skew_join(
        filter_keyed_rows(load_table(spark, data_dir, "label_rows")),
        resolved_codes,
        "label_name",
        "left",
    ).withColumns(
        {
            "retired_label": F.when(status.isNotNull(), label),
            "label_name": F.when(status == "current", F.col("final_label")).otherwise(
                label
            ),
        }
    )
    stored_rows = write_parquet(
        resolved_rows, f"{output_folder(spark, output_dir)}/resolved_labels"
    )
    return stored_rows.filter(status.isNotNull()).select(
        "row_id",
        F.col("retired_label").alias("label_name"),
        "final_label",
        "hops",
        "status",
    )
