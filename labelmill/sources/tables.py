"""Input tables, each stored as a Parquet dataset ``<name>.parquet`` in a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # Delivered label records, parsed into fields but not cleaned. row_id is the source order.
    "label_rows": (
        "row_id bigint, delivery_id bigint, image_id string, label_name string, "
        "confidence string, exported_at timestamp_ntz"
    ),
    # One row per label_rows input file. rejected is an operator's decision, or null if undecided.
    "deliveries": "delivery_id bigint, feed string, received_at timestamp_ntz, rejected boolean",
    # Unparsed CSV files and their records (excluding the header), ordered by record_id.
    "csv_files": "file_id bigint, feed string, received_at timestamp_ntz, header_text string",
    "csv_records": "record_id bigint, file_id bigint, raw_text string",
    # Raw bytes of complete CSV files, each uploaded to refresh a target's output.
    "csv_uploads": "upload_id bigint, target_id bigint, received_at timestamp_ntz, content binary",
    # Run history of a cleaning job. A run may be logged more than once.
    "run_log": (
        "run_id bigint, dataset_id bigint, started_at timestamp_ntz, exit_code int, "
        "retry_of bigint, suite string, "
        "stored_schema array<struct<column_name string, type_name string>>, report string"
    ),
    # Output written by those runs: one full snapshot per run.
    "stored_rows": "run_id bigint, image_id string, label_name string, confidence string",
    # Edit history of the validation rules. A higher edit_id is more recent.
    "suite_rules": (
        "edit_id bigint, suite string, rule_type string, column_name string, "
        "params struct<column_list array<string>, min_value bigint, max_value bigint, "
        "type_name string>, severity string"
    ),
    # Lookup table of label codes. replaced_by is the successor of a retired code.
    "label_codes": "label_name string, display_name string, replaced_by string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    path = table_path(data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    schema = StructType.fromDDL(SCHEMAS[name])
    # The select drops any columns added by partition discovery.
    return spark.read.schema(schema).parquet(path).select(schema.names)
