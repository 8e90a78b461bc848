"""Write CSV datasets with a header in every file, preserving values exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.csv_text import join_fields, quote_field
from labelmill.functions.literals import literal_array, named
from labelmill.functions.partitions import index_in_partition
from labelmill.sources import files

# Spark's defaults trim values, escape quotes with a backslash and write empty strings as "".
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Options for reading this module's output with Spark's built-in CSV reader (one task per file).
READ_BACK_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "recursiveFileLookup": True,
}


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = True,
    crlf: bool = False,
    num_files: int | None = None,
) -> None:
    """Write ``rows`` as UTF-8 CSV, quoting where needed. Empty input writes only the header.

    Records end in LF, or CRLF if ``crlf`` is set. Nulls and empty strings both become empty fields.
    """
    if num_files is not None:
        rows = rows.repartition(num_files)
    with files.staged(rows.sparkSession, path, replace=replace) as staging_dir:
        if crlf:
            _write_crlf(rows, staging_dir)
        else:
            rows.write.options(**WRITE_OPTIONS).csv(staging_dir)


def _write_crlf(rows: DataFrame, path: str) -> None:
    """Write CRLF records as text, since Spark's CSV writer would also convert LF inside fields."""
    spark = rows.sparkSession
    header = join_fields(literal_array(rows.columns, "string"))
    fields = [quote_field(named(name).cast("string")) for name in rows.columns]
    record = F.array_join(F.array(*fields), ",", "")
    lines = F.when(index_in_partition() == 0, F.array(header, record)).otherwise(
        F.array(record)
    )
    rows.select(F.explode(lines)).write.option("maxRecordsPerFile", 0).text(
        path, lineSep="\r\n"
    )
    if spark.read.text(path).isEmpty():
        header_df = spark.range(1, numPartitions=1).select(header)
        header_df.write.mode("append").text(path, lineSep="\r\n")
    for name in files.list_names(spark, path):
        if name.endswith(".txt"):
            files.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.csv"
            )
