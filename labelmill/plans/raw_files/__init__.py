"""Jobs for the raw CSV files in ``csv_files`` and ``csv_records``, each with its own header.

An invalid file never blocks the others: it is reported and can be replayed or repaired later.
"""

from labelmill.plans.raw_files.headers import check_file_headers, header_drift
from labelmill.plans.raw_files.inspection import (
    file_previews,
    file_run_statistics,
    infer_file_column_types,
    parse_csv_fields,
)
from labelmill.plans.raw_files.landing import Landing, land_csv_files
from labelmill.plans.raw_files.loading import (
    clean_delivered_files,
    combine_files_by_name,
    quarantine_csv_records,
    replay_rejected_files,
)
from labelmill.plans.raw_files.repair import repair_malformed_records
from labelmill.plans.raw_files.uploads import publish_cleaned_uploads

__all__ = [
    "Landing",
    "check_file_headers",
    "clean_delivered_files",
    "combine_files_by_name",
    "file_previews",
    "file_run_statistics",
    "header_drift",
    "infer_file_column_types",
    "land_csv_files",
    "parse_csv_fields",
    "publish_cleaned_uploads",
    "quarantine_csv_records",
    "repair_malformed_records",
    "replay_rejected_files",
]
