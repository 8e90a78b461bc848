"""Jobs that read one CSV input, drop rows with a missing key and write the rest.

==========================  ==========  ============================  ==========================
Job                         Key policy  Output                        Output validation
==========================  ==========  ============================  ==========================
``clean_csv``               blank       timestamped CSV, then latest  none
``ingest_to_parquet``       null        one Parquet directory         none
``ingest_and_audit``        null        timestamped Parquet           null keys; warns
``ingest_and_gate``         null        timestamped Parquet           default suite; fails
``GatedFlow``               null        timestamped Parquet           default suite; raises
``ingest_inferring_types``  na          timestamped, typed Parquet    row count; warns
==========================  ==========  ============================  ==========================
"""

from labelmill.plans.ingest.csv_to_csv import clean_csv, preview_csv
from labelmill.plans.ingest.csv_to_parquet import ingest_and_audit, ingest_to_parquet
from labelmill.plans.ingest.gated import GatedFlow, ingest_and_gate
from labelmill.plans.ingest.report import RunReport
from labelmill.plans.ingest.settings import IngestSettings
from labelmill.plans.ingest.typed import ingest_inferring_types

__all__ = [
    "GatedFlow",
    "IngestSettings",
    "RunReport",
    "clean_csv",
    "ingest_and_audit",
    "ingest_and_gate",
    "ingest_inferring_types",
    "ingest_to_parquet",
    "preview_csv",
]
