"""Batch jobs, organized into one package per domain.

The jobs in ``ingest`` take CSV file paths. The *table jobs* in all packages take a SparkSession and
``data_dir``, the directory of input tables, and return a DataFrame. Those that write tables also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job is an independent reference implementation for DuckDB. The tests
compare the two results; see ``labelmill.plans.specifications``.
"""
