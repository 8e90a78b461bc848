"""Ingest, clean and validate delivered label files with Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers, writers and persisted tables. The jobs built from them are in
``plans`` (batch) and ``streaming``.
"""

__version__ = "0.1.0"
