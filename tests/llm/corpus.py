"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.inputs import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "count",
    "size",
    "score",
    "kept",
    "node",
    "words",
    "lines",
    "digest",
    "pattern",
    "label",
    "row",
    "rows",
    "rank",
    "start",
    "copies",
    "range_no",
    "edits",
    "_slice",
    "a.b",
)


def generate_words(seed: int, length: int) -> list[str]:
    """Sample words from a vocabulary of a few thousand, so that no two seeds share a shingle."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiouä"]
    return ["".join(rng.choices(syllables, k=2)) for _ in range(length)]


def text(seed: int, length: int) -> str:
    """Return the output of ``generate_words`` joined with spaces."""
    return " ".join(generate_words(seed, length))


LONG_TEXT = "\n".join(text(seed, 12) for seed in range(10_000, 22_000))

# Nulls in every column, empty, blank and very long texts, ties, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (None, "no id", "a"),
    (1, None, None),
    (2, "", "a"),
    (3, " \n\t", "a"),
    (4, LONG_TEXT, "b"),
    (5, "the same words", "b"),
    (5, "the same words", "b"),
    (6, "the same words", None),
    (-7, "one id with two texts", "a"),
    (-7, "another text", "a"),
]
EDGE_CASE_TEXTS = [
    (doc_id, content or "")
    for doc_id, content, _ in EDGE_CASE_ROWS
    if doc_id is not None
]
EDGE_CASE_DOCUMENTS = dict(sorted(EDGE_CASE_TEXTS))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names. Operators should ignore them."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a ``DOCUMENTS_SCHEMA`` DataFrame coalesced to two partitions, plus clashing columns."""
    return with_clashing_columns(
        make_df(spark, list(rows), DOCUMENTS_SCHEMA).coalesce(2)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
