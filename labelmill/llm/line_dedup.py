"""Cut the runs of lines that occurred earlier in the corpus, with built-in functions only.

Only hashes of windows of lines are grouped. The texts are shuffled once, to meet their cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.llm.documents import distinct_documents
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize

_PADDING = " \t\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Each document's ``text`` without the windows of lines that came before, anywhere.

    Every ``window_lines`` consecutive lines are a window. Of equal windows only the first stays, in
    order of ``doc_id`` and then of line; all lines that a later one covers go. Lines end at LF and
    are compared without the spaces, tabs and CR around them. A window of blank lines isn't
    compared, and one that overlaps the first of its kind leaves that one whole. The result also has
    ``n_lines``, ``removed_lines``, and ``removed_spans``: the merged ranges of lines, each from
    ``start`` (from 0) to just before ``stop``.

    A null text is empty, and a text of fewer lines than a window stays as it is. Very long texts
    are processed whole. Rows that share a ``doc_id`` are one document with the greatest of their
    texts. Rows with a null ``doc_id`` are left out, other columns are ignored, and an empty table
    gives an empty one.
    """
    texts = distinct_documents(docs)
    windows = materialize(_hashed_windows(texts, window_lines))
    cuts = _merge_spans(_duplicate_window_ranges(windows, window_lines))
    cut = texts.join(cuts.hint("merge"), "doc_id", "left").withColumns(
        {"lines": F.split("text", "\n"), "spans": F.coalesce("spans", F.array())}
    )

    lines, spans = F.col("lines"), F.col("spans")
    kept = F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], F.size(lines)),
        lambda start, stop: F.slice(lines, start + 1, stop - start),
    )
    removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["stop"] - span["start"]
    )
    return cut.select(
        "doc_id",
        F.array_join(F.flatten(kept), "\n").alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        removed.cast("bigint").alias("removed_lines"),
        spans.alias("removed_spans"),
    )


def _hashed_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """The first ``line`` of every window, with 128 bits of hash as ``window``."""
    count = F.size("lines") - window_lines + 1
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    lines = [
        F.btrim(F.get("lines", F.col("line") + shift), F.lit(_PADDING))
        for shift in range(window_lines)
    ]
    content = F.col("content")
    window = F.struct(
        F.xxhash64(content).alias("low"), F.xxhash64(F.lit(1), content).alias("high")
    )
    return (
        texts.select("doc_id", F.split("text", "\n").alias("lines"))
        .withColumn("line", F.explode(starts))
        .withColumn("content", F.concat_ws("\n", *lines))
        .filter(F.octet_length(content) >= window_lines)
        .select("doc_id", "line", window.alias("window"))
    )


def _duplicate_window_ranges(windows: DataFrame, window_lines: int) -> DataFrame:
    """The lines from ``start`` to ``stop`` that each repeat of a window covers."""
    repeated = materialize(
        windows.groupBy("window")
        .agg(
            F.min(F.struct("doc_id", "line")).alias("first"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") > 1)
    )
    after_first = F.when(
        F.col("doc_id") == F.col("first.doc_id"), F.col("first.line") + window_lines
    )
    return (
        skew_join(
            windows,
            repeated.drop("count"),
            "window",
            key_counts=repeated,
            broadcast=False,
        )
        .select(
            "doc_id",
            F.greatest("line", after_first).alias("start"),
            (F.col("line") + window_lines).alias("stop"),
        )
        .filter(F.col("start") < F.col("stop"))
    )


def _merge_spans(covered: DataFrame) -> DataFrame:
    """Per document, the ascending ``spans`` that its overlapping or adjacent ranges merge into."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        covered.withColumn("after_gap", F.col("start") > reached)
        .withColumn("span_no", F.count_if("after_gap").over(in_order))
        .groupBy("doc_id", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
