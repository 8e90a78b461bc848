"""Size-limited samples of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.documents import select_id_and_text
from labelmill.sources.scratch import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_docs`` documents.

    Sampling depends only on the ids. The sampled labels are broadcast to avoid shuffling the texts.
    Null labels and labels without a matching document are ignored. If a document has multiple
    labels, a positive label takes precedence.
    """
    texts = select_id_and_text(docs)
    doc_labels = materialize(
        labels.select(
            F.col("doc_id").cast("bigint"),
            F.col(label_col).cast("boolean").alias("label"),
        )
        .filter(F.isnotnull("label"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    n_labelled = doc_labels.count()
    if n_labelled > max_docs:
        # Pre-filter to about twice the sample size, because the limit runs in a single task.
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_labelled))
        doc_labels = materialize(
            doc_labels.filter(bucket < 2 * max_docs)
            .orderBy(bucket, "doc_id")
            .limit(max_docs)
        )
    return texts.join(F.broadcast(doc_labels), "doc_id")
