"""Queries that run the operators with production settings on the full tables in a data directory.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.decontamination import flag_contaminated
from labelmill.llm.exact_dedup import DigestIndex, find_exact_duplicates
from labelmill.llm.importance import resample_by_importance
from labelmill.llm.labelled import sample_labelled_documents
from labelmill.llm.line_dedup import remove_repeated_lines
from labelmill.llm.mixing import mix_sources
from labelmill.llm.near_dedup import near_duplicate_classes
from labelmill.llm.quota_flow import Source
from labelmill.llm.token_shards import TokenShards, write_token_shards
from labelmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from labelmill.llm.warc import read_warc, write_warc
from labelmill.sources import files
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table

END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_TARGET_DOCUMENTS = 200_000


def tokenized_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and read back per-document metadata."""
    return store_token_ids(load_table(spark, data_dir, "documents"), output_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep per class."""
    return near_duplicate_classes(load_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and match locations."""
    docs = load_table(spark, data_dir, "documents")
    return flag_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``warc`` and read back per-page metadata."""
    path = f"{output_folder(spark, output_dir)}/warc"
    write_warc(load_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    return predict_toxicity(docs, load_table(spark, data_dir, "labels"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from all documents, keeping the first occurrence."""
    deduped = remove_repeated_lines(load_table(spark, data_dir, "documents"))
    return deduped.withColumn("n_cuts", F.size("removed_spans").cast("bigint")).drop(
        "removed_spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    mix = mix_sources(load_table(spark, data_dir, "documents"), cycled_weights)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the largest ``doc_id`` with identical text, which is the one to keep.

    Larger IDs take precedence, so those at or above the mean ID are treated as history and indexed
    under ``digest_index``. All documents are looked up in the index; unmatched texts are grouped
    separately.
    """
    docs = load_table(spark, data_dir, "documents")
    mean_doc_id = docs.agg(F.avg("doc_id").try_cast("bigint")).first()[0] or 0
    history = docs.filter(F.col("doc_id") >= mean_doc_id)
    index = DigestIndex(
        history, f"{output_folder(spark, output_dir)}/digest_index"
    ).build()
    return find_exact_duplicates(docs, index).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply importance resampling with the documents labelled high quality as the target.

    The sampling fraction equals the fraction of high-quality labels. The target model is trained on
    at most ``MAX_TARGET_DOCUMENTS`` documents. If there are no labels, all documents are kept.
    """
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    target = sample_labelled_documents(
        docs, labels.filter("quality = 1"), "quality", MAX_TARGET_DOCUMENTS
    )
    sample_fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return resample_by_importance(docs, target, sample_fraction)


def store_token_ids(
    docs: DataFrame, output_dir: str | None = None, *, resume: bool = False
) -> DataFrame:
    """Write token shards under ``tokens`` and read back each document's position and checksum.

    With ``resume``, skip the write if a previous attempt already committed the shards.
    """
    spark = docs.sparkSession
    path = f"{output_folder(spark, output_dir)}/tokens"
    if not (resume and files.exists(spark, path)):
        write_token_shards(docs, path, end_id=END_OF_DOCUMENT_ID)
    stored_docs = TokenShards(spark, path).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on three quarters of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model trained on the labels that are not ``held_out``."""
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def cycled_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through ``SOURCE_WEIGHTS``."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
