"""Pipeline that converts raw documents into token shards for training.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--resume]

Every stage takes the Spark session, the previous stage's output, and the input table directory.
Each result is checkpointed to Parquet, so executor loss never recomputes an earlier stage and an
interrupted run can be resumed. A stage's temporary tables are deleted when it finishes.

All stages except the last preserve their input columns and values, regardless of column names.
Each stage drops rows with a null ``doc_id``, treats null text as empty, processes texts of any
length without truncation, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.literals import named
from labelmill.llm.decontamination import flag_contaminated
from labelmill.llm.documents import join_by_id, deduplicate_by_id
from labelmill.llm.mixing import mix_sources, repeat_documents
from labelmill.llm.near_dedup import near_duplicate_classes
from labelmill.llm.queries import (
    TOXICITY_THRESHOLD,
    cycled_weights,
    store_token_ids,
    train_toxicity_model,
)
from labelmill.llm.toxicity import remove_toxic
from labelmill.session import SMALL_ARROW_BATCHES, build_session, configured
from labelmill.sources import files
from labelmill.sources.parquet import read_parquet, write_parquet
from labelmill.sources.scratch import output_folder, temporary_tables
from labelmill.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows with the same id are scored independently.

    Scoring is lazy and runs when the result is written, so the small Arrow batch settings are left
    on the session.
    """
    for key, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, value)
    model = train_toxicity_model(docs, load_table(spark, sf_dir, "labels"))
    return remove_toxic(docs, model, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the minimum id, with that id's maximum text."""
    deduped_docs = deduplicate_by_id(docs)
    with configured(spark, SMALL_ARROW_BATCHES):
        return _exclude_documents(
            deduped_docs, near_duplicate_classes(deduped_docs).filter("NOT kept")
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id, then drop documents that contain a benchmark item."""
    deduped_docs = deduplicate_by_id(docs)
    flagged_docs = flag_contaminated(
        deduped_docs, load_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(deduped_docs, flagged_docs.filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting zero to three identical rows per id."""
    return repeat_documents(docs, mix_sources(docs, cycled_weights))


def write_token_ids(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Write all rows, including duplicates, to token shards, then read back and summarize each."""
    return store_token_ids(docs, output_dir, resume=resume)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Writes one table per stage to ``output_dir``, with the shards under ``tokens``. Each output is
    published only once complete. An existing output is an error unless ``resume`` is set, in which
    case it is assumed to come from an interrupted run on the same input and its stage is skipped.
    """
    output_root = output_folder(spark, output_dir)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        options = (
            {"output_dir": output_root, "resume": resume}
            if stage is write_token_ids
            else {}
        )
        if resume and files.exists(spark, path):
            docs = read_parquet(spark, path)
            continue
        with configured(spark, SMALL_ARROW_BATCHES), temporary_tables(spark):
            docs = write_parquet(
                stage(spark, docs, sf_dir, **options), path, replace=False
            )
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    remaining_docs = join_by_id(
        docs.filter(F.isnotnull("doc_id")), excluded_docs.select("doc_id"), "anti"
    )
    return remaining_docs.select(*map(named, docs.columns))


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets each stage's table and the shards")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are complete"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir, resume=args.resume)


if __name__ == "__main__":
    main()
