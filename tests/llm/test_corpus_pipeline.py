"""End-to-end tests for the corpus pipeline. All texts, including toxic terms, are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from labelmill.llm import queries
from labelmill.llm.token_shards import TokenShards
from tests.comparing import assert_meets_specification, bag
from tests.inputs import make_arrow_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, text
from tests.llm.test_token_shards import reference_token_ids
from tests.llm.test_toxicity import LABELS_SCHEMA, make_labelled_texts


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    pq.write_table(
        make_arrow_table(benchmark_items, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, out):
    texts, labels = make_labelled_texts()
    rows_to_drop = [
        (500, f"{text(500, 40)} grumpkin zorvaxa grumpkin", "a"),
        (501, f"{texts[0][1]} once more", "a"),
        (502, f"{text(502, 50)}. {text(503, 20).upper()}", "b"),
    ]
    rows = [(*row, "abc"[row[0] % 3]) for row in texts] + rows_to_drop + EDGE_CASE_ROWS
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, text(503, 20))])
    result_df = corpus_pipeline.run(spark, data_dir, out)

    paths = [f"{data_dir}/documents.parquet"]
    paths += [f"{out}/{name}" for name, _ in corpus_pipeline.STAGES]
    stage_tables = [pq.read_table(path) for path in paths[:-1]]
    assert all(
        table.column_names == stage_tables[0].column_names for table in stage_tables
    )
    id_counts = [Counter(table["doc_id"].to_pylist()) for table in stage_tables]
    toxic_ids = [doc_id for doc_id, is_toxic in labels if is_toxic]
    assert [before - after for before, after in pairwise(id_counts[:4])] == [
        Counter([None, 500, *toxic_ids]),
        Counter([-7, 2, 3, 5, 6, 501]),
        Counter([502]),
    ]
    assert set(id_counts[4]) < set(id_counts[3]) and max(id_counts[4].values()) == 3

    token_counts = [
        len(token_ids) + 1
        for token_ids in reference_token_ids(stage_tables[4]["text"].to_pylist())
    ]
    expected = Counter(zip(stage_tables[4]["doc_id"].to_pylist(), token_counts))
    assert bag(result_df, "doc_id", "n_tokens") == expected
    assert TokenShards(spark, f"{out}/tokens").documents().count() == len(token_counts)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, out
):
    calls = []

    def keep_first_document(spark, docs_df, sf_dir):
        calls.append(sf_dir)
        return docs_df.filter("doc_id = 1")

    def write_shards_then_fail(spark, docs_df, sf_dir):
        corpus_pipeline.write_token_ids(spark, docs_df, sf_dir, out)
        raise InterruptedError

    data_dir = write_corpus(spark, tmp_path, [(1, "a b", "a"), (2, "c", "a")], [], [])
    stages = [("first", keep_first_document), ("token_ids", write_shards_then_fail)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, out)

    stages[-1] = "token_ids", corpus_pipeline.write_token_ids
    resumed_df = corpus_pipeline.run(spark, data_dir, out, resume=True)
    assert (bag(resumed_df, "doc_id", "n_tokens"), len(calls)) == ({(1, 3): 1}, 1)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, out)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_task_output_files_survive_executor_loss(
    spark, small_tables, losing_shuffle_output
):
    assert_meets_specification(spark, queries.archived_pages, small_tables)
