"""Test exact deduplication with and without historical documents. All texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.llm import queries
from labelmill.llm.exact_dedup import DigestIndex, find_exact_duplicates, sha256
from labelmill.llm.perfect_hash import PerfectHash
from tests.comparing import assert_meets_specification
from tests.inputs import generate_edge_case_tables, write_tables
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, collect_by_doc_id, documents


def collect_outcomes(df):
    return {
        doc_id: (row.keep_id, row.group_size, row.in_history)
        for doc_id, row in collect_by_doc_id(df).items()
    }


@pytest.mark.parametrize("count", [1, 2, 257, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(2 * count, 4), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert 8 * len(perfect_hash.bits) <= 4 * count + 32


def test_history_takes_precedence_and_new_texts_are_grouped_separately(spark, out):
    history_df = documents(spark, [(1, "old"), (2, "old"), (3, "gone")])
    DigestIndex(history_df, out).build(shard_digests=1)
    incoming_df = documents(
        spark, enumerate(["old", "old", "new", "new", "Old", "gone"], 10)
    )
    assert collect_outcomes(
        find_exact_duplicates(
            incoming_df, DigestIndex(history_df.filter("doc_id < 3"), out)
        )
    ) == {
        10: (2, 2, True),
        11: (2, 2, True),
        12: (13, 2, False),
        13: (13, 2, False),
        14: (14, 1, False),
        15: (15, 1, False),
    }


def test_extending_index_does_not_read_historical_texts(spark, out):
    history_df = documents(spark, [(1, "old"), (2, None)])
    DigestIndex(history_df, f"{out}/a").build()
    unreadable_df = history_df.withColumn("text", F.raise_error("The history was read"))
    added_df = documents(
        spark, [(None, "no id"), (5, "old"), (6, "new"), (7, "new"), (7, "new")]
    )
    DigestIndex(unreadable_df, f"{out}/a").extended(added_df, f"{out}/b")

    index = DigestIndex(history_df.union(added_df), f"{out}/b").extended(
        documents(spark, []), f"{out}/c"
    )
    incoming_df = documents(spark, enumerate(["old", "", "new", "no id"], 10))
    assert collect_outcomes(find_exact_duplicates(incoming_df, index)) == {
        10: (1, 1, True),
        11: (2, 1, True),
        12: (7, 1, True),
        13: (13, 1, False),
    }


def test_hash_collisions_do_not_drop_distinct_texts(spark, out):
    def hash_first_char(content):
        return sha256(F.left(content, F.lit(1)))

    index = DigestIndex(documents(spark, [(1, "ab")]), out, hash_first_char).build()
    incoming_df = documents(spark, enumerate(["ab", "ax", "ax", "bx", "by", "by"], 10))
    assert collect_outcomes(find_exact_duplicates(incoming_df, index)) == {
        10: (1, 1, True),
        11: (12, 2, False),
        12: (12, 2, False),
        13: (13, 1, False),
        14: (15, 2, False),
        15: (15, 2, False),
    }


def test_edge_case_rows_with_empty_history(spark, out):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT), (9, f"{LONG_TEXT}.")])
    rows_by_id = collect_by_doc_id(
        find_exact_duplicates(docs_df, DigestIndex(documents(spark, []), out).build())
    )
    expected = {-7: -7, 1: 2, 2: 2, 3: 3, 4: 8, 5: 6, 6: 6, 8: 8, 9: 9}
    assert {doc_id: row.keep_id for doc_id, row in rows_by_id.items()} == expected


@pytest.mark.parametrize(
    "rows", [[], [*generate_edge_case_tables()["documents"], (-5, None)]]
)
def test_edge_case_and_empty_tables_with_shuffle_joins(
    spark, tmp_path, configure, rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    data_dir = write_tables(tmp_path, documents=rows)
    assert_meets_specification(spark, queries.exact_duplicates, data_dir)


def test_sample_documents_meet_specification(spark, small_tables):
    assert_meets_specification(spark, queries.exact_duplicates, small_tables)
