"""Tests comparing the shared operators with brute-force results, including on skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmill.errors import MissingColumnError
from labelmill.functions.keys import KEY_POLICIES, MISSING_TOKENS
from labelmill.operators import cleaning, snapshots
from labelmill.operators.chains import resolve_chains
from labelmill.operators.joins import semi_join_high_match, skew_join
from labelmill.operators.ordering import (
    with_neighbour,
    with_group_row_number,
    with_position,
)
from labelmill.operators.profiling import summarize_typed_columns
from tests.comparing import bag, physical_plan
from tests.inputs import march_datetime, make_df

KEYS = (
    st.none() | st.sampled_from(MISSING_TOKENS) | st.text(" \t\xa0\x1cNAa0", max_size=3)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(keys=st.lists(KEYS, max_size=25))
def test_every_row_is_either_kept_or_dropped(spark, keys):
    df = make_df(spark, [(key,) for key in keys], "key string")
    valid_rows = {}
    for policy in KEY_POLICIES:
        valid_df = cleaning.drop_missing_keys(df, "key", policy)
        valid_rows[policy] = bag(valid_df)
        assert valid_rows[policy] + bag(
            cleaning.select_missing_keys(df, "key", policy)
        ) == bag(df)
        assert (
            bag(cleaning.drop_missing_keys(valid_df, "key", policy))
            == valid_rows[policy]
        )
    assert (
        valid_rows["blank"] <= valid_rows["null"]
        and valid_rows["na"] <= valid_rows["null"]
    )


def test_key_column_name_is_case_sensitive(spark):
    with pytest.raises(MissingColumnError, match="ImageID"):
        cleaning.Cleaning().apply(make_df(spark, [], "imageid string"))


def test_rows_are_counted_before_transforms_and_after_the_filter(spark):
    df = make_df(spark, [("a",), ("a",), ("b",), (None,), (" ",)], "ImageID string")
    transforms = [lambda d: d.distinct(), lambda d: d.fillna("filled")]
    written = []
    counts = cleaning.Cleaning(transforms=transforms).write(
        df, lambda d: written.append(bag(d))
    )
    assert counts.as_dict() == {
        "initial_count": 5,
        "transformed_count": 3,
        "filtered_count": 2,
    }
    assert written == [{("a",): 1, ("b",): 1, ("filled",): 1}]


def test_column_summary_depends_on_data_type(spark):
    df = make_df(
        spark, [(3, True, "9"), (-1, False, None), ()], "n bigint, b boolean, s string"
    )
    assert list(bag(summarize_typed_columns(df))) == [
        ("n", "bigint", 3, 1, -1.0, 3.0, None),
        ("b", "boolean", 3, 1, None, None, 1),
        ("s", "string", 3, 2, None, None, None),
    ]


def make_skewed_df(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 10 != 1, row_id % 200)
    return spark.range(0, 6000, numPartitions=32).select(
        key.alias("key"), F.lit("copy").alias("v")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = make_df(
        spark, [(7, "again"), *((n, "x") for n in range(150))], "key bigint, r string"
    )
    assert bag(skew_join(skewed_df, lookup_df, "key", how, rows_per_slice=50)) == bag(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skew_join_spreads_duplicate_hot_key_rows_across_partitions(spark, as_if_large):
    lookup_df = spark.range(200).toDF("key")
    joined_df = skew_join(make_skewed_df(spark), lookup_df, "key", rows_per_slice=50)
    rows_per_task = bag(
        joined_df.withColumn("task", F.spark_partition_id()).filter("key = 7"), "task"
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_skew_join_broadcasts_only_small_lookup_tables(spark):
    df = make_skewed_df(spark)
    assert "Exchange hash" not in physical_plan(
        skew_join(df, spark.range(200).toDF("key"), "key")
    )
    assert "_slice" in physical_plan(
        skew_join(df, spark.range(10**9).toDF("key"), "key")
    )


def test_high_match_semi_join_avoids_shuffle_with_large_key_set(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    df = make_skewed_df(spark)
    keys_df = spark.range(5, 20_000).toDF("key")
    matched_df = semi_join_high_match(df, keys_df, "key")
    assert "Exchange hash" not in physical_plan(matched_df)
    assert bag(matched_df) == bag(df.filter("key >= 5"))


def test_row_numbers_and_lag_values_are_correct_across_partitions(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab" + "cdefg"), rng.randrange(3), row_id)
        for row_id in range(300)
    ]
    positioned_df = with_position(
        make_df(spark, rows, "g string, t int, id int"), ["g", "t", "id"]
    )
    numbered_df = with_group_row_number(positioned_df, "g", "n")
    result_df = with_neighbour(numbered_df, "g", ["id"], "previous", -1).orderBy(
        "position"
    )

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        ids = [row[2] for row in group]
        expected += zip(ids, range(1, len(ids) + 1), [None, *ids])
    assert (
        list(map(tuple, result_df.select("id", "n", "previous.id").collect()))
        == expected
    )
    assert len(positioned_df.inputFiles()) > 4


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = {node: node + 1 for node in range(300)}
    edges |= {node: 150 for node in range(1000, 1200)}
    edges |= {500: 501, 501: 502, 502: 500, 503: 500, 504: 503, 600: 600}

    def find_terminal_node(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    resolved_df = resolve_chains(
        make_df(spark, list(edges.items()), "a int, b int"), "a", "b"
    )
    assert bag(resolved_df) == Counter(
        (node, *find_terminal_node(node)) for node in edges
    )


def make_single_dataset_runs(spark, num_runs):
    runs = [(run_id, 1, march_datetime(3, 0, 0, run_id)) for run_id in range(num_runs)]
    return make_df(
        spark, runs, "run_id bigint, dataset_id bigint, started_at timestamp_ntz"
    )


def test_group_identical_runs_handles_hash_collisions(spark):
    def hash_with_collision(columns, seed):
        return F.lit(0) if seed == 0 else snapshots.row_hash(columns, seed)

    values_by_run = {0: "aab", 1: "abb", 2: "aba", 3: "ccc"}
    rows = [
        (run_id, value) for run_id, values in values_by_run.items() for value in values
    ]
    groups_df = snapshots.group_identical_runs(
        make_single_dataset_runs(spark, 4),
        make_df(spark, rows, "stored_rows"),
        hash_with_collision,
    )
    assert bag(groups_df) == {(0, 0, 3): 1, (2, 0, 3): 1}


@pytest.mark.parametrize("runs_per_block", [1, 4])
def test_presence_intervals_are_merged_across_run_blocks(spark, runs_per_block):
    presence = {
        "always": "x" * 14,
        "gaps": "xx.xxxxxx.x..x",
        "early": "xxx...........",
        "no": ".",
    }
    rows = [
        (n, name)
        for name, mask in presence.items()
        for n, m in enumerate(mask)
        if m == "x"
    ]
    intervals_df = snapshots.find_presence_intervals(
        make_single_dataset_runs(spark, 14),
        make_df(spark, rows * 2, "stored_rows"),
        runs_per_block,
    )
    assert bag(intervals_df.drop("dataset_id", "label_name", "confidence")) == Counter(
        [
            ("always", 0, 13, 14, True),
            ("gaps", 0, 1, 2, False),
            ("gaps", 3, 8, 6, False),
            ("gaps", 10, 10, 1, False),
            ("gaps", 13, 13, 1, True),
            ("early", 0, 2, 3, False),
        ]
    )
