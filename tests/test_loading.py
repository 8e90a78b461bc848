"""Tests for multi-step table loads and the outputs written by the cleaning jobs."""

from __future__ import annotations

import json
from itertools import permutations
from pathlib import Path

from labelmill.operators import rules
from labelmill.plans import cleaning, loading
from tests.comparing import bag
from tests.inputs import march_datetime, make_df, key, write_tables


def test_interrupted_load_resumes_with_new_deliveries(spark, out):
    rows = [(1, 5, "a"), (2, 3, "b"), (3, 3, " "), (4, 9, "c"), (5, 7, "d")]
    labels_df = make_df(spark, rows, "label_rows")

    def make_deliveries(*ids):
        return make_df(
            spark, [(n, "feed", march_datetime(3)) for n in ids], "deliveries"
        )

    load = loading.IncrementalLoad(spark, out)
    load.run(labels_df, make_deliveries(5))
    load.write_rows(labels_df, make_deliveries(5, 3))
    assert bag(load.read(), "image_id") == {("a",): 1}

    restarted_load = loading.IncrementalLoad(spark, out)
    report = restarted_load.run(labels_df, make_deliveries(5, 3, 9, 1))
    assert list(report.values()) == [3, 3, 2, 1, 3]
    assert (
        restarted_load.run(labels_df, make_deliveries(5, 3, 9, 1))["new_deliveries"]
        == 0
    )
    assert bag(spark.read.parquet(f"{out}/loaded_labels"), "image_id") == {
        (k,): 1 for k in "abc"
    }


def test_backfill_overwrites_only_target_partitions_and_drops_empty_ones(
    spark, tmp_path, out
):
    tables = write_tables(
        tmp_path / "tables",
        deliveries=[(day, "feed", march_datetime(day, 23)) for day in (9, 10, 16, 17)],
        label_rows=[
            (1, 9, " "),
            (2, 10, " "),
            (3, 16, " "),
            (4, 16, "k"),
            (5, 17, " "),
        ],
    )

    def get_other_partition_mtimes():
        paths = Path(out, "daily_labels").glob("received_day=2025-03-?[79]/part-*")
        return {path: path.stat().st_mtime_ns for path in paths}

    first_result = bag(loading.backfill_daily_partitions(spark, tables, out))
    mtimes_before = get_other_partition_mtimes()
    assert first_result == {
        (march_datetime(9).date(), 1, 1): 1,
        (march_datetime(16).date(), 1, 0): 1,
        (march_datetime(17).date(), 1, 1): 1,
    }
    assert bag(loading.backfill_daily_partitions(spark, tables, out)) == first_result
    assert len(mtimes_before) == 2 and get_other_partition_mtimes() == mtimes_before


def test_merge_is_order_independent_and_idempotent(spark, out):
    batches = [
        [
            (1, 1, "k", "l", "old", march_datetime(3)),
            (2, 1, "k", "other", "only", None),
        ],
        [
            (3, 1, "k", "l", "tied", march_datetime(5)),
            (9, 1, "k", "l", "undated", None),
        ],
        [
            (4, 1, "k", "l", None, march_datetime(5)),
            (5, 1, " ", "l", "keyless", march_datetime(9)),
        ],
    ]
    for index, batch_order in enumerate(list(permutations(batches))[::2]):
        table = loading.CurrentLabels(spark, f"{out}/{index}", fold_every=index + 1)
        for rows in (*batch_order, batch_order[0]):
            table.merge(make_df(spark, rows, "label_rows"))
        assert bag(table.read(), "label_name", "row_id") == {
            ("l", 4): 1,
            ("other", 2): 1,
        }


def test_quality_gate_publishes_passing_deliveries_and_reports_failed_rules(
    spark, tmp_path, out
):
    tables = write_tables(
        tmp_path / "tables",
        deliveries=[(n, "feed", march_datetime(3)) for n in (1, 2, 3)],
        label_rows=[
            (1, 1, "a", "l"),
            (2, 1, None, None),
            (3, 2, "b", None),
            (4, 8, "c", "l"),
        ],
    )
    extra_rules = rules.not_null("LabelName"), rules.not_null("Confidence", "warn")
    loading.gate_deliveries(spark, tables, out, suite=rules.DEFAULT_SUITE + extra_rules)

    assert bag(spark.read.parquet(f"{out}/gated_labels"), "row_id") == {(1,): 1}
    verdicts = (
        spark.read.parquet(f"{out}/delivery_verdicts").orderBy("delivery_id").collect()
    )
    assert [
        (v.passed, [rule.column_name for rule in v.failed_rules]) for v in verdicts
    ] == [
        (True, ["Confidence"]),
        (False, ["LabelName", "Confidence"]),
        (False, [""]),
    ]


def test_cleaning_accepts_custom_transforms_and_writes_report(spark, tmp_path, out):
    rows = [
        (1, 1, f" {key(10).upper()}\xa0", "l", "0.5"),
        (2, 1, "short"),
        (3, 1, None),
    ]
    tables = write_tables(tmp_path / "tables", label_rows=rows)
    assert bag(cleaning.clean_with_transforms(spark, tables, out)) == {
        (1, key(10), "l", 0.5): 1
    }
    report = json.loads(Path(out, "transformed_labels_report.json").read_text())
    assert report["statistics"] == {
        "initial_count": 3,
        "transformed_count": 1,
        "filtered_count": 2,
    }

    fill_nulls = [lambda df: df.fillna("x")]
    assert (
        cleaning.clean_with_transforms(
            spark, tables, out, transforms=fill_nulls
        ).count()
        == 3
    )


def test_retired_labels_resolve_only_to_active_successors(spark, tmp_path, out):
    codes = [
        ("old", None, "new"),
        ("new",),
        ("lost", None, "nowhere"),
        ("loop", None, "loop"),
    ]
    labels = ["old", "new", "lost", "loop", None]
    rows = [(n, 1, "k", label) for n, label in enumerate(labels)]
    cleaning.resolve_retired_labels(
        spark,
        write_tables(tmp_path / "tables", label_codes=codes, label_rows=rows),
        out,
    )
    resolved_rows = (
        spark.read.parquet(f"{out}/resolved_labels").orderBy("row_id").collect()
    )
    assert [row.label_name for row in resolved_rows] == [
        "new",
        "new",
        "lost",
        "loop",
        None,
    ]
