"""Tests that stored tables remain consistent when the writing job fails or retries."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from labelmill.errors import OverlappingPathsError
from labelmill.sources import files
from labelmill.sources.parquet import read_parquet, replace_partitions, write_parquet
from labelmill.sources.run_folders import RunFolders
from labelmill.sources.scratch import materialize, scratch_folder, temporary_tables
from labelmill.sources.stores import (
    RETENTION_SETTING,
    BatchTable,
    MergedTable,
    VersionedTable,
)
from tests.comparing import bag
from tests.inputs import list_part_files, make_df


def make_failing_df(spark):
    return spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())


def test_failed_write_preserves_previous_output(spark, out):
    write_parquet(spark.range(3), out)
    with pytest.raises(Exception, match="is not true"):
        write_parquet(make_failing_df(spark), out)
    assert read_parquet(spark, out).count() == 3


def test_overwrite_backs_up_previous_output(spark, out):
    write_parquet(spark.range(3), out)
    assert write_parquet(spark.range(5), out, num_files=1).count() == 5
    assert len(list_part_files(out)) == 1
    (backup_path,) = Path(out).parent.glob(f"{files.REPLACED_FOLDER}/*/out")
    assert read_parquet(spark, str(backup_path)).count() == 3


def test_failed_swap_restores_previous_output(spark, out):
    write_parquet(spark.range(3), out)
    with pytest.raises(Exception, match="nowhere"):
        files.swap_in(spark, f"{out}-nowhere", out)
    assert read_parquet(spark, out).count() == 3


def test_write_without_replace_raises_if_output_exists(spark, out):
    write_parquet(spark.range(3), out)
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(5), out, replace=False)


@pytest.mark.parametrize("output", ["in", "in/", "in/below", ".", "other/../in"])
def test_overlapping_paths_are_rejected(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    files.require_disjoint_paths(spark, f"{tmp_path}/in", f"{tmp_path}/input")
    for input_path in (f"file:{tmp_path}/in", f"{tmp_path}/i?"):
        with pytest.raises(OverlappingPathsError):
            files.require_disjoint_paths(spark, input_path, f"{tmp_path}/{output}")


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a=b"])
def test_invalid_path_components_are_rejected(name):
    with pytest.raises(ValueError):
        files.validate_path_component(name)


def test_replace_partitions_rejects_undeclared_partitions(spark, out):
    with pytest.raises(ValueError, match="day=b"):
        replace_partitions(
            make_df(spark, [("b", 1)], "day string, n int"), out, "day", ["a"]
        )


def test_failed_publish_preserves_previous_version(spark, out):
    table = VersionedTable(spark, out, "id bigint")
    assert table.read().count() == 0
    first_df = table.publish(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.publish(make_failing_df(spark))
    assert table.read().count() == 2

    table.publish(spark.range(5))
    assert (table.versions(), table.read().count(), first_df.count()) == ([0, 1], 5, 2)


def test_versioned_table_retains_last_two_versions(spark, out):
    table = VersionedTable(spark, out, "id bigint")
    for version, num_rows in [(0, 1), (1, 2), (2, 3), (2, 9)]:
        table.publish(spark.range(num_rows), version)
    assert (table.versions(), table.read().count(), table.read(up_to=1).count()) == (
        [1, 2],
        3,
        2,
    )


def test_retention_deletes_only_versions_written_by_same_instance(
    spark, configure, out
):
    configure({RETENTION_SETTING: 2})
    VersionedTable(spark, out, "id bigint").publish(spark.range(1))
    table = VersionedTable(spark, out, "id bigint")
    for _ in range(5):
        table.publish(spark.range(1))
    assert table.versions() == [3, 4, 5]
    assert [path.name for path in Path(out).glob(f"{files.REPLACED_FOLDER}/*/*")] == [
        "version=0"
    ]


def test_batch_append_is_idempotent_and_readable_as_plain_parquet(spark, out):
    table = BatchTable(spark, out, "id bigint")
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    table.append(spark.range(9), table.next_batch())
    table.rewrite(spark.range(1), 1)
    assert bag(spark.read.parquet(out), "batch") == {(0,): 2, (1,): 1}


@pytest.mark.parametrize("fold_every", [1, 3])
def test_merge_is_idempotent_per_batch(spark, out, fold_every):
    def sum_by_name(df):
        return df.groupBy("name").agg(F.sum("n").alias("n"))

    schema = "name string, n bigint"
    table = MergedTable(spark, out, schema, sum_by_name, fold_every)
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 6, 0):
        table.merge(
            make_df(spark, [("all", 1), (f"only {batch_id}", 1)], schema), batch_id
        )
    assert dict(table.read().collect()) == {"all": 7} | {
        f"only {n}": 1 for n in range(7)
    }
    assert not list(Path(out).glob("*=[01]"))


def test_runs_in_same_second_get_unique_timestamps(spark, out):
    timestamps = [RunFolders(spark, out).new_stamp() for _ in range(3)]
    assert timestamps == sorted(set(timestamps))
    assert all(re.fullmatch(r"\d{8}_\d{6}", timestamp) for timestamp in timestamps)


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session).startswith("hdfs:///shared/labelmill/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}))


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    def write_temp_file():
        return materialize(spark.range(1)).inputFiles()[0]

    paths = [write_temp_file()]
    with temporary_tables(spark):
        with pytest.raises(RuntimeError), temporary_tables(spark):
            paths.append(write_temp_file())
            raise RuntimeError
        paths.append(write_temp_file())
        assert [files.exists(spark, path) for path in paths] == [True, False, True]
    assert [files.exists(spark, path) for path in paths] == [True, False, False]
