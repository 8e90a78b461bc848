"""Test streaming jobs against brute-force results, with restarts and crashes after each write."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import timedelta
from itertools import count, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from labelmill import streaming
from labelmill.sources import files
from labelmill.sources.tables import SCHEMAS
from labelmill.streaming.job import StreamingJob
from tests.comparing import bag
from tests.inputs import (
    HEADER,
    MANY_BLOCKS_SETTINGS,
    make_arrow_table,
    march_datetime,
    generate_edge_case_tables,
    make_df,
    write_text,
)
from tests.measuring import max_shuffle_read_bytes, peak_memory, recorded_tasks

TABLES = generate_edge_case_tables()
DELIVERIES = {delivery[0]: delivery for delivery in TABLES["deliveries"]}


def has_key(image_id):
    return bool(image_id and image_id.strip())


@pytest.fixture(params=["restarted", "crashing"])
def run(request, monkeypatch):
    """Run a job until it catches up. In "crashing" mode, fail after every completed write."""
    original_move, crashed_paths = files.move, []

    def move_and_crash(spark, source, target):
        original_move(spark, source, target)
        if files.REPLACED_FOLDER not in target and target not in crashed_paths:
            crashed_paths.append(target)
            raise RuntimeError("simulated crash")

    if request.param == "crashing":
        monkeypatch.setattr(files, "move", move_and_crash)

    def run_with_retries(start_query):
        for attempt in count():
            try:
                return start_query().awaitTermination()
            except StreamingQueryException as error:
                assert "simulated crash" in str(error) and attempt < 5

    yield run_with_retries
    assert bool(crashed_paths) == (request.param == "crashing")


@pytest.fixture
def replay(spark, tmp_path, out, run, monkeypatch):
    """Write randomly ordered input in batches, run the job after each, and return its result."""
    monkeypatch.setattr(StreamingJob, "batches_per_fold", 2)

    def replay_batches(job_cls, tables, *static_dfs, num_batches=3):
        rng = random.Random(4)
        shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
        for batch_index in range(num_batches):
            for name, rows in shuffled.items():
                (tmp_path / name).mkdir(exist_ok=True)
                batch_table = make_arrow_table(
                    rows[batch_index::num_batches], SCHEMAS[name]
                )
                pq.write_table(
                    batch_table, path := tmp_path / name / f"{batch_index}.parquet"
                )
                # Give later batches older modification times to simulate a backfill.
                os.utime(path, (0, march_datetime(30 - 10 * batch_index).timestamp()))
            streams = [
                streaming.stream_table(spark, tmp_path / name, name) for name in tables
            ]
            run(lambda: job_cls(spark, out, partitions=2).start(*streams, *static_dfs))
        return bag(job_cls(spark, out).read())

    return replay_batches


def test_clean_labels(spark, tmp_path, out, run):
    header = "row_id,image_id,label_name,confidence"
    contents = [
        f'{header}\n1, k ,"a\r\n""b""",\n2, ,l,1\n',
        f'{header}\r\n3,NA,"l\r\n"x,1\r\n',
    ]
    for file_index, content in enumerate(contents):
        write_text(tmp_path / "landing" / f"{file_index}.csv", content)
        stream = streaming.stream_csv(spark, tmp_path / "landing")
        run(lambda: streaming.CleanLabels(spark, out).start(stream))

    job = streaming.CleanLabels(spark, out)
    assert bag(job.read()) == {
        (1, " k ", 'a\r\n"b"', None): 1,
        (3, "NA", "l\r\nx", "1"): 1,
    }
    assert bag(job.batch_reports()) == {(0, 2, 1, 1): 1, (1, 1, 1, 0): 1}


def test_unclosed_quote_does_not_cause_shuffle_skew(spark, configure, tmp_path, out):
    configure(MANY_BLOCKS_SETTINGS)
    rng = random.Random(2)
    header = "row_id,image_id,label_name,confidence\n"
    # The rows and the unclosed quote are synthetic test data.
    rows = "".join(
        f"{row_id},{rng.randbytes(32).hex()},l,1\n" for row_id in range(2, 5000)
    )
    write_text(
        malformed_path := tmp_path / "landing" / "bad.csv", f'{header}1,"k,l,1\n{rows}'
    )
    write_text(tmp_path / "landing" / "sound.csv", f"{header}0,k,l,1\n")
    job = streaming.CleanLabels(spark, out)
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        job.start(streaming.stream_csv(spark, tmp_path / "landing")).awaitTermination()

    assert bag(job.read()) == {(0, "k", "l", "1"): 1}
    assert bag(job.refused_files()) == {
        (0, f"file:{malformed_path}", "unclosed_quote"): 1
    }
    assert max_shuffle_read_bytes(tasks) < len(rows) / 20


def test_malformed_files_do_not_block_the_stream(spark, tmp_path, out, any_division):
    header = b"row_id,image_id,label_name,confidence\n"
    contents = {
        "sound": header
        + b"".join(b'%d,k,"a\r\nb",1\r' % row_id for row_id in range(30)),
        "other_header": header.upper() + b"50,k,l,1\n",
        "undecodable": header + b"51,caf\xe9,l,1\n",
        "unclosed_quote": header + b'52,"k,l,1\n53,k,l,1\n',
    }
    (landing := tmp_path / "landing").mkdir()
    for name, content in contents.items():
        (landing / name).write_bytes(content)
    job = streaming.CleanLabels(spark, out)
    job.start(streaming.stream_csv(spark, landing)).awaitTermination()

    assert bag(job.read()) == {(row_id, "k", "a\r\nb", "1"): 1 for row_id in range(30)}
    rejected = {
        (0, f"file:{landing / name}", name): 1 for name in contents if name != "sound"
    }
    assert bag(job.refused_files()) == rejected

    (landing / "alone in its batch").write_bytes(b"other\n")
    job.start(streaming.stream_csv(spark, landing)).awaitTermination()
    assert (1, 0, 0, 0) in bag(job.batch_reports())


def test_route_records(spark, out, replay):
    headers = [
        (1, "feed", march_datetime(3), HEADER),
        (2, "feed", march_datetime(3), "a,ImageID"),
        (3, "feed", march_datetime(3)),
    ]
    records = [
        (1, 1, '" k",l'),
        (2, 2, "l,k"),
        (3, 2, "short"),
        (4, 1, ""),
        (5, 3, "k"),
    ]
    records.append((6, 9, "unlisted"))
    csv_files_df = make_df(spark, headers, "csv_files")
    actual = replay(streaming.RouteRecords, {"csv_records": records}, csv_files_df)

    clean = [(1, 1, "clean", " k"), (2, 2, "clean", "k")]
    assert actual == Counter(
        clean + [(*record[:2], "quarantine", None) for record in records[2:]]
    )
    assert bag(streaming.RouteRecords(spark, out).quarantine.read()) == Counter(
        records[2:]
    )


def test_removes_duplicates(replay):
    rows = TABLES["label_rows"]
    distinct = {row[2:5] for row in rows if has_key(row[2])}
    assert replay(streaming.DropRepeats, {"label_rows": rows * 2}) == Counter(distinct)


def test_deduplication_does_not_buffer_or_shuffle_entire_batch(spark, tmp_path, out):
    distinct = [
        (f"k{n}", "l", confidence) for n in range(5_000) for confidence in (None, "")
    ]
    rows = [
        (n, 1, *values) for n, values in enumerate(distinct + distinct[:1] * 50_000)
    ]
    (landing := tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["label_rows"]), landing / "rows.parquet"
    )
    job = streaming.DropRepeats(spark, out, partitions=2)
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        job.start(
            streaming.stream_table(spark, landing, "label_rows")
        ).awaitTermination()

    assert bag(job.read()) == Counter(distinct)
    assert peak_memory(tasks) < 2**16
    num_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert num_shuffled < len(distinct) + 100


def test_hourly_statistics(spark, replay):
    key_flags_by_hour = {}
    for _, delivery_id, image_id, _, _, exported_at in TABLES["label_rows"]:
        if exported_at and delivery_id in DELIVERIES:
            hour = exported_at.replace(minute=0, second=0, microsecond=0)
            key_flags_by_hour.setdefault((DELIVERIES[delivery_id][1], hour), []).append(
                has_key(image_id)
            )

    deliveries_df = make_df(spark, TABLES["deliveries"], "deliveries")
    actual = replay(
        streaming.HourlyStatistics, {"label_rows": TABLES["label_rows"]}, deliveries_df
    )
    assert actual == Counter(
        (*feed_hour, len(flags), flags.count(True), flags.count(False))
        for feed_hour, flags in key_flags_by_hour.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_hourly_aggregation_memory_does_not_grow_with_row_count(
    spark, tmp_path, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    hours = [march_datetime(3) + timedelta(hours=n) for n in range(500)]
    deliveries_table = make_arrow_table(
        [(n, "feed", march_datetime(5)) for n in range(400)], SCHEMAS["deliveries"]
    )
    pq.write_table(deliveries_table, tmp_path / "deliveries.parquet")
    deliveries_df = spark.read.parquet(str(tmp_path / "deliveries.parquet"))
    memory_peaks = []
    for num_deliveries in (2, 400):
        values = product(range(num_deliveries), hours, ("k", "k", " "))
        rows = [
            (n, delivery_id, key, None, None, hour)
            for n, (delivery_id, hour, key) in enumerate(values)
        ]
        (landing := tmp_path / str(num_deliveries) / "landing").mkdir(parents=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["label_rows"]), landing / "all.parquet"
        )
        stream = streaming.stream_table(spark, landing, "label_rows")
        job = streaming.HourlyStatistics(
            spark, str(landing.with_name("out")), partitions=2
        )
        with recorded_tasks(spark, landing.with_name("log")) as tasks:
            job.start(stream, deliveries_df).awaitTermination()
        assert bag(job.read()) == {
            ("feed", hour, 3 * num_deliveries, 2 * num_deliveries, num_deliveries): 1
            for hour in hours
        }
        memory_peaks.append(peak_memory(tasks))
    assert memory_peaks[1] - memory_peaks[0] < 2**19


def test_null_key_alerts(replay):
    rows = TABLES["stored_rows"] + [(run_id, "k") for run_id in range(66)]
    row_counts = Counter(r[0] for r in rows)
    null_counts = Counter(r[0] for r in rows if r[1] is None)
    actual = replay(streaming.NullKeyAlerts, {"stored_rows": rows})
    assert actual == Counter(
        (run_id, row_counts[run_id], n) for run_id, n in null_counts.items()
    )


def test_latest_pointers(replay):
    successful_runs = sorted(
        (run[2], run[0], run[1]) for run in TABLES["run_log"] if run[3] == 0
    )
    latest = {
        dataset: (run_id, f"{ts:%Y%m%d_%H%M%S}")
        for ts, run_id, dataset in successful_runs
    }
    actual = replay(streaming.LatestPointers, {"run_log": TABLES["run_log"]})
    assert actual == Counter((dataset, *pointer) for dataset, pointer in latest.items())


def test_late_rows(replay):
    max_delay = timedelta(days=1)
    received_at = DELIVERIES[1][2]
    rows = TABLES["label_rows"] + [
        (1, 1, None, None, None, received_at - max_delay),
        (2, 1, None, None, None, received_at - max_delay - timedelta(microseconds=1)),
    ]
    expected = []
    for row_id, delivery_id, *_, exported_at in rows:
        if exported_at and delivery_id in DELIVERIES:
            _, feed, received_at, _ = DELIVERIES[delivery_id]
            if (delay := received_at - exported_at) > max_delay:
                expected.append(
                    (row_id, delivery_id, feed, delay // timedelta(seconds=1))
                )

    tables = {"label_rows": rows, "deliveries": TABLES["deliveries"]}
    assert replay(streaming.LateRows, tables) == Counter(expected)


def test_join_memory_does_not_grow_with_row_count(spark, tmp_path, as_if_large):
    deliveries = [(n, "feed", march_datetime(5)) for n in range(100)]
    memory_peaks = []
    for num_rows in (100, 100_000):
        label_rows = [
            (n, n % 100, None, None, None, march_datetime(3)) for n in range(num_rows)
        ]
        base_dir, streams = tmp_path / str(num_rows), []
        for name, rows in (("label_rows", label_rows), ("deliveries", deliveries)):
            (base_dir / name).mkdir(parents=True)
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[name]), base_dir / name / "all.parquet"
            )
            streams.append(streaming.stream_table(spark, base_dir / name, name))
        job = streaming.LateRows(spark, str(base_dir / "out"), partitions=2)
        with recorded_tasks(spark, base_dir / "log") as tasks:
            job.start(*streams).awaitTermination()
        assert job.read().count() == num_rows
        memory_peaks.append(peak_memory(tasks))
    assert memory_peaks[1] - memory_peaks[0] < 2**19


def test_batches_without_deliveries_do_not_rewrite_pending_rows(replay, out):
    rows = [(row_id, 7, None, None, None, march_datetime(3)) for row_id in range(30)]
    assert replay(streaming.LateRows, {"label_rows": rows, "deliveries": []}) == {}
    pending_files = Path(out, "late_rows", "waiting").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in pending_files) == len(rows)


def test_interval_trigger_keeps_query_active_and_preserves_session_conf(
    spark, tmp_path, out
):
    (landing := tmp_path / "landing").mkdir()
    original_conf = dict(spark.conf.getAll)
    job = streaming.LatestPointers(
        spark, out, interval="100 milliseconds", partitions=3
    )
    query = job.start(streaming.stream_table(spark, landing, "run_log"))
    try:
        pq.write_table(
            make_arrow_table([(7, 1, march_datetime(3), 0)], SCHEMAS["run_log"]),
            tmp_path / "entry",
        )
        (tmp_path / "entry").rename(landing / "entry.parquet")
        query.processAllAvailable()
        assert query.isActive and bag(job.read()) == {(1, 7, "20250303_000000"): 1}
    finally:
        query.stop()
    assert dict(spark.conf.getAll) == original_conf
