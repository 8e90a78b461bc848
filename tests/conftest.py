"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
import threading
from itertools import count
from pathlib import Path

import pytest

from labelmill.session import build_session
from tests.inputs import MANY_BLOCKS_SETTINGS

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs; retaining all their plans would fill the heap.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["whole files", "many blocks"])
def any_division(request, configure):
    """Run a test twice: reading files whole, and reading them as lines split across many blocks."""
    if request.param == "many blocks":
        configure(MANY_BLOCKS_SETTINGS)


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        # Back off linearly so that jobs can complete even on a slow machine.
        for delay in count(0.5, 0.25):
            if stop_event.wait(delay):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=inject_shuffle_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "out")
