"""Spark session and raw table fixtures shared by all tests."""

import json
import os
from contextlib import contextmanager

import pytest

from ledgerloom.session import create_session
from ledgerloom.storage.files import Folder
from ledgerloom.storage.tables import Warehouse
from tests import awkward
from tests.rows import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Yield a non-UTC session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("ledgerloom.operators.joins.TINY_LOOKUP_BYTES", -1)
        yield session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_publishing():
    """Return a context manager that injects and expects a failure between write and commit."""

    @contextmanager
    def inject_failure(table: str, after_changes: int = 0):
        original_publish = Folder.publish_text
        allowed_commits = iter(range(after_changes))

        def publish_or_fail(folder, *args):
            if f"/{table}/" in folder.path and next(allowed_commits, None) is None:
                raise OSError("Simulated outage")
            original_publish(folder, *args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="outage"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Return a function that runs a step and counts its input rows using the Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def count_rows_read(step) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "step",
            sc.applicationAttemptId(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            step()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "step").read_text().strip().split("\n"))
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    return count_rows_read


@pytest.fixture(scope="session")
def sample_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
