import os
import sys
import threading

import hypothesis
import pytest

from tablecare.operators.skew import HOT_ROWS_SETTING
from tablecare.session import build_session, settings
from tablecare.sources import files
from tablecare.sources.schemas import INPUT_SCHEMAS
from tablecare.sources.stored import OutputFolder
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import SimulatedJobFailure, write_tables

# Force small inputs through the code paths used for large, skewed tables.
LARGE_DATA_CONF = {
    HOT_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Reduce JVM overhead: the tests run thousands of small jobs, and Hadoop spawns a process for each local file it writes.
JAVA_OPTIONS = "-XX:+UseParallelGC" + (
    " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

# Each example runs Spark jobs, so use a small, deterministic set of examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tables = EdgeCaseTableGenerator(seed=1)
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **{name: getattr(tables, name)() for name in INPUT_SCHEMAS},
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request, spark):
    """Yield each input directory. The edge-case dataset runs with the large-data config and a non-UTC time zone."""
    edge_case_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, edge_case_conf if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that injects a failure into the next write whose path contains a given substring.

    The write fails after its data files are written but before its commit marker is published.
    """

    def inject_failure(path_substring):
        original_publish = files.publish_text

        def publish_or_fail(spark, path, text):
            if path_substring in path:
                monkeypatch.setattr(files, "publish_text", original_publish)
                raise SimulatedJobFailure(path)
            original_publish(spark, path, text)

        monkeypatch.setattr(files, "publish_text", publish_or_fail)

    return inject_failure


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly discarding all shuffle output."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def discard_shuffle_output():
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay = 0.1
        while not stop_event.wait(delay):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
            delay *= 1.2

    thread = threading.Thread(target=discard_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
