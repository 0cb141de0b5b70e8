import json
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, settings

from pacewright import build_session
from pacewright.catalog import JOBS
from tests import messy

# Keep Hypothesis runs deterministic regardless of machine load.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The JVM needs a UTF-8 locale to open the plan workbook, whose file name is non-ASCII.
    os.environ["LC_ALL"] = "C.UTF-8"
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Hundreds of small queries run faster without the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow two attempts per task so that tests can simulate executor loss by failing one.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def work_done(spark, tmp_path_factory):
    """Run a function with Spark event logging enabled and aggregate its input, shuffle and output metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")

    def collect_metrics(action) -> SimpleNamespace:
        log_dir = tmp_path_factory.mktemp("events")
        uri = jvm.java.net.URI(log_dir.as_uri())
        no_attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", no_attempt_id, uri, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()

        lines = [
            line
            for file in log_dir.rglob("events_*")
            for line in file.read_bytes().splitlines()
        ]
        task_metrics = [
            json.loads(line)["Task Metrics"]
            for line in lines
            if b'"Task Metrics"' in line
        ]
        assert task_metrics, "no task was logged"

        def sum_metric(group: str, metric: str) -> int:
            return sum(task[group][metric] for task in task_metrics)

        return SimpleNamespace(
            rows_read=sum_metric("Input Metrics", "Records Read"),
            rows_shuffled=sum_metric(
                "Shuffle Write Metrics", "Shuffle Records Written"
            ),
            bytes_shuffled=sum_metric("Shuffle Write Metrics", "Shuffle Bytes Written"),
            rows_written=sum_metric("Output Metrics", "Records Written"),
            most_rows_received=max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
        )

    return collect_metrics


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return messy.write_tables(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample tables and generated tables dominated by edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Apply a function to each selected test's `job_name` job concurrently, as a single job leaves cores idle."""
    job_names = {
        item.callspec.params["job_name"]
        for item in request.session.items
        if item.module is request.module and "job_name" in item.fixturenames
    }

    def run_concurrently(func) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(func, JOBS[name]) for name in sorted(job_names)}

    return run_concurrently
