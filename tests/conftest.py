import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from brandmood.operators.classifier import Classifier
from brandmood.queries.index import discover_queries
from brandmood.session import CHECKPOINT_SETTING, build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import make_catalog, records

# The tests run thousands of tiny jobs, so tune the JVM for fast startup rather than peak performance.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xmn1g"
MAX_TASK_ATTEMPTS = 2
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(f"local[*, {MAX_TASK_ATTEMPTS}]", spark_conf)
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def far_spark(spark):
    """Return a session in a time zone with daylight saving time and a non-whole-hour UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory of the medium-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Write the tables from ``generate_edge_case_tables`` and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    make_catalog(spark, data_dir, **generate_edge_case_tables())
    return data_dir


@pytest.fixture(scope="session")
def classifier(spark, tmp_path_factory) -> Classifier:
    """Return a classifier built from the small brand list, lexicon and ASCII map in ``support``."""
    return Classifier(make_catalog(spark, tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="module")
def start_queries():
    """Provide a function that runs named queries concurrently, to keep cores busy, and returns futures of their rows."""
    queries = discover_queries()
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)

    def submit_queries(spark, data_dir, names) -> dict[str, Future]:
        def run_query(name):
            return records(queries[name](spark, str(data_dir)))

        return {name: pool.submit(run_query, name) for name in names}

    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def large_tables(monkeypatch):
    """Lower the size thresholds so that every table is treated as large."""
    monkeypatch.setattr("brandmood.scaling.lookup.BROADCAST_BYTES", 0)
    monkeypatch.setattr("brandmood.scaling.lookup.HOT_KEYS", 10)
    monkeypatch.setattr("brandmood.scaling.lookup.INLINE_ROWS", 0)
    monkeypatch.setattr("brandmood.scaling.ranking.WINDOW_ROWS", 0)
    monkeypatch.setattr("brandmood.operators.brands.SEARCHED_BRANDS", 0)


@pytest.fixture(params=["small tables", "large tables"])
def any_table_size(request):
    """Run a test with the default size thresholds and again with ``large_tables``."""
    if request.param == "large tables":
        request.getfixturevalue("large_tables")
