"""Shared pytest fixtures for the Spark session and source feeds."""

import os
from pathlib import Path

import pytest

from spokehouse.runtime import session_builder
from spokehouse.sources.folder import Folder
from tests.feeds import generate_dirty_feeds, write_feeds

# The tests are too short to benefit from the optimising (C2) JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC to expose time-zone-dependent results."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("dirty"), **generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Simulate a killed job: a table's next load writes its files but fails to publish its manifest."""

    def inject_failure(table_name):
        original_publish = Folder.publish_text
        pending_failures = [table_name]

        def fail_once(folder, name, text):
            if pending_failures and folder.path.endswith(f"/{table_name}/_manifests"):
                raise RuntimeError(f"stopped at {pending_failures.pop()}")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", fail_once)

    return inject_failure
