import os
from pathlib import Path

import pytest

from patronage import build_session
from patronage.sources.store import StageStore
from tests import shops


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Fail any test that runs an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Ledger timestamps are timezone-naive, so a session zone with DST must not affect results.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return StageStore(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample():
    """Return the path to a generated shop dataset of about 70,000 lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return shops.write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def uniform(tmp_path_factory):
    return shops.write_uniform_shop(tmp_path_factory.mktemp("uniform"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return shops.write_empty_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large-data plans."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that makes a table's next commit fail, simulating a crash just before it."""
    original_publish = StageStore._publish

    def inject_failure(target_table):
        def failing_publish(store, table, commit):
            if table == target_table:
                monkeypatch.undo()
                raise OSError("storage went away")
            original_publish(store, table, commit)

        monkeypatch.setattr(StageStore, "_publish", failing_publish)

    return inject_failure
