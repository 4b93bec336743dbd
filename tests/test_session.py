import threading
from unittest.mock import Mock

import pytest

from patronage.session import set_default_conf, run_concurrently, get_shared_dir


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_tasks_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def task():
        barrier.wait()
        return sc.getLocalProperty("shop")

    sc.setLocalProperty("shop", "branch")
    try:
        assert run_concurrently(spark, task, task) == ["branch", "branch"]
    finally:
        sc.setLocalProperty("shop", None)


def test_default_conf_persists_after_concurrent_task_exits(spark):
    run_concurrently(spark, lambda: set_default_conf(spark, "spark.shop", "branch"))
    assert spark.conf.get("spark.shop") == "branch"


def test_default_conf_does_not_override_session_conf(spark):
    session = spark.newSession()
    session.conf.set("spark.shop", "main")
    set_default_conf(session, "spark.shop", "branch")
    assert session.conf.get("spark.shop") == "main"
