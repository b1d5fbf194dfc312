"""Choice of the scratch folder for checkpoints and intermediate tables."""

import pytest

from ledgerlake.session import scratch_path, scratch_root


class _Context:
    def __init__(self, master, current=None, configured=None):
        self.master, self._current, self._configured = master, current, configured

    def getCheckpointDir(self):
        return self._current

    def setCheckpointDir(self, folder):
        self._current = folder.rstrip("/") + "/0f1e2d3c"

    def getConf(self):
        return self

    def get(self, key, default=None):
        return self._configured if key == "spark.checkpoint.dir" else default


class _Conf:
    def __init__(self, configured):
        self._configured = configured

    def get(self, key, default=None):
        return self._configured if key == "spark.checkpoint.dir" else default


class _Session:
    def __init__(self, master, configured=None):
        self.sparkContext = _Context(master, configured=configured)
        self.conf = _Conf(configured)


def test_configured_folder_is_used():
    spark = _Session("yarn", "hdfs:///shared/ck/")
    assert scratch_root(spark) == "hdfs:///shared/ck"
    assert spark.sparkContext.getCheckpointDir().startswith("hdfs:///shared/ck/")
    assert scratch_path(spark, "t").startswith("hdfs:///shared/ck/t-")


def test_local_session_gets_a_private_folder_once():
    spark = _Session("local[2]")
    first = scratch_root(spark)
    assert first.startswith("/") and scratch_root(spark) == first


def test_cluster_session_without_folder_fails():
    with pytest.raises(RuntimeError):
        scratch_root(_Session("yarn"))
