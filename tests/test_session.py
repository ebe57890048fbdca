"""Checkpoint-folder rules: a local fallback only for local sessions, the configured folder otherwise."""

import pytest

from rostermill.session import ensure_checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, value):
        self.dir = value


class _Session:
    """Stands in for a SparkSession so the rules can be checked for a cluster master."""

    def __init__(self, master, conf=None):
        self.conf = _Conf(dict(conf or {}))
        self.sparkContext = _Context(master)


def test_cluster_session_without_folder_is_refused(tmp_path):
    spark = _Session("spark://cluster:7077")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark, str(tmp_path / "ckpt"))
    assert spark.sparkContext.dir is None
    assert not (tmp_path / "ckpt").exists()


def test_cluster_session_uses_configured_folder(tmp_path):
    spark = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert ensure_checkpoint_dir(spark, str(tmp_path / "ckpt")) == "hdfs://shared/ckpt"
    assert spark.sparkContext.dir == "hdfs://shared/ckpt"


def test_local_session_takes_fallback(tmp_path):
    spark = _Session("local[8]")
    folder = str(tmp_path / "ckpt")
    assert ensure_checkpoint_dir(spark, folder) == folder
    assert spark.sparkContext.dir == folder
    assert spark.conf.get("spark.checkpoint.dir") == folder
