"""Where jobs put intermediate folders: the shared checkpoint folder, never a local one on a cluster."""

from __future__ import annotations

import pytest

from hitlog.session import checkpoint_root, configure, scratch_path


class Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class Context:
    def __init__(self, master, directory=None):
        self.master = master
        self.directory = directory

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, directory):
        self.directory = directory


class Session:
    """A stand-in with just the settings the checkpoint rule reads."""

    def __init__(self, master, conf=None, directory=None):
        self.conf = Conf(conf or {})
        self.sparkContext = Context(master, directory)


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session("yarn"))


def test_runtime_setting_is_registered_with_the_context():
    session = Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/checkpoints/"})
    assert checkpoint_root(session) == "hdfs://nn/checkpoints"
    assert session.sparkContext.getCheckpointDir() == "hdfs://nn/checkpoints/"
    first, second = scratch_path(session, "lake"), scratch_path(session, "lake")
    assert first.startswith("hdfs://nn/checkpoints/hitlog/lake-") and first != second


def test_local_session_without_a_setting_gets_a_private_folder():
    session = Session("local[4]")
    root = checkpoint_root(session)
    assert root and session.conf.get("spark.checkpoint.dir") == root


def test_partitioned_writes_do_not_sort_a_busy_hour(spark):
    configure(spark)
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1  # with fewer, Spark sorts all rows by folder
