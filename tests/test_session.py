"""Where jobs put what they write: the shared folder resolution order."""

from __future__ import annotations

import pytest

from ledgerline.session import new_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, checkpoint=None, conf=None):
        self.checkpoint = checkpoint
        self.conf = _Conf(conf or {})

    def getCheckpointDir(self):
        return self.checkpoint

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.checkpoint = path.rstrip("/") + "/run-id"


class _Session:
    # A stand-in with just the calls the resolution makes; no real cluster settings.
    def __init__(self, checkpoint=None, conf=None, sql=None):
        self.sparkContext = _Context(checkpoint, conf)
        self.conf = _Conf(sql or {})


def test_running_context_wins():
    s = _Session(checkpoint="hdfs:///shared/ckpt/abc", conf={"spark.checkpoint.dir": "/other"})
    assert shared_root(s) == "hdfs:///shared/ckpt/abc"


def test_configured_checkpoint_dir_is_applied():
    s = _Session(conf={"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_root(s) == "hdfs:///shared/ckpt/run-id"


def test_warehouse_is_the_fallback_and_nothing_means_an_error():
    s = _Session(sql={"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert shared_root(s) == "hdfs:///warehouse/_checkpoints/run-id"
    assert new_folder(s, "profile").startswith("hdfs:///warehouse/_checkpoints/run-id/profile-")
    with pytest.raises(RuntimeError):
        shared_root(_Session())
