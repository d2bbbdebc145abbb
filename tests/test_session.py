"""Checkpoint folders: the session's own setting wins; a fallback is used only when none is set."""

from __future__ import annotations

import pytest

from tabsight.session import checkpoint_root, job_dir, use_checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed at runtime")


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


class _Session:
    """A stand-in exposing only what the checkpoint helpers read."""

    def __init__(self, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(folder)


def test_fallback_only_when_unset():
    bare = _Session()
    assert use_checkpoint_dir(bare, "/shared/ckpt") == "/shared/ckpt"
    assert checkpoint_root(bare) == "/shared/ckpt"
    configured = _Session(conf={"spark.checkpoint.dir": "/cluster/ckpt"})
    assert use_checkpoint_dir(configured, "/elsewhere") == "/cluster/ckpt"
    assert configured.sparkContext.getCheckpointDir() == "/cluster/ckpt"


def test_unset_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session())


def test_job_dirs_are_stable_per_input_or_fresh():
    s = _Session(conf={"spark.checkpoint.dir": "/c"})
    assert job_dir(s, "j", "a") == job_dir(s, "j", "a") != job_dir(s, "j", "b")
    assert job_dir(s, "j", "a", fresh=True) != job_dir(s, "j", "a", fresh=True)
