"""Checkpoint directory resolution and scratch directory cleanup."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from postlens.session import get_checkpoint_dir
from postlens.sources.storage import Storage


class FakeSparkContext:
    """A SparkContext stub that starts without a checkpoint directory."""

    def __init__(self, master: str):
        self.master = master
        self._folder = None

    def getCheckpointDir(self) -> str | None:
        return self._folder

    def setCheckpointDir(self, directory: str) -> None:
        self._folder = directory


def test_checkpoint_dir_is_read_from_session_conf():
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    session = SimpleNamespace(sparkContext=FakeSparkContext("yarn"), conf=conf)
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=FakeSparkContext(master), conf={})
        )


def test_scratch_dir_is_removed_and_create_does_not_overwrite(spark):
    storage = Storage(spark)
    with storage.scratch_folder("test") as scratch_dir:
        storage.create(f"{scratch_dir}/note", "é")
        with pytest.raises(FileExistsError):
            storage.create(f"{scratch_dir}/note", "again")
        assert storage.names(scratch_dir) == ["note"]
        assert storage.read_text(f"{scratch_dir}/note") == "é"
    assert not storage.exists(scratch_dir)
    assert storage.exists(get_checkpoint_dir(spark))
