"""Where working files may go."""

from types import SimpleNamespace

import pytest

from salesmart.session import checkpoint_root


class Context:
    """Stands in for a Spark context without a checkpoint folder."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getConf(self):
        return {}

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def test_a_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(SimpleNamespace(sparkContext=Context(master)))


def test_a_local_session_gets_a_private_folder():
    context = Context("local[4]")
    assert checkpoint_root(SimpleNamespace(sparkContext=context)) == context.folder
