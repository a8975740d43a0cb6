"""Results kept for later jobs follow the data; samples follow the rows.  All plays are made up."""

import pytest

from encore import session
from encore.sources.plays import PLAY_SCHEMA


def write_plays(spark, root, first):
    plays = [(f"u{u}", 1 + u % 3, f"t{t}") for u in range(first, first + 12) for t in range(8) if (u + t) % 3]
    for split in ("train", "validation", "test"):
        spark.createDataFrame(plays, PLAY_SCHEMA).repartition(2).write.mode("overwrite").parquet(f"{root}/cf_{split}.parquet")


def test_only_local_sessions_pick_a_folder(monkeypatch):
    class Context:
        def __init__(self, master):
            self.master, self.path = master, None

        def getCheckpointDir(self):
            return self.path

        def setCheckpointDir(self, path):
            self.path = path

    class Session:
        conf = {}

        def __init__(self, master):
            self.sparkContext = Context(master)

    local = Session("local[2]")
    assert session.shared_dir(local) == local.sparkContext.path == session.shared_dir(local)
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(session.MissingSharedFolder):
            session.shared_dir(Session(master))
