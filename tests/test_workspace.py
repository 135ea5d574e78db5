"""Where jobs keep their tables: the session's checkpoint folder, else its warehouse folder."""

from __future__ import annotations

from types import SimpleNamespace

from farebox.workspace import fresh_dir, shared_root


class _Context:
    def __init__(self, checkpoint_dir=None):
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


def _session(settings, checkpoint_dir=None):
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key, default))
    return SimpleNamespace(conf=conf, sparkContext=_Context(checkpoint_dir))


def test_checkpoint_setting_wins():
    s = _session({"spark.checkpoint.dir": "hdfs://nn/shared/",
                  "spark.sql.warehouse.dir": "hdfs://nn/warehouse"})
    assert shared_root(s) == "hdfs://nn/shared"
    assert s.sparkContext.getCheckpointDir() == "hdfs://nn/shared"


def test_context_checkpoint_folder_is_used():
    s = _session({"spark.sql.warehouse.dir": "hdfs://nn/warehouse"}, "hdfs://nn/ck/abc")
    assert shared_root(s) == "hdfs://nn/ck/abc"


def test_unset_checkpoint_falls_back_to_the_warehouse():
    s = _session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse/"})
    assert shared_root(s) == "s3a://bucket/warehouse/farebox-work"
    assert s.sparkContext.getCheckpointDir() == "s3a://bucket/warehouse/farebox-work"
    a, b = fresh_dir(s, "job"), fresh_dir(s, "job")
    assert a != b and a.startswith("s3a://bucket/warehouse/farebox-work/job-")
