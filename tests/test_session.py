"""Folders for stored steps."""

import os
from types import SimpleNamespace

import pytest

from curbside.session import checkpoint_root, scratch_path


def test_stored_steps_share_one_folder(spark):
    first, second = scratch_path(spark, "a"), scratch_path(spark, "a")
    assert first != second and os.path.dirname(first) == os.path.dirname(second) == checkpoint_root(spark)
    spark.range(3).write.parquet(first)
    assert spark.read.parquet(first).count() == 3


def test_clusters_need_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
