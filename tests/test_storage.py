"""Tests that intermediate data uses the session's checkpoint directory and files are never overwritten."""

from types import SimpleNamespace

import pytest

from eventworks import storage


def test_materialize_writes_under_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(10), "numbers")
    root = storage.checkpoint_root(spark)
    assert materialized_df.count() == 10
    assert all(
        storage.SharedPath(spark, file).uri.startswith(f"{root}/")
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_move_and_write_never_overwrite_existing_file(spark, tmp_path):
    target, source = (
        storage.SharedPath(spark, tmp_path) / name for name in ("one", "deep/other")
    )
    assert (
        target.remember(lambda: "für"),
        target.remember(lambda: "again"),
        source.remember(str),
    ) == ("für", "für", "")
    with pytest.raises(FileExistsError):
        source.move_to(target)
    with pytest.raises(FileExistsError):
        target.write_text("again")
    assert target.read_text() == "für"
