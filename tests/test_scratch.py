"""Test that intermediate results use the shared checkpoint directory and are removed after use."""

from types import SimpleNamespace

import pytest

from millrace.scratch import materialize, create_scratch_folder, scratch_scope
from millrace.session import session_defaults


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dir = create_scratch_folder(spark, "inner")
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


def test_session_defaults_do_not_override_user_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with session_defaults(spark, {configured_key: "3", unset_key: "500"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "500",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
