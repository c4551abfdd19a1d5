"""Tests for intermediate table storage, cleanup and repartitioning."""

import os
from types import SimpleNamespace

import pytest

from basketcast.session import (
    materialize,
    get_shared_dir,
    repartition_for_parallelism,
    temporary_tables,
)


def mock_session_without_shared_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_temporary_tables_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(spark.range(3), "outside")
    entries_before = set(os.listdir(checkpoint_dir))
    with temporary_tables():
        materialize(spark.range(3), "inside")
        assert set(os.listdir(checkpoint_dir)) > entries_before
    assert set(os.listdir(checkpoint_dir)) == entries_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_shared_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert os.path.isdir(get_shared_dir(mock_session_without_shared_dir("local[2]")))


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_for_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        repartition_for_parallelism(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
