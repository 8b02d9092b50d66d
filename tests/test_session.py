from pathlib import Path
from types import SimpleNamespace

import pytest

from paperloom.settings import with_defaults
from paperloom.sources.inputs import repartition_small_scan
from paperloom.storage import materialize, create_scratch_dir
from tests.support import get_physical_plan, rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized = materialize(spark.range(3).selectExpr("uuid() AS id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(materialized.inputFiles()[0].removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )
    assert len(set(rows(materialized))) == 3 and "uuid(" not in get_physical_plan(
        materialized
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(session, "step")


def test_with_defaults_preserves_user_settings_and_reverts_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with with_defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_only_inputs_with_too_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned = spark.range(0, 100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned) is partitioned
    assert (
        repartition_small_scan(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
