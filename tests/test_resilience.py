"""Intermediate results must not depend on any one executor or machine."""

import pytest
from pyspark import SparkContext

from draftlens.analysis.queries import team_form
from draftlens.model.queries import fact_synergies_duo
from draftlens.ratings.queries import competition_circuits
from draftlens.sources.scratch import materialize, create_scratch_folder


def simulate_executor_loss(spark):
    """Discard the executor's shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _context: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)
