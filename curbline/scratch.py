"""Scratch storage for intermediate results, under the session's shared checkpoint directory.

Data written here survives executor loss and is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from curbline.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbline-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, label: str) -> Folder:
    folder = Folder(spark, get_shared_root(spark)) / f"{label}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared root and return its path."""
    return _create_folder(spark, label).path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path for temporary output under the shared root. The path does not exist yet."""
    return (_create_folder(spark, label) / label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner the table's actual size when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "table")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data on exiting the context. Intended for large tables."""
    folder = _create_folder(rows.sparkSession, "staged")
    try:
        folder.add_table("rows", rows)
        yield folder.read_tables(rows.schema)
    finally:
        folder.retire_own_entries(keep=0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return df, observation.get
