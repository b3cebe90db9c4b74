"""Tests for the storage layer: Parquet and database stores, versioned tables and scratch space."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbline import scratch
from curbline.operators.serving import filter_by_date
from curbline.operators.storage import with_load_time
from curbline.schemas import BIGINT, HOURLY_TABLE, TEXT, TRIPS_TABLE, make_struct
from curbline.sources.versioned import VersionedTable
from tests.rows import column, table, collect_sorted

KEY_VALUE_SCHEMA = make_struct(key=TEXT, value=BIGINT)


@pytest.fixture(params=["parquet", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_update_is_idempotent_per_label(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert versioned_table.read().isEmpty()
    assert versioned_table.upsert(
        "a",
        table(
            spark,
            KEY_VALUE_SCHEMA,
            [{"key": None, "value": 1}, {"key": "x", "value": 2}],
        ),
        ["key"],
    )
    assert versioned_table.upsert(
        "b",
        table(
            spark,
            KEY_VALUE_SCHEMA,
            [{"key": None, "value": 3}, {"key": "y", "value": 4}],
        ),
        ["key"],
    )
    assert not versioned_table.update("a", lambda df: df.limit(0))
    assert collect_sorted(versioned_table.read()) == [(None, 3), ("x", 2), ("y", 4)]
    with pytest.raises(ValueError, match="label"):
        versioned_table.update("../up", lambda df: df)


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    versioned_table.update(
        1, lambda _: table(spark, KEY_VALUE_SCHEMA, [{"key": "x", "value": 1}])
    )
    with pytest.raises(Exception, match="broken"):
        versioned_table.update(
            2, lambda df: df.withColumn("value", F.raise_error("broken").cast(BIGINT))
        )
    assert collect_sorted(versioned_table.read()) == [("x", 1)]
    assert len(list(tmp_path.iterdir())) == 1


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).update(
        "earlier", lambda df: df
    )
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keep_versions=2
    )
    for label in "abc":
        versioned_table.update(label, lambda df: df)
    assert [name.partition("-")[2] for name in versioned_table.folder.names()] == [
        "earlier",
        "b",
        "c",
    ]


def test_scratch_tables_are_staged_in_checkpoint_dir_and_cleaned_up(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert all(
            file.as_uri().startswith(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        assert staged_df.count() == 3
    assert not any(file.exists() for file in files)
