"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256. Each batch is reduced to its distinct
digests, and a sort-merge anti-join finds the new ones to append. Neither the index nor the
document texts are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.llm.documents import (
    document_id,
    row_key,
    row_struct,
    text_or_empty,
    drop_rows_by_key,
)
from curbline.llm.groups import salted_join, salt, collect_salts
from curbline.operators.lookup import LookupTable
from curbline.scratch import materialize, materialize_with_metrics, new_scratch_path
from curbline.session import SHUFFLE_PARTITIONS
from curbline.sources.folders import Folder

_LAYOUT_FILE = "layout.json"


class DigestIndex:
    """Index of all text digests seen so far, each with the id of the retained row and the batch that added it.

    ``path`` is a directory shared by all executors; pass the same path to reopen the index in a later
    session. The number of ``buckets`` defaults to the session's shuffle partition count and is fixed
    at creation, so choose it for the index's eventual size. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        folder = Folder(spark, path)
        if not folder.has(_LAYOUT_FILE):
            (folder / "digests").create()
            folder.add_json(
                _LAYOUT_FILE,
                {"buckets": buckets or int(spark.conf.get(SHUFFLE_PARTITIONS))},
            )
        self.buckets = int(folder.read_json(_LAYOUT_FILE)["buckets"])
        self._files = folder / "digests"

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index that lasts for the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "digest-index"))

    def entries(self) -> DataFrame:
        with self._in_catalog() as table:
            return self.spark.table(table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch and return doc_id, keep_id, group_size, kept, digest and ``row_key`` for each row.

        Among duplicate texts in a batch, the row with the largest ``doc_id`` is kept. If an earlier
        batch added the text, that batch's row is kept and none from this one. ``group_size`` counts
        the rows with the same text in this batch. The operation is idempotent: re-adding a batch
        under the same name, including as a retry after a failure, gives the same index and result.

        Null text is treated as empty. A null id ranks below any other, and exactly one row is kept when
        both id and text are duplicated. Empty input returns no rows. Other columns are ignored.
        """
        digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
        rows = materialize(
            docs.select(
                document_id(),
                digest,
                row_key(),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        rows = rows.select("*", salt("row"))
        last_row = F.max(F.struct("doc_id", "row")).alias("last")
        groups = materialize(
            rows.groupBy("digest").agg(
                last_row, F.count("*").alias("group_size"), collect_salts()
            )
        )
        batch_entries = groups.select(
            "digest", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch")
        )
        # Match the index's bucketing, so the anti-join needs no extra shuffle and each task appends one sorted file.
        with self._in_catalog() as table:
            self.unseen(
                batch_entries.repartition(self.buckets, "digest")
            ).write.insertInto(table)

        joined = salted_join(
            rows, groups.join(self.entries().hint("merge"), "digest"), "digest"
        )
        is_kept = (F.col("batch") == batch) & (F.col("row") == F.col("last.row"))
        return joined.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the files as an external table, since Spark reads bucketing only from its catalog."""
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"create table {table} (digest binary, keep_id bigint, batch string) using parquet "
            f"clustered by (digest) sorted by (digest) into {self.buckets} buckets location :path",
            {"path": self._files.path},
        )
        try:
            yield table
        finally:
            self.spark.sql(f"drop table {table}")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Return the rows that :meth:`DigestIndex.add` keeps, with all their columns.

    Among rows with the same id and text, the one with the smallest hash of its other columns is kept.
    """
    key_stats = (
        index.add(docs, batch)
        .groupBy("row_key")
        .agg(F.expr("any(kept) as kept"), F.expr("count(*) as rows"))
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter("not kept or rows > 1"), repeats=F.count_if("kept")
    )
    unique_docs = drop_rows_by_key(docs, row_key(), duplicate_keys)
    if not metrics["repeats"]:
        return unique_docs

    tied_keys = LookupTable(
        duplicate_keys.filter("kept").select("row_key"), metrics["repeats"]
    )
    tied_rows = tied_keys.join(
        docs.select(row_key(), row_struct(docs)), ["row_key"], "left_semi"
    )
    tiebreak_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = tied_rows.withColumn(
        "place", F.row_number().over(tiebreak_window)
    ).filter("place = 1")
    return unique_docs.union(deduplicated.select("row.*"))
