"""A versioned Parquet table where each update writes a full, numbered snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.sources.folders import Folder, validate_label


class VersionedTable:
    """A table with atomic, idempotent updates.

    Each update has a label, such as a micro-batch id, and is skipped if a version with that
    label exists. With ``keep_versions``, older versions written by this instance are deleted
    after each update, so only the labels of recent updates are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep_versions: int | None = None,
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keep_versions = keep_versions

    def read(self) -> DataFrame:
        """Read the latest version. Return an empty DataFrame before the first update."""
        return self._read_last(self.folder.names())

    def update(
        self, label: str | int, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Write ``transform(current rows)`` as the next version. Return False if ``label`` was already applied."""
        label = validate_label(label)
        versions = self.folder.names()
        if any(version.partition("-")[2] == label for version in versions):
            return False
        version_no = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        self.folder.add_table(
            f"{version_no:010d}-{label}",
            transform(self._read_last(versions)).select(*self.schema.names),
        )
        if self.keep_versions:
            self.folder.retire_own_entries(self.keep_versions)
        return True

    def upsert(self, label: str | int, updates: DataFrame, keys: Sequence[str]) -> bool:
        """Upsert ``updates`` on the ``keys`` columns, treating null keys as equal."""

        def merge(current: DataFrame) -> DataFrame:
            combined = current.selectExpr("*", "1 as age").unionByName(
                updates.selectExpr("*", "0 as age")
            )
            ranked = combined.selectExpr(
                "*",
                f"row_number() over (partition by {', '.join(keys)} order by age) as place",
            )
            return ranked.filter("place = 1")

        return self.update(label, merge)

    def _read_last(self, versions: list[str]) -> DataFrame:
        return (self.folder / versions[-1] if versions else self.folder).read_tables(
            self.schema
        )
