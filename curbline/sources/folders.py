"""Folder operations with atomic writes on any file system accessible to Spark."""

from __future__ import annotations

import json
import re
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A delimiter that cannot occur in a path.
_SEPARATOR = "\0\0"


class Folder:
    """A folder whose entries are written atomically.

    Each entry is written under a hidden staging name, which Spark's readers skip, and then renamed. Like
    streaming checkpoints, this requires a file system with atomic renames and a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._written: list[str] = []

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = ""):
        return self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _files(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that do not know the session's default file system."""
        return self._files.makeQualified(self._locate()).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._locate())

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.exists():
            return []
        # Join the paths in the JVM so that a single Py4J call fetches the whole listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._locate())
        )
        path_iterator = self._java(
            "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        joined = self._java("org.apache.commons.lang3.StringUtils").join(
            path_iterator, _SEPARATOR
        )
        names = (path.rpartition("/")[2] for path in joined.split(_SEPARATOR))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def create(self) -> None:
        self._files.mkdirs(self._locate())

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._locate())

    def add_table(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` as the entry ``name`` unless it already exists. Return True if this call wrote it."""
        if self.has(name):
            return False
        staging_name = _new_staging_name()
        try:
            df.write.parquet(f"{self.path}/{staging_name}")
        except Exception:
            self._files.delete(self._locate(staging_name), True)
            raise
        self._reveal(staging_name, name)
        return True

    def read_tables(self, schema: StructType) -> DataFrame:
        """All Parquet rows at or below this path; none if it does not exist yet."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(self.path) if self.exists() else reader.parquet()

    def add_json(self, name: str, value: Any) -> None:
        """Write a small JSON document as the new entry ``name``."""
        self.add_file(name, json.dumps(value).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a small file as the new entry ``name``."""
        staging_name = _new_staging_name()
        stream = self._files.create(self._locate(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._reveal(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def retire_own_entries(self, keep: int) -> None:
        """Delete the entries written by this instance, except for the ``keep`` most recent."""
        while len(self._written) > keep:
            self._files.delete(self._locate(self._written.pop(0)), True)

    def retire_own_entries_before(self, name: str) -> None:
        """Delete the entries written by this instance that sort before ``name``. Assumes writes were in name order."""
        self.retire_own_entries(keep=sum(entry >= name for entry in self._written))

    def _reveal(self, staging_name: str, name: str) -> None:
        if self.has(name) or not self._files.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise FileExistsError(
                f"could not add {self.path}/{name}; is another writer at work?"
            )
        self._written.append(name)


def validate_label(label: str | int) -> str:
    """Check that ``label`` is safe to use in an entry name and return it as a string."""
    if not re.fullmatch(r"[\w-]+", str(label)):
        raise ValueError(
            f"a label may hold letters, digits, '-' and '_', got {label!r}"
        )
    return str(label)


def _new_staging_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"
