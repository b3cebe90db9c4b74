"""Read incoming CSV trip files as text lines plus one header per file.

Spark's CSV reader applies one header to a whole folder by position, which silently swaps columns
when layouts differ. Reading raw lines lets a single job handle any number of files and layouts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from curbline.functions.numbers import MAX_ROWS_PER_PARTITION, row_index_in_partition
from curbline.schemas import FILE_LINE_SCHEMA, TEXT, make_struct
from curbline.scratch import materialize
from curbline.session import create_isolated_session, read_in_session
from curbline.sources.datasets import FILES_PER_TRIGGER

FORMATS = ("csv", "lines")
_CSV_OPTIONS = {"header": True, "enforceSchema": False, "escape": '"'}
_LAST_SPLIT = 2**30 - 1
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Force one split per task by setting the file open cost above the maximum partition size.
_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": 2**36,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}


@dataclass(frozen=True)
class TripFiles:
    """``lines`` has file_name, line_no and line_text, headers included; ``headers`` has file_name and header."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> TripFiles:
        """Build from a table of numbered lines, using each file's lowest-numbered line as its header."""
        first_lines = lines.groupBy("file_name").agg(
            F.min("line_no").alias("first_line")
        )
        max_header_line_no = first_lines.agg(F.max("first_line")).scalar()
        candidates = lines.filter(F.col("line_no") <= max_header_line_no)
        return cls(
            lines,
            candidates.groupBy("file_name").agg(
                F.min_by("line_text", "line_no").alias("header")
            ),
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        save_headers: Callable[[DataFrame], DataFrame] = materialize,
    ) -> TripFiles:
        """Read CSV files, folders or globs, storing their headers with ``save_headers``. Line numbers have gaps."""
        # With one split per task, a header is the first row of its task, so no comparison or sort is needed.
        first_lines = _read_numbered_lines(
            create_isolated_session(spark, _SPLIT_PER_TASK), paths
        ).filter("line_no = 0")
        headers = save_headers(
            first_lines.selectExpr("file_name", "line_text as header").hint("rebalance")
        )
        return cls(_read_numbered_lines(spark, paths), read_in_session(spark, headers))


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their file URL, numbered by input split and row index within the partition."""
    split_no = F.expr(
        f"least(_metadata.file_block_start div _metadata.file_block_length, {_LAST_SPLIT})"
    )
    return spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        (split_no * MAX_ROWS_PER_PARTITION + row_index_in_partition()).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_trip_files(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> TripFiles:
    """Read CSV files (``csv``) or a Parquet table of their lines (``lines``)."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, got {file_format!r}")
    if file_format == "csv":
        return TripFiles.from_csv(spark, [str(path)])
    return TripFiles.from_lines(spark.read.schema(FILE_LINE_SCHEMA).parquet(str(path)))


def stream_file_paths(
    spark: SparkSession, path: str, files_per_piece: int | None = None
) -> DataFrame:
    """Stream the glob-escaped ``path`` of each new file without reading its contents."""
    files = (
        _create_stream_reader(spark, files_per_piece)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(str(path))
    )
    return files.select(
        F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path")
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of CSV files that share a layout. Reads only one line."""
    return spark.read.options(**_CSV_OPTIONS).csv(str(path)).columns


def stream_trip_files(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    files_per_piece: int | None = None,
) -> DataFrame:
    """Stream CSV files that share a layout as string columns. A header mismatch fails the stream.

    Quoted fields may contain line breaks, so files are not splittable and each is read by a single task.
    """
    reader = _create_stream_reader(spark, files_per_piece).schema(
        make_struct(**dict.fromkeys(columns, TEXT))
    )
    return reader.options(**_CSV_OPTIONS, multiLine=True).csv(str(path))


def _create_stream_reader(
    spark: SparkSession, files_per_piece: int | None
) -> DataStreamReader:
    # Without recursiveFileLookup, a file name with brackets makes Spark read the micro-batch's other files twice.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_piece or FILES_PER_TRIGGER,
        recursiveFileLookup=True,
    )
