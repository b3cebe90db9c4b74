"""Read and write the Parquet tables in a data directory.

Each table is stored as a file or folder named ``<name>.parquet``. The output root of the ingestion and
batch jobs is also a valid data directory, so every audit and report can run on their output.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline import schemas
from curbline.sources.folders import Folder
from curbline.sources.removals import live_rows_predicate

SCHEMAS = {
    "trip_lines": schemas.FILE_LINE_SCHEMA,
    "trip_messages": schemas.MESSAGE_SCHEMA,
    "zone_trips": schemas.ZONE_TRIP_SCHEMA,
    "geo_trips": schemas.GEO_TRIP_SCHEMA,
    "stored_trips": schemas.TRIPS_TABLE.schema,
    "stored_hours": schemas.HOURLY_TABLE.schema,
    "city_zones": schemas.CITY_ZONE_SCHEMA,
}

# Default maximum number of files per micro-batch when streaming a table or landing folder.
FILES_PER_TRIGGER = 1000

LOG_FOLDER = "log"
_JOB_OUTPUTS = {
    "trip_messages": LOG_FOLDER,
    "stored_trips": schemas.TRIPS_TABLE.name,
    "stored_hours": schemas.HOURLY_TABLE.name,
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = Folder(spark, data_dir)
    entry = f"{name}.parquet"
    if (
        name in _JOB_OUTPUTS
        and not folder.has(entry)
        and folder.has(_JOB_OUTPUTS[name])
    ):
        entry = _JOB_OUTPUTS[name]
    return (folder / entry).path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    # The log has one subfolder per published batch. In all other tables, subfolders are partitions.
    reader = spark.read.schema(SCHEMAS[name]).option(
        "recursiveFileLookup", name == "trip_messages"
    )
    path = table_path(spark, data_dir, name)
    df = reader.parquet(path).selectExpr(*SCHEMAS[name].names)
    return (
        df
        if path.endswith(".parquet")
        else df.where(live_rows_predicate(Folder(spark, path)))
    )


def read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stored_trips"), read_table(
        spark, data_dir, "city_zones"
    )


def read_trips_and_hours(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stored_trips"), read_table(
        spark, data_dir, "stored_hours"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_piece: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest first. By default a micro-batch reads all new files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_piece:
        reader = reader.option("maxFilesPerTrigger", files_per_piece)
    # The file source only accepts a single file when it is given as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_piece: int = FILES_PER_TRIGGER,
) -> DataFrame:
    return stream_parquet(
        spark, table_path(spark, data_dir, name), SCHEMAS[name], files_per_piece
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
