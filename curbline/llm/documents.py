"""Reader for the ``documents`` table, plus the text, word and row key helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.lookup import LookupTable
from curbline.sources.datasets import table_path

# Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        spark.read.parquet(table_path(spark, data_dir, "documents"))
    )


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if a file-backed table has too few input files to use half of the cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if 0 < 2 * len(docs.inputFiles()) < cores
        else docs
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full ``text``, so input columns cannot collide with an operator's own.

    Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    return docs.select(document_id(), F.make_valid_utf8(text_or_empty()).alias("text"))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct, so they pass through an operator without name collisions."""
    return F.struct(docs["*"]).alias("row")


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null join key from the id and a content hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        document_id(), F.xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("row_key")


def drop_rows_by_key(
    docs: DataFrame, key: Column, keys_to_drop: DataFrame
) -> DataFrame:
    """Remove the rows of ``docs`` whose ``key``, a :func:`row_key`, appears in ``keys_to_drop``.

    The keys are counted first, and texts are shuffled only if there are too many keys to broadcast.
    """
    keyed_docs = docs.select(key, row_struct(docs))
    return (
        LookupTable.computed(keys_to_drop.select("row_key"))
        .join(keyed_docs, ["row_key"], "left_anti")
        .select("row.*")
    )
