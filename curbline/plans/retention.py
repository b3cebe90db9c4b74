"""Jobs that move rows out of the stored tables: rolling back bad loads and archiving expired trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbline.operators.lookup import LookupTable
from curbline.operators.storage import exclude_stored_rows
from curbline.schemas import TRIPS_TABLE, TableSpec
from curbline.sources.removals import Tombstone
from curbline.sources.store import TABLES, ParquetStore

TimestampLike = datetime | str

# A copy-only run deletes nothing, so it can skip the table scan for the id bound that protects later loads.
_NO_ID_LIMIT = 2**63 - 1


def roll_back(
    store: ParquetStore,
    start: TimestampLike,
    end: TimestampLike,
    quarantine_store: ParquetStore,
) -> None:
    """Move rows loaded in ``[start, end)`` from both tables into ``quarantine_store``.

    Nothing is recomputed, and rows without a load timestamp are kept. Idempotent and safe to restart.
    """
    for table in TABLES:
        _move_rows(
            store,
            quarantine_store,
            table,
            Tombstone(
                "inserted_at",
                _format_timestamp(start),
                _format_timestamp(end),
                store.next_id(table),
            ),
        )


def archive_expired_trips(
    store: ParquetStore,
    cutoff: TimestampLike,
    cold_store: ParquetStore,
    stop_after_copy: bool = False,
) -> None:
    """Move trips picked up before ``cutoff`` into the trip table of ``cold_store``.

    Idempotent and safe to restart. ``stop_after_copy`` skips the delete to simulate an interrupted run.
    """
    if stop_after_copy:
        _copy_missing_rows(
            _read_rows_to_remove(
                store,
                TRIPS_TABLE,
                Tombstone("pickup_dt", None, _format_timestamp(cutoff), _NO_ID_LIMIT),
            ),
            cold_store,
            TRIPS_TABLE,
        )
    else:
        _move_rows(
            store,
            cold_store,
            TRIPS_TABLE,
            Tombstone(
                "pickup_dt", None, _format_timestamp(cutoff), store.next_id(TRIPS_TABLE)
            ),
        )


def _copy_missing_rows(
    source_df: DataFrame, destination: ParquetStore, table: TableSpec
) -> None:
    """Append the rows of ``source_df`` whose ids are not yet in the destination.

    Only ids are shuffled to find existing rows. If the matches are small enough to broadcast, the copy needs no shuffle.
    """
    destination.create_tables()
    existing_ids = LookupTable.computed(
        source_df.select("id").join(destination.read(table), "id", "left_semi")
    )
    missing_rows = exclude_stored_rows(
        source_df,
        (
            F.broadcast(existing_ids.table)
            if existing_ids.is_small
            else existing_ids.table
        ),
    )
    destination.append(table, missing_rows, laid_out=existing_ids.is_small)


def _move_rows(
    store: ParquetStore,
    destination: ParquetStore,
    table: TableSpec,
    tombstone: Tombstone,
) -> None:
    """Copy missing rows to the destination, verify the copy, and only then delete the rows from the source.

    A pickup date whose checksums match in both stores is complete, so only mismatched dates are copied. Dates
    that still differ afterwards (e.g. because an earlier run moved some of their rows) are compared row by row.
    """
    if store.root.uri == destination.root.uri:
        raise ValueError("rows cannot be moved into the store that they come from")
    destination.create_tables()
    source_df = _read_rows_to_remove(store, table, tombstone)

    def read_copied_rows(checksums: set[Row]) -> DataFrame:
        return _filter_by_dates(
            _read_rows_to_remove(destination, table, tombstone), checksums
        )

    unmatched = _collect_date_checksums(source_df)
    if unmatched:
        unmatched -= _collect_date_checksums(read_copied_rows(unmatched))
    if unmatched:
        _copy_missing_rows(_filter_by_dates(source_df, unmatched), destination, table)
        unmatched -= _collect_date_checksums(read_copied_rows(unmatched))
    if unmatched and not _contains_all_rows(
        read_copied_rows(unmatched), _filter_by_dates(source_df, unmatched)
    ):
        raise ValueError(
            f"{destination.path(table)} holds other rows under the same ids; nothing was removed"
        )
    store.remove(table, tombstone)


def _read_rows_to_remove(
    store: ParquetStore, table: TableSpec, tombstone: Tombstone
) -> DataFrame:
    return store.read(table).filter(tombstone.covers())


def _hash_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr("unix_date(pickup_date) as day", "id", "xxhash64(*) as digest")


def _collect_date_checksums(df: DataFrame) -> set[Row]:
    """Collect the row count and exact sum of row hashes for each pickup date, given as an epoch ``day``."""
    by_day = _hash_rows(df).groupBy("day")
    return set(
        by_day.agg(
            F.count("*"), F.sum(F.col("digest").cast("decimal(20, 0)"))
        ).collect()
    )


def _filter_by_dates(df: DataFrame, checksums: set[Row]) -> DataFrame:
    """Filter to the dates in ``checksums``, which may include null. Other date partitions are pruned."""
    days = {checksum.day for checksum in checksums}
    day_col = F.unix_date("pickup_date")
    return df.filter(
        day_col.isin(days - {None}) | (day_col.isNull() & F.lit(None in days))
    )


def _contains_all_rows(stored_df: DataFrame, expected_df: DataFrame) -> bool:
    return (
        _hash_rows(expected_df)
        .join(_hash_rows(stored_df), ["id", "digest"], "left_anti")
        .isEmpty()
    )


def _format_timestamp(timestamp: TimestampLike) -> str:
    return datetime.fromisoformat(str(timestamp)).isoformat(" ")
