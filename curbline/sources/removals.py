"""Soft-delete rows from a Parquet table without rewriting its files.

A tombstone is a small JSON file in the table's folder that readers apply as a pushed-down Parquet
filter. It takes effect immediately, costs the same regardless of table size, and is non-destructive.
Files with no live rows can be listed, but deleting them is left to the table's owner.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from curbline.sources.folders import Folder

_TOMBSTONE_FOLDER = "_removed"


@dataclass(frozen=True)
class Tombstone:
    """Deletion marker for rows whose timestamp ``column`` is in ``[start, end)``. ``start`` is optional.

    Applies only to ids below ``id_limit``, so rows from later loads are never hidden.
    """

    column: str
    start: str | None
    end: str
    id_limit: int

    def covers(self) -> str:
        """Return a SQL predicate matching the deleted rows. It never evaluates to null."""
        bounds = [("<", self.end), *([(">=", self.start)] if self.start else [])]
        time_filters = [
            f"{self.column} {op} timestamp_ntz'{datetime.fromisoformat(ts)}'"
            for op, ts in bounds
        ]
        return " and ".join(
            [f"{self.column} is not null", *time_filters, f"id < {self.id_limit}"]
        )


def write_tombstone(table: Folder, tombstone: Tombstone) -> None:
    if tombstone not in read_tombstones(table):
        (table / _TOMBSTONE_FOLDER).add_json(
            f"{uuid.uuid4().hex}.json", asdict(tombstone)
        )


def read_tombstones(table: Folder) -> list[Tombstone]:
    tombstone_folder = table / _TOMBSTONE_FOLDER
    return [
        Tombstone(**tombstone_folder.read_json(name))
        for name in tombstone_folder.names()
    ]


def live_rows_predicate(table: Folder) -> str:
    """Return a SQL predicate matching the rows not covered by any tombstone."""
    return (
        " and ".join(
            f"not ({tombstone.covers()})" for tombstone in read_tombstones(table)
        )
        or "true"
    )
