"""Backfill archived trips of both layouts into the stored tables, with row-level reconciliation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.numbers import sum_revenue
from curbline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    parse_times,
    with_duration,
    with_pickup_hour,
)
from curbline.operators.records import to_raw_trips
from curbline.operators.rollups import hourly_rollup
from curbline.operators.storage import (
    current_load_time,
    prepare_for_storage,
    with_hour_ids,
    with_ids,
)
from curbline.schemas import (
    GEO_TRIP_SCHEMA,
    HOURLY_TABLE,
    TEXT,
    TRIPS_TABLE,
    ZONE_TRIP_SCHEMA,
    make_struct,
    get_field_types,
)
from curbline.sources.folders import validate_label
from curbline.sources.store import TABLES, ParquetStore
from curbline.spatial.polygons import with_zones

QUARANTINE_SCHEMA = make_struct(
    outcome=TEXT,
    layout=TEXT,
    **(get_field_types(GEO_TRIP_SCHEMA) | get_field_types(ZONE_TRIP_SCHEMA)),
)


class Backfill:
    """A resumable backfill identified by ``name``. Checkpoints and quarantined rows are kept under the store's root."""

    def __init__(
        self,
        store: ParquetStore,
        name: str = "archive",
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self.store = store
        self.rules = rules
        self._folder = store.root / "backfills" / validate_label(name)

    def run(
        self, geo_trips: DataFrame, zone_trips: DataFrame, zones: DataFrame
    ) -> bool:
        """Store valid trips, mapping coordinates to zones, and quarantine all other rows.

        Classified rows and their ids are checkpointed before any are stored, so an interrupted
        run can be resumed. Return False if the backfill has already completed.
        """
        if self._folder.has("finished"):
            return False
        self.store.create_tables()
        if not self._folder.has("opened"):
            first_ids = {table.name: self.store.next_id(table) for table in TABLES}
            self._folder.add_json(
                "opened", first_ids | {"loaded_at": current_load_time()}
            )
        run_state = self._folder.read_json("opened")

        classified = with_ids(
            self._judged(geo_trips, zone_trips, zones), run_state[TRIPS_TABLE.name]
        )
        staging_folder = self._folder / "work"
        staging_folder.add_table("judged", classified)
        classified = staging_folder.read_tables(classified.schema)

        self._folder.add_table(
            "quarantine",
            classified.filter("outcome != 'stored'").select("outcome", "original.*"),
        )
        trips = with_pickup_hour(with_duration(classified.filter("outcome = 'stored'")))
        for table, df in (
            (TRIPS_TABLE, trips),
            (
                HOURLY_TABLE,
                with_hour_ids(hourly_rollup(trips), run_state[HOURLY_TABLE.name]),
            ),
        ):
            missing_rows = self.store.owed(
                table,
                prepare_for_storage(df, table, run_state["loaded_at"]),
                run_state[table.name],
            )
            self.store.append(table, missing_rows)
        self._folder.add_json("finished", run_state)
        staging_folder.retire_own_entries(keep=0)
        return True

    def quarantine(self) -> DataFrame:
        """Return the ``rejected`` and ``oversized`` rows with their ``layout`` and original values."""
        return (self._folder / "quarantine").read_tables(QUARANTINE_SCHEMA)

    def account(self) -> DataFrame:
        """Report stored trips by date and pickup zone, with the hourly table's daily totals and quarantine counts."""
        daily_counts = (
            self.store.read(HOURLY_TABLE)
            .groupBy("pickup_date")
            .agg(F.sum("trip_count").alias("day_trips"))
        )
        stored = self.store.read(TRIPS_TABLE).groupBy("pickup_date", "pickup_location")
        stored = stored.agg(
            F.count("*").alias("trips"),
            F.count("dropoff_location").alias("with_dropoff"),
            sum_revenue("total_amount").alias("revenue"),
        )
        stored = stored.join(daily_counts, "pickup_date", "left").selectExpr(
            "'stored' as outcome", "*"
        )
        quarantine_counts = (
            self.quarantine().groupBy("outcome").agg(F.count("*").alias("trips"))
        )
        return stored.unionByName(quarantine_counts, allowMissingColumns=True)

    def _judged(
        self, geo_trips: DataFrame, zone_trips: DataFrame, zones: DataFrame
    ) -> DataFrame:
        """Parse each trip and assign its ``outcome``, keeping the source row in ``original`` only if it is invalid."""
        geo_df = with_zones(
            geo_trips.selectExpr("*", "struct(*, 'coordinate' as layout) as original"),
            zones,
        )
        geo_df = geo_df.withColumnsRenamed(
            {"pickup_location": "from_zone", "dropoff_location": "to_zone"}
        )
        zone_df = zone_trips.selectExpr(
            "*",
            "struct(*, 'zone' as layout) as original",
            "pulocationid as from_zone",
            "dolocationid as to_zone",
        )
        geo_df, zone_df = (
            to_raw_trips(df, keep=["original", "from_zone", "to_zone"])
            for df in (geo_df, zone_df)
        )
        is_clean = replace(self.rules, reject_oversized=False).passes()
        fits_schema = replace(self.rules, reject_oversized=True).passes("size")
        return (
            parse_times(geo_df.unionByName(zone_df, allowMissingColumns=True))
            .withColumns(
                {
                    "pickup_location": F.col("from_zone"),
                    "dropoff_location": F.col("to_zone"),
                }
            )
            .withColumn(
                "outcome",
                F.expr(
                    f"if({is_clean}, if({fits_schema}, 'stored', 'oversized'), 'rejected')"
                ),
            )
            .withColumn("original", F.expr("if(outcome = 'stored', null, original)"))
            .drop("from_zone", "to_zone")
        )
