"""Reports on required fleet size and cab distribution across zones.

These metrics involve pairs of trips, but use sweep-line algorithms over time to avoid self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    date_of,
    epoch_micros,
    epoch_seconds,
)
from curbline.operators.lookup import LookupTable, find_hot_keys
from curbline.operators.ordered import with_running_totals, with_neighbour_weights
from curbline.operators.zones import filter_mapped_trips
from curbline.schemas import ROUTE_KEY
from curbline.scratch import materialize

_UNPIVOT_ENDPOINTS_SQL = (
    "stack(2, pickup_location, pickup_dt, true, dropoff_location, dropoff_dt, false)"
)
_HOT_SLOT_MICROS = 10 * MICROS_PER_SECOND


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each date's trip count, its maximum concurrent trips at any pickup, and the time of that peak.

    Per-minute counts narrow each day's peak to a few candidate minutes. Only those are evaluated
    at exact timestamps, so very few trips are shuffled.
    """
    events = (
        trips.filter("dropoff_dt > pickup_dt")
        .selectExpr("stack(2, pickup_dt, 1, dropoff_dt, -1) as (at, change)")
        .withColumn("minute", F.floor(epoch_seconds("at") / 60))
    )
    aggregates = F.expr("count_if(change > 0) as pickups"), F.expr(
        "sum(change) as change"
    )
    candidates = LookupTable.computed(
        _find_candidate_peak_minutes(
            materialize(events.groupBy("minute").agg(*aggregates))
        )
    )
    timestamp_counts = (
        candidates.join(events, ["minute"])
        .groupBy(*candidates.table.columns, "at")
        .agg(*aggregates)
    )
    timestamp_counts = materialize(timestamp_counts).withColumn(
        "second", F.second("at")
    )
    peak_expr = "min(struct(-(at_start + since_start) as depth, at))"
    return (
        with_running_totals(
            timestamp_counts,
            ["minute"],
            "at",
            {"since_start": "change"},
            blocks=["second"],
        )
        .filter("pickups > 0")
        .groupBy("pickup_date", "trips")
        .agg(
            F.expr(f"-{peak_expr}.depth as peak_trips"),
            F.expr(f"{peak_expr}.at as peak_at"),
        )
    )


def _find_candidate_peak_minutes(minute_counts: DataFrame) -> DataFrame:
    """Return minutes that may contain the daily peak, with their concurrency ``at_start`` and the day's ``trips``.

    A minute's peak concurrency is at least its ending count and at most its starting count plus its pickups.
    """
    minute_counts = minute_counts.selectExpr(
        "*", "date_from_unix_date(int(floor(minute / (24 * 60)))) as pickup_date"
    )
    day_window = "over (partition by pickup_date)"
    return (
        with_running_totals(
            minute_counts, [], "minute", {"at_end": "change"}, blocks=["pickup_date"]
        )
        .filter("pickups > 0")
        .selectExpr(
            "*",
            "at_end - change as at_start",
            f"max(at_end) {day_window} as reached",
            f"sum(pickups) {day_window} as trips",
        )
        .filter("at_start + pickups >= reached")
        .select("pickup_date", "minute", "at_start", "trips")
    )


def cab_balance(trips: DataFrame) -> DataFrame:
    """Return pickups, dropoffs and net cab inflow per location and hour, with a running net total from midnight."""
    flows = (
        trips.selectExpr(f"{_UNPIVOT_ENDPOINTS_SQL} as (location_id, at, is_pickup)")
        .filter("location_id is not null")
        .groupBy(
            "location_id",
            date_of("at").alias("flow_date"),
            F.hour("at").alias("flow_hour"),
        )
        .agg(
            F.expr("count_if(is_pickup) as pickups"),
            F.expr("count_if(not is_pickup) as dropoffs"),
        )
        .withColumn("net_cabs", F.expr("dropoffs - pickups"))
    )
    running_window = Window.partitionBy("location_id", "flow_date").orderBy("flow_hour")
    return flows.withColumn("net_so_far", F.sum("net_cabs").over(running_window))


def sharing_potential(
    trips: DataFrame, zones: DataFrame, max_wait_seconds: int = 300
) -> DataFrame:
    """Count shareable trips and matching trip pairs per pickup zone.

    Two trips match if they have the same route and start within ``max_wait_seconds`` of each other.
    Rows with identical pickup and dropoff times are treated as duplicates, not matches.

    To handle skew, hot routes are partitioned more finely than by day. Trips that start in different
    seconds less than the maximum wait apart always match, so per-second counts are sufficient. Exact
    timestamps matter only within the same second or exactly ``max_wait_seconds`` later. Such trips
    share a ``stripe`` (epoch second modulo the maximum wait), which spreads even a single busy minute
    over many tasks.
    """
    if max_wait_seconds < 1:
        raise ValueError(f"max_wait_seconds must be at least 1, got {max_wait_seconds}")
    trip_counts = (
        filter_mapped_trips(trips, zones)
        .groupBy(*ROUTE_KEY, "pickup_dt", "dropoff_dt")
        .agg(F.count("*").alias("trips"))
        .join(F.broadcast(find_hot_keys(trips, ROUTE_KEY)), list(ROUTE_KEY), "left")
        .withColumn(
            "second",
            F.when(F.isnull("hot_rows"), 0).otherwise(epoch_seconds("pickup_dt")),
        )
        .withColumns(
            {
                "stripe": F.pmod("second", max_wait_seconds),
                "at": epoch_micros("pickup_dt"),
            }
        )
    )
    max_wait_micros = max_wait_seconds * MICROS_PER_SECOND
    per_second = (
        with_neighbour_weights(
            trip_counts,
            [*ROUTE_KEY, "stripe"],
            "at",
            "trips",
            reach=max_wait_micros,
            span=MICROS_PER_DAY,
        )
        .groupBy(*ROUTE_KEY, "second")
        .agg(
            F.expr("sum(trips) as trips"),
            F.expr("sum(if(neighbours > 0, trips, 0)) as shareable"),
            F.expr("sum(trips * neighbours) as partners"),
        )
    )
    return (
        with_neighbour_weights(
            per_second,
            ROUTE_KEY,
            "second",
            "trips",
            reach=max_wait_seconds - 1,
            span=SECONDS_PER_DAY,
        )
        .groupBy("pickup_location")
        .agg(
            F.expr("sum(trips) as trips"),
            F.expr("sum(if(neighbours > 0, trips, shareable)) as shareable"),
            F.expr("sum(partners + trips * neighbours) div 2 as partner_pairs"),
        )
    )


def min_cab_runs(
    trips: DataFrame, zones: DataFrame, max_wait_minutes: int = 60
) -> DataFrame:
    """Return the minimum number of cab runs needed to cover each date's trips.

    A cab waits in its dropoff zone for up to ``max_wait_minutes``. A new run starts at every pickup
    that no waiting cab can serve, and zones are independent. By Hall's theorem, a zone's unmatched
    pickups equal the maximum total *shortage* over disjoint time intervals, where shortage is the
    number of pickups minus the number of cabs that could serve any of them.

    Intervals less than the maximum wait apart can be merged without loss. So within a slot of at most
    that length, an interval can only begin, end, do both or span the slot. The maximum shortage for
    each case is computed per slot in parallel, and each day's slots are then folded in order.
    """
    if max_wait_minutes < 1:
        raise ValueError(f"max_wait_minutes must be at least 1, got {max_wait_minutes}")
    valid_trips = filter_mapped_trips(trips.filter("dropoff_dt > pickup_dt"), zones)
    slot_shortages = _max_shortages_by_slot(
        _build_cab_events(valid_trips, max_wait_minutes * MICROS_PER_MINUTE)
    )
    # The accumulator holds the maximum shortage with the last interval closed or open, and the waiting cab count.
    shortage_expr = """
        aggregate(
            sort_array(collect_list(struct(slot, passes, begins, ends, inside, newly_waiting))),
            named_struct('closed', 0L, 'open', bigint(null), 'waiting', 0L),
            (best, s) -> named_struct(
                'closed', greatest(best.closed, best.closed + s.inside - best.waiting, best.open + s.ends),
                'open', greatest(best.closed + s.begins - best.waiting, best.open + s.passes),
                'waiting', best.waiting + s.newly_waiting
            )
        ).closed as shortage
    """
    per_zone = slot_shortages.groupBy("pickup_date", "zone").agg(
        F.expr("sum(trips) as trips"), F.expr(shortage_expr)
    )
    return per_zone.groupBy("pickup_date").agg(
        F.expr("sum(trips) as trips"), F.expr("sum(shortage) as cab_runs")
    )


def _build_cab_events(trips: DataFrame, max_wait_micros: int) -> DataFrame:
    """Build pickup, arrival and departure events per zone and date, with a time ``slot`` and sort key ``turn``.

    Cabs depart ``max_wait_micros`` after they arrive, ordered after any pickups at the same timestamp.
    Slots are ``max_wait_micros`` long, or only a few seconds for hot (date, zone) keys to reduce skew.
    """
    endpoints = trips.selectExpr(
        "date(pickup_dt) as pickup_date",
        f"{_UNPIVOT_ENDPOINTS_SQL} as (zone, instant, is_pickup)",
    )
    endpoints = endpoints.filter("date(instant) = pickup_date")
    timestamp_counts = (
        endpoints.groupBy("zone", "instant")
        .agg(
            F.expr("count_if(is_pickup) as pickups"),
            F.expr("count_if(not is_pickup) as arrivals"),
        )
        .withColumns(
            {
                "pickup_date": date_of("instant"),
                "at": F.pmod(epoch_micros("instant"), MICROS_PER_DAY),
            }
        )
        .join(
            F.broadcast(find_hot_keys(endpoints, ["pickup_date", "zone"])),
            ["pickup_date", "zone"],
            "left",
        )
        .withColumn(
            "slot_length",
            F.expr(f"if(hot_rows is null, {max_wait_micros}, {_HOT_SLOT_MICROS})"),
        )
    )
    events = timestamp_counts.selectExpr(
        "pickup_date",
        "zone",
        f"""stack(2, at div slot_length, 2 * at, pickups, arrivals, 0L,
                     (at + {max_wait_micros}) div slot_length, 2 * (at + {max_wait_micros}) + 1, 0L, 0L, arrivals)
            as (slot, turn, pickups, arrivals, leavers)""",
    )
    return events.filter("pickups + arrivals + leavers > 0")


def _max_shortages_by_slot(events: DataFrame) -> DataFrame:
    """Return each slot's maximum shortage for an interval that spans it, begins in it, ends in it or lies inside it.

    For intervals that begin in the slot, the caller must still subtract the cabs waiting at the start of the slot.
    """
    running_window = "over (partition by pickup_date, zone, slot order by turn rows unbounded preceding)"
    # The interval from event i to event j has a shortage of begin(i) + finish(j) cabs.
    prefix_sums = events.selectExpr(
        "*",
        f"sum(leavers - pickups) {running_window} - (leavers - pickups) as begin",
        f"sum(pickups - arrivals) {running_window} as finish",
    ).selectExpr("*", f"max(begin) {running_window} + finish as inside")
    return prefix_sums.groupBy("pickup_date", "zone", "slot").agg(
        F.expr("sum(pickups) as trips"),
        F.expr("sum(pickups - arrivals) as passes"),
        F.expr("max(begin) + sum(pickups - arrivals) as begins"),
        F.expr("max(finish) as ends"),
        F.expr("max(inside) as inside"),
        F.expr("sum(arrivals - leavers) as newly_waiting"),
    )
