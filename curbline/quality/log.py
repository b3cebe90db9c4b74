"""Data quality checks for the message log: offset gaps, rejected records, duplicates and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from curbline.functions.clock import seconds_between
from curbline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_messages,
    parse_times,
)
from curbline.operators.messages import (
    decode_messages,
    payload_digest,
    with_parsed_payload,
    drop_empty_payloads,
)
from curbline.operators.ordered import percentile, compute_value_ranks
from curbline.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, RAW_TRIP_SCHEMA, TEXT
from curbline.scratch import materialize

# Each cleaning rule is reported as its own stage, except the two timestamp rules, which share one.
_SHARED_STAGES = {"pickup": "times", "dropoff": "times"}


def audit_offsets(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Return the offset range, offset gaps, out-of-order send times and volume of each log partition.

    Consecutive messages are compared within blocks of ``2 ** block_bits`` offsets and then across
    block boundaries, so a large log partition is spread over many tasks.
    """
    block_window = "over (partition by log_partition, block order by log_offset)"
    message_sizes = messages.selectExpr(
        *MESSAGE_KEY,
        "sent_at",
        f"shiftright(log_offset, {block_bits}) as block",
        "nvl(length(payload), 0) as bytes",
    )
    with_previous = message_sizes.selectExpr(
        "*",
        f"lag(log_offset) {block_window} as offset_before",
        f"lag(sent_at) {block_window} as sent_before",
    )
    block_stats = with_previous.groupBy("log_partition", "block").agg(
        F.expr("count(*) as messages"),
        F.expr("min(log_offset) as first_offset"),
        F.expr("max(log_offset) as last_offset"),
        F.expr("min_by(sent_at, log_offset) as first_sent"),
        F.expr("max_by(sent_at, log_offset) as last_sent"),
        F.expr("count_if(log_offset - 1 > offset_before) as gaps"),
        F.expr("count_if(sent_at < sent_before) as time_reversals"),
        F.expr("count_if(bytes = 0) as empty_payloads"),
        F.expr("sum(bytes) as payload_bytes"),
    )
    partition_window = "over (partition by log_partition order by block)"
    block_boundaries = block_stats.selectExpr(
        "*",
        f"lag(last_offset) {partition_window} as offset_before",
        f"lag(last_sent) {partition_window} as sent_before",
    )
    return block_boundaries.groupBy("log_partition").agg(
        F.expr("sum(messages) as messages"),
        F.expr("min(first_offset) as first_offset"),
        F.expr("max(last_offset) as last_offset"),
        F.expr("sum(gaps) + count_if(first_offset - 1 > offset_before) as gaps"),
        F.expr(
            "max(last_offset) - min(first_offset) + 1 - sum(messages) as missing_offsets"
        ),
        F.expr(
            "sum(time_reversals) + count_if(first_sent < sent_before) as time_reversals"
        ),
        F.expr("sum(empty_payloads) as empty_payloads"),
        F.expr("sum(payload_bytes) as payload_bytes"),
    )


def count_stages(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the messages remaining and dropped at each cleaning stage, in a single pass."""
    rule_names = list(rules.checks)
    count_exprs = {"read": "count(*)"}
    for num_applied, name in enumerate(rule_names, 1):
        count_exprs[_SHARED_STAGES.get(name, name)] = (
            f"count_if({rules.passes(*rule_names[:num_applied])})"
        )
    counts = parse_times(decode_messages(messages, keep=())).selectExpr(
        f"array({', '.join(count_exprs.values())}) as counts"
    )
    return counts.select("counts", F.posexplode(F.lit(list(count_exprs)))).selectExpr(
        "pos + 1 as stage_no",
        "col as stage",
        "counts[pos] as rows_left",
        "counts[greatest(pos - 1, 0)] - counts[pos] as rows_dropped",
    )


def find_rejected_messages(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return messages that fail cleaning, with the original payload and a ``bad_<rule>`` flag per rejection reason."""
    parsed = parse_times(decode_messages(messages, keep=MESSAGE_SCHEMA.names))
    reasons = [name for name in rules.checks if name != "fare_present"]
    flags = [
        f"({rules.passes(reason)}) is not true as bad_{reason}" for reason in reasons
    ]
    return parsed.filter(f"({rules.passes()}) is not true").selectExpr(
        *MESSAGE_SCHEMA.names, *flags
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return counts and first and last send times per payload field, including unknown fields that decoding ignores."""
    documents = with_parsed_payload(messages, MapType(TEXT, TEXT))
    fields = documents.selectExpr("sent_at", "explode(document) as (field_name, value)")
    return fields.groupBy("field_name").agg(
        F.col("field_name").isin(RAW_TRIP_SCHEMA.names).alias("is_known"),
        F.expr("count(*) as occurrences"),
        F.expr("count_if(value is null) as null_values"),
        F.expr("min(sent_at) as first_sent_at"),
        F.expr("max(sent_at) as last_sent_at"),
    )


def find_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return one row per duplicated payload, identified by the partition and offset of its first message.

    Only each payload's hash is shuffled. Its aggregation state holds at most one entry per log partition.
    """
    by_digest = drop_empty_payloads(messages).groupBy(payload_digest().alias("digest"))
    summary = by_digest.agg(
        F.expr("min(struct(sent_at, log_partition, log_offset)) as first"),
        F.expr("count(*) as copies"),
        F.expr("max(sent_at) as last_sent_at"),
        F.expr("bigint(size(collect_set(log_partition))) as partitions_hit"),
    )
    return summary.filter("copies > 1").selectExpr(
        "first.log_partition",
        "first.log_offset",
        "copies",
        "first.sent_at as first_sent_at",
        "last_sent_at",
        "partitions_hit",
    )


def lag_by_date(messages: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Summarize the arrival lag of clean trips (seconds from dropoff to send time) per pickup date."""
    trips = clean_messages(messages, ["sent_at"], rules)
    lags = trips.select(
        "pickup_date", seconds_between("dropoff_dt", "sent_at").alias("lag")
    )
    # Ranking reads the counts twice, so materialize them to avoid parsing the log again.
    lag_counts = materialize(lags.groupBy("pickup_date", "lag").count())
    ranks = compute_value_ranks(
        lag_counts,
        ["pickup_date"],
        "lag",
        weight="count",
        block=F.shiftright("lag", 14),
    )
    return ranks.groupBy("pickup_date").agg(
        F.expr("sum(copies) as trips"),
        F.expr("sum(if(lag > 3600, copies, 0)) as over_hour"),
        F.expr("sum(if(lag > 86400, copies, 0)) as over_day"),
        percentile("lag", 50).alias("median_lag"),
        percentile("lag", 99).alias("p99_lag"),
        F.expr("max(lag) as max_lag"),
    )
