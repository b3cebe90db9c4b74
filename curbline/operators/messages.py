"""Serialize and deserialize raw trips as UTF-8 JSON payloads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from curbline.functions.numbers import finite_or_null
from curbline.operators.projection import with_columns_once
from curbline.schemas import DOUBLE, MESSAGE_KEY, RAW_TRIP_SCHEMA

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def encode_trips(trips: DataFrame) -> DataFrame:
    """Serialize each raw trip to a JSON ``payload`` with all nine fields, including nulls."""
    json_text = F.to_json(
        F.struct(*RAW_TRIP_SCHEMA.names), {"ignoreNullFields": "false"}
    )
    return trips.select(json_text.cast("binary").alias("payload"))


def with_parsed_payload(messages: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Parse the payload with ``schema`` into ``document``, which is null unless the payload is a single JSON object."""
    # from_json ignores content after the first value. To detect it, parse the payload as the first element
    # of an array that must have exactly two, the second being a random sentinel that producers cannot predict.
    field = RAW_TRIP_SCHEMA.names[0]
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit("["),
        F.expr("try_validate_utf8(string(payload))"),
        F.lit(f',{{"{field}":"{sentinel}"}}]'),
    )
    parsed = with_columns_once(
        messages, document=F.from_json(wrapped_json, ArrayType(schema), _JSON_OPTIONS)
    )
    is_single_object = (F.size("document") == 2) & (
        F.get("document", 1)[field] == sentinel
    )
    return parsed.withColumn("document", F.when(is_single_object, F.get("document", 0)))


def decode_messages(
    messages: DataFrame, keep: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Return the columns in ``keep`` and the nine fields decoded from each payload. No message is dropped.

    If a payload is not a single UTF-8 JSON object, all nine fields are null. A missing, mistyped or
    non-finite value nulls only that field.
    """
    decoded = with_parsed_payload(messages, RAW_TRIP_SCHEMA).selectExpr(
        *keep, "inline(array(document))"
    )
    return decoded.withColumns(
        {
            field.name: finite_or_null(F.col(field.name))
            for field in RAW_TRIP_SCHEMA
            if field.dataType == DOUBLE
        }
    )


def drop_empty_payloads(messages: DataFrame) -> DataFrame:
    """Drop messages with a null or empty payload."""
    return messages.filter("length(payload) > 0")


def payload_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the payload."""
    return F.expr("unhex(sha2(payload, 256))")
