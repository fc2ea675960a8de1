"""Decoding and encoding of the JSON payloads carried by the shop's record feeds.

Decoding rules, shared by every feed:

* the record ``value`` is UTF-8 JSON, read against declared fields;
* a field that is missing, JSON null or of the wrong JSON type is NULL on its own, so a
  quoted amount is NULL while the other fields still decode; extra fields are ignored;
* a NULL or empty value, or text that is not one complete JSON object, leaves every
  payload field NULL and the record is kept;
* event time is zoneless ``yyyy-MM-dd HH:mm:ss`` text meant as UTC; other forms are NULL;
* text fields are kept exactly as sent (no trimming, case kept).

Everything is a native expression; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Declared payload fields per feed. The event time is declared as text and parsed
# separately, so that only the exact zoneless form is accepted.
ORDER_FIELDS = ("type STRING, order_id STRING, user_id STRING, city STRING, "
                "amount DOUBLE, timestamp STRING")
AD_VIEW_FIELDS = "type STRING, ad_id STRING, ad_type STRING, timestamp STRING"
AD_CLICK_FIELDS = "type STRING, ad_id STRING, timestamp STRING"

EVENT_TIME_FIELD = "timestamp"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Record columns that decoded rows keep, with the broker's timestamp renamed.
RECORD_COLUMNS = ("topic", "partition", "offset")


def _struct(fields: str | StructType) -> StructType:
    return fields if isinstance(fields, StructType) else StructType.fromDDL(fields)


def payload_text(value: Column | str = "value") -> Column:
    """The record value as text (the bytes are UTF-8)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_objects(text: Column, fields: str | StructType) -> Column:
    """The JSON objects in ``text``, which ``single_object`` takes further.

    Read as the items of an array, so that text after an object, a second object and an
    array don't pass for one object. Single quotes and bare NaN are no JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(_struct(fields)), strict)


def single_object(parsed: Column) -> Column:
    """The object of ``parse_objects``; NULL for NULL, empty or broken text, or several."""
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def parse_event_time(text: Column) -> Column:
    """Zoneless ``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; any other form is NULL.

    The explicit offset makes the result independent of the session time zone.
    """
    return F.when(
        text.rlike(_EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(EVENT_TIME_FORMAT + " Z")),
    )


def decode_records(records: DataFrame, fields: str | StructType,
                   keep: tuple[str, ...] = RECORD_COLUMNS,
                   time_field: str = EVENT_TIME_FIELD,
                   with_decodable: bool = False, parse_time: bool = True) -> DataFrame:
    """Decode each record's JSON ``value`` into typed columns, one row per record.

    Output: the ``keep`` record columns, ``broker_time`` (the record timestamp), the
    declared fields in order, with ``time_field`` parsed and renamed ``event_time``;
    with ``with_decodable``, also ``decodable`` (the value is one complete JSON object).
    Without ``parse_time``, ``event_time`` is the text as sent, so that a caller who first
    drops records can apply ``parse_event_time`` to the others only.
    """
    schema = _struct(fields)
    text = payload_text("value")
    # Each record is parsed once: the parse sits in its own projection, and the fields come
    # out of a one-row generator. Spark pushes filters on the decoded fields (``event_time IS NOT
    # NULL``, which every event-time window adds) down to the generator but not below it,
    # so they never re-run the parse.
    checked = records.select(*keep, F.col("timestamp").alias("broker_time"),
                             parse_objects(text, schema).alias("_parsed"))
    parsed = checked.select(*keep, "broker_time", single_object(F.col("_parsed")).alias("_payload"))
    columns = []
    for field in schema.fields:
        value = F.col("_payload").getField(field.name)
        if field.name == time_field:
            columns.append((parse_event_time(value) if parse_time else value).alias("event_time"))
        else:
            columns.append(value.alias(field.name))
    extra = [F.col("_payload").isNotNull().alias("decodable")] if with_decodable else []
    row = F.struct(*columns, *extra)
    return parsed.select(*keep, "broker_time", F.inline(F.array(row)))


def decode_orders(records: DataFrame, with_decodable: bool = False, parse_time: bool = True) -> DataFrame:
    """Order records decoded: topic, partition, offset, broker_time, type, order_id,
    user_id, city, amount, event_time (and ``decodable`` on request)."""
    return decode_records(records, ORDER_FIELDS, with_decodable=with_decodable, parse_time=parse_time)


def encode_order_message(order_id: Column, city: Column, amount: Column,
                         event_time: Column) -> Column:
    """UTF-8 JSON text of an order: amount rounded to 2 decimals (half away from zero),
    time as zoneless ``yyyy-MM-dd HH:mm:ss`` in UTC. NULL fields are left out."""
    body = F.struct(order_id.alias("order_id"), city.alias("city"),
                    F.round(amount, 2).alias("amount"), event_time.alias("timestamp"))
    return F.to_json(body, {"timestampFormat": EVENT_TIME_FORMAT, "timeZone": "UTC"})
