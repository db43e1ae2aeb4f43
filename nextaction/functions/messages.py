"""The message codec: raw topic records in, parsed events, JSON responses out.

An input record carries its payload as bytes in ``value``.  A good payload is
one flat JSON object of seven strings.  Parsing is permissive: a missing key or
JSON null gives null, a number gives its JSON text, other keys are ignored, and
a payload that is not one JSON object gives an event whose fields are all null.
No row is ever dropped, so every message gets exactly one response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The seven event fields, in the order senders write them.
EVENT_FIELDS = (
    "customerAccountNumber",
    "customerGeo",
    "eventId",
    "eventDate",
    "eventCategory",
    "eventValue",
    "eventSource",
)

#: Fixed event schema; payloads are never schema-inferred.
EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in EVENT_FIELDS])

#: The columns a stream read of a broker topic yields.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

#: Columns that identify one record of a topic.
RECORD_COLUMNS = ("topic", "partition", "offset")

#: Stands in an array after each payload; it is only found there if the payload closed nothing but itself.
_END = "#end"
_BYTE_ORDER_MARK = "\ufeff"

#: JSON reader options: strict JSON (no single quotes), bad rows kept as nulls.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def event_schema(fields: Sequence[str] = EVENT_FIELDS) -> T.StructType:
    """A narrower event schema: parsing fewer fields is cheaper and equal on them."""
    unknown = set(fields) - set(EVENT_FIELDS)
    if unknown:
        raise ValueError(f"not event fields: {sorted(unknown)}")
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes as UTF-8 text, invalid bytes as replacement characters; null stays null, empty stays empty."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def parse_payload(text: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Parse payload text against the (possibly narrowed) event schema; null unless it is one JSON object.

    The text, without a leading byte-order mark, is read as an array of it and an end mark.
    A payload with anything after its object has more elements, or closes the array before
    the mark.  The array is filtered as one value, so that Spark reads the text only once.
    """
    bare = F.when(text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)
    marked = F.concat(F.lit("["), bare, F.lit(f',{{"{fields[0]}":"{_END}"}}]'))
    read = F.from_json(marked, T.ArrayType(event_schema(fields)), JSON_OPTIONS)
    alone = F.filter(F.array(read), lambda r: (F.size(r) == 2) & (F.get(r, F.lit(1))[fields[0]] == _END))
    return F.get(F.get(alone, F.lit(0)), F.lit(0))


def payload_keys(text: Column) -> Column:
    """The top-level keys of a payload that is exactly one JSON object, or null."""
    keys = F.json_object_keys(F.ltrim(text, F.lit(_BYTE_ORDER_MARK)))
    return F.when(parse_payload(text, ("eventId",)).isNotNull(), keys)


def decode_messages(messages: DataFrame, keep: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Keep the record id columns and the payload as text; drop key and times."""
    return messages.select(*keep, payload_text("value").alias("value"))


def parse_events(
    messages: DataFrame,
    keep: Sequence[str] = RECORD_COLUMNS,
    fields: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """One row per message with ``event``: a struct of the event fields."""
    return messages.select(*keep, parse_payload(payload_text("value"), fields).alias("event"))


def extract_fields(
    messages: DataFrame,
    keep: Sequence[str] = RECORD_COLUMNS,
    fields: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Flatten parsed messages into one string column per event field."""
    parsed = parse_events(messages, keep, fields)
    return parsed.select(*keep, *[F.col("event").getField(f).alias(f) for f in fields])


def response_map(event_id: Column | str = "eventId", next_event: Column | str = "nextEvent") -> Column:
    """The response: a two-entry string map, ``eventId`` first, null id kept."""
    eid = F.col(event_id) if isinstance(event_id, str) else event_id
    nxt = F.col(next_event) if isinstance(next_event, str) else next_event
    return F.create_map(F.lit("eventId"), eid, F.lit("nextEvent"), nxt)


def response_json(event_id: Column | str = "eventId", next_event: Column | str = "nextEvent") -> Column:
    """Compact JSON text of the response map, e.g. {"eventId":null,"nextEvent":"X"}."""
    return F.to_json(response_map(event_id, next_event))


def event_json(fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """One JSON object of the event fields, as UTF-8 bytes; the inverse of parsing."""
    return F.to_json(F.struct(*[F.col(f) for f in fields])).cast("binary")


def serialize_events(events: DataFrame, keep: Sequence[str] = ("eventId",)) -> DataFrame:
    """Turn event rows into message payloads, keeping ``keep`` columns alongside."""
    return events.select(*keep, event_json().alias("value"))
