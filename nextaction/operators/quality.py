"""Input quality: messages without an event, unknown kinds, unexpected keys, dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.functions.dates import event_instant_utc, event_time, seconds_between
from nextaction.functions.messages import EVENT_FIELDS, RECORD_COLUMNS, parse_payload, payload_keys, payload_text
from nextaction.operators.cards import known_pair

#: Why a message carries no usable event.
REASONS = ("null_payload", "empty_payload", "not_json_object", "no_event_fields")



def no_event_reason(raw: Column, text: Column, event: Column) -> Column:
    """The quarantine reason of a payload, or null when it carries an event.

    ``raw`` is the payload bytes, ``text`` the decoded payload and ``event`` the
    parsed struct.  ``payload_keys`` is null unless the text (white space
    around it allowed) is one JSON object, which separates broken text, arrays
    and bare scalars from objects; an object carries no event when none of the
    seven event keys (matched case-sensitively) holds a non-null value.
    """
    has_field = F.lit(False)
    for f in EVENT_FIELDS:
        has_field = has_field | event.getField(f).isNotNull()
    # A payload with any event field is a JSON object, so the keys check (a
    # second parse) only runs for the few rows that carry no event field.
    return (
        F.when(raw.isNull(), F.lit("null_payload"))
        .when(F.length(raw) == 0, F.lit("empty_payload"))
        .when(has_field, F.lit(None).cast("string"))
        .when(payload_keys(text).isNull(), F.lit("not_json_object"))
        .otherwise(F.lit("no_event_fields"))
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no event, with the reason and the payload unchanged."""
    # Decode and parse in their own projection so each runs once per row.
    parsed = messages.select(
        *RECORD_COLUMNS,
        "value",
        payload_text("value").alias("_text"),
        parse_payload(payload_text("value")).alias("_event"),
    )
    reasoned = parsed.select(
        *RECORD_COLUMNS,
        no_event_reason(F.col("value"), F.col("_text"), F.col("_event")).alias("reason"),
        "value",
    )
    return reasoned.filter(F.col("reason").isNotNull())


def unknown_event_kinds(decided: DataFrame) -> DataFrame:
    """Rows per (category, value) pair outside the feed's kinds, and how many got decided.

    Pairs compare exactly, null included; ``decided`` counts rows whose next
    action is not the default (e.g. a transaction with an unknown value).
    """
    return (
        decided.filter(~known_pair("eventCategory", "eventValue"))
        .groupBy("eventCategory", "eventValue")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("nextEvent") != "DEFAULT_NEXT_ACTION", F.lit(1))).alias("decided"),
        )
    )


def unexpected_payload_keys(messages: DataFrame) -> DataFrame:
    """Rows per top-level payload key outside the seven event keys (case-sensitive).

    A key repeated inside one object counts once for that row.
    """
    keys = messages.select(F.array_distinct(payload_keys(payload_text("value"))).alias("keys"))
    extra = keys.select(F.explode(F.array_except("keys", F.array(*[F.lit(f) for f in EVENT_FIELDS]))).alias("key_name"))
    return extra.groupBy("key_name").agg(F.count(F.lit(1)).alias("rows"))


def typed_event_dates(parsed: DataFrame) -> DataFrame:
    """Each row's eventDate text and its zone-less timestamp (null unless the feed's form)."""
    return parsed.select(*RECORD_COLUMNS, "eventDate", event_time("eventDate").alias("event_time"))


def late_events(parsed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Rows whose broker time is more than ``threshold_seconds`` after the event time.

    The event date is read as UTC wall-clock time; rows without an accepted
    event date never appear.
    """
    timed = parsed.select(
        *RECORD_COLUMNS,
        "eventId",
        event_time("eventDate").alias("event_time"),
        event_instant_utc("eventDate").alias("_event_instant"),
        "timestamp",
    )
    lag_micros = F.unix_micros("timestamp") - F.unix_micros("_event_instant")
    late = timed.filter(lag_micros > F.lit(threshold_seconds * 1_000_000))
    return late.select(
        *RECORD_COLUMNS,
        "eventId",
        "event_time",
        "timestamp",
        seconds_between(F.col("_event_instant"), F.col("timestamp")).alias("lag_seconds"),
    )
