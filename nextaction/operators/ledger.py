"""One ledger of the events of all channels: each event once, conflicting versions set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.functions.messages import EVENT_FIELDS, RECORD_COLUMNS
from nextaction.operators.decide import decide_events, parsed_messages
from nextaction.operators.decision_table import StoredRuleSet
from nextaction.operators.rules import RuleSet

#: The fields whose values make up a version of an event, in comparing order.
VERSION_FIELDS = tuple(f for f in EVENT_FIELDS if f != "eventId")


def arrivals(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Every delivery of both channels: event fields, ``channel``, ``arrived_at`` and its ``origin``."""
    record = F.concat_ws(":", *[F.col(c).cast("string") for c in RECORD_COLUMNS])
    topic = parsed_messages(messages, (*RECORD_COLUMNS, "timestamp"), EVENT_FIELDS).select(
        *EVENT_FIELDS, F.lit("topic").alias("channel"), F.col("timestamp").alias("arrived_at"), record.alias("origin")
    )
    files = landed.select(*EVENT_FIELDS, F.lit("file").alias("channel"), F.col("landed_at").alias("arrived_at"), F.col("landed_file").alias("origin"))
    return topic.unionByName(files)


def event_versions(rows: DataFrame) -> DataFrame:
    """One row per event id and distinct set of other fields, with its first arrival and number of deliveries.

    Ties go to the channel first in the alphabet.
    """
    first = F.min(F.struct("arrived_at", "channel")).alias("first")
    grouped = rows.where(F.col("eventId").isNotNull()).groupBy("eventId", *VERSION_FIELDS)
    return grouped.agg(first, F.count(F.lit(1)).alias("deliveries")).select("eventId", "first.*", *VERSION_FIELDS, "deliveries")


def event_ledger(versions: DataFrame, ruleset: RuleSet | StoredRuleSet) -> DataFrame:
    """One decided row per event id: the version that arrived first, with all deliveries and versions counted.

    Versions that arrived together on one channel are ranked by their fields, nulls first.
    """
    first = F.min(F.struct("arrived_at", "channel", *VERSION_FIELDS)).alias("first")
    events = versions.groupBy("eventId").agg(first, F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("versions"))
    decided = decide_events(events.select("eventId", "first.*", "deliveries", "versions"), ruleset)
    return decided.select("eventId", "channel", "arrived_at", *VERSION_FIELDS, "nextEvent", "deliveries", "versions")


def conflicting_versions(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """All versions of the events that the ledger has several versions of."""
    return versions.join(ledger.where("versions > 1").select("eventId"), "eventId", "left_semi")
