"""Jobs that follow accounts and events over time and across tables."""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextaction.functions.messages import MESSAGE_SCHEMA, RECORD_COLUMNS, response_json
from nextaction.functions.scoring import hash_confidence
from nextaction.operators import deliveries, erasure, histories, ledger, pseudonyms
from nextaction.operators.corrections import outcome_corrections
from nextaction.operators.decide import parsed_messages
from nextaction.operators.thresholds import threshold_sweep
from nextaction.plans.decisions import shipped_ruleset
from nextaction.plans.messages import decided_messages
from nextaction.session import new_work_dir
from nextaction.sources import tables


def rapid_decline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Declined transactions that are at least the third on their account within 24 hours."""
    decided = decided_messages(spark, folder, fields=("eventId", "customerAccountNumber"), keep=histories.ARRIVAL)
    return histories.rapid_declines(decided, least=3, hours=24)


def dispute_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Every opened dispute with its closing and how long it was open."""
    raw = tables.messages(spark, folder).select(*histories.ARRIVAL, "value")
    fields = ("eventId", "customerAccountNumber", "eventCategory", "eventValue")
    return histories.followed_disputes(parsed_messages(raw, histories.ARRIVAL, fields))


def unified_event_ledger(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One decided row per event of the topic and the landed files.

    Under ``output`` (a fresh folder under the shared root when not given) are written:
    ``ledger``; ``versions``, every distinct version of every event; ``conflicts``, those
    of events with several; and ``quarantine``, deliveries without an event id.
    """
    target = output or new_work_dir(spark, "event-ledger")
    # Kept on disk, so that both tables are written from one reading and parsing of the input.
    rows = ledger.arrivals(tables.messages(spark, folder), tables.card_events(spark, folder)).persist(StorageLevel.DISK_ONLY)
    try:
        rows.where(F.col("eventId").isNull()).write.parquet(f"{target}/quarantine")
        ledger.event_versions(rows).write.parquet(f"{target}/versions")
    finally:
        rows.unpersist()
    versions = spark.read.parquet(f"{target}/versions")
    ledger.event_ledger(versions, shipped_ruleset(spark, folder)).write.parquet(f"{target}/ledger")
    found = spark.read.parquet(f"{target}/ledger")
    # Counted first: with their number known, few events are sent to the versions instead of shuffling all versions.
    several = found.where("versions > 1").select("eventId", "versions").persist(StorageLevel.DISK_ONLY)
    try:
        several.count()
        ledger.conflicting_versions(versions, several).write.parquet(f"{target}/conflicts")
    finally:
        several.unpersist()
    return found


def erase_account(spark: SparkSession, folder: str, account: str = "8937046152208", output: str | None = None) -> DataFrame:
    """The stored messages without those that name ``account``.

    Cleaned copies of the messages, landed events and scores are written under ``output``
    (a fresh folder under the shared root when not given); the tables of ``folder`` stay
    as they are.
    """
    target = output or new_work_dir(spark, "erased-account")
    messages = erasure.marked_messages(tables.messages(spark, folder), account)
    events = erasure.marked_events(tables.card_events(spark, folder), account)
    copy = tables.table_path(target, "event_messages")
    messages.where("not erased").select(*MESSAGE_SCHEMA.fieldNames()).write.parquet(copy)
    events.where("not erased").drop("erased").write.parquet(tables.table_path(target, "card_events"))
    scores = erasure.remaining_scores(tables.event_scores(spark, folder), messages, events)
    scores.write.parquet(tables.table_path(target, "event_scores"))
    return tables.messages(spark, target)


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and late payments that would pass at every score threshold, by source of the score."""
    raw = tables.messages(spark, folder).select(*RECORD_COLUMNS, "value")
    parsed = parsed_messages(raw, RECORD_COLUMNS, ("eventId", "eventCategory", "eventValue"))
    joined = deliveries.attach_supplied_scores(parsed, deliveries.latest_scores(tables.event_scores(spark, folder)))
    return threshold_sweep(
        joined.select(
            "eventCategory",
            "eventValue",
            F.coalesce("_supplied", hash_confidence("eventId")).alias("confidence"),
            F.when(F.col("_supplied").isNotNull(), "supplied").otherwise("hash").alias("score_source"),
        )
    )


def decision_corrections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every change of an event's next action by a score that arrived after its first decision.

    Under ``output`` (a fresh folder under the shared root when not given) are written
    ``corrections`` and, as messages to publish, their ``responses``.
    """
    target = output or new_work_dir(spark, "decision-corrections")
    raw = tables.messages(spark, folder).select(*histories.ARRIVAL, "value")
    parsed = parsed_messages(raw, histories.ARRIVAL, ("eventId", "eventCategory", "eventValue"))
    outcome_corrections(parsed, tables.event_scores(spark, folder), shipped_ruleset(spark, folder)).write.parquet(f"{target}/corrections")
    found = spark.read.parquet(f"{target}/corrections")
    found.select(response_json("eventId", "nextEvent").alias("value")).write.parquet(f"{target}/responses")
    return found


def account_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """For every event, counts of what its account did before, as input for a scoring model."""
    raw = tables.messages(spark, folder).select(*histories.ARRIVAL, "value")
    fields = ("eventId", "customerAccountNumber", "eventCategory", "eventValue")
    return histories.account_features(parsed_messages(raw, histories.ARRIVAL, fields))


def pseudonymized_events(spark: SparkSession, folder: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Every message's event with a stable token in place of the account number.

    Landed events are written with the same tokens.  Both tables go under ``output`` (a
    fresh folder under the shared root when not given).  Without a ``secret`` a new one is
    drawn and forgotten, so tokens agree within this release only.
    """
    target, key = output or new_work_dir(spark, "pseudonymized"), secret or secrets.token_hex(32)
    raw = tables.messages(spark, folder).select(*RECORD_COLUMNS, "value")
    names = {name: tables.table_path(target, name) for name in ("event_messages", "card_events")}
    pseudonyms.pseudonymized(parsed_messages(raw, RECORD_COLUMNS), key).write.parquet(names["event_messages"])
    pseudonyms.pseudonymized(tables.card_events(spark, folder), key).write.parquet(names["card_events"])
    return spark.read.parquet(names["event_messages"])
