"""Jobs over raw event messages: decoding, deciding, reports and checks.

Every job reads ``event_messages`` with its declared schema and names only the
columns it needs, so the Parquet scan reads nothing more.  Deciding a message
parses only the payload fields the job uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextaction.functions.messages import (
    EVENT_FIELDS,
    RECORD_COLUMNS,
    decode_messages as decode,
    extract_fields,
    parse_events,
)
from nextaction.functions.scoring import hash_confidence
from nextaction.operators import deliveries, quality, reports, rulesets, sketches
from nextaction.operators.backfill import missing_responses
from nextaction.operators.decide import decide_messages, parsed_messages
from nextaction.operators.upsert import merge_responses, read_responses
from nextaction.plans.decisions import shipped_ruleset
from nextaction.session import folder_exists, new_work_dir
from nextaction.sources import tables


def _messages(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The message table's ``columns``; nothing else is read."""
    return tables.messages(spark, folder).select(*columns)


def decided_messages(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = ("eventId",),
    keep: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Every message decided by the stored shipped rules, with the given parsed fields."""
    ruleset = shipped_ruleset(spark, folder)
    raw = _messages(spark, folder, list(dict.fromkeys([*keep, "value"])))
    return decide_messages(raw, ruleset, keep=keep, fields=fields)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as UTF-8 text, with its topic, partition and offset."""
    return decode(tables.messages(spark, folder))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload parsed against the seven-field event schema."""
    return parse_events(_messages(spark, folder, [*RECORD_COLUMNS, "value"]))


def extract_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each message flattened into the seven event columns."""
    return extract_fields(_messages(spark, folder, [*RECORD_COLUMNS, "value"]))


def decide_message_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decide every stored message, write one response per message, return them.

    Responses go to ``output`` (a fresh folder under the shared root when not
    given) as Parquet; the written table is read back.
    """
    decided = decided_messages(spark, folder).select(*RECORD_COLUMNS, "eventId", "nextEvent", "value")
    target = output or new_work_dir(spark, "responses")
    decided.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def answer_missed_messages(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Find every response that the folder ``published`` lacks, add it there and return those added.

    Without ``published`` nothing counts as published, and the answers to all messages go
    to a fresh folder under the shared root.  What is missing is written down before it is
    added, so a run that fails can be repeated; a run after a finished one adds nothing.
    """
    sink = published or new_work_dir(spark, "published-responses")
    if folder_exists(spark, f"{sink}/_spark_metadata"):
        raise ValueError(f"{sink} is the sink of a stream, and Spark would not read what others add to it; copy its rows to another folder")
    answers = "value string"
    held = spark.read.schema(answers).parquet(sink) if folder_exists(spark, sink) else spark.createDataFrame([], answers)
    missing = new_work_dir(spark, "missing-responses")
    missing_responses(decided_messages(spark, folder, keep=()), held).write.parquet(missing)
    found = spark.read.schema(answers).parquet(missing)
    found.write.mode("append").parquet(sink)
    return found


def decided_events_audit(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the audit table of every decided message: fields, score, next action."""
    decided = decided_messages(spark, folder, fields=EVENT_FIELDS).select(
        *RECORD_COLUMNS, *EVENT_FIELDS, "confidence", "nextEvent"
    )
    target = output or new_work_dir(spark, "decided-events")
    decided.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per next action over all messages, with shares."""
    total = tables.messages(spark, folder).select(F.count(F.lit(1))).scalar()
    return reports.outcome_counts(decided_messages(spark, folder, keep=()), total)


def outcome_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions broken down by the channel that sent the event."""
    return reports.outcome_share_by_source(decided_messages(spark, folder, fields=("eventSource",), keep=()))


def top_accounts_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts sending the most messages, with their declines."""
    decided = decided_messages(spark, folder, fields=("customerAccountNumber",), keep=())
    return reports.top_accounts_by_activity(decided, 10)


def top_declined_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the three accounts with the most declined transactions."""
    decided = decided_messages(spark, folder, fields=("customerAccountNumber",), keep=("timestamp",))
    return reports.top_declined_accounts_daily(decided, 3)


def account_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: messages, decisions by kind, first and last broker time."""
    decided = decided_messages(spark, folder, fields=("customerAccountNumber",), keep=("timestamp",))
    return reports.account_outcome_summary(decided)


def unknown_event_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose (category, value) pair is outside the feed's kinds."""
    return quality.unknown_event_kinds(decided_messages(spark, folder, keep=()))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once, and whether their decisions agree."""
    outcomes = shipped_ruleset(spark, folder).outcomes()
    return deliveries.duplicate_event_ids(decided_messages(spark, folder), outcomes)


def upsert_responses_by_event(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every message's response into a responses table keyed by event id.

    The merge is insert-only: an id already in the table is never rewritten.
    """
    decided = decided_messages(spark, folder, keep=(*RECORD_COLUMNS, "timestamp"))
    target = table or new_work_dir(spark, "responses-by-event")
    merge_responses(decided, target)
    return read_responses(spark, target)


def typed_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's event date text and its zone-less timestamp."""
    parsed = parsed_messages(_messages(spark, folder, [*RECORD_COLUMNS, "value"]), RECORD_COLUMNS, ("eventDate",))
    return quality.typed_event_dates(parsed)


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the topic more than an hour after their event."""
    raw = _messages(spark, folder, [*RECORD_COLUMNS, "timestamp", "value"])
    parsed = parsed_messages(raw, (*RECORD_COLUMNS, "timestamp"), ("eventId", "eventDate"))
    return quality.late_events(parsed, 3600)


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset range, gaps and time range."""
    raw = tables.messages(spark, folder).select("topic", "partition", "offset", "timestamp")
    return deliveries.partition_offset_summary(raw)


def quarantine_bad_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write messages that carry no usable event, with the reason, to a quarantine folder."""
    bad = quality.quarantine_messages(_messages(spark, folder, [*RECORD_COLUMNS, "value"]))
    target = output or new_work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def unexpected_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Payload keys beyond the seven the event schema reads, with row counts."""
    return quality.unexpected_payload_keys(_messages(spark, folder, ["value"]))


def latest_event_scores(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One valid, latest supplied score per event id; invalid scores are set aside.

    Invalid scores (null or outside 0..100) are written to ``quarantine``
    (a fresh folder under the shared root when not given).
    """
    scores = tables.event_scores(spark, folder)
    target = quarantine or new_work_dir(spark, "invalid-scores")
    deliveries.invalid_scores(scores).write.mode("overwrite").parquet(target)
    return deliveries.latest_scores(scores)


def decide_with_supplied_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Decide messages with a scorer's latest valid score where one exists, else the hash score."""
    ruleset = shipped_ruleset(spark, folder)
    raw = _messages(spark, folder, [*RECORD_COLUMNS, "value"])
    parsed = parsed_messages(raw, RECORD_COLUMNS, ("eventId", "eventCategory", "eventValue"))
    latest = deliveries.latest_scores(tables.event_scores(spark, folder))
    joined = deliveries.attach_supplied_scores(parsed, latest)
    scored = joined.select(
        *RECORD_COLUMNS,
        "eventId",
        "eventCategory",
        "eventValue",
        F.coalesce(F.col("_supplied"), hash_confidence("eventId")).alias("confidence"),
        F.when(F.col("_supplied").isNotNull(), F.lit("supplied")).otherwise(F.lit("hash")).alias("score_source"),
    )
    decided = rulesets.decide_with(scored, ruleset, "nextEvent", "_rule")
    return decided.select(*RECORD_COLUMNS, "eventId", "confidence", "score_source", "nextEvent")


def approx_distinct_accounts_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different accounts that received each next action."""
    decided = decided_messages(spark, folder, fields=("customerAccountNumber",), keep=())
    return sketches.approx_distinct_by(decided, "nextEvent", "customerAccountNumber", "accounts")


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th-percentile confidence per event category."""
    raw = _messages(spark, folder, ["value"])
    parsed = parsed_messages(raw, (), ("eventId", "eventCategory"))
    scored = parsed.select("eventCategory", hash_confidence("eventId").alias("confidence"))
    return sketches.approx_quantiles_by(scored, "eventCategory", "confidence")


def heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts sending at least one percent of all messages, with their counts."""
    raw = _messages(spark, folder, ["value"])
    accounts = parsed_messages(raw, (), ("customerAccountNumber",))
    total = tables.messages(spark, folder).select(F.count(F.lit(1))).scalar()
    return sketches.heavy_hitters(accounts, "customerAccountNumber", 0.01, total)


def score_source_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """How message decisions move when scorers' supplied scores replace the built-in score."""
    ruleset = shipped_ruleset(spark, folder)
    raw = _messages(spark, folder, [*RECORD_COLUMNS, "value"])
    parsed = parsed_messages(raw, RECORD_COLUMNS, ("eventId", "eventCategory", "eventValue"))
    latest = deliveries.latest_scores(tables.event_scores(spark, folder))
    joined = deliveries.attach_supplied_scores(parsed, latest)
    scored = joined.select(
        "eventCategory",
        "eventValue",
        hash_confidence("eventId").alias("confidence"),
        F.col("_supplied").alias("supplied"),
    )
    return rulesets.score_source_what_if(scored, ruleset)


def daily_outcome_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per next action per UTC day, with the change from the day before."""
    return reports.daily_outcome_trend(decided_messages(spark, folder, keep=("timestamp",)))
