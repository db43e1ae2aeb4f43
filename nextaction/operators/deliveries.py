"""Delivery checks: repeats, replays, partitions, supplied scores, upserts.

The feed is at-least-once: producers retry, records are republished to a
replay topic, and a dump may be landed twice.  These jobs find the repeats,
check that repeats get equal decisions, and keep exactly one response per
event id.  Every grouping uses map-side partial aggregation; "earliest" and
"latest" picks are ``min`` of an ordered struct, which combines partially, so
a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _outcome_bits(outcomes: Sequence[str]) -> dict[str, dict[str, int]]:
    """A bit for every outcome, 63 to a column: column name -> outcome -> bit."""
    return {f"_seen_{at}": {o: 1 << i for i, o in enumerate(outcomes[at : at + 63])} for at in range(0, len(outcomes), 63)}


def _seen(bits: dict[str, dict[str, int]]) -> list[Column]:
    """The outcomes of a group's rows as bit sets, which hash aggregation holds in place."""
    columns = []
    for name, each in bits.items():
        index = F.create_map(*[F.lit(x) for o, bit in each.items() for x in (o, bit)])
        columns.append(F.bit_or(F.element_at(index, F.col("nextEvent")).cast("bigint")).alias(name))
    return columns


def _number_seen(bits: dict[str, dict[str, int]]) -> Column:
    return reduce(Column.__add__, [F.coalesce(F.bit_count(name), F.lit(0)) for name in bits]).cast("bigint")


def duplicate_event_ids(decided: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Event ids seen in two or more rows: rows, distinct records, topics, outcomes.

    ``outcomes`` lists every next action that can occur.  The counts are built in
    three hash aggregations: per record (id, topic, partition, offset), then per
    (id, topic), then per id.  Each is partly done before its shuffle, so the rows
    of a hot id never gather in one task.
    """
    bits = _outcome_bits(outcomes)
    merged = [F.bit_or(name).alias(name) for name in bits]
    rows = decided.filter(F.col("eventId").isNotNull())
    per_record = rows.groupBy("eventId", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"), *_seen(bits))
    per_topic = per_record.groupBy("eventId", "topic").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("records"), *merged
    )
    per_id = per_topic.groupBy("eventId").agg(
        F.sum("n").alias("rows"), F.sum("records").alias("records"), F.count(F.lit(1)).alias("topics"), *merged
    )
    repeated = per_id.filter(F.col("rows") >= 2)
    return repeated.select("eventId", "rows", "records", "topics", _number_seen(bits).alias("outcomes"))


def conflicting_decisions(decided: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Event ids whose rows got two or more different next actions.

    ``outcomes`` lists every next action that can occur; the result's ``outcomes``
    is the sorted list of those an id got.
    """
    bits = _outcome_bits(outcomes)
    per_id = decided.filter(F.col("eventId").isNotNull()).groupBy("eventId").agg(F.count(F.lit(1)).alias("rows"), *_seen(bits))
    got = [F.when(F.col(name).bitwiseAND(F.lit(bit)) != 0, F.lit(o)) for name, each in bits.items() for o, bit in each.items()]
    conflicting = per_id.filter(_number_seen(bits) >= 2)
    return conflicting.select("eventId", "rows", F.array_sort(F.array_compact(F.array(*got))).alias("outcomes"))


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, offset range, gaps, time range."""
    summary = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return summary.select(
        "topic",
        "partition",
        "rows",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_time",
        "last_time",
    )


def valid_score(confidence: str = "confidence") -> F.Column:
    return F.col(confidence).isNotNull() & F.col(confidence).between(0, 100)


def latest_scores(scores: DataFrame) -> DataFrame:
    """One valid score per event id: latest ``scored_at``, then highest score, then smallest scorer."""
    pick = F.min(
        F.struct(
            (-F.unix_micros("scored_at")).alias("neg_time"),
            (-F.col("confidence")).alias("neg_confidence"),
            F.col("scorer").alias("scorer"),
            F.col("confidence").alias("confidence"),
            F.col("scored_at").alias("scored_at"),
        )
    )
    chosen = scores.filter(valid_score()).groupBy("eventId").agg(pick.alias("_pick"))
    return chosen.select(
        "eventId",
        F.col("_pick.confidence").alias("confidence"),
        F.col("_pick.scorer").alias("scorer"),
        F.col("_pick.scored_at").alias("scored_at"),
    )


def invalid_scores(scores: DataFrame) -> DataFrame:
    """Scores set aside: null or outside 0..100."""
    return scores.filter(~valid_score())


def attach_supplied_scores(parsed: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join each row with its event's latest valid supplied score (``_supplied``).

    Rows with a null eventId can never match, but as join keys they would all
    hash to one partition.  They join on a per-record key instead
    (NUL + topic:partition:offset), which spreads them evenly; the join
    condition also requires a non-null eventId, so such a key never matches
    even if a supplied id happened to look like one.
    """
    record_key = F.concat(
        F.lit("\u0000"), F.col("topic"), F.lit(":"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")
    )
    left = parsed.withColumn("_key", F.coalesce(F.col("eventId"), record_key))
    right = latest.select(F.col("eventId").alias("_sid"), F.col("confidence").alias("_supplied"))
    joined = left.join(right, (F.col("_key") == F.col("_sid")) & F.col("eventId").isNotNull(), "left")
    return joined.drop("_key", "_sid")


def earliest_response_per_event(decided: DataFrame) -> DataFrame:
    """For each non-null event id, its earliest row by (timestamp, topic, partition, offset)."""
    pick = F.min(
        F.struct(
            F.col("timestamp").alias("timestamp"),
            F.col("topic").alias("topic"),
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            F.col("nextEvent").alias("nextEvent"),
            F.col("value").alias("value"),
        )
    )
    chosen = decided.filter(F.col("eventId").isNotNull()).groupBy("eventId").agg(pick.alias("_first"))
    return chosen.select(
        "eventId",
        F.col("_first.topic").alias("topic"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        F.col("_first.nextEvent").alias("nextEvent"),
        F.col("_first.value").alias("value"),
        F.col("_first.timestamp").alias("first_time"),
    )
