"""The decision service and its stream monitors.

``start_decision_service`` is the whole service: read messages as a stream,
score and decide each, append one JSON response per message to the sink.
Rules are fixed when the service starts (a :class:`RuleSet` written in code, or the
snapshot of a stored set, :class:`StoredRuleSet`); to
change them, stop the service and start it again on the same checkpoint -
decisions made before the stop keep the old rules, later ones use the new.

In the decision service rows are independent, so each micro-batch is one
narrow stage with no shuffle and no state; only source offsets and sink
commits are checkpointed.  The hourly monitor keeps one counter per (hour,
outcome) in the state store, and the responses upsert merges each
micro-batch insert-only, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextaction.functions.messages import MESSAGE_SCHEMA, RECORD_COLUMNS, response_json
from nextaction.functions.scoring import DEFAULT_SEED
from nextaction.operators.decide import decide_events, decide_messages, parsed_messages
from nextaction.operators.decision_table import StoredRuleSet
from nextaction.operators.rules import RuleSet
from nextaction.operators.upsert import merge_responses
from nextaction.session import numbered_folders
from nextaction.sources.streams import read_records, read_stream, trigger_options, write_records, write_stream
from nextaction.sources.tables import CARD_EVENT_SCHEMA

#: Columns of the hourly monitor's result.
HOURLY_COLUMNS = ("window_start", "nextEvent", "rows")


def _require(**named: object) -> None:
    missing = [k for k, v in named.items() if not v]
    if missing:
        raise ValueError(f"the decision service needs {', '.join(missing)}")


def responses(records: DataFrame, ruleset: RuleSet | StoredRuleSet, seed: int = DEFAULT_SEED) -> DataFrame:
    """One response message (``value`` string) per record; keys and times dropped."""
    return decide_messages(records, ruleset, keep=(), seed=seed).select("value")


def start_decision_service(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    ruleset: RuleSet | StoredRuleSet,
    source_format: str = "parquet",
    sink_format: str = "parquet",
    source_options: Mapping[str, str] | None = None,
    sink_options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Start the service from ``source`` to ``sink``; all three locations are required.

    With ``source_format="kafka"`` or ``sink_format="kafka"``, ``source`` or ``sink``
    names the topic and the options give ``kafka.bootstrap.servers``.
    """
    _require(source=source, sink=sink, checkpoint=checkpoint)
    records = read_records(spark, source, source_format, MESSAGE_SCHEMA, source_options)
    return write_records(responses(records, ruleset, seed), sink, checkpoint, sink_format, sink_options, trigger)


def decided_records(
    records: DataFrame,
    ruleset: RuleSet | StoredRuleSet,
    keep: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Records decided with their record columns kept (``keep``), e.g. for audit sinks."""
    parsed = parsed_messages(records, keep, ("eventId", "eventCategory", "eventValue"))
    return decide_events(parsed, ruleset)


def start_ruleset_service(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    ruleset: RuleSet | StoredRuleSet,
    source_options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    source_format: str = "parquet",
) -> StreamingQuery:
    """The service writing (topic, partition, offset, ruleset, nextEvent) per record.

    Each row records the rule set that decided it, so a rule change between
    runs can be audited.
    """
    _require(source=source, sink=sink, checkpoint=checkpoint)
    records = read_records(spark, source, source_format, MESSAGE_SCHEMA, source_options)
    decided = decided_records(records, ruleset).select(
        *RECORD_COLUMNS, F.lit(ruleset.name).alias("ruleset"), "nextEvent"
    )
    return write_stream(decided, sink, checkpoint, "parquet", None, trigger)


def start_landed_files_service(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    ruleset: RuleSet | StoredRuleSet,
    source_options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    seed: int = DEFAULT_SEED,
) -> StreamingQuery:
    """Decide card events landed as files, as they arrive: (landed_file, value) per row.

    Files are read with the declared card-event schema; the checkpoint records
    which files were processed, so each landed file is decided once, also
    across restarts.
    """
    _require(source=source, sink=sink, checkpoint=checkpoint)
    events = read_stream(spark, source, "parquet", CARD_EVENT_SCHEMA, source_options)
    decided = decide_events(events, ruleset, seed=seed)
    out = decided.select("landed_file", response_json("eventId", "nextEvent").alias("value"))
    return write_stream(out, sink, checkpoint, "parquet", None, trigger)


def hourly_outcome_counts(decided: DataFrame) -> DataFrame:
    """Running counts per (hour of broker time, nextEvent) for a streaming frame.

    Hours are aligned to UTC (windows are computed from epoch time).  No
    watermark is set, so no row is ever dropped as late; the state holds one
    counter per (hour, outcome), a few hundred keys per day.
    """
    return decided.groupBy(F.window("timestamp", "1 hour").alias("w"), "nextEvent").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.col("w.start").alias("window_start"), "nextEvent", "rows")


#: After so many micro-batches the monitor's counts are summed up, and reading begins there.
BATCHES_READ = 200
_COUNTS_SCHEMA = "window_start timestamp, nextEvent string, rows long, batch_id long"


def _counts_since(spark: SparkSession, sink: str, part: int) -> DataFrame:
    """The newest count of each (hour, outcome) as of one part of the sink."""
    written = spark.createDataFrame([], _COUNTS_SCHEMA)
    for prefix in ("_summary-", "part="):
        if part in numbered_folders(spark, sink, prefix):
            written = written.unionByName(spark.read.schema(_COUNTS_SCHEMA).parquet(f"{sink}/{prefix}{part}"))
    latest = written.groupBy("window_start", "nextEvent").agg(F.max_by("rows", "batch_id").alias("rows"), F.max("batch_id").alias("batch_id"))
    return latest.select(*HOURLY_COLUMNS, "batch_id")


def _write_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, batch_id // BATCHES_READ
        if part and batch_id % BATCHES_READ == 0:
            # A part begins with all counts of the one before, so older parts are no longer read.
            _counts_since(spark, sink, part - 1).write.mode("overwrite").parquet(f"{sink}/_summary-{part}")
        # One folder per micro-batch: a replayed batch overwrites its own folder.
        batch.write.mode("overwrite").parquet(f"{sink}/part={part}/batch_id={batch_id}")

    return write


def start_hourly_monitor(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    ruleset: RuleSet | StoredRuleSet,
    source_options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    watermark_delay: str | None = None,
    source_format: str = "parquet",
) -> StreamingQuery:
    """Responses per next action per broker hour, kept across restarts.

    Without ``watermark_delay`` no row is ever dropped: each micro-batch
    appends the counts it changed (update mode) to the sink, tagged with its
    batch id, and :func:`read_hourly_counts` keeps the newest count of each
    (hour, outcome).  With a delay such as ``"2 hours"``, each hour is written
    once, final, when the broker-time watermark passes its end (append mode),
    and its state is then dropped; rows arriving later than the delay are
    dropped too, so choose it above the largest lag between partitions.
    Counts live in the checkpointed state store either way, so a restart
    continues them.
    """
    _require(source=source, sink=sink, checkpoint=checkpoint)
    records = read_records(spark, source, source_format, MESSAGE_SCHEMA, source_options)
    if watermark_delay:
        records = records.withWatermark("timestamp", watermark_delay)
    parsed = parsed_messages(records, ("timestamp",), ("eventId", "eventCategory", "eventValue"))
    decided = decide_events(parsed, ruleset)
    counts = hourly_outcome_counts(decided)
    writer = (
        counts.writeStream.outputMode("append" if watermark_delay else "update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(sink))
    )
    kwargs = trigger_options(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The monitor's current counts: the newest row of each (hour, outcome).

    At most ``BATCHES_READ`` micro-batches are read, however long the monitor has run.
    """
    finished = [part for part, done in numbered_folders(spark, sink, "_summary-").items() if done]
    return _counts_since(spark, sink, max(finished, default=0)).select(*HOURLY_COLUMNS)


def _merge_batch(table: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Insert-only by event id: a replayed micro-batch merges to nothing new.
        merge_responses(batch, table)

    return merge


def start_responses_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    ruleset: RuleSet | StoredRuleSet,
    source_options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    source_format: str = "parquet",
) -> StreamingQuery:
    """Keep one response per event id in ``table`` as messages stream in.

    Each micro-batch is decided and merged insert-only: an id already in the
    table is never rewritten, so producer retries, replayed records and a
    micro-batch replayed after a failure add nothing.  With messages arriving
    in broker-time order, each id keeps its earliest response.
    """
    _require(source=source, sink=table, checkpoint=checkpoint)
    records = read_records(spark, source, source_format, MESSAGE_SCHEMA, source_options)
    parsed = parsed_messages(records, (*RECORD_COLUMNS, "timestamp"), ("eventId", "eventCategory", "eventValue"))
    decided = decide_events(parsed, ruleset).withColumn("value", response_json("eventId", "nextEvent"))
    writer = decided.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_merge_batch(table))
    kwargs = trigger_options(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start()
