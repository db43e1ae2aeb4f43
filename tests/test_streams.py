"""Streams: stream equals batch, restarts lose and repeat nothing, rules snapshot per run."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from nextaction.functions.messages import MESSAGE_SCHEMA
from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.decide import decide_messages
from nextaction.operators.decision_table import load_ruleset
from nextaction.sources import tables
from nextaction.sources.streams import read_stream, run_to_end, write_stream
from nextaction.streaming import service


def _values(df):
    return collections.Counter(r.value for r in df.collect())


def _inbox(spark, folder, inbox, condition):
    tables.messages(spark, folder).filter(condition).write.mode("append").parquet(inbox)


def test_service_equals_batch(spark, sf_small, scratch):
    q = service.start_decision_service(
        spark,
        sf_small,
        f"{scratch}/sink",
        f"{scratch}/ck",
        SHIPPED_RULES,
        source_options={"pathGlobFilter": "event_messages.parquet"},
        trigger="available_now",
    )
    run_to_end(q)
    streamed = _values(spark.read.parquet(f"{scratch}/sink"))
    batch = _values(decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES))
    assert streamed == batch
    assert sum(streamed.values()) == tables.messages(spark, sf_small).count()


def test_service_refuses_missing_locations(spark, sf_small):
    with pytest.raises(ValueError):
        service.start_decision_service(spark, sf_small, "", "ck", SHIPPED_RULES)
    with pytest.raises(ValueError):
        service.start_decision_service(spark, sf_small, "sink", None, SHIPPED_RULES)


def test_restart_loses_and_repeats_nothing(spark, sf_small, scratch):
    inbox, sink, ck = f"{scratch}/inbox", f"{scratch}/sink", f"{scratch}/ck"
    cutoff = F.col("timestamp") < F.lit("2026-03-16T00:00:00Z").cast("timestamp")

    def run():
        run_to_end(service.start_decision_service(spark, inbox, sink, ck, SHIPPED_RULES, trigger="available_now"))
        return spark.read.parquet(sink).count()

    _inbox(spark, sf_small, inbox, cutoff)
    early = tables.messages(spark, sf_small).filter(cutoff).count()
    assert run() == early
    assert run() == early
    _inbox(spark, sf_small, inbox, ~cutoff)
    assert run() == tables.messages(spark, sf_small).count()
    batch = _values(decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES))
    assert _values(spark.read.parquet(sink)) == batch


def test_rule_change_applies_from_the_next_run(spark, sf_small, scratch):
    inbox, sink, ck = f"{scratch}/inbox", f"{scratch}/sink", f"{scratch}/ck"
    rules = tables.rule_table(spark, sf_small)
    cutoff = F.col("timestamp") < F.lit("2026-03-16T00:00:00Z").cast("timestamp")
    _inbox(spark, sf_small, inbox, cutoff)
    run_to_end(service.start_ruleset_service(spark, inbox, sink, ck, load_ruleset(rules, "cards_default"), trigger="available_now"))
    _inbox(spark, sf_small, inbox, ~cutoff)
    run_to_end(service.start_ruleset_service(spark, inbox, sink, ck, load_ruleset(rules, "cards_strict"), trigger="available_now"))
    out = spark.read.parquet(sink)
    msgs = tables.messages(spark, sf_small)
    assert out.count() == msgs.count()
    joined = out.join(msgs.select("topic", "partition", "offset", "timestamp").dropDuplicates(), ["topic", "partition", "offset"])
    wrong = joined.filter((F.col("ruleset") == "cards_default") != cutoff)
    assert wrong.count() == 0


def test_hourly_monitor_equals_batch_counts(spark, sf_small, scratch):
    q = service.start_hourly_monitor(
        spark,
        sf_small,
        f"{scratch}/sink",
        f"{scratch}/ck",
        SHIPPED_RULES,
        source_options={"pathGlobFilter": "event_messages.parquet", "maxFilesPerTrigger": "1"},
        trigger="available_now",
    )
    run_to_end(q)
    got = {(r.window_start, r.nextEvent): r.rows for r in service.read_hourly_counts(spark, f"{scratch}/sink").collect()}
    decided = decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES, keep=("timestamp",))
    want = collections.Counter(
        (r.h, r.nextEvent) for r in decided.select(F.date_trunc("hour", "timestamp").alias("h"), "nextEvent").collect()
    )
    assert got == dict(want)
    assert sum(got.values()) == tables.messages(spark, sf_small).count()


def test_landed_files_once_each(spark, sf_small, scratch):
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    opts = {"pathGlobFilter": "card_events.parquet"}
    for _ in range(2):  # the second run finds no new file
        run_to_end(service.start_landed_files_service(spark, sf_small, sink, ck, SHIPPED_RULES, opts, trigger="available_now"))
    out = spark.read.parquet(sink)
    assert out.count() == tables.card_events(spark, sf_small).count()
    assert out.filter(F.col("value").isNull()).count() == 0


def test_stream_source_and_sink_keep_rows(spark, sf_small, scratch):
    records = read_stream(spark, sf_small, "parquet", MESSAGE_SCHEMA, {"pathGlobFilter": "event_messages.parquet"})
    run_to_end(write_stream(records.select("value"), f"{scratch}/sink", f"{scratch}/ck", trigger="available_now"))
    got = collections.Counter(bytes(r.value) if r.value is not None else None for r in spark.read.parquet(f"{scratch}/sink").collect())
    want = collections.Counter(
        bytes(r.value) if r.value is not None else None for r in tables.messages(spark, sf_small).select("value").collect()
    )
    assert got == want


def test_sql_function_on_a_stream_equals_the_response_map(spark, sf_small, scratch):
    from nextaction.functions.messages import EVENT_FIELDS, response_map
    from nextaction.functions.sql_function import register_decision_function
    from nextaction.operators.decide import decide_events
    from nextaction.sources.tables import CARD_EVENT_SCHEMA

    register_decision_function(spark, SHIPPED_RULES, "decide_card_event")
    events = read_stream(spark, sf_small, "parquet", CARD_EVENT_SCHEMA, {"pathGlobFilter": "card_events.parquet"})
    called = events.select("eventId", F.call_function("decide_card_event", *[F.col(f) for f in EVENT_FIELDS]).alias("response"))
    run_to_end(write_stream(called, f"{scratch}/sink", f"{scratch}/ck", trigger="available_now"))
    streamed = collections.Counter(
        (r.eventId, tuple(sorted(r.response.items()))) for r in spark.read.parquet(f"{scratch}/sink").collect()
    )
    batch = decide_events(tables.card_events(spark, sf_small), SHIPPED_RULES).select(
        "eventId", response_map().alias("response")
    )
    want = collections.Counter((r.eventId, tuple(sorted(r.response.items()))) for r in batch.collect())
    assert streamed == want


def test_hourly_monitor_with_watermark_emits_final_hours_once(spark, sf_small, scratch):
    import datetime

    inbox = f"{scratch}/inbox"
    cutoff = F.col("timestamp") < F.lit("2026-03-16T00:00:00Z").cast("timestamp")
    _inbox(spark, sf_small, inbox, cutoff)
    _inbox(spark, sf_small, inbox, ~cutoff)
    q = service.start_hourly_monitor(
        spark, inbox, f"{scratch}/sink", f"{scratch}/ck", SHIPPED_RULES,
        source_options={"maxFilesPerTrigger": "1"}, trigger="available_now", watermark_delay="1 hour",
    )
    run_to_end(q)
    written = spark.read.parquet(f"{scratch}/sink")
    keys = written.groupBy("window_start", "nextEvent").count()
    assert keys.filter(F.col("count") > 1).count() == 0  # each hour written once
    got = {(r.window_start, r.nextEvent): r.rows for r in written.collect()}
    decided = decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES, keep=("timestamp",))
    hours = decided.select(F.date_trunc("hour", "timestamp").alias("h"), "nextEvent", "timestamp")
    want = collections.Counter((r.h, r.nextEvent) for r in hours.collect())
    latest = max(r.timestamp for r in hours.select("timestamp").collect())
    final = {k: v for k, v in want.items() if k[0] + datetime.timedelta(hours=1) <= latest - datetime.timedelta(hours=1)}
    assert got == final


def test_service_with_a_rule_set_kept_as_a_table(spark, sf_small, scratch):
    stored = load_ruleset(tables.rule_table(spark, sf_small), "cards_default")
    q = service.start_decision_service(
        spark, sf_small, f"{scratch}/sink", f"{scratch}/ck", stored,
        source_options={"pathGlobFilter": "event_messages.parquet"}, trigger="available_now",
    )
    run_to_end(q)
    streamed = _values(spark.read.parquet(f"{scratch}/sink"))
    assert streamed == _values(decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES))


def test_streaming_upsert_equals_one_merge(spark, sf_small, scratch):
    from nextaction.operators.upsert import merge_responses, read_responses

    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ck"
    cutoff = F.col("timestamp") < F.lit("2026-03-16T00:00:00Z").cast("timestamp")
    _inbox(spark, sf_small, inbox, cutoff)
    run_to_end(service.start_responses_upsert(spark, inbox, table, ck, SHIPPED_RULES, trigger="available_now"))
    _inbox(spark, sf_small, inbox, ~cutoff)
    for _ in range(2):  # the second run finds nothing new
        run_to_end(service.start_responses_upsert(spark, inbox, table, ck, SHIPPED_RULES, trigger="available_now"))
    once = f"{scratch}/once"
    merge_responses(decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES, keep=("topic", "partition", "offset", "timestamp")), once)
    got = sorted(tuple(r) for r in read_responses(spark, table).collect())
    want = sorted(tuple(r) for r in read_responses(spark, once).collect())
    assert got == want and len(got) > 0


def test_hourly_monitor_keeps_counts_across_a_restart(spark, sf_small, scratch):
    inbox, sink, ck = f"{scratch}/inbox", f"{scratch}/sink", f"{scratch}/ck"
    # Rows split at mid-day so that some hours receive rows in both runs.
    cutoff = F.col("timestamp") < F.lit("2026-03-16T12:30:00Z").cast("timestamp")
    _inbox(spark, sf_small, inbox, cutoff)
    run_to_end(service.start_hourly_monitor(spark, inbox, sink, ck, SHIPPED_RULES, trigger="available_now"))
    _inbox(spark, sf_small, inbox, ~cutoff)
    run_to_end(service.start_hourly_monitor(spark, inbox, sink, ck, SHIPPED_RULES, trigger="available_now"))
    got = {(r.window_start, r.nextEvent): r.rows for r in service.read_hourly_counts(spark, sink).collect()}
    decided = decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES, keep=("timestamp",))
    want = collections.Counter(
        (r.h, r.nextEvent) for r in decided.select(F.date_trunc("hour", "timestamp").alias("h"), "nextEvent").collect()
    )
    assert got == dict(want)


def test_hourly_counts_are_read_from_the_newest_summary(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(service, "BATCHES_READ", 3)
    inbox, sink = f"{scratch}/inbox", f"{scratch}/sink"
    for part in range(8):
        _inbox(spark, sf_small, inbox, F.pmod(F.col("offset"), F.lit(8)) == part)
    options = {"maxFilesPerTrigger": "1"}
    run_to_end(service.start_hourly_monitor(spark, inbox, sink, f"{scratch}/ck", SHIPPED_RULES, source_options=options, trigger="available_now"))
    found = service.read_hourly_counts(spark, sink)
    assert {path.split("/sink/")[1].split("/")[0] for path in found.inputFiles()} == {"_summary-2", "part=2"}
    decided = decide_messages(tables.messages(spark, sf_small), SHIPPED_RULES, keep=("timestamp",))
    want = collections.Counter((r.h, r.nextEvent) for r in decided.select(F.date_trunc("hour", "timestamp").alias("h"), "nextEvent").collect())
    assert {(r.window_start, r.nextEvent): r.rows for r in found.collect()} == want
