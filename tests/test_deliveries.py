"""Supplied scores, the responses table, event dates and lateness."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from nextaction.functions.scoring import hash_confidence
from nextaction.operators import deliveries, quality
from nextaction.operators.upsert import merge_responses, read_responses

T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)


def test_latest_scores_tie_breaks(spark):
    rows = [
        ("a", 10, "risk-v3", T0),
        ("a", 20, "risk-v4", T0 + datetime.timedelta(hours=1)),
        ("a", 30, "manual-review", T0 + datetime.timedelta(hours=1)),
        ("a", 30, "risk-v3", T0 + datetime.timedelta(hours=1)),
        ("a", 150, "risk-v4", T0 + datetime.timedelta(hours=2)),  # out of range
        ("a", None, "risk-v4", T0 + datetime.timedelta(hours=3)),  # null
        ("A", 5, "risk-v3", T0),  # another id: case counts
        ("b", -1, "risk-v3", T0),  # no valid score at all
        ("c", 0, "risk-v3", T0),
        ("c", 0, "risk-v3", T0),  # whole-row repeat
    ]
    scores = spark.createDataFrame(rows, "eventId string, confidence int, scorer string, scored_at timestamp")
    got = {r.eventId: (r.confidence, r.scorer) for r in deliveries.latest_scores(scores).collect()}
    assert got == {"a": (30, "manual-review"), "A": (5, "risk-v3"), "c": (0, "risk-v3")}
    bad = {(r.eventId, r.confidence) for r in deliveries.invalid_scores(scores).collect()}
    assert bad == {("a", 150), ("a", None), ("b", -1)}


def test_supplied_scores_join_keeps_every_row(spark):
    parsed = spark.createDataFrame(
        [("t", 0, i, eid) for i, eid in enumerate(["a", "a", None, None, "z", "A"])],
        "topic string, partition int, offset bigint, eventId string",
    )
    latest = spark.createDataFrame([("a", 7), ("A", 9), ("q", 1)], "eventId string, confidence int")
    got = sorted(deliveries.attach_supplied_scores(parsed, latest).collect(), key=lambda r: r.offset)
    assert [r._supplied for r in got] == [7, 7, None, None, None, 9]


def _decided(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, eventId string, nextEvent string, value string"
    )


def test_responses_table_merge_is_insert_only_and_idempotent(spark, scratch):
    rows = [
        ("t", 0, 1, T0, "a", "X", "va1"),
        ("t", 1, 1, T0, "a", "X", "va2"),  # same time, later partition
        ("t", 0, 2, T0 + datetime.timedelta(seconds=1), "b", "Y", "vb"),
        ("r", 0, 1, T0 + datetime.timedelta(hours=5), "b", "Y", "vb-replay"),
        ("t", 0, 3, T0 + datetime.timedelta(seconds=2), None, "D", "vnull"),
    ]
    whole = f"{scratch}/whole"
    merge_responses(_decided(spark, rows), whole)
    parts = f"{scratch}/parts"
    merge_responses(_decided(spark, rows[:2]), parts)
    merge_responses(_decided(spark, rows[2:3]), parts)
    merge_responses(_decided(spark, rows[2:3]), parts)  # the same batch again
    merge_responses(_decided(spark, rows[3:]), parts)
    a = sorted(tuple(r) for r in read_responses(spark, whole).collect())
    b = sorted(tuple(r) for r in read_responses(spark, parts).collect())
    assert a == b == [("a", "t", 0, 1, "X", "va1"), ("b", "t", 0, 2, "Y", "vb")]


def test_typed_event_dates(spark):
    texts = [
        ("2026-03-02T01:19:01.731795", datetime.datetime(2026, 3, 2, 1, 19, 1, 731795)),
        ("2026-03-02T01:19:01", datetime.datetime(2026, 3, 2, 1, 19, 1)),
        ("2026-03-02T01:19:01.5", datetime.datetime(2026, 3, 2, 1, 19, 1, 500000)),
        ("2026-03-02 01:19:01", None),
        ("2026-03-02T01:19:01Z", None),
        ("02/03/2026 01:19:01", None),
        ("2026-02-30T01:19:01", None),
        ("2026-03-02T25:19:01", None),
        ("2026-03-02T01:19:01.1234567", None),
        (None, None),
    ]
    df = spark.createDataFrame(
        [("t", 0, i, t) for i, (t, _) in enumerate(texts)], "topic string, partition int, offset bigint, eventDate string"
    )
    got = sorted(quality.typed_event_dates(df).collect(), key=lambda r: r.offset)
    assert [r.event_time for r in got] == [w for _, w in texts]


def test_late_events(spark):
    rows = [
        ("t", 0, 0, "e0", "2026-03-02T10:00:00", datetime.datetime(2026, 3, 2, 11, 0, 0)),  # exactly an hour
        ("t", 0, 1, "e1", "2026-03-02T10:00:00", datetime.datetime(2026, 3, 2, 11, 0, 0, 1)),
        ("t", 0, 2, "e2", "2026-03-02T10:00:00.5", datetime.datetime(2026, 3, 2, 13, 0, 0)),
        ("t", 0, 3, "e3", "2026-03-02 10:00:00", datetime.datetime(2026, 3, 4, 0, 0, 0)),  # not the feed's form
        ("t", 0, 4, "e4", None, datetime.datetime(2026, 3, 4, 0, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, eventId string, eventDate string, timestamp timestamp")
    got = {r.eventId: r.lag_seconds for r in quality.late_events(df, 3600).collect()}
    assert got == {"e1": 3600, "e2": 10799}


def test_hash_score_of_null_id(spark):
    df = spark.createDataFrame([(None,), ("",)], "eventId string")
    a, b = [r.c for r in df.select(hash_confidence(F.col("eventId")).alias("c")).collect()]
    assert a == b


def test_merge_reads_only_the_divisions_of_its_ids(spark, tmp_path):
    def decided(ids):
        place = [F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset")]
        text = [F.lit("x").alias("nextEvent"), F.lit("v").alias("value"), F.lit(0).cast("timestamp").alias("timestamp")]
        return ids.select(F.concat(F.lit("e"), "id").alias("eventId"), *place, *text)

    table = tmp_path / "table"
    merge_responses(decided(spark.range(1000)), str(table))
    used = {str(p) for p in table.glob("bucket=*")}
    mine = spark.range(1).select(F.pmod(F.xxhash64(F.lit("e7")), F.lit(len(used)))).first()[0]
    # Files of all other divisions are deliberately corrupted for the test; reading one would fail.
    for file in table.glob("bucket=*/*.parquet"):
        if file.parent.name != f"bucket={mine}":
            file.with_name(f".{file.name}.crc").unlink()
            file.write_bytes(b"not a table")
    merge_responses(decided(spark.range(7, 8)), str(table))
    stored = read_responses(spark, str(table / f"bucket={mine}"))
    assert stored.where("eventId = 'e7'").count() == 1
