"""Scores: the seeded hash, its independence from partitioning, and random mode."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from nextaction.functions.scoring import hash_confidence, with_confidence
from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.decide import decide_events


def expected_score(event_id, seed=42):
    digest = hashlib.md5(f"{seed}:{event_id or ''}".encode()).hexdigest()
    return int(digest[:8], 16) % 101


def test_hash_score_matches_definition(spark):
    ids = ["a", "A", " a", "é", "3f2b8c1e-7a54-4d09-8b6e-0c5d9e1a2f47", None, ""]
    df = spark.createDataFrame([(i,) for i in ids], "eventId string")
    got = [r.confidence for r in with_confidence(df).collect()]
    assert got == [expected_score(i) for i in ids]
    assert got[-2] == got[-1] == expected_score("")


def test_hash_score_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("eventId"))
    a = {r.eventId: r.confidence for r in with_confidence(df.repartition(7)).collect()}
    b = {r.eventId: r.confidence for r in with_confidence(df.coalesce(1)).collect()}
    assert a == b
    assert set(a.values()) <= set(range(101))


def test_random_mode_draws_once_per_row(spark):
    df = spark.range(20000).select(
        F.col("id").cast("string").alias("eventId"),
        F.lit("CC_TRANSACTION").alias("eventCategory"),
        F.lit(None).cast("string").alias("eventValue"),
    )
    rows = decide_events(df, SHIPPED_RULES, score_mode="random").collect()
    assert all(0 <= r.confidence <= 100 for r in rows)
    for r in rows:
        assert r.nextEvent == ("CC_PAYMENT_APPROVED" if r.confidence >= 25 else "CC_PAYMENT_DECLINED")
    approved = sum(r.nextEvent == "CC_PAYMENT_APPROVED" for r in rows) / len(rows)
    assert abs(approved - 76 / 101) < 5 * ((76 / 101) * (25 / 101) / len(rows)) ** 0.5


def test_hash_column_helper_accepts_columns(spark):
    df = spark.createDataFrame([("x",)], "eventId string")
    assert df.select(hash_confidence(F.col("eventId"), 7).alias("c")).first().c == expected_score("x", 7)


def test_random_scores_are_uniform(spark):
    n = 101_000
    df = spark.range(n).select(F.lit(None).cast("string").alias("eventId"))
    counts = {r.confidence: r["count"] for r in with_confidence(df, mode="random").groupBy("confidence").count().collect()}
    assert set(counts) == set(range(101))
    bound = 5 * (n * 100 / 10201) ** 0.5
    assert all(abs(c - n / 101) <= bound for c in counts.values())
