"""Estimates checked against exact answers on built rows with a hot key."""

from __future__ import annotations

import collections
import random

import pytest

from nextaction.operators import sketches


def _accounts(spark, n=40000, seed=3):
    rnd = random.Random(seed)
    values = []
    for _ in range(n):
        x = rnd.random()
        if x < 0.33:
            values.append("hot")
        elif x < 0.345:
            values.append("warm")  # 1.5 %
        elif x < 0.352:
            values.append("cool")  # 0.7 %: between the two bounds
        elif x < 0.36:
            values.append(None)
        else:
            values.append(f"a{rnd.randint(0, 5000)}")
    return values, spark.createDataFrame([(v, rnd.randint(0, 100), rnd.choice("ABC")) for v in values],
                                         "customerAccountNumber string, confidence int, g string")


def _check_heavy(values, got, min_share=0.01, error=0.001):
    n = len(values)
    counts = collections.Counter(v for v in values if v is not None)
    for account, c in counts.items():
        if c >= min_share * n:
            assert account in got
        if c < 0.005 * n:
            assert account not in got
    for account, est in got.items():
        assert 0 <= counts[account] - est < error * n


@pytest.mark.parametrize("partitions", [1, 5, 64])
def test_heavy_hitters_within_the_stated_error(spark, partitions):
    values, df = _accounts(spark)
    got = {r.customerAccountNumber: r.rows_estimate for r in sketches.heavy_hitters(df.repartition(partitions), "customerAccountNumber").collect()}
    _check_heavy(values, got)
    assert "hot" in got and "warm" in got and "cool" not in got


def test_heavy_hitters_when_values_sit_at_the_threshold(spark):
    # Each value holds exactly one percent of the rows: all must be reported.
    rows = [(f"v{i % 100}", 0, "A") for i in range(10000)]
    df = spark.createDataFrame(rows, "customerAccountNumber string, confidence int, g string")
    got = {r.customerAccountNumber: r.rows_estimate for r in sketches.heavy_hitters(df.repartition(7), "customerAccountNumber").collect()}
    _check_heavy([r[0] for r in rows], got)
    assert len(got) == 100


def test_heavy_hitters_on_message_tables(spark, data_root):
    from nextaction.plans import messages as jobs

    for name in ("sf0.01", "odd"):
        folder = f"{data_root}/{name}"
        parsed = jobs.extract_message_fields(spark, folder).select("customerAccountNumber").collect()
        values = [r.customerAccountNumber for r in parsed]
        got = {r.customerAccountNumber: r.rows_estimate for r in jobs.heavy_hitter_accounts(spark, folder).collect()}
        _check_heavy(values, got)
        assert "8937046152208" in got


def test_approx_distinct_within_tolerance(spark):
    values, df = _accounts(spark)
    exact = collections.defaultdict(set)
    for (v, g) in zip(values, [r.g for r in df.collect()]):
        if v is not None:
            exact[g].add(v)
    got = {r.g: r.n for r in sketches.approx_distinct_by(df, "g", "customerAccountNumber", "n").collect()}
    for g, s in exact.items():
        assert abs(got[g] - len(s)) <= 0.05 * len(s)


def test_quantiles_within_rank_band(spark):
    _, df = _accounts(spark)
    rows = df.collect()
    got = {r.g: r for r in sketches.approx_quantiles_by(df, "g", "confidence").collect()}
    for g in "ABC":
        scores = sorted(r.confidence for r in rows if r.g == g)
        n = len(scores)
        assert got[g].rows == n
        for q, est in ((0.5, got[g].p50), (0.9, got[g].p90)):
            lo = sum(s < est for s in scores)
            hi = sum(s <= est for s in scores)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_message_sketches_on_real_tables(spark, data_root, folder_name):
    from pyspark.sql import functions as F

    from nextaction.plans import messages as jobs

    folder = f"{data_root}/{folder_name}"
    decided = jobs.decided_messages(spark, folder, fields=("customerAccountNumber", "eventCategory"), keep=())
    exact = {
        r.nextEvent: r.n
        for r in decided.groupBy("nextEvent").agg(F.count_distinct("customerAccountNumber").alias("n")).collect()
    }
    got = {r.nextEvent: r.accounts for r in jobs.approx_distinct_accounts_by_outcome(spark, folder).collect()}
    assert set(got) == set(exact)
    for outcome, n in exact.items():
        assert abs(got[outcome] - n) <= 0.05 * n

    scores = collections.defaultdict(list)
    for r in decided.select("eventCategory", "confidence").collect():
        scores[r.eventCategory].append(r.confidence)
    quantiles = {r.eventCategory: r for r in jobs.approx_confidence_quantiles(spark, folder).collect()}
    assert set(quantiles) == set(scores)
    for category, values in scores.items():
        values.sort()
        n = len(values)
        row = quantiles[category]
        assert row.rows == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
