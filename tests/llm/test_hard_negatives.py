"""Hard negatives against a plain search over all rows, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextaction.llm import hard_negatives, jobs

SCHEMA = "vec_id long, embedding array<double>, label int, score long, anchor_id long"


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    """(anchor, positive, rank, negative, positive score, negative score) by comparing every anchor with every row."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in usable:
        if anchor % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, other, kind in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(i, -s) for s, i, kind in scored if kind != label and -30 * p <= -100 * s <= -90 * p]
            found |= {(anchor, positive, n, i, -p, s) for n, (i, s) in enumerate(inside[:10], 1)}
    return found


def mined(df, **settings) -> set[tuple]:
    found = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("id") % 100 == 0, **settings).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("portion", [32 << 20, 4000])
def test_same_as_a_search_over_all_rows(spark, monkeypatch, portion):
    monkeypatch.setattr(hard_negatives, "PORTION_BYTES", portion)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12))
    vectors = centres[random.integers(0, 6, 900)] + random.normal(size=(900, 12)) * 0.5
    vectors[300:600] = vectors[300]  # a third of all rows are equal
    rows = [(n, v.tolist(), int(random.integers(0, 4))) for n, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1100, [1.0] * 12, None), (1200, [float("nan")] * 12, 1), (1300, [None, 1.0], 1), (1400, [0.0] * 12, 1), (1500, [float("inf")], 2), (1600, [2.0], 2), (1700, [], 1)]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    want = plain_negatives(rows)
    assert len(want) > 300 and mined(df) == want


def test_empty_and_unlabelled_tables(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == set()
    assert mined(spark.createDataFrame([(100, [1.0, 2.0], None, None, None), (200, [1.0, 2.0], 3, None, None)], SCHEMA)) == set()


def test_scores_stay_within_their_bounds():
    random = np.random.default_rng(8)
    rows = random.integers(-300, 300, (320, 16))
    rows[:40] = rows[0]
    anchor = random.integers(-300, 300, 16)
    references = hard_negatives._unit(random.normal(size=(8, 16)))
    angles, lengths = hard_negatives.angles_to(rows.astype(float), references), np.linalg.norm(rows, axis=1)
    starts = np.arange(0, len(rows), 8)
    of = [f.reduceat(x, starts) for x in (angles, lengths) for f in (np.minimum, np.maximum)]
    for vector in (anchor, rows[0], -rows[0], 0 * anchor):
        own = hard_negatives.angles_to(vector[None].astype(float), references)[0]
        lower, upper = hard_negatives.score_bounds(own, np.linalg.norm(vector), *of)
        scores = rows @ vector
        assert (np.repeat(lower, 8) <= scores).all() and (scores <= np.repeat(upper, 8)).all()


def test_job_on_stored_embeddings(spark, sf_small):
    stored = jobs.table(spark, sf_small, "embeddings").collect()
    rows = [(r.vec_id, r.embedding, None if r.label is None else (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in stored]
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in jobs.mined_negatives(spark, sf_small).select(names).collect()} == plain_negatives(rows)
