"""The event generator: repeatable, partition-independent, with the feed's shares."""

from __future__ import annotations

import collections
import re

import pytest

from nextaction.operators.cards import EVENT_KINDS, SHIPPED_RULES
from nextaction.operators.decide import decide_events
from nextaction.sources import synthetic

SHARES = {
    "CC_PAYMENT_APPROVED": 304 / 1111,
    "CC_PAYMENT_DECLINED": 100 / 1111,
    "LATE_PAYMENT_WAIVER": 26 / 1111,
    "LATE_PAYMENT_NO_WAIVER": 75 / 1111,
    "CC_PAYMENT_RECEIVED": 202 / 1111,
    "DISPUTE_CASE_CREATED": 101 / 1111,
    "DISPUTE_CASE_CLOSED": 101 / 1111,
    "ONLINE_PAYMENT_FAILURE": 101 / 1111,
    "ONLINE_PAYMENT_SUCCESS": 101 / 1111,
}


def test_same_rows_whatever_the_partitioning(spark):
    a = sorted(tuple(r) for r in synthetic.generate_events(spark, 2000, seed=5, partitions=1).collect())
    b = sorted(tuple(r) for r in synthetic.generate_events(spark, 2000, seed=5, partitions=9).collect())
    assert a == b


def test_fields_have_the_feed_form(spark):
    rows = synthetic.generate_events(spark, 3000).collect()
    uuid4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-8[0-9a-f]{3}-[0-9a-f]{12}$")
    kinds = set(EVENT_KINDS)
    for r in rows:
        assert uuid4.match(r.eventId)
        assert len(r.customerAccountNumber) == 13 and 10**12 <= int(r.customerAccountNumber) <= 9 * 10**12
        assert (r.eventCategory, r.eventValue, r.eventSource) in kinds
        assert r.customerGeo == "EST"
    assert rows[0].eventDate == "2026-03-02T00:00:00" and rows[1].eventDate == "2026-03-02T00:00:00.333333"
    assert len({r.eventId for r in rows}) == len(rows)


def test_outcome_shares(spark):
    decided = decide_events(synthetic.generate_events(spark, 100_000), SHIPPED_RULES)
    counts = collections.Counter(r.nextEvent for r in decided.select("nextEvent").collect())
    assert "DEFAULT_NEXT_ACTION" not in counts
    for outcome, share in SHARES.items():
        assert abs(counts[outcome] / 100_000 - share) < 0.01


def test_rate_must_be_positive(spark):
    with pytest.raises(ValueError):
        synthetic.generate_events(spark, 10, rate=0)
    with pytest.raises(ValueError):
        synthetic.generate_stream(spark, rate=0)
