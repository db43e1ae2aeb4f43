"""Reports and delivery checks against brute-force Python over small built rows."""

from __future__ import annotations

import collections
import datetime
import random

import pytest

from nextaction.operators import deliveries, quality, reports

OUTCOMES = ["CC_PAYMENT_APPROVED", "CC_PAYMENT_DECLINED", "LATE_PAYMENT_WAIVER", "DEFAULT_NEXT_ACTION", "X"]
# More outcomes than one 64-bit set can tell apart.
MANY_OUTCOMES = OUTCOMES[:2] + [f"OTHER_{n}" for n in range(70)] + OUTCOMES[2:]
SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, eventId string, "
    "customerAccountNumber string, eventSource string, eventCategory string, eventValue string, nextEvent string"
)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    start = datetime.datetime(2026, 3, 2, 0, 0, 0)
    out = []
    for i in range(3000):
        # One hot account holds about a third of the rows; some accounts are null.
        acct = "9000000000000" if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else str(1000 + rnd.randint(0, 60)))
        ts = start + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        eid = None if rnd.random() < 0.05 else f"e{rnd.randint(0, 1500)}"
        out.append(
            (
                rnd.choice(["t", "t-replay"]),
                rnd.randint(0, 3),
                rnd.randint(0, 2500),
                ts,
                eid,
                acct,
                rnd.choice(["POS", "MOBLE", "MOBILE", "", None, " POS"]),
                rnd.choice(["CC_TRANSACTION", "DISPUTES", "cc_transaction", None]),
                rnd.choice(["CASE_CLOSED", "HOTEL_PURCHASE", None]),
                rnd.choice(OUTCOMES),
            )
        )
    # A whole-row repeat.
    out.append(out[0])
    return out


@pytest.fixture(scope="module")
def decided(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _idx(name):
    return [f.strip().split(" ")[0] for f in SCHEMA.split(",")].index(name)


def test_outcome_counts(decided, rows):
    want = collections.Counter(r[_idx("nextEvent")] for r in rows)
    got = {r.nextEvent: (r.rows, r.share) for r in reports.outcome_counts(decided).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert abs(sum(v[1] for v in got.values()) - 1) < 1e-9


def test_outcome_share_by_source(decided, rows):
    pairs = collections.Counter((r[_idx("eventSource")], r[_idx("nextEvent")]) for r in rows)
    per_source = collections.Counter(r[_idx("eventSource")] for r in rows)
    got = reports.outcome_share_by_source(decided).collect()
    assert {(r.eventSource, r.nextEvent): r.rows for r in got} == dict(pairs)
    for r in got:
        assert abs(r.share - pairs[(r.eventSource, r.nextEvent)] / per_source[r.eventSource]) < 1e-12


def test_top_accounts_by_activity(decided, rows):
    counts = collections.Counter(r[_idx("customerAccountNumber")] for r in rows if r[_idx("customerAccountNumber")])
    declined = collections.Counter(
        r[_idx("customerAccountNumber")]
        for r in rows
        if r[_idx("customerAccountNumber")] and r[_idx("nextEvent")] == "CC_PAYMENT_DECLINED"
    )
    order = sorted(counts, key=lambda a: (-counts[a], a))[:10]
    got = reports.top_accounts_by_activity(decided, 10).orderBy("rank").collect()
    assert [(r.rank, r.customerAccountNumber, r.rows, r.declined) for r in got] == [
        (i + 1, a, counts[a], declined[a]) for i, a in enumerate(order)
    ]


def test_top_declined_accounts_daily(decided, rows):
    per = collections.Counter(
        (r[_idx("timestamp")].date(), r[_idx("customerAccountNumber")])
        for r in rows
        if r[_idx("nextEvent")] == "CC_PAYMENT_DECLINED" and r[_idx("customerAccountNumber")]
    )
    days = collections.defaultdict(list)
    for (day, acct), n in per.items():
        days[day].append((acct, n))
    want = set()
    for day, accts in days.items():
        for rank, (acct, n) in enumerate(sorted(accts, key=lambda x: (-x[1], x[0]))[:3], 1):
            want.add((day, rank, acct, n))
    got = {tuple(r) for r in reports.top_declined_accounts_daily(decided, 3).collect()}
    assert got == want


def test_account_outcome_summary(decided, rows):
    got = {r.customerAccountNumber: r for r in reports.account_outcome_summary(decided).collect()}
    accts = {r[_idx("customerAccountNumber")] for r in rows if r[_idx("customerAccountNumber")]}
    assert set(got) == accts
    hot = [r for r in rows if r[_idx("customerAccountNumber")] == "9000000000000"]
    g = got["9000000000000"]
    assert g.rows == len(hot)
    assert g.declined == sum(r[_idx("nextEvent")] == "CC_PAYMENT_DECLINED" for r in hot)
    assert g.defaulted == sum(r[_idx("nextEvent")] == "DEFAULT_NEXT_ACTION" for r in hot)
    assert g.first_seen == min(r[_idx("timestamp")] for r in hot)
    assert g.last_seen == max(r[_idx("timestamp")] for r in hot)


def test_duplicate_event_ids(decided, rows):
    by_id = collections.defaultdict(list)
    for r in rows:
        if r[_idx("eventId")] is not None:
            by_id[r[_idx("eventId")]].append(r)
    want = {
        eid: (
            len(rs),
            len({(r[0], r[1], r[2]) for r in rs}),
            len({r[0] for r in rs}),
            len({r[_idx("nextEvent")] for r in rs}),
        )
        for eid, rs in by_id.items()
        if len(rs) >= 2
    }
    got = {r.eventId: (r.rows, r.records, r.topics, r.outcomes) for r in deliveries.duplicate_event_ids(decided, MANY_OUTCOMES).collect()}
    assert got == want


def test_conflicting_decisions(decided, rows):
    by_id = collections.defaultdict(list)
    for r in rows:
        if r[_idx("eventId")] is not None:
            by_id[r[_idx("eventId")]].append(r[_idx("nextEvent")])
    want = {e: (len(v), sorted(set(v))) for e, v in by_id.items() if len(set(v)) >= 2}
    got = {r.eventId: (r.rows, r.outcomes) for r in deliveries.conflicting_decisions(decided, MANY_OUTCOMES).collect()}
    assert got == want


def test_partition_offset_summary(decided, rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    got = {(r.topic, r.partition): r for r in deliveries.partition_offset_summary(decided).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        offsets = {r[2] for r in rs}
        g = got[key]
        assert (g.rows, g.records, g.min_offset, g.max_offset) == (len(rs), len(offsets), min(offsets), max(offsets))
        assert g.missing == max(offsets) - min(offsets) + 1 - len(offsets)


def test_unknown_event_kinds(decided, rows):
    known = {("CC_TRANSACTION", "HOTEL_PURCHASE"), ("DISPUTES", "CASE_CLOSED")}
    want = collections.Counter()
    dec = collections.Counter()
    for r in rows:
        pair = (r[_idx("eventCategory")], r[_idx("eventValue")])
        if pair not in known:
            want[pair] += 1
            dec[pair] += r[_idx("nextEvent")] != "DEFAULT_NEXT_ACTION"
    got = {(r.eventCategory, r.eventValue): (r.rows, r.decided) for r in quality.unknown_event_kinds(decided).collect()}
    assert got == {k: (v, dec[k]) for k, v in want.items()}


def test_confidence_histogram_has_every_score(spark):
    df = spark.createDataFrame([(5,), (5,), (100,)], "confidence int")
    got = {r.confidence: r.rows for r in reports.confidence_histogram(df).collect()}
    assert len(got) == 101 and got[5] == 2 and got[100] == 1 and got[0] == 0
