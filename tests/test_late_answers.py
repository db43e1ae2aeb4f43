"""Responses corrected by late scores and responses missed in an outage, on rows made up for the tests."""

from __future__ import annotations

import bisect
import collections
import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from nextaction.functions.messages import MESSAGE_SCHEMA
from nextaction.functions.scoring import hash_confidence
from nextaction.operators import backfill, histories
from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.corrections import outcome_corrections
from nextaction.operators.decide import parsed_messages
from nextaction.plans import accounts, messages
from nextaction.sources import tables
from nextaction.sources.tables import SCORE_SCHEMA
from tests.helpers import spark_rows

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def test_corrections_follow_every_late_score(spark):
    """One event with a third of all scores, scores at the instant of arrival, ties, repeats and invalid ones."""
    draw = random.Random(3)
    ids = ["hot", *[f"e{n}" for n in range(40)]]
    arrived = {i: float(draw.randrange(2000)) for i in ids}
    records = [(None, json.dumps({"eventId": i, "eventCategory": "CC_TRANSACTION"}).encode(), "t", 0, n, at(arrived[i]), 0) for n, i in enumerate(ids)]
    records += [(*r[:4], r[4] + 100, r[5] + datetime.timedelta(hours=1), 0) for r in records[::3]] + records[:5]
    records += [(None, b"no event", "t", 1, 0, START, 0), (None, None, "t", 1, 1, START, 0)]
    scores = [(draw.choice(["hot", *ids, "unknown"]) if n % 3 else "hot", draw.choice([None, -1, 10, 20, 24, 25, 60, 101]), "s", at(draw.randrange(3000))) for n in range(600)]
    scores += [(i, 30, "s", at(arrived[i])) for i in ids[::2]] + scores[:50]

    built_in = dict(spark.createDataFrame([(i,) for i in ids], "id string").select("id", hash_confidence("id")).collect())
    outcome = lambda score: "CC_PAYMENT_APPROVED" if score >= 25 else "CC_PAYMENT_DECLINED"
    want = set()
    for i in ids:
        held = {}
        for owner, score, _, made in scores:
            if owner == i and score is not None and 0 <= score <= 100:
                held[made] = max(score, held.get(made, 0))
        times = sorted(held)
        first = bisect.bisect_right(times, at(arrived[i]))
        now = outcome(held[times[first - 1]] if first else built_in[i])
        for made in times[first:]:
            if outcome(held[made]) != now:
                want.add((i, made.replace(tzinfo=None), now, outcome(held[made]), held[made]))
                now = outcome(held[made])

    parsed = parsed_messages(spark.createDataFrame(records, MESSAGE_SCHEMA), histories.ARRIVAL, ("eventId", "eventCategory", "eventValue"))
    utc = F.to_timestamp_ntz(F.date_format("corrected_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    got = outcome_corrections(parsed, spark.createDataFrame(scores, SCORE_SCHEMA), SHIPPED_RULES).withColumn("corrected_at", utc).collect()
    assert len(got) == len(want) > 40 and {tuple(r) for r in got} == want


def test_last_correction_is_the_decision_with_supplied_scores(spark, sf_mid, scratch):
    found = accounts.decision_corrections(spark, sf_mid, f"{scratch}/out")
    last = found.groupBy("eventId").agg(F.max_by("nextEvent", "corrected_at").alias("corrected"))
    arrivals = tables.messages(spark, sf_mid).select(*histories.ARRIVAL)
    decided = messages.decide_with_supplied_scores(spark, sf_mid).join(arrivals, ["topic", "partition", "offset"])
    firsts = histories.first_deliveries(decided, ["nextEvent"])
    both = firsts.join(last, "eventId")
    assert both.count() == last.count() > 0 and both.where("corrected != nextEvent").isEmpty()
    published = [json.loads(r.value) for r in spark.read.parquet(f"{scratch}/out/responses").collect()]
    assert collections.Counter((p["eventId"], p["nextEvent"]) for p in published) == spark_rows(found.select("eventId", "nextEvent"))


def test_missing_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(backfill, "COPIES", 7)
    texts = lambda **counts: spark.createDataFrame([(t,) for t, n in counts.items() for _ in range(n)], "value string")
    got = backfill.missing_responses(texts(often=100, A=1, a=3, same=2, once=14), texts(often=35, a=1, same=2, unasked=4))
    assert spark_rows(got) == {("often",): 65, ("A",): 1, ("a",): 2, ("once",): 14}
    assert backfill.missing_responses(texts(a=1).limit(0), texts(a=1)).isEmpty()


def test_answered_messages_are_not_answered_again(spark, odd, scratch):
    due = spark_rows(messages.decide_message_batch(spark, odd).select("value"))
    published = f"{scratch}/published"
    # Nothing is published yet: every message is answered, those without an event too.
    assert spark_rows(messages.answer_missed_messages(spark, odd, published)) == due
    assert messages.answer_missed_messages(spark, odd, published).isEmpty()
    assert spark_rows(spark.read.parquet(published)) == due


def test_the_sink_of_a_stream_is_refused(spark, sf_small, scratch):
    spark.range(1).write.parquet(f"{scratch}/sink/_spark_metadata")
    with pytest.raises(ValueError, match="sink of a stream"):
        messages.answer_missed_messages(spark, sf_small, f"{scratch}/sink")
