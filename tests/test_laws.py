"""Laws the jobs promise, checked on the clean and on the odd tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from nextaction.plans import decisions, messages
from nextaction.sources import tables

FOLDERS = ["sf0.01", "odd"]

OUTCOME_JOBS = [
    decisions.approved_transactions,
    decisions.declined_transactions,
    decisions.late_payment_waivers,
    decisions.late_payments_without_waiver,
    decisions.minimum_due_payments,
    decisions.created_disputes,
    decisions.closed_disputes,
    decisions.failed_online_payments,
    decisions.successful_online_payments,
    decisions.undecided_events,
]


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_outcome_jobs_partition_the_card_events(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    whole = _rows(decisions.decide_card_events(spark, folder))
    parts = collections.Counter()
    for job in OUTCOME_JOBS:
        part = _rows(job(spark, folder))
        assert len({row[-1] for row in part}) <= 1
        parts += part
    assert parts == whole
    assert sum(whole.values()) == tables.card_events(spark, folder).count()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_counts_add_up(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    n_messages = tables.messages(spark, folder).count()
    n_cards = tables.card_events(spark, folder).count()

    counts = messages.outcome_counts(spark, folder).collect()
    assert sum(r.rows for r in counts) == n_messages
    assert abs(sum(r.share for r in counts) - 1) < 1e-9

    by_source = collections.defaultdict(float)
    for r in messages.outcome_share_by_source(spark, folder).collect():
        by_source[r.eventSource] += r.share
    assert all(abs(v - 1) < 1e-9 for v in by_source.values())

    per_set = collections.Counter()
    for r in decisions.rule_hit_counts(spark, folder).collect():
        per_set[r.ruleset] += r.hits
    assert per_set and all(v == n_cards for v in per_set.values())

    assert sum(r.rows for r in decisions.confidence_histogram(spark, folder).collect()) == n_cards
    assert sum(r.rows for r in decisions.ruleset_what_if(spark, folder).collect()) == n_cards
    assert sum(r.rows for r in messages.score_source_what_if(spark, folder).collect()) == n_messages
    assert sum(r.rows for r in messages.unknown_event_kinds(spark, folder).collect()) <= n_messages


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_stricter_thresholds_move_only_threshold_bands(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    moved = {
        (r.current_outcome, r.candidate_outcome)
        for r in decisions.ruleset_what_if(spark, folder).collect()
        if r.current_outcome != r.candidate_outcome
    }
    assert moved <= {("CC_PAYMENT_APPROVED", "CC_PAYMENT_DECLINED"), ("LATE_PAYMENT_WAIVER", "LATE_PAYMENT_NO_WAIVER")}


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_response_text_parses_back(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    batch = messages.decide_message_batch(spark, folder)
    back = batch.select("eventId", "nextEvent", F.from_json("value", "eventId string, nextEvent string").alias("b"))
    wrong = back.filter(~F.col("eventId").eqNullSafe(F.col("b.eventId")) | (F.col("nextEvent") != F.col("b.nextEvent")))
    assert wrong.count() == 0
    assert back.filter(F.col("nextEvent").isNull()).count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_accepted_event_dates_round_trip(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    typed = messages.typed_event_dates(spark, folder).filter(F.col("event_time").isNotNull())

    def six_digits(text):
        padded = F.when(F.col(text).contains("."), F.col(text)).otherwise(F.concat(F.col(text), F.lit(".")))
        return F.rpad(padded, 26, "0")

    shown = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    assert typed.count() > 0
    assert typed.filter(six_digits("eventDate") != shown).count() == 0


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_change_audit_rows_add_up_to_the_what_if_moves(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    moves = sum(
        r.rows for r in decisions.ruleset_what_if(spark, folder).collect() if r.current_outcome != r.candidate_outcome
    )
    audit = decisions.ruleset_change_audit(spark, folder)
    assert audit.count() == moves
