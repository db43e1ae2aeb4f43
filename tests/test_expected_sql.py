"""Jobs compared with their DuckDB SQL of expected results, on clean and on odd data."""

from __future__ import annotations

import pytest

from nextaction.operators.decision_table import RuleSetError
from nextaction.plans import decisions
from nextaction.plans.expected_sql import card_decisions_with_outcome, load_sql

CASES = [
    (decisions.decide_shared_events, lambda: load_sql("shared_event_decisions")),
    (decisions.decide_card_events, lambda: load_sql("card_event_decisions")),
    (decisions.undecided_events, lambda: card_decisions_with_outcome("DEFAULT_NEXT_ACTION")),
    (decisions.approved_transactions, lambda: card_decisions_with_outcome("CC_PAYMENT_APPROVED")),
    (decisions.declined_transactions, lambda: card_decisions_with_outcome("CC_PAYMENT_DECLINED")),
    (decisions.late_payment_waivers, lambda: card_decisions_with_outcome("LATE_PAYMENT_WAIVER")),
    (decisions.late_payments_without_waiver, lambda: card_decisions_with_outcome("LATE_PAYMENT_NO_WAIVER")),
    (decisions.minimum_due_payments, lambda: card_decisions_with_outcome("CC_PAYMENT_RECEIVED")),
    (decisions.created_disputes, lambda: card_decisions_with_outcome("DISPUTE_CASE_CREATED")),
    (decisions.closed_disputes, lambda: card_decisions_with_outcome("DISPUTE_CASE_CLOSED")),
    (decisions.failed_online_payments, lambda: card_decisions_with_outcome("ONLINE_PAYMENT_FAILURE")),
    (decisions.successful_online_payments, lambda: card_decisions_with_outcome("ONLINE_PAYMENT_SUCCESS")),
    (decisions.score_card_events, lambda: load_sql("card_event_scores")),
    (decisions.card_event_response_messages, lambda: load_sql("card_event_response_text")),
    (decisions.roundtrip_card_events, lambda: load_sql("lossless_roundtrip")),
    (decisions.decision_table_decisions, lambda: load_sql("extended_ruleset_decisions")),
    (decisions.confidence_histogram, lambda: load_sql("confidence_histogram")),
    (decisions.rule_hit_counts, lambda: load_sql("rule_hit_counts")),
    (decisions.ruleset_what_if, lambda: load_sql("ruleset_what_if")),
    (decisions.ruleset_change_audit, lambda: load_sql("ruleset_change_audit")),
    (decisions.validate_decision_table, lambda: load_sql("rule_set_problems")),
    (decisions.replay_consistency, lambda: load_sql("replay_conflicts")),
]


def test_invalid_chosen_set_is_refused(spark, odd):
    # In the odd copy one rule of cards_extended lost its category.
    with pytest.raises(RuleSetError, match="no_category"):
        decisions.decision_table_decisions(spark, odd)
    with pytest.raises(RuleSetError, match="overlap"):
        decisions.decision_table_decisions(spark, odd, "cards_draft")
