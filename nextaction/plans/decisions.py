"""Jobs that decide card events: the shipped rules, stored rule sets, scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextaction.functions.messages import (
    EVENT_FIELDS,
    event_json,
    parse_payload,
    payload_text,
    response_json,
    response_map,
    serialize_events,
)
from nextaction.functions.scoring import with_confidence
from nextaction.functions.sql_function import register_decision_function
from nextaction.operators import cards
from nextaction.operators.decide import decide_events
from nextaction.operators.deliveries import conflicting_decisions
from nextaction.operators.decision_table import (
    StoredRuleSet,
    load_or_reuse,
    load_ruleset,
    snapshot_rules,
    valid_ruleset_names,
    validate_rule_table,
)
from nextaction.operators.reports import confidence_histogram as histogram_of
from nextaction.operators.rules import RuleSet
from nextaction.operators.reports import landing_delay_by_file as landing_delay_of
from nextaction.operators.rulesets import rule_hit_counts as hit_counts_of
from nextaction.operators.rulesets import changed_decisions, what_if
from nextaction.sources import tables

DECIDED_COLUMNS = (*EVENT_FIELDS, "confidence", "nextEvent")


def shipped_ruleset(spark: SparkSession, folder: str) -> RuleSet | StoredRuleSet:
    """The shipped rules, as the folder's rule table has them."""
    return load_or_reuse(tables.rule_table(spark, folder), cards.SHIPPED_RULES)


def decide_shared_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in card events from the shared ``events`` table, each with its next action."""
    events = cards.stand_in_card_events(tables.shared_events(spark, folder))
    decided = decide_events(events, cards.SHIPPED_RULES)
    return decided.select("eventId", "nextEvent")


def decide_card_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every card event with its score and the shipped set's next action."""
    ruleset = shipped_ruleset(spark, folder)
    events = tables.card_events(spark, folder).select(*EVENT_FIELDS)
    return decide_events(events, ruleset).select(*DECIDED_COLUMNS)


def _with_outcome(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    """Card events decided as ``outcome``; the scan skips categories and values that cannot be."""
    ruleset = shipped_ruleset(spark, folder)
    events = tables.card_events(spark, folder).select(*EVENT_FIELDS)
    if isinstance(ruleset, RuleSet):
        events = events.filter(ruleset.may_give(outcome))
    return decide_events(events, ruleset).select(*DECIDED_COLUMNS).filter(F.col("nextEvent") == F.lit(outcome))


def approved_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions scored 25 or more."""
    return _with_outcome(spark, folder, "CC_PAYMENT_APPROVED")


def declined_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions scored below 25."""
    return _with_outcome(spark, folder, "CC_PAYMENT_DECLINED")


def late_payment_waivers(spark: SparkSession, folder: str) -> DataFrame:
    """Late balance payments scored 75 or more, offered a fee waiver."""
    return _with_outcome(spark, folder, "LATE_PAYMENT_WAIVER")


def late_payments_without_waiver(spark: SparkSession, folder: str) -> DataFrame:
    """Late balance payments scored below 75."""
    return _with_outcome(spark, folder, "LATE_PAYMENT_NO_WAIVER")


def minimum_due_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-due balance payments, acknowledged as received."""
    return _with_outcome(spark, folder, "CC_PAYMENT_RECEIVED")


def created_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Opened disputes."""
    return _with_outcome(spark, folder, "DISPUTE_CASE_CREATED")


def closed_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Closed disputes."""
    return _with_outcome(spark, folder, "DISPUTE_CASE_CLOSED")


def failed_online_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Failed online account payments."""
    return _with_outcome(spark, folder, "ONLINE_PAYMENT_FAILURE")


def successful_online_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Successful online account payments."""
    return _with_outcome(spark, folder, "ONLINE_PAYMENT_SUCCESS")


def undecided_events(spark: SparkSession, folder: str) -> DataFrame:
    """Card events no shipped rule matches; they get the default outcome."""
    ruleset = shipped_ruleset(spark, folder)
    return _with_outcome(spark, folder, ruleset.default)


def score_card_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each card event's eventId with its repeatable confidence score."""
    events = tables.card_events(spark, folder).select("eventId")
    return with_confidence(events)


def card_event_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The response map of every card event (eventId kept for matching)."""
    decided = decide_card_events(spark, folder)
    return decided.select("eventId", response_map("eventId", "nextEvent").alias("response"))


def card_event_response_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The compact JSON response text of every card event."""
    decided = decide_card_events(spark, folder)
    return decided.select(response_json("eventId", "nextEvent").alias("value"))


def card_events_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every card event written as a JSON message payload (bytes)."""
    events = tables.card_events(spark, folder).select(*EVENT_FIELDS)
    return serialize_events(events)


def roundtrip_card_events(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each card event as a message and parse it back.

    ``same`` is true when all seven parsed fields equal the originals exactly,
    nulls equal to nulls.
    """
    events = tables.card_events(spark, folder).select(*EVENT_FIELDS)
    # Parse in its own projection so the parsed struct is computed once per row.
    both = events.select(*EVENT_FIELDS, parse_payload(payload_text(event_json())).alias("_back"))
    same = F.lit(True)
    for f in EVENT_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col("_back").getField(f))
    return both.select("eventId", same.alias("same"))


def decision_table_decisions(spark: SparkSession, folder: str, ruleset_name: str = "cards_extended") -> DataFrame:
    """Card events decided by a stored rule set chosen by name."""
    ruleset = load_ruleset(tables.rule_table(spark, folder), ruleset_name)
    events = tables.card_events(spark, folder).select(*EVENT_FIELDS)
    return decide_events(events, ruleset).select(*EVENT_FIELDS, "confidence", "rule", "nextEvent")


def decision_function_calls(spark: SparkSession, folder: str, name: str = "decide_event") -> DataFrame:
    """The whole decision as one named SQL function, called on every card event."""
    ruleset = shipped_ruleset(spark, folder)
    register_decision_function(spark, ruleset.compiled() if isinstance(ruleset, StoredRuleSet) else ruleset, name)
    events = tables.card_events(spark, folder).select(*EVENT_FIELDS)
    return events.select(
        "eventId", F.call_function(name, *[F.col(f) for f in EVENT_FIELDS]).alias("response")
    )


def random_mode_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Card events decided with a fresh uniform score drawn once per row."""
    ruleset = shipped_ruleset(spark, folder)
    events = tables.card_events(spark, folder).select("eventId", "eventCategory", "eventValue")
    decided = decide_events(events, ruleset, score_mode="random")
    return decided.select("eventId", "eventCategory", "eventValue", "confidence", "nextEvent")


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Card events per confidence score, all 101 scores present."""
    scored = with_confidence(tables.card_events(spark, folder).select("eventId"))
    return histogram_of(scored)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every rule of every valid stored set over the card events."""
    rules = snapshot_rules(tables.rule_table(spark, folder))
    events = with_confidence(tables.card_events(spark, folder).select("eventId", "eventCategory", "eventValue"))
    return hit_counts_of(events, rules.join(valid_ruleset_names(rules), "ruleset"))


def ruleset_what_if(
    spark: SparkSession,
    folder: str,
    current: str = "cards_default",
    candidate: str = "cards_strict",
) -> DataFrame:
    """How card-event decisions would move from one stored set to another."""
    rules = tables.rule_table(spark, folder)
    events = with_confidence(tables.card_events(spark, folder).select(*EVENT_FIELDS))
    return what_if(
        events,
        load_ruleset(rules, current),
        load_ruleset(rules, candidate),
    )


def validate_decision_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every stored rule set."""
    return validate_rule_table(tables.rule_table(spark, folder))


def replay_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Card event ids whose rows got different next actions (a replay could flip them)."""
    outcomes = shipped_ruleset(spark, folder).outcomes()
    return conflicting_decisions(decide_card_events(spark, folder), outcomes)


def landing_delay_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed card-event file: rows, landing time, rows over a day late, largest delay."""
    events = tables.card_events(spark, folder).select("eventDate", "landed_file", "landed_at")
    return landing_delay_of(events, 86400)


def ruleset_change_audit(
    spark: SparkSession,
    folder: str,
    current: str = "cards_default",
    candidate: str = "cards_strict",
) -> DataFrame:
    """Every card event whose decision a candidate rule set would change, with both outcomes."""
    rules = tables.rule_table(spark, folder)
    events = with_confidence(
        tables.card_events(spark, folder).select("eventId", "customerAccountNumber", "eventCategory", "eventValue")
    )
    moved = changed_decisions(
        events,
        load_ruleset(rules, current),
        load_ruleset(rules, candidate),
    )
    return moved.select(
        "eventId", "customerAccountNumber", "eventCategory", "eventValue", "confidence",
        "current_outcome", "candidate_outcome",
    )
