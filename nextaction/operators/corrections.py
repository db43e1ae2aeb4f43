"""Responses that a score arriving later makes wrong, and what each should say instead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.functions.scoring import hash_confidence
from nextaction.operators.decision_table import StoredRuleSet
from nextaction.operators.deliveries import valid_score
from nextaction.operators.histories import first_deliveries
from nextaction.operators.rules import RuleSet
from nextaction.operators.rulesets import decide_with
from nextaction.operators.running import with_running


def outcome_corrections(parsed: DataFrame, scores: DataFrame, ruleset: RuleSet | StoredRuleSet) -> DataFrame:
    """One row per change of an event's next action after its first decision.

    An event is first decided when its earliest delivery arrives, with the latest valid
    score made by then, or the built-in one if there is none.  Every later score decides it
    anew; of several made at one instant the highest counts.  ``parsed`` are parsed
    messages with their arrival, category and value.
    """
    made = scores.where(valid_score()).groupBy("eventId", "scored_at").agg(F.max("confidence").alias("confidence"))
    events = first_deliveries(parsed, ["eventCategory", "eventValue"]).select(
        "eventId", F.col("timestamp").alias("decided_at"), "eventCategory", "eventValue", hash_confidence("eventId").alias("built_in")
    )
    decided = decide_with(made.join(events, "eventId"), ruleset, "nextEvent", "_rule")
    decided = decide_with(decided, ruleset, "unscored", "_unscored_rule", confidence="built_in")

    # A score is in force from a microsecond after it was made, so each one finds the one before it.
    outcome = F.struct("scored_at", "nextEvent")
    finds = F.struct(F.col("scored_at").alias("at"), F.lit(True).alias("finds"), F.when(F.lit(False), outcome).alias("in_force"))
    holds = F.struct((F.col("scored_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("at"), F.lit(False).alias("finds"), outcome.alias("in_force"))
    steps = decided.select("eventId", "decided_at", "confidence", "nextEvent", "unscored", F.inline(F.array(finds, holds)))
    found = with_running(steps, "eventId", ["at"], before=(F.max, F.col("in_force"))).where("finds and at > decided_at")
    return found.select(
        "eventId",
        F.col("at").alias("corrected_at"),
        F.coalesce("before.nextEvent", "unscored").alias("previous_outcome"),
        "nextEvent",
        "confidence",
    ).where("previous_outcome != nextEvent")
