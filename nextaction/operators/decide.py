"""The decision pipeline on tables: parse, score, apply rules, respond.

``decide_events`` works on event rows (the seven fields as columns);
``decide_messages`` starts from raw topic records.  Both are narrow:
rows are independent, none is dropped or added, and the plan has no shuffle.
The same functions run unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.functions.messages import (
    EVENT_FIELDS,
    RECORD_COLUMNS,
    parse_payload,
    payload_text,
    response_json,
)
from nextaction.functions.scoring import DEFAULT_SEED, with_confidence
from nextaction.operators.decision_table import StoredRuleSet, apply_stored_rules
from nextaction.operators.rules import RuleSet, apply_rules

#: The parsed fields a decision needs; parsing only these is cheaper.
DECISION_FIELDS = ("eventId", "eventCategory", "eventValue")


def decide_events(
    events: DataFrame,
    ruleset: RuleSet | StoredRuleSet,
    seed: int = DEFAULT_SEED,
    score_mode: str = "hash",
) -> DataFrame:
    """Add ``confidence`` and ``nextEvent`` (and ``rule`` when applied as a table).

    A :class:`RuleSet`, written in code, is applied as one ``CASE`` column; a
    :class:`StoredRuleSet` is joined as a decision table.
    """
    scored = with_confidence(events, seed=seed, mode=score_mode)
    if isinstance(ruleset, StoredRuleSet):
        return apply_stored_rules(scored, ruleset)
    return apply_rules(scored, ruleset)


def parsed_messages(
    messages: DataFrame,
    keep: Sequence[str] = RECORD_COLUMNS,
    fields: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Record columns ``keep`` plus one column per parsed event field.

    The parsed struct is produced by exploding a one-element array.  That
    keeps it a generated column: a later filter on a parsed field (say, a
    non-null account) then runs after the single parse, instead of being
    pushed below the projection, where it would parse every payload twice.
    """
    parsed = messages.select(
        *keep, F.explode(F.array(parse_payload(payload_text("value"), fields))).alias("_event")
    )
    return parsed.select(*keep, *[F.col("_event").getField(f).alias(f) for f in fields])


def decide_messages(
    messages: DataFrame,
    ruleset: RuleSet | StoredRuleSet,
    keep: Sequence[str] = RECORD_COLUMNS,
    fields: Sequence[str] = DECISION_FIELDS,
    seed: int = DEFAULT_SEED,
    score_mode: str = "hash",
) -> DataFrame:
    """Decide raw records: ``keep`` + fields + confidence + nextEvent + value.

    ``value`` is the response message text.  A payload that gives no event
    still gets a response, ``{"eventId":null,"nextEvent":"<default>"}``.
    """
    needed = list(dict.fromkeys(list(fields) + list(DECISION_FIELDS)))
    flat = parsed_messages(messages, keep, needed)
    decided = decide_events(flat, ruleset, seed=seed, score_mode=score_mode)
    return decided.withColumn("value", response_json("eventId", "nextEvent"))
