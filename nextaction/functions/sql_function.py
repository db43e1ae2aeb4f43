"""The whole decision as one named SQL function.

``register_decision_function`` defines a temporary SQL function of the seven
event fields that scores the event, applies a rule set and returns the
response map.  It is a SQL-bodied function, so Spark inlines it into the
calling plan: it stays inside generated code and works on tables and streams
alike, e.g. ``SELECT decide_event(customerAccountNumber, ..., eventSource)``.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from nextaction.functions.messages import EVENT_FIELDS
from nextaction.functions.scoring import DEFAULT_SEED, hash_confidence_sql
from nextaction.operators.rules import RuleSet

#: Parameter names of the function, in call order.
PARAMETERS = ("custNum", "custGeo", "eventId", "eventDate", "eventCat", "eventVal", "eventSrc")

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def decision_function_sql(ruleset: RuleSet, name: str, seed: int = DEFAULT_SEED) -> str:
    """The ``CREATE TEMPORARY FUNCTION`` statement for a rule set."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain function name: {name!r}")
    params = ", ".join(f"{p} STRING" for p in PARAMETERS)
    score = hash_confidence_sql("eventId", seed)
    outcome = ruleset.outcome_sql("eventCat", "eventVal", score)
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
        f"RETURNS MAP<STRING, STRING> "
        f"RETURN map('eventId', eventId, 'nextEvent', {outcome})"
    )


def register_decision_function(
    spark: SparkSession, ruleset: RuleSet, name: str = "decide_event", seed: int = DEFAULT_SEED
) -> str:
    """Register the function for SQL callers and return its name."""
    assert len(PARAMETERS) == len(EVENT_FIELDS)
    spark.sql(decision_function_sql(ruleset, name, seed))
    return name
