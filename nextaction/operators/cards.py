"""The credit-card domain: event kinds, the shipped rule set, card events.

Values here must equal those of the card-activity feed: the eleven event kinds
(category, value, source) and the nine shipped rules.  They are stated plainly,
in the feed's own order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.operators.rules import DEFAULT_OUTCOME, Rule, RuleSet

#: The eleven event kinds of the feed, as (eventCategory, eventValue,
#: eventSource), in the feed's order; "MOBLE" is the feed's own spelling.
EVENT_KINDS = (
    ("CC_BALANCE_PAYMENT", "LATE_PAYMENT", "CUSTOMERCARE"),
    ("CC_BALANCE_PAYMENT", "MIN_DUE", "MOBLE"),
    ("CC_BALANCE_PAYMENT", "MIN_DUE", "WEBSITE"),
    ("CC_TRANSACTION", "AIRLINE_PURCHASE", "WEBSITE"),
    ("CC_TRANSACTION", "MERCHANT_PURCHASE", "POS"),
    ("CC_TRANSACTION", "HOTEL_PURCHASE", "POS"),
    ("CC_TRANSACTION", "ONLINE_PURCHASE", "WEBSITE"),
    ("DISPUTES", "CASE_CREATED", "IVR"),
    ("DISPUTES", "CASE_CLOSED", "IVR"),
    ("ONLINE_ACCOUNT", "PAYMENT_FAILURE", "CUSTOMERCARE"),
    ("ONLINE_ACCOUNT", "PAYMENT_SUCCESS", "CUSTOMERCARE"),
)

#: The (category, value) pairs the feed defines.
KNOWN_PAIRS = tuple(dict.fromkeys((c, v) for c, v, _ in EVENT_KINDS))

#: Two kinds no shipped rule decides; stand-in events use them to reach the
#: default outcome.
UNRULED_KINDS = (
    ("DISPUTES", "CASE_REOPENED", "IVR"),
    ("MARKETING", "CASE_CREATED", "WEBSITE"),
)

#: The shipped rule set: thresholds 25 (transactions) and 75 (late payments).
SHIPPED_RULES = RuleSet.of(
    "cards_default",
    [
        Rule("R1", "CC_TRANSACTION", None, 25, None, "CC_PAYMENT_APPROVED"),
        Rule("R2", "CC_TRANSACTION", None, None, 25, "CC_PAYMENT_DECLINED"),
        Rule("R3", "CC_BALANCE_PAYMENT", "LATE_PAYMENT", 75, None, "LATE_PAYMENT_WAIVER"),
        Rule("R4", "CC_BALANCE_PAYMENT", "LATE_PAYMENT", None, 75, "LATE_PAYMENT_NO_WAIVER"),
        Rule("R5", "CC_BALANCE_PAYMENT", "MIN_DUE", None, None, "CC_PAYMENT_RECEIVED"),
        Rule("R6", "DISPUTES", "CASE_CREATED", None, None, "DISPUTE_CASE_CREATED"),
        Rule("R7", "DISPUTES", "CASE_CLOSED", None, None, "DISPUTE_CASE_CLOSED"),
        Rule("R8", "ONLINE_ACCOUNT", "PAYMENT_FAILURE", None, None, "ONLINE_PAYMENT_FAILURE"),
        Rule("R9", "ONLINE_ACCOUNT", "PAYMENT_SUCCESS", None, None, "ONLINE_PAYMENT_SUCCESS"),
    ],
    DEFAULT_OUTCOME,
)

#: Name of the shipped rule set in a rule table.
SHIPPED_RULESET_NAME = "cards_default"


def kinds_array(kinds=EVENT_KINDS) -> Column:
    """A literal array of (eventCategory, eventValue, eventSource) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(c).alias("eventCategory"),
                F.lit(v).alias("eventValue"),
                F.lit(s).alias("eventSource"),
            )
            for c, v, s in kinds
        ]
    )


def known_pair(category: Column | str = "eventCategory", value: Column | str = "eventValue") -> Column:
    """True where (category, value) is one of the feed's eleven kinds; null-safe."""
    cat = F.col(category) if isinstance(category, str) else category
    val = F.col(value) if isinstance(value, str) else value
    cond = F.lit(False)
    for c, v in KNOWN_PAIRS:
        cond = cond | (cat.eqNullSafe(F.lit(c)) & val.eqNullSafe(F.lit(v)))
    return cond


def stand_in_card_events(events: DataFrame) -> DataFrame:
    """Card events made from a generic ``events`` table (event_id, ts, user_id, ...).

    eventId is the decimal text of ``event_id``; the kind is picked by
    ``event_id mod 13`` from the eleven feed kinds followed by the two kinds no
    rule decides.  The pick is a literal-array lookup, so no join enters the plan.
    """
    kinds = kinds_array(EVENT_KINDS + UNRULED_KINDS)
    n_kinds = len(EVENT_KINDS) + len(UNRULED_KINDS)
    kind = F.element_at(kinds, (F.pmod(F.col("event_id"), F.lit(n_kinds)) + 1).cast("int"))
    wall = F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return events.select(
        (F.lit(1_000_000_000_000) + F.col("user_id")).cast("string").alias("customerAccountNumber"),
        F.lit("EST").alias("customerGeo"),
        F.col("event_id").cast("string").alias("eventId"),
        F.regexp_replace(wall, r"\.000000$", "").alias("eventDate"),
        kind.getField("eventCategory").alias("eventCategory"),
        kind.getField("eventValue").alias("eventValue"),
        kind.getField("eventSource").alias("eventSource"),
    )
