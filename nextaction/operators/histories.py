"""What happened on each account over time: repeated declines, and disputes until they close.

Retries and replays of an event count once, by its earliest delivery.  One account is
behind about a tenth of all events, so large accounts are put in order in time slices
(see :mod:`nextaction.operators.running`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.functions.dates import seconds_between
from nextaction.functions.messages import RECORD_COLUMNS
from nextaction.operators.running import with_running

ARRIVAL = ("timestamp", *RECORD_COLUMNS)


def first_deliveries(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The earliest row of every event id, by broker time, topic, partition and offset."""
    first = F.min(F.struct(*ARRIVAL, *columns)).alias("first")
    return rows.where(F.col("eventId").isNotNull()).groupBy("eventId").agg(first).select("eventId", "first.*")


def rapid_declines(decided: DataFrame, least: int = 3, hours: int = 24) -> DataFrame:
    """Declined transactions with ``least`` or more on the same account within ``hours``.

    ``decided`` are decided messages with their account and arrival.  Every decline counts
    from its own instant until just before ``hours`` later, so the running sum of arrivals
    less departures is the number of recent ones.
    """
    firsts = first_deliveries(decided, ["customerAccountNumber", "nextEvent"])
    declines = firsts.where((F.col("nextEvent") == "CC_PAYMENT_DECLINED") & F.col("customerAccountNumber").isNotNull())
    both = declines.select(
        "eventId",
        "customerAccountNumber",
        F.explode(
            F.array(
                F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("step")),
                F.struct((F.col("timestamp") + F.expr(f"INTERVAL {int(hours)} HOURS")).alias("at"), F.lit(-1).alias("step")),
            )
        ).alias("change"),
    ).select("eventId", "customerAccountNumber", "change.*")
    counted = with_running(both, "customerAccountNumber", ["at"], recent=(F.sum, F.col("step")))
    return counted.where((F.col("step") == 1) & (F.col("recent") >= least)).select(
        "eventId", "customerAccountNumber", F.col("at").alias("declined_at"), F.col("recent").alias("recent_declines")
    )


def followed_disputes(parsed: DataFrame) -> DataFrame:
    """Every opened dispute with the event that closed it, if any.

    Events carry no case number, so each closing ends its account's oldest dispute still
    open, and ends nothing if none is.  The number of open disputes is the balance of
    openings and closings above its lowest value so far; a closing that finds it at zero
    is idle.  The n-th closing that is not idle ends the account's n-th dispute.
    """
    value = F.col("eventValue")
    firsts = first_deliveries(parsed, ["customerAccountNumber", "eventCategory", "eventValue"])
    cases = firsts.where((F.col("eventCategory") == "DISPUTES") & value.isin("CASE_CREATED", "CASE_CLOSED") & F.col("customerAccountNumber").isNotNull())
    steps = cases.select(
        "eventId", "customerAccountNumber", *ARRIVAL, (value == "CASE_CREATED").cast("int").alias("opens"), F.when(value == "CASE_CREATED", 1).otherwise(-1).alias("step")
    )
    order = [*ARRIVAL, "eventId"]
    balanced = with_running(steps, "customerAccountNumber", order, opened=(F.sum, F.col("opens")), balance=(F.sum, F.col("step")))
    placed = with_running(balanced.withColumn("before", F.col("balance") - F.col("step")), "customerAccountNumber", order, lowest=(F.min, F.col("before")))
    closings = placed.where((F.col("opens") == 0) & (F.col("before") > F.col("lowest"))).select(
        F.col("customerAccountNumber").alias("account"),
        (F.col("opened") - F.col("balance") + F.col("lowest")).alias("number"),
        F.col("eventId").alias("closed_by"),
        F.col("timestamp").alias("closed_at"),
    )
    openings = placed.where("opens = 1")
    joined = openings.join(closings, (F.col("customerAccountNumber") == F.col("account")) & (F.col("opened") == F.col("number")), "left")
    return joined.select(
        "eventId",
        "customerAccountNumber",
        F.col("timestamp").alias("opened_at"),
        "closed_by",
        "closed_at",
        seconds_between(F.col("timestamp"), F.col("closed_at")).alias("open_seconds"),
    )


def account_features(parsed: DataFrame) -> DataFrame:
    """For every event, what its account did before it, as input for a scoring model.

    Events at one instant don't count for each other, and later messages change no earlier
    row.  A second row takes each event out of the last day's number a day after it.
    Events without an account have no history.
    """
    kinds = {
        "late_payments": ("CC_BALANCE_PAYMENT", "LATE_PAYMENT"),
        "payment_failures": ("ONLINE_ACCOUNT", "PAYMENT_FAILURE"),
        "disputes": ("DISPUTES", "CASE_CREATED"),
    }
    firsts = first_deliveries(parsed, ["customerAccountNumber", "eventCategory", "eventValue"])
    is_kind = {name: F.coalesce((F.col("eventCategory") == c) & (F.col("eventValue") == v), F.lit(False)).cast("int") for name, (c, v) in kinds.items()}
    arrived, account = F.col("timestamp"), F.col("customerAccountNumber")
    arrives = F.struct("eventId", arrived.alias("at"), F.lit(1).alias("earlier"), F.lit(1).alias("recent"), *[held.alias(name) for name, held in is_kind.items()], arrived.alias("seen"))
    # Counted for events from this instant's next microsecond on, which are those a day or more later.
    aged = arrived + F.expr("INTERVAL 24 HOURS") - F.expr("INTERVAL 1 MICROSECOND")
    ages = F.struct(
        F.lit(None).cast("string").alias("eventId"), aged.alias("at"), F.lit(0).alias("earlier"), F.lit(-1).alias("recent"), *[F.lit(0).alias(name) for name in kinds], F.lit(None).cast("timestamp").alias("seen")
    )
    changes = firsts.select("customerAccountNumber", F.inline(F.array(arrives, ages)))
    totals = {"earlier_events": "earlier", "last_day_events": "recent"} | {f"n_{name}": name for name in kinds}
    running = with_running(
        changes, "customerAccountNumber", ["at"], same_instant=False, last=(F.max, F.col("seen")), **{name: (F.sum, F.col(column)) for name, column in totals.items()}
    )

    def known(total: str) -> Column:
        return F.coalesce(F.when(account.isNotNull(), F.col(total)), F.lit(0))

    return running.where(F.col("eventId").isNotNull()).select(
        "eventId",
        "customerAccountNumber",
        F.col("at").alias("arrived_at"),
        known("earlier_events").alias("earlier_events"),
        known("last_day_events").alias("last_day_events"),
        *[known(f"n_{name}").alias(name) for name in kinds],
        F.when(account.isNotNull(), seconds_between(F.col("last"), F.col("at"))).alias("seconds_since_last"),
    )
