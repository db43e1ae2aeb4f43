"""Monitoring reports over decided events.

Every report is an aggregation with map-side partial aggregation, so a hot
key (one account sends about a tenth of all messages) collapses to one partial
row per task before the shuffle.  Shares divide by a scalar total, or by a
per-source total windowed over the already-aggregated (source, outcome) rows.
Top-k reports keep a limit because the limit is the feature; Spark plans them
as a per-task top-k before the exchange (``TakeOrderedAndProject`` or a
partial ``WindowGroupLimit``), so no task ever sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from nextaction.functions.dates import utc_day
from nextaction.functions.scoring import SCORE_BUCKETS



def outcome_counts(decided: DataFrame, total: Column | None = None) -> DataFrame:
    """Rows per next action and each action's share of all rows.

    ``total`` is the input row count as a column, best a scalar count of the
    unparsed input (which reads no column); by default ``decided`` is counted.
    """
    counts = decided.groupBy("nextEvent").agg(F.count(F.lit(1)).alias("rows"))
    if total is None:
        total = decided.select(F.count(F.lit(1))).scalar()
    return counts.select("nextEvent", "rows", (F.col("rows") / total).alias("share"))


def outcome_share_by_source(decided: DataFrame) -> DataFrame:
    """Rows per (eventSource, nextEvent) and the share within each source."""
    counts = decided.groupBy("eventSource", "nextEvent").agg(F.count(F.lit(1)).alias("rows"))
    # Null sources form their own group: partitioning treats null as a key.
    total = F.sum("rows").over(Window.partitionBy("eventSource"))
    return counts.select("eventSource", "nextEvent", "rows", (F.col("rows") / total).alias("share"))


def top_accounts_by_activity(decided: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with most rows (ties: account ascending) and their declines."""
    per_account = (
        decided.filter(F.col("customerAccountNumber").isNotNull())
        .groupBy("customerAccountNumber")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("nextEvent") == "CC_PAYMENT_DECLINED", F.lit(1))).alias("declined"),
        )
    )
    order = Window.orderBy(F.desc("rows"), F.asc("customerAccountNumber"))
    top = per_account.orderBy(F.desc("rows"), F.asc("customerAccountNumber")).limit(k)
    # The window runs over at most k rows left by the top-k.
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customerAccountNumber",
        "rows",
        "declined",
    )


def top_declined_accounts_daily(decided: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day of broker time, the k accounts with most declined transactions."""
    per_day = (
        decided.filter(
            (F.col("nextEvent") == "CC_PAYMENT_DECLINED") & F.col("customerAccountNumber").isNotNull()
        )
        .groupBy(utc_day("timestamp").alias("day"), "customerAccountNumber")
        .agg(F.count(F.lit(1)).alias("declines"))
    )
    order = Window.partitionBy("day").orderBy(F.desc("declines"), F.asc("customerAccountNumber"))
    ranked = per_day.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "customerAccountNumber", "declines")


def account_outcome_summary(decided: DataFrame) -> DataFrame:
    """Per account: rows, approvals, declines, waivers, defaults, first and last broker time."""

    def count_of(outcome: str):
        return F.count(F.when(F.col("nextEvent") == outcome, F.lit(1)))

    return (
        decided.filter(F.col("customerAccountNumber").isNotNull())
        .groupBy("customerAccountNumber")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_of("CC_PAYMENT_APPROVED").alias("approved"),
            count_of("CC_PAYMENT_DECLINED").alias("declined"),
            count_of("LATE_PAYMENT_WAIVER").alias("waived"),
            count_of("DEFAULT_NEXT_ACTION").alias("defaulted"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def confidence_histogram(scored: DataFrame) -> DataFrame:
    """Rows per confidence score 0..100; every score present, 0 when unseen."""
    spark: SparkSession = scored.sparkSession
    counts = scored.groupBy("confidence").agg(F.count(F.lit(1)).alias("rows"))
    scores = spark.range(SCORE_BUCKETS).select(F.col("id").cast("int").alias("confidence"))
    return scores.join(F.broadcast(counts), "confidence", "left").select(
        "confidence", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def daily_outcome_trend(decided: DataFrame) -> DataFrame:
    """Rows per (UTC day of broker time, nextEvent) and the change from the day before.

    ``previous_rows`` is the same outcome's count on the calendar day before
    (0 when it had none).  An outcome that stops is listed with 0 rows on the day
    after, up to the last day of the input.  Each count is dealt to its own day and
    the next one, so the messages are read once.
    """
    counts = decided.groupBy(utc_day("timestamp").alias("day"), "nextEvent").agg(F.count(F.lit(1)).alias("rows"))
    zero = F.lit(0).cast("bigint")
    today = F.struct("day", F.col("rows").alias("rows"), zero.alias("previous_rows"))
    tomorrow = F.struct(F.date_add("day", 1).alias("day"), zero.alias("rows"), F.col("rows").alias("previous_rows"))
    last = F.max("day").over(Window.partitionBy())
    dealt = counts.withColumn("_last", last).select("nextEvent", "_last", F.inline(F.array(today, tomorrow)))
    return (
        dealt.where(F.col("day") <= F.col("_last"))
        .groupBy("day", "nextEvent")
        .agg(F.sum("rows").alias("rows"), F.sum("previous_rows").alias("previous_rows"))
        .withColumn("change", F.col("rows") - F.col("previous_rows"))
    )


def landing_delay_by_file(events: DataFrame, late_seconds: int = 86400) -> DataFrame:
    """Per landed file: rows, when it landed, rows landed late, and the largest delay.

    The delay of a row is its file's landing time minus its event time (the
    event date read as UTC wall-clock time); rows without an accepted event date
    count in ``rows`` only.
    """
    from nextaction.functions.dates import event_instant_utc

    timed = events.select(
        "landed_file",
        "landed_at",
        (F.unix_micros("landed_at") - F.unix_micros(event_instant_utc("eventDate"))).alias("_delay_us"),
    )
    return timed.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.when(F.col("_delay_us") > F.lit(late_seconds * 1_000_000), F.lit(1))).alias("late_rows"),
        F.floor(F.max("_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )
