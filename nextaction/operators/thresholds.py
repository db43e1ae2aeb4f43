"""How many events would pass at every possible score threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCES = ("supplied", "hash")
KINDS = ("transaction", "late_payment")


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """For each score source, kind of event and threshold 0 to 101, the events at or above it and below it.

    ``scored`` has ``eventCategory``, ``eventValue``, ``confidence`` and ``score_source``.
    Events are counted by score once; the sweep sums those few counts.
    """
    late = (F.col("eventCategory") == "CC_BALANCE_PAYMENT") & (F.col("eventValue") == "LATE_PAYMENT")
    kind = F.when(F.col("eventCategory") == "CC_TRANSACTION", KINDS[0]).when(late, KINDS[1])
    counts = scored.withColumn("kind", kind).where(F.col("kind").isNotNull()).groupBy("score_source", "kind", "confidence").agg(F.count(F.lit(1)).alias("n"))
    lines = [F.struct(F.lit(s).alias("score_source"), F.lit(k).alias("kind")) for s in SOURCES for k in KINDS]
    grid = scored.sparkSession.range(102).select(F.col("id").cast("int").alias("threshold"), F.inline(F.array(*lines)))
    passed = F.sum(F.when(F.col("confidence") >= F.col("threshold"), F.col("n")).otherwise(0))
    all_ = F.sum(F.coalesce("n", F.lit(0)))
    return grid.join(counts, ["score_source", "kind"], "left").groupBy("score_source", "kind", "threshold").agg(
        passed.cast("long").alias("passed"), (all_ - passed).cast("long").alias("failed")
    )
