"""Responses that should have been published and were not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one text that a single task writes.
COPIES = 100_000


def missing_responses(due: DataFrame, published: DataFrame) -> DataFrame:
    """The ``value`` texts of ``due`` that ``published`` lacks, each as often as it lacks them.

    Responses do not say which record they answer, so equal texts are counted.  The one
    for messages without an event id can be very frequent: it is counted before the
    shuffle, and its missing copies are written by many tasks.
    """
    counted = due.select("value", F.lit(1).alias("n")).union(published.select("value", F.lit(-1).alias("n")))
    owed = counted.groupBy("value").agg(F.sum("n").alias("n")).where("n > 0")
    parts = owed.select("value", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES))).alias("first"))
    dealt = parts.repartition("value", "first")
    last = F.least(F.col("first") + COPIES, "n") - 1
    return dealt.select("value", F.explode(F.sequence("first", last))).select("value")
