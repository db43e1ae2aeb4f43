"""Estimates that stay cheap at any scale: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: HyperLogLog++ relative standard deviation asked for distinct counts.  Spark
#: turns 0.015 into 2^13 registers, an actual error of about 1.15 %: a 5 %
#: allowance is then more than four standard deviations away, while the
#: sketches stay half the size of the next precision up.
DISTINCT_RSD = 0.015
#: Accuracy of percentile sketches (relative rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, column: str, out: str) -> DataFrame:
    """Estimated distinct non-null ``column`` values per ``group`` (HyperLogLog++).

    The sketch is merged map-side, so repeated rows and hot values cost
    nothing beyond one register update each.
    """
    return df.groupBy(group).agg(
        F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("double").alias(out)
    )


def approx_quantiles_by(df: DataFrame, group: str, column: str) -> DataFrame:
    """Exact row count and estimated median and 90th percentile of ``column`` per group."""
    q = F.percentile_approx(column, [0.5, 0.9], QUANTILE_ACCURACY)
    stats = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return stats.select(
        group,
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, total: Column | None = None) -> DataFrame:
    """Values of ``column`` in at least ``min_share`` of all rows, with their counts.

    Each task counts its own rows first, so a hot value costs one row per task in
    the shuffle.  Null values count towards all rows but are never reported.
    ``total`` gives the number of all rows as a column, for example a scalar count
    of the unparsed input, which needs no parsing; by default ``df`` is counted.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows_estimate"))
    if total is None:
        total = df.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("rows_estimate") / total >= F.lit(min_share))
