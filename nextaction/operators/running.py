"""Running totals over one account's events in order, however many there are.

A plain window sends all rows of an account to one task.  Most accounts are small and can
be left whole.  Those with a noticeable share of all rows are cut into time slices, and
each slice begins with what the account's earlier slices add up to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of broker time in a slice.
SLICE_SECONDS = 600

#: A key is cut into slices from this share of all rows on, so there are never more than 10,000 such keys.
LARGE_SHARE = 1e-4
#: Keys with fewer rows than this are never cut.
LARGE_ROWS = 1000


def large_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key``, null among them, that have too many of the rows for one task, as ``_large``."""
    sizes = df.groupBy(F.col(key).alias("_large")).agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.select(F.sum("_rows")).scalar()
    return sizes.where(F.col("_rows") >= F.greatest(total * LARGE_SHARE, F.lit(LARGE_ROWS))).select("_large", F.lit(True).alias("_cut"))


def with_running(
    df: DataFrame, key: str, order: Sequence[str], seconds: int = SLICE_SECONDS, same_instant: bool = True, **totals: tuple
) -> DataFrame:
    """Add one column for each of ``totals``, named ``name=(F.sum, F.min or F.max, column)``.

    It aggregates the rows of the same ``key`` from the first one up to this one in the
    order of the columns ``order``, rows equal in all of them included.  The first of
    these must be a timestamp; rows without it are left out.  Without ``same_instant``,
    only rows with an earlier timestamp count, and a total over none is null.  Rows with
    a null key are kept apart from all others by it.
    """
    hows = {f"_{name}": how for name, (how, _) in totals.items()}
    timed = df.where(F.col(order[0]).isNotNull())
    marked = timed.join(F.broadcast(large_keys(timed, key)), F.col(key).eqNullSafe(F.col("_large")), "left")
    part = F.when(F.col("_cut"), F.floor(F.unix_micros(order[0]) / (seconds * 1_000_000))).alias("_slice")
    rows = marked.select(*df.columns, "_cut", part, F.lit(True).alias("_own"), *[column.alias(f"_{name}") for name, (_, column) in totals.items()])

    each = rows.where("_cut").groupBy(key, "_slice").agg(*[how(value).alias(value) for value, how in hows.items()])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = each.select(key, "_slice", *[how(value).over(earlier).alias(value) for value, how in hows.items()])

    # What came before a slice has no timestamp, which puts it first in order.
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    if not same_instant:
        within = Window.partitionBy(key, "_slice").orderBy(F.unix_micros(order[0])).rangeBetween(Window.unboundedPreceding, -1)
    running = rows.drop("_cut").unionByName(before, allowMissingColumns=True).withColumns({value: how(value).over(within) for value, how in hows.items()})
    return running.where("_own").select(*df.columns, *[F.col(f"_{name}").alias(name) for name in totals])
