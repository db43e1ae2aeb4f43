"""Mixing sources to target weights by entropy balancing.

Each document gets the rate closest to one (in relative entropy) such that every
source's words, counted at these rates, meet the source's target.  The solution is
an exponential tilt, ``rate = min(cap, exp(tilt * size))``, with one tilt per
source, found by Newton steps on the convex dual.  The dual depends only on how many
documents of each size a source has and separates by source, so Spark reduces the
corpus to those counts and the sources' Newton iterations run side by side.  Rates
are then rounded to whole copies, carrying what rounding leaves over from the largest
sizes down to the smallest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextaction.llm.common import WORD, staged, tie_breaker, with_rank


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """``source_size`` and ``target`` of every source in ``sizes`` (source, size, documents).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all words by weight.  A target stops at ``most`` times its
    source's words; the excess goes to the others by weight until none is above.
    """
    if not 0 < total <= most:
        raise ValueError("total must be above 0 and at most `most`")
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    # One row per source from here on; the windows order sources, never documents.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(most)
    weighted = sources.withColumn("weight", weight).withColumn("full", full)
    # Sources fill up in order of full / weight; the water level is set by those that don't.
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(total) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.withColumn("level", left / open_weight)
    fills = F.col("level") * F.col("weight") >= F.col("full")
    # Past the first source that stays below its cap the levels only fall.
    final = F.max(F.when(~fills, F.col("level"))).over(everything)
    return level.select(
        "source",
        F.col("source_size").cast("long").alias("source_size"),
        F.when(fills, F.col("full")).otherwise(final * F.col("weight")).alias("target"),
    )


def tilt_for(size: np.ndarray, words: np.ndarray, target: float, most: float) -> float:
    """The tilt at which ``words`` at rates ``min(most, exp(tilt * size / largest))`` sum to ``target``.

    Newton steps on the dual, whose slope is the gap to the target; a step that
    leaves the bracket is replaced by the bracket's middle.
    """
    x = size / size.max()
    low, high = min(0.0, math.log(target / words.sum())) / x.min() - 1, math.log(most) / x.min() + 1e-9
    tilt = 0.0
    while high - low > 1e-12 * max(1.0, abs(tilt)):
        rate = np.exp(np.minimum(tilt * x, math.log(most)))
        gap = words @ rate - target
        if abs(gap) <= 1e-9 * target:
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        curvature = (words * rate * x)[rate < most].sum()
        newton = tilt - gap / curvature if curvature else low
        tilt = newton if low < newton < high else (low + high) / 2
    return tilt


def balanced_copies(sizes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Add ``copies``: how many copies the mix takes of all documents of each size of one source."""
    ordered = sizes.sort_values("size", ascending=False)
    size, documents = ordered["size"].to_numpy(float), ordered["documents"].to_numpy(float)
    target, some = float(ordered["target"].iloc[0]), size > 0
    rate = np.ones(len(size))
    if target > 0:
        tilt = tilt_for(size[some], (size * documents)[some], target, most)
        rate[some] = np.exp(np.minimum(tilt * size[some] / size.max(), math.log(most)))
    left, copies = 0.0, []
    for n, rows, each in zip(size, documents, rate):
        wanted = rows * each * n + left
        low, high = rows * math.floor(each), rows * min(math.ceil(each), most)
        copies.append(int(min(max(round(wanted / n), low), high) if n else rows))
        left = wanted - copies[-1] * n
    return ordered.assign(copies=copies)


def with_copies(
    df: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    weights: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    most: int = 2,
    seed: int = 23,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add how often the mix takes each row: ``copies``, 0 to ``most``.

    Also adds ``size`` (words of the text), ``source_size`` and ``target`` (words of
    its source, now and wanted).  Null sources form one source, null texts have no
    words and, like all texts without words, are taken once.  Rows of one source and
    size share their copies evenly; a seeded hash decides who gets one more.
    Columns of ``df`` with one of these names are replaced; ``carry`` names the
    columns to keep, by default all.
    """
    added = ("size", "source_size", "target", "copies")
    sized = df.select(
        F.struct(*[df[c] for c in (carry or df.columns) if c.lower() not in added]).alias("row"),
        df[source].alias("source"),
        word_count(df[text]).alias("size"),
        F.xxhash64(F.lit(seed), df[key]).alias("draw"),
        tie_breaker(df).alias("tie"),
    )
    ranked = staged(with_rank(sized, ["source", "size"], ["draw", "tie"]), "mixing-ranks")
    sizes = ranked.groupBy("source", "size").agg(F.count("*").alias("documents"))
    targets = source_targets(sizes, weights, total, most)
    known = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # A group is one source's distinct sizes, so the longest text bounds it, not the row count.
    kind = df.schema[source].dataType.simpleString()
    cells = known.groupBy("source").applyInPandas(
        lambda held: balanced_copies(held, most),
        f"source {kind}, size long, documents long, source_size long, target double, copies long",
    )
    cells = cells.drop("documents").withColumnsRenamed({"source": "of", "size": "of_size"})
    taken = F.expr("copies div group_rows") + F.when(F.col("rank") <= F.col("copies") % F.col("group_rows"), 1).otherwise(0)
    return ranked.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))).select(
        "row.*", "size", "source_size", "target", taken.cast("int").alias("copies")
    )


def mixed(df: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: each row of ``df`` as often as it is taken, with the columns of ``df``.

    Copies are settled on keys and sizes alone, so whole rows move only once.
    """
    source, text = (settings.pop(name, name) for name in ("source", "text"))
    marked = df.select(
        F.struct(*df.columns).alias("row"), df[key].alias("key"), df[source].alias("source"), df[text].alias("text"), tie_breaker(df).alias("tie")
    )
    taken = with_copies(marked, key="key", carry=["key", "tie"], **settings)
    shares = taken.groupBy(F.col("key").alias("of"), F.col("tie").alias("of_tie")).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    joined = marked.join(shares, (F.col("tie") == F.col("of_tie")) & F.col("key").eqNullSafe(F.col("of"))).where("copies > 0")
    # Equal rows share the copies of all of them.
    place = F.row_number().over(Window.partitionBy("of_tie", "of").orderBy(F.lit(1)))
    each = F.expr("copies div rows") + F.when(F.col("place") <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    numbered = joined.withColumn("place", F.when(F.col("rows") > 1, place).otherwise(1)).withColumn("each", each)
    return numbered.where("each > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "each"))).select("row.*")
