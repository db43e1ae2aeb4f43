"""Helpers the text operations share: staged tables and ranks over hot groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextaction.session import new_work_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps read files that outlive any executor
    instead of computing ``df`` again, and see the same rows every time.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def tie_breaker(df: DataFrame) -> Column:
    """A hash of the whole row, so that only rows equal in every column tie."""
    hashable = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(*[df[name] for name in hashable]) if hashable else F.lit(0)


def with_rank(df: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``rank`` (from 1, in ``order``) and ``group_rows`` within each group.

    A plain window would send a whole group to one task.  Here the rows are cut
    into ranges of (groups, order), so a hot group spreads over many slices; a
    row's rank is its place in its slice plus the sizes of the group's earlier
    slices.  ``order`` should therefore end in a column with many values.
    """
    # Finding the ranges reads the rows once more, so read them from a table, not from their source.
    ranges = staged(df, "rank-rows").repartitionByRange(*groups, *order)
    slices = staged(ranges.withColumn("_slice", F.spark_partition_id()), "rank-slices")
    group = Window.partitionBy(*groups)
    sizes = slices.groupBy("_slice", *groups).agg(F.count("*").alias("_rows"))
    offsets = sizes.select(
        F.col("_slice").alias("_of_slice"),
        *[F.col(g).alias(f"_of_{g}") for g in groups],
        (F.sum("_rows").over(group.orderBy("_slice")) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(group).alias("group_rows"),
    )
    same = F.col("_slice") == F.col("_of_slice")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    place = F.row_number().over(Window.partitionBy("_slice", *groups).orderBy(*order))
    return (
        slices.join(offsets, same)
        .withColumn("rank", F.col("_before") + place)
        .drop("_slice", "_of_slice", "_before", *[f"_of_{g}" for g in groups])
    )


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a table of a few plain columns for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The connected components of ``links``: one row per ``member`` with the smallest one it reaches.

    Every round each vertex points to the smallest vertex known near it, and its
    neighbours are pointed there too, so paths shrink by half or better.  Members
    without links are not listed.
    """
    pairs = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a != b")
    edges, seen = staged(pairs.distinct(), "component-links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Larger neighbours, and the vertex itself, hang on to the smallest one around.
        hung = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = hung.union(nearest.where("least < a")).distinct()
        # Then all smaller neighbours of a vertex, and the vertex, hang on to the smallest of them.
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(small.union(smallest).distinct(), "component-links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).select(F.col("a").alias("member"), F.col("b").alias("component"))
