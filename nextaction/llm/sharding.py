"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash, ranked there, and sorted
together by fractional rank, (rank - 1/2) / rows of the source.  Any run of that
order holds each source in its overall proportion, so cutting it into runs of equal
length gives shards whose row counts differ by one at most and whose mixtures match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.llm.common import tie_breaker, with_rank


def interleaved_shards(
    df: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to every row.

    Null sources form a source of their own.  Equal rows take neighbouring places
    in any order; rows that share only the key are ordered by their other columns.
    With fewer rows than shards some shards stay empty.  Columns of ``df`` named
    ``shard`` or ``slot`` are replaced; all others pass through, so hand in only
    what the shards should carry.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = df.select(
        F.struct(*[df[c] for c in df.columns if c.lower() not in ("shard", "slot")]).alias("row"),
        df[source].alias("stratum"),
        F.xxhash64(F.lit(seed), df[key]).alias("draw"),
        tie_breaker(df).alias("tie"),
    )
    ranked = with_rank(rows, ["stratum"], ["draw", "tie"]).select(
        "row",
        ((F.col("rank") - 0.5) / F.col("group_rows")).alias("place"),
        F.xxhash64(F.lit(seed), "stratum").alias("turn"),
        "draw",
        "tie",
    )
    ordered = with_rank(ranked, [], ["place", "turn", "draw", "tie"])
    before = F.col("rank") - 1
    exact = F.expr(f"(rank - 1) * {shards} div group_rows")
    first = F.expr(f"(((rank - 1) * {shards} div group_rows) * group_rows + {shards - 1}) div {shards}")
    return ordered.select("row.*", exact.cast("int").alias("shard"), (before - first).alias("slot"))


def write_shards(df: DataFrame, folder: str, shards: int, **columns: str) -> None:
    """Write whole rows as Parquet, one subfolder per shard, each in slot order."""
    placed = interleaved_shards(df, shards, **columns)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
