"""Near-duplicate embeddings: a neighbour graph refined by NN-descent, cut at a threshold.

Equal vectors are searched as one, which counts for all of them.  Every vector starts with a short list of neighbours among those on the same side of a
few random planes.  Descent rounds then compare the neighbours of each vector, in both
directions, with one another and keep the closest.  The lists only steer the search:
whatever vectors are found to be linked when they meet stay joined, however many closer
ones there are.  Within the components of joined vectors links are counted exactly, block
by block.  An audit against all vectors measures recall, for small and large groups apart;
below the goal, the lists get longer, new planes are drawn and the descent goes on.  If
that does not reach the goal either, all vectors are compared with one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextaction.llm.common import components, staged

TABLES, NEIGHBOURS, BLOCK = 6, 8, 1024
#: Pairs of vectors that met in a block.
MET = "a long, b long, cosine double, joined boolean"
#: Vectors in the audit, the recall it asks for, and how often lists are made longer.
AUDITED, RECALL, EXTENSIONS = 512, 0.98, 3


def _units(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in vectors])


def _unit_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``width`` and the ``unit`` vector in double precision; unusable vectors are left out."""

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, widths, units = [], [], []
            for i, values in zip(batch["id"], batch["vector"]):
                v = np.array(values if values is not None else [], float)
                # Scaling by the largest part first keeps the norm of extreme vectors finite.
                if len(v) and np.isfinite(v).all() and v.any():
                    v = v / np.abs(v).max() + 0.0  # no negative zeros, so that equal vectors have equal bytes
                    ids.append(i)
                    widths.append(len(v))
                    units.append((v / np.sqrt(v @ v)).tobytes())
            yield pd.DataFrame({"id": ids, "width": widths, "unit": units})

    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where("id is not null")
    return rows.mapInPandas(scaled, "id long, width int, unit binary").dropDuplicates(["id"])


def _in_blocks(rows: DataFrame, keys: list[str], size: int, turn: int) -> DataFrame:
    """Collect (id, unit) by ``keys``; larger groups are dealt into blocks of about ``size``.

    Every group and ``turn`` deals anew, so vectors that share several groups meet different others in each.
    """
    counted = rows.withColumn("_n", F.count("*").over(Window.partitionBy(*keys)))
    block = F.pmod(F.xxhash64(F.lit(turn), *keys, "id"), F.ceil(F.col("_n") / size))
    return counted.groupBy(*keys, block.alias("_block")).agg(F.collect_list(F.struct("id", "unit")).alias("held"))


def _reached(near: np.ndarray) -> np.ndarray:
    """The smallest place that each place reaches over the links ``near``."""
    place = np.arange(len(near))
    while near.any():
        least = np.minimum(place, np.where(near, place, len(near)).min(1))
        least = least[least]
        if (least == place).all():
            break
        place = least
    return place


def _compared(each: int, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For every vector of a block its ``each`` closest others there, and one it is ``joined`` to.

    The joined pairs connect the same vectors as all links within the block, in fewer rows.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for held in batch["held"]:
                if len(held) < 2:
                    continue
                ids, units = np.array([h["id"] for h in held]), np.stack([np.frombuffer(h["unit"]) for h in held])
                cosine = units @ units.T
                np.fill_diagonal(cosine, -2)
                best = np.argpartition(-cosine, min(each, len(ids) - 1) - 1, axis=1)[:, :each]
                out.append((np.repeat(ids, best.shape[1]), ids[best].ravel(), np.take_along_axis(cosine, best, 1).ravel(), np.zeros(best.size, bool)))
                first = _reached(cosine >= threshold)
                moved = np.flatnonzero(first != np.arange(len(ids)))
                out.append((ids[moved], ids[first[moved]], np.zeros(len(moved)), np.ones(len(moved), bool)))
            if out:
                yield pd.DataFrame(dict(zip(("a", "b", "cosine", "joined"), map(np.concatenate, zip(*out)))))

    return compared


def _first_met(vectors: DataFrame, rows: int, each: int, threshold: float, extension: int) -> DataFrame:
    """Neighbours among vectors on the same side of random planes, over several tables."""
    planes = max(1, int(np.log2(max(2, rows / 64))))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, held in batch.groupby("width"):
                normals = np.random.default_rng([int(width), extension]).normal(size=(int(width), TABLES * planes))
                sides = (_units(held["unit"]) @ normals > 0).reshape(len(held), TABLES, planes)
                codes = sides @ (1 << np.arange(planes))
                for number in range(TABLES):
                    yield held.assign(side=number, code=codes[:, number])

    dealt = vectors.select("id", "width", "unit").mapInPandas(coded, "id long, width int, unit binary, side int, code long")
    return _in_blocks(dealt, ["width", "side", "code"], 256, 0).select("held").mapInPandas(_compared(each, threshold), MET)


def _shortened(met: DataFrame, each: int) -> DataFrame:
    best = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    pairs = met.where("not joined").dropDuplicates(["a", "b"])
    return pairs.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= each).drop("_place")


def _next_met(lists: DataFrame, vectors: DataFrame, threshold: float, turn: int) -> DataFrame:
    """One round: neighbours of a common neighbour, in either direction, meet."""
    around = lists.select("a", "b").union(lists.select("b", "a")).distinct()
    members = around.join(vectors.select(F.col("id").alias("b"), "unit"), "b").select(F.col("a").alias("centre"), F.col("b").alias("id"), "unit")
    return _in_blocks(members, ["centre"], 64, turn).select("held").mapInPandas(_compared(3, threshold), MET)


def _paired_blocks(vectors: DataFrame, group: str) -> DataFrame:
    """Deal each group into blocks and collect every two of them, ``i`` and ``j``, together."""
    sizes = vectors.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return (
        vectors.join(sizes, group)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .agg(F.collect_list(F.struct("id", "block", "copies", "unit")).alias("held"))
        .select("i", "j", "held")
    )


def _linked(vectors: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """``id`` and its number of links to other vectors of its component, counted block against block."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, j, held in zip(batch["i"], batch["j"], batch["held"]):
                ids, blocks = np.array([h["id"] for h in held]), np.array([h["block"] for h in held])
                units, copies = np.stack([np.frombuffer(h["unit"]) for h in held]), np.array([h["copies"] for h in held])
                near = units @ units.T >= threshold
                np.fill_diagonal(near, False)
                if i != j:
                    near &= blocks[:, None] != blocks
                yield pd.DataFrame({"id": ids, "links": near @ copies})

    dealt = _paired_blocks(vectors.join(parts, vectors["id"] == parts["member"]), "component")
    found = dealt.mapInPandas(counted, "id long, links long")
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def _recall(vectors: DataFrame, linked: DataFrame, threshold: float, rows: int) -> float:
    """Share of its links that was found for a vector, on average, among those with about as many links.

    About ``AUDITED`` vectors are compared with all others.  The share is taken for each
    number of links apart, in steps of four times as many, and the lowest one counts, so a
    large group that is whole does not hide small ones that were missed.
    """
    share = min(1_000_000, 1_000_000 * AUDITED // max(1, rows) + 1)
    audited = vectors.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000)) < share)
    sample = audited.join(linked, "id", "left").select("id", "width", "unit", F.coalesce("links", F.lit(0)).alias("links")).toPandas()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, held in batch.groupby("width"):
                asked = sample[sample["width"] == width]
                if len(asked):
                    near = (_units(asked["unit"]) @ _units(held["unit"]).T >= threshold) & (asked["id"].to_numpy()[:, None] != held["id"].to_numpy())
                    yield pd.DataFrame({"id": asked["id"], "true": near @ held["copies"].to_numpy()}).query("true > 0")

    true = vectors.mapInPandas(counted, "id long, true long").groupBy("id").agg(F.sum("true").alias("true")).toPandas()
    judged = sample.merge(true, on="id")
    shares = (judged["links"] / judged["true"]).groupby(np.log2(judged["true"].astype(float)) // 2).mean()
    return float(shares.min()) if len(shares) else 1.0


def _all_joined(vectors: DataFrame, threshold: float) -> DataFrame:
    """Joined pairs that connect the same vectors as all links there are, from comparing all with all."""
    return _paired_blocks(vectors, "width").select("held").mapInPandas(_compared(1, threshold), MET).where("joined")


def similar_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``df``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold``; vectors of different lengths never are, nor those that are null,
    empty or zero or hold a null or non-finite part.  ``component_id`` is the smallest
    key reachable over links, and its row is kept.  Links between components that the
    descent did not join can be missing, up to a share of 1 - ``RECALL`` in the audit;
    no reported link is below the threshold.
    """
    named = staged(_unit_vectors(df, key, vector), "unit-vectors")
    vectors = staged(named.groupBy("width", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    rows, each = vectors.count(), NEIGHBOURS
    lists = joined = vectors.sparkSession.createDataFrame([], MET)
    for extension in range(EXTENSIONS + 1):
        for turn in range(3):
            met = _next_met(lists, vectors, threshold, 3 * extension + turn) if turn else _first_met(vectors, rows, each, threshold, extension)
            met = staged(met, "met-vectors")
            lists, joined = staged(_shortened(lists.union(met), each), "neighbour-lists"), joined.union(met.where("joined"))
        parts = components(joined, "a", "b")
        linked = staged(_linked(vectors, parts, threshold), "vector-links")
        if _recall(vectors, linked, threshold, rows) >= RECALL:
            break
        each *= 2
    else:
        parts = components(_all_joined(vectors, threshold), "a", "b")
        linked = staged(_linked(vectors, parts, threshold), "vector-links")
    found = (
        vectors.join(linked, "id", "left")
        .join(parts.withColumnRenamed("member", "id"), "id", "left")
        .select("width", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    ids = df.select(F.col(key).cast("long").alias("id"))
    return (
        ids.join(named.join(found, ["width", "unit"]).select("id", "links", "component"), "id", "left")
        .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
