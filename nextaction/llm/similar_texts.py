"""Near-duplicate texts: a Jaccard join of word-shingle sets over count vectors.

Shingles are hashed into groups, and a text is the point of its group counts.
For two sets, the sum over all groups of the smaller count bounds their overlap, so an
R-tree of such points skips whole boxes of texts that cannot be similar enough; the
pairs that remain are verified on their full sets.  Long texts count more and finer
groups, which add up to the 64 that every tree uses.  Nothing is approximate.

Which texts meet in one tree follows from prefixes: with all shingles in one fixed
order, frequent ones last, two sets of the wanted similarity share one of their first
few shingles.  Texts with equal sets act as one.  Texts that meet are first compared
with one of them each, which joins most groups of near copies.  What is still apart is
compared twice: by count vectors wherever it meets, which gives families of texts that
may be similar, and by full sets within each family.  Both times a task reports only the
pairs that join groups not yet joined there, so the results grow with the texts and not
with the pairs, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.llm.common import broadcast_if_small, components, staged
from nextaction.llm.shingles import shingle_sets

GROUPS = 64
#: Similarity from which texts are linked, in hundredths.
PERCENT = 80
#: Shingles treated as frequent: at most this many, each in this many texts at least.
FREQUENT, FREQUENT_TEXTS = 1 << 19, 100
#: Texts in a leaf of a tree.
LEAF = 16
#: About this many texts, or bytes of shingles, are compared at a time; longer lists go block by block.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 16 << 20


def _frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Shingles in many texts, sorted.

    They only decide the order of shingles, never which texts are similar, so it is
    enough that each task reports those it has seen in three or more of its texts.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0).to_pylist(), words))
            found, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0), np.empty(0))
            often = times >= 3
            yield pa.record_batch([pa.array(found[often].astype(np.uint64).view(np.int64)), pa.array(times[often].astype(np.int64))], names=["shingle", "texts"])

    counts = staged(
        texts.select("text").mapInArrow(repeated, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts")),
        "frequent-shingles",
    ).where(F.col("texts") >= FREQUENT_TEXTS)
    # A shingle above this floor uses up that share of the sum, which bounds how many there are.
    floor = (counts.agg(F.sum("texts")).first()[0] or 0) / FREQUENT
    return np.sort(counts.where(F.col("texts") > floor).toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _profiles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Each text's set size, a 128-bit digest of the set, its group counts and its prefix."""
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_shingles(texts, words))

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            rows = []
            for held in shingle_sets(batch.column(1).to_pylist(), words):
                size = len(held)
                first = size - -(-percent * size // 100) + 1 if size else 0
                place = np.searchsorted(common, held)
                late = common[np.minimum(place, len(common) - 1)] == held if len(common) else np.zeros(size, bool)
                prefix = np.concatenate((held[~late][:first], held[late]))[:first]
                counts = group_counts(held)
                digest = np.array([held.sum(dtype=np.uint64), (held * (held >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)])
                rows.append((size, digest.tobytes(), counts.astype("<u4").tobytes(), prefix.view(np.int64)))
            size, digest, counts, prefix = zip(*rows) if rows else ([], [], [], [])
            columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(counts, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["id", "size", "digest", "counts", "prefix"])

    return texts.mapInArrow(profiled, "id long, size long, digest binary, counts binary, prefix array<long>")


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles start with each bit pattern; patterns have six bits or more, for about eight shingles each."""
    bits = max(6, len(shingles).bit_length() - 3)
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def _folded(counts: np.ndarray, groups: int) -> np.ndarray:
    return counts.reshape(groups, -1).sum(1)


def overlap_bound(one: np.ndarray, other: np.ndarray) -> int:
    """At most this many shingles are in both sets: the summed minima of their counts."""
    groups = min(len(one), len(other))
    return int(np.minimum(_folded(one, groups), _folded(other, groups)).sum())


def _enough(overlap: np.ndarray | int, sizes: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether an overlap reaches ``percent`` of the union of sets whose sizes sum to ``sizes``."""
    return (100 + percent) * overlap >= percent * sizes


class CountTree:
    """A packed R-tree over count vectors: leaves of similar size, with the box's upper corner."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts.argmax(1), sizes))
        self.counts, self.sizes = counts[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.corner = np.maximum.reduceat(self.counts, starts)
        self.least, self.most = self.sizes[starts], np.maximum.reduceat(self.sizes, starts)

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Numbers of the points whose overlap with ``point`` may be large enough."""
        fits = (self.least * percent <= size * 100) & (self.most * 100 >= size * percent)
        leaves = np.flatnonzero(fits)
        leaves = leaves[_enough(np.minimum(self.corner[leaves], point).sum(1), self.least[leaves] + size, percent)]
        inside = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        inside = inside[inside < len(self.sizes)]
        return self.order[inside[_enough(np.minimum(self.counts[inside], point).sum(1), self.sizes[inside] + size, percent)]]


def _texts_by_list(batches: Iterator[pa.RecordBatch], data: str) -> Iterator[tuple]:
    """Ids, parts, sizes and ``data`` of the texts of each list, from batches sorted by list."""
    held, last = [], None
    for batch in batches:
        for *key, text, part, size, value in zip(*(batch.column(n).to_pylist() for n in ("list", "i", "j", "id", "component", "size", data))):
            if key != last and held:
                yield tuple(zip(*held))
                held = []
            last = key
            held.append((text, part, size, value))
    if held:
        yield tuple(zip(*held))


def joining_pairs(parts: np.ndarray, similar) -> Iterator[tuple[int, int]]:
    """Pairs of rows that join all ``parts`` between which ``similar`` finds any pair, and no more than that.

    ``similar(i, others)`` gives those of the rows ``others`` that are similar to row ``i``.
    """
    names, parts = np.unique(parts, return_inverse=True)
    largest = np.bincount(parts, minlength=len(names)).argmax()
    # One row of every pair between two parts lies outside the largest part.
    for i in np.flatnonzero(parts != largest):
        for j in similar(i, np.flatnonzero(parts != parts[i])):
            if parts[i] != parts[j]:
                yield i, j
                parts[parts == parts[j]] = parts[i]


def _likely_parts(percent: int):
    """Pairs of components with texts that may be similar by their count vectors."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, components_, sizes, raw in _texts_by_list(batches, "counts"):
            if len(sizes) == 2:
                # Most lists hold two texts that met by chance; they need no tree.
                if components_[0] != components_[1] and _enough(overlap_bound(*(np.frombuffer(c, "<u4") for c in raw)), sum(sizes), percent):
                    found.append(components_)
                continue
            parts, sizes = np.array(components_), np.array(sizes)
            fine = [np.frombuffer(c, "<u4") for c in raw]
            counts = np.stack([_folded(c, GROUPS) for c in fine]).astype(np.int32)
            tree = CountTree(counts, sizes)

            def similar(i: int, others: np.ndarray) -> Iterator[int]:
                near = np.intersect1d(tree.near(counts[i], sizes[i], percent), others)
                return (j for j in near if _enough(overlap_bound(fine[i], fine[j]), sizes[i] + sizes[j], percent))

            found += [(parts[i], parts[j]) for i, j in joining_pairs(parts, similar)]
        yield _pair_batch(found)

    return joined


def _similar_pairs(percent: int):
    """Pairs of texts with similar sets that join components."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for ids, components_, sizes, raw in _texts_by_list(batches, "shingles"):
            sizes, sets = np.array(sizes), [np.frombuffer(s, np.uint64) for s in raw]
            counts = np.stack([_folded(group_counts(held), GROUPS) for held in sets]).astype(np.int32)
            tree = CountTree(counts, sizes)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                near = np.intersect1d(tree.near(counts[i], sizes[i], percent), others)
                return near[_enough(overlaps(sets[i], [sets[j] for j in near]), sizes[near] + sizes[i], percent)]

            found += [(ids[i], ids[j]) for i, j in joining_pairs(np.array(components_), similar)]
        yield _pair_batch(found)

    return joined


def overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values the sorted set ``one`` shares with each of the ``others``; none is empty."""
    if not others:
        return np.empty(0, np.int64)
    values = np.concatenate(others)
    shared = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    return np.add.reduceat(shared, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _pair_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _lists(rows: DataFrame, percent: int) -> DataFrame:
    """Lists of texts that more than one component is in, with the numbers of blocks they are dealt into.

    ``rows`` are (list, id, component, size).  Lists of the same texts are named once.
    Two texts alone in a list are left out where their sizes are too far apart to be similar.
    """
    share = F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("size") * 8 / BLOCK_BYTES)
    parts = rows.groupBy("list", "component").agg(
        F.sum(share).alias("blocks"),
        F.count("*").alias("n"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.bit_xor(F.xxhash64("id")).alias("one"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("other"),
    )
    torn = parts.groupBy("list").agg(
        F.max_by("component", F.struct("blocks", "component")).alias("main"),
        F.ceil(F.max("blocks")).cast("int").alias("mains"),
        F.ceil(F.sum("blocks") - F.max("blocks")).cast("int").alias("rests"),
        F.count("*").alias("parts"),
        F.sum("n").alias("n"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
        F.bit_xor("one").alias("one"),
        F.bit_xor("other").alias("other"),
    )
    possible = (F.col("n") > 2) | (F.col("least") * 100 >= F.col("most") * percent)
    return torn.where((F.col("parts") > 1) & possible).dropDuplicates(["n", "one", "other"]).select("list", "main", "mains", "rests")


def _dealt(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """``rows`` in blocks (list, i, j) in which all texts of different components of a list meet.

    Texts of a list's largest component are not compared with each other, so each goes
    only where the rest of the list is, which is little once most near copies are joined.
    """
    placed = rows.join(lists, "list").withColumn("rests", F.greatest("rests", F.lit(1)))
    main = F.col("component") == F.col("main")
    block = F.pmod(F.xxhash64("id"), F.when(main, F.col("mains")).otherwise(F.col("rests"))).cast("int")
    with_rest = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda i: F.struct(i.alias("i"), (-F.col("block") - 1).alias("j")))
    with_main = F.transform(F.sequence(F.lit(1), F.col("mains")), lambda k: F.struct(F.col("block").alias("i"), (-k).alias("j")))
    others = F.filter(F.sequence(F.lit(0), F.col("rests") - 1), lambda j: j != F.col("block"))
    among_rest = F.transform(others, lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    places = F.when(main, with_rest).otherwise(F.concat(with_main, among_rest))
    dealt = placed.withColumn("block", block).withColumn("place", F.explode(places))
    return dealt.select("list", "place.i", "place.j", "id", "component", "size")


def _compared(dealt: DataFrame, compare) -> DataFrame:
    """The pairs (a, b) that ``compare`` finds in the blocks of ``dealt``."""
    return dealt.repartition("list", "i", "j").sortWithinPartitions("list", "i", "j").mapInArrow(compare, "a long, b long")


def _bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose count vectors allow enough overlap."""

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = [overlap_bound(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) for x, y in zip(batch["one"], batch["other"])]
            yield batch.loc[_enough(np.array(bounds, np.int64), batch["sizes"].to_numpy(), percent), ["a", "b"]]

    one = points.select(F.col("id").alias("a"), F.col("counts").alias("one"), F.col("size").alias("_a"))
    other = points.select(F.col("id").alias("b"), F.col("counts").alias("other"), F.col("size").alias("_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other", (F.col("_a") + F.col("_b")).alias("sizes"))
    return both.mapInPandas(possible, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for one, other in zip(batch["one"], batch["other"]):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[np.array(good, bool), ["a", "b"]]

    paired = staged(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id"), "paired-texts")
    sets = staged(
        texts.join(broadcast_if_small(paired), "id", "left_semi").mapInArrow(_set_bytes(words), "id long, shingles binary"), "shingle-sets"
    ).dropDuplicates(["id"])
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInPandas(similar, "a long, b long")


def similar_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = PERCENT
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row of ``df``.

    Two texts are linked when their sets of distinct ``words``-word shingles share at
    least ``percent`` hundredths of their union; ``component_id`` is the smallest key
    reachable over links.  Null and empty texts, and texts of white space only, have no
    shingles and no links.  Rows with a null key are listed with a null component; rows
    that repeat a key count as one vertex.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    profiles = staged(_profiles(texts, words, percent), "shingle-profiles")
    filled = profiles.where("size > 0 and id is not null")
    first = filled.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    equal = staged(filled.join(first.where("n > 1"), "digest").select("id", "first"), "equal-sets")
    repeats = equal.where("id != first").select("id")
    distinct = filled.join(broadcast_if_small(repeats), "id", "left_anti")

    prefixes = distinct.select("id", F.explode("prefix").alias("shingle"))
    shared = prefixes.groupBy("shingle").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    meetings = staged(prefixes.join(shared.drop("last"), "shingle").select("id", "shingle", "first"), "shingle-meetings")
    meeting = staged(meetings.select("id").distinct(), "meeting-texts")
    points = staged(distinct.join(broadcast_if_small(meeting), "id", "left_semi").select("id", "size", "counts"), "count-vectors")

    # First each text with the one it shares most of its prefix with.
    hubs = meetings.where("id != first").groupBy("id", "first").count()
    closest = hubs.groupBy("id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b")).withColumnRenamed("id", "a")
    likely = staged(_bounded(closest.select("a", "b"), points, percent), "closest-pairs")
    links = staged(_verified(likely, texts, words, percent), "first-links")
    joined = components(links, "a", "b")

    # Then the components that met and are not joined yet, by counts and by sets.
    placed = staged(
        meeting.join(joined, meeting["id"] == joined["member"], "left")
        .join(points.select("id", "size"), "id")
        .select("id", "size", F.coalesce("component", "id").alias("component")),
        "first-components",
    )
    listed = meetings.select("id", F.col("shingle").alias("list")).join(placed, "id")
    met = _dealt(listed, staged(_lists(listed, percent), "torn-shingles")).join(points.select("id", "counts"), "id")
    families = components(_compared(met, _likely_parts(percent)), "a", "b").select(F.col("member").alias("component"), F.col("component").alias("list"))
    related = staged(placed.join(families, "component").select("list", "id", "component", "size"), "text-families")
    sets = texts.join(broadcast_if_small(related.select("id").distinct()), "id", "left_semi").mapInArrow(_set_bytes(words), "id long, shingles binary")
    apart = _dealt(related, _lists(related, percent)).join(staged(sets, "family-sets").dropDuplicates(["id"]), "id")
    later = _compared(apart, _similar_pairs(percent))
    whole = components(links.union(later).union(equal.select("id", "first")), "a", "b")
    return profiles.join(whole, profiles["id"] == whole["member"], "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _set_bytes(words: int):
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1).to_pylist(), words)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return written


def without_similar(df: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``df`` less all but the smallest key of each group of similar texts."""
    groups = similar_groups(df, key, text, **settings)
    gone = staged(groups.where("id != component_id").select(F.col("id").alias("_gone")), "similar-texts")
    return df.join(broadcast_if_small(gone), F.col(key) == F.col("_gone"), "left_anti")
