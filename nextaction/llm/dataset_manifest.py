"""A Merkle manifest of a dataset: one root digest, and a proof for any of its rows.

Every row is a leaf, the SHA-256 of its fields.  The leaves of each group (say, of each
language) are hashed in runs of eight, those digests again in runs of eight, and so on
until one is left; the groups' digests give the root in the same way.  Each node is
stored once, as a record from its digest to its children, so equal parts of two datasets
share their records.

A proof is read from those records alone.  Requested leaves descend from the root, each
taking the child that the next base-eight digit of its rank names, and collect the
children not taken.  Requests with the same way travel as one row until they part, so the
root is looked up once however many leaves are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.llm.common import staged, with_rank

#: Children of a node.
FANOUT = 8
_PATH = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row: each field as ``<bytes>:<value>``, or ``-`` where it is null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(F.concat(*parts))


@dataclass
class Manifest:
    """``records`` hold (digest, children); ``trees`` (tree, tree_rank, subroot, levels); ``leaves`` (row, tree, rank, digest, nodes)."""

    root: str | None
    tree_levels: int
    records: DataFrame
    trees: DataFrame
    leaves: DataFrame


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``nodes`` (tree, rank, digest, nodes) up to one node per tree: the records, and (tree, subroot, levels)."""
    records, tops = [], nodes.where("nodes = 1").select("tree", F.col("digest").alias("subroot"), F.lit(0).alias("levels"))
    while not (wide := nodes.where("nodes > 1")).isEmpty():
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        above = wide.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(run, F.ceil(F.max("nodes") / FANOUT).alias("nodes"))
        nodes = staged(above.withColumn("digest", digest(F.array_join("children", ""))), "manifest-level")
        records.append(nodes.select("digest", "children"))
        tops = tops.union(nodes.where("nodes = 1").select("tree", "digest", F.lit(len(records))))
    return records, tops


def manifest(df: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> Manifest:
    """Build the manifest of ``df``, whose column ``leaf`` holds each row's digest.

    Leaves ascend by the columns ``order`` within each value of ``group``, nulls first;
    rows equal in those are placed by their digest.  Groups ascend by value, the null
    group first.  An empty table has no root.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(group).alias("tree"), F.struct(*order, leaf).alias("at"))
    ranked = with_rank(rows, ["tree"], ["at"])
    leaves = ranked.select("row", "tree", (F.col("rank") - 1).alias("rank"), F.col("at")[leaf].alias("digest"), F.col("group_rows").alias("nodes"))
    records, tops = _grown(leaves.drop("row"))
    placed = with_rank(tops.withColumn("all", F.lit("")), ["all"], ["tree"]).withColumn("tree_rank", F.col("rank") - 1)
    trees = staged(placed.select("tree", "tree_rank", "subroot", "levels", F.col("group_rows").alias("nodes")), "manifest-trees")
    more, top = _grown(trees.select(F.lit("").alias("tree"), F.col("tree_rank").alias("rank"), F.col("subroot").alias("digest"), "nodes"))
    root = top.first()
    every = [*records, *more]
    known = every[0] if every else trees.select(F.col("subroot").alias("digest"), F.array("subroot").alias("children")).limit(0)
    for level in every[1:]:
        known = known.union(level)
    return Manifest(root and root["subroot"], len(more), known.dropDuplicates(["digest"]), trees.drop("nodes"), leaves)


def _descended(starts: DataFrame, levels: int, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``path`` to the ``requests`` (tree, rank, ...), going down from ``starts`` (tree, digest, levels, path).

    ``path`` holds the digests beside the way, from the top down.  ``levels`` is the largest
    number of levels, at least 1; requests to trees without any are left out.
    """

    def below(parents: DataFrame, wanted: DataFrame) -> DataFrame:
        """The ``wanted`` children, each with its siblings added to the path."""
        same = parents["_tree"].eqNullSafe(wanted["tree"]) & (parents["_rank"] == F.floor(wanted["rank"] / FANOUT))
        digit = (F.col("rank") % FANOUT).cast("int")
        beside = F.struct(
            F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
            F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"),
        )
        taken = wanted.join(parents, same).withColumn("path", F.concat("path", F.array(beside)))
        return taken.withColumn("digest", F.element_at("children", digit + 1)).drop("_tree", "_rank", "children")

    at = starts.where(F.col("levels") == levels).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
    for level in range(levels, 0, -1):
        parents = at.withColumnsRenamed({"tree": "_tree", "rank": "_rank"}).join(records, "digest").drop("digest")
        if level == 1:
            return below(parents, requests).drop("digest")
        wanted = requests.select("tree", F.floor(F.col("rank") / FANOUT ** (level - 1)).alias("rank")).distinct()
        begun = starts.where(F.col("levels") == level - 1).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
        at = below(parents, wanted).select("tree", "rank", "digest", "path").union(begun)


def with_proofs(made: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The rows behind ``requests`` with ``subroot`` and ``path``.

    ``requests`` are rows of ``made.leaves``, by default all.  ``path`` lists, from the
    leaf up, the digests ``before`` and ``after`` the way to the root at each level.
    Columns of the rows with one of the two names are replaced.
    """
    wanted = made.leaves if requests is None else requests
    empty = F.array().cast(_PATH).alias("path")
    groups = made.trees.select(F.lit("").alias("tree"), F.col("tree_rank").alias("rank"), F.col("tree").alias("value"), "subroot", F.col("levels").alias("depth"))
    if made.tree_levels:
        top = F.lit(""), F.lit(made.root), F.lit(made.tree_levels), empty
        root = made.trees.sparkSession.range(1).select(*[column.alias(name) for column, name in zip(top, ("tree", "digest", "levels", "path"))])
        groups = _descended(root, made.tree_levels, made.records, groups)
    else:
        groups = groups.withColumn("path", empty)
    starts = staged(groups.select(F.col("value").alias("tree"), F.col("subroot").alias("digest"), F.col("depth").alias("levels"), "path"), "manifest-starts")
    rows = wanted.select("row", "tree", "rank")
    lone = starts.where("levels = 0").select(F.col("tree").alias("_tree"), "path")
    found = rows.join(lone, F.col("_tree").eqNullSafe(F.col("tree"))).drop("_tree")
    if deepest := starts.agg(F.max("levels")).first()[0]:
        found = found.unionByName(_descended(starts, deepest, made.records, rows))
    subroots = made.trees.select(F.col("tree").alias("_tree"), "subroot")
    kept = [F.col("row")[name].alias(name) for name in found.schema["row"].dataType.names if name not in ("subroot", "path")]
    return found.join(subroots, F.col("_tree").eqNullSafe(F.col("tree"))).select(*kept, "subroot", F.reverse("path").alias("path"))


def proof_text(path: str = "path") -> Column:
    """All digests of a proof as one text, from the leaf up and left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def folded(leaf: Column, path: str = "path") -> Column:
    """The root that ``leaf`` and the digests beside its way give."""
    return F.aggregate(path, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))
