"""Hard negatives for contrastive training: for an anchor and each of its positives, the
closest rows of other labels whose score lies in a window below the positive's.

Vectors are scored by integer inner products, so results never depend on rounding.  Most
rows are ruled out by angles alone: the angles between every vector and a few reference
directions are stored, and by the triangle inequality they bound the angle between an
anchor and a row.  Times both lengths, the cosines of these bounds enclose the score, with
a margin for rounding.  Rows are kept in runs of similar angles; a run is scored only if
its interval overlaps a window that still wants rows.

The anchors are sent to all tasks in portions of bounded size, and each task answers with
a few rows per anchor.  Vectors are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextaction.llm.common import staged

#: Reference directions, and rows whose angles are bounded together.
REFERENCES, RUN = 16, 32
#: Anchors sent to the tasks at a time take up at most this many bytes.
PORTION_BYTES = 32 << 20
#: Components are multiplied by this before they are rounded down.
SCALE = 256


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1)[:, None]
    return np.divide(rows, lengths, out=np.zeros_like(rows), where=lengths > 0)


def angles_to(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle between each row and each reference direction."""
    return np.arccos(np.clip(_unit(rows) @ references.T, -1, 1))


def score_bounds(angles: np.ndarray, length: float, low: np.ndarray, high: np.ndarray, shortest: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds on the inner products of a vector and the vectors of each run.

    ``angles`` and ``length`` are the vector's; the rest has the smallest and largest angle
    to each reference, and length, in each run.
    """
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(1)
    widest = np.where((low <= np.pi - angles) & (np.pi - angles <= high), np.pi, np.maximum(np.pi - abs(np.pi - angles - low), np.pi - abs(np.pi - angles - high))).min(1)
    # The margin covers what rounding takes from an angle (most near 0 and pi) and from a length.
    upper, lower = np.cos(np.maximum(nearest - 1e-6, 0)), np.cos(np.minimum(widest + 1e-6, np.pi))
    margin = 1e-9 * length * longest + 1
    return length * np.where(lower < 0, longest, shortest) * lower - margin, length * np.where(upper > 0, longest, shortest) * upper + margin


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The stored vectors as rows of equal width, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, "<i8") for v in vectors]
    width = max(map(len, rows), default=0)
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows]) if rows else np.empty((0, 0), np.int64)


def _scores(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point serves where every partial sum is an exact integer."""
    width = min(rows.shape[1], len(vector))
    rows, vector = rows[:, :width], vector[:width]
    plain, one = rows.astype(float), vector.astype(float)
    if width * np.abs(plain).max(initial=0) * np.abs(one).max(initial=0) < 2**53:
        return (plain @ one).astype(np.int64)
    return np.clip(rows.astype(object) @ vector.astype(object), -(2**63), 2**63 - 1).astype(np.int64)


class Runs:
    """A batch of rows, cut into runs with bounds on their angles and lengths."""

    def __init__(self, batch: pd.DataFrame):
        self.ids, self.labels, self.rows = batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"])
        angles, lengths = np.stack(batch["angles"].to_numpy()), batch["length"].to_numpy()
        starts = np.arange(0, len(batch), RUN)
        self.low, self.high = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        self.shortest, self.longest = np.minimum.reduceat(lengths, starts), np.maximum.reduceat(lengths, starts)

    def within(self, anchor: dict, windows: list[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the runs whose scores may lie in one of the ``windows``."""
        lower, upper = score_bounds(anchor["angles"], anchor["length"], self.low, self.high, self.shortest, self.longest)
        wanted = np.zeros(len(lower), bool)
        for low, high in windows:
            wanted |= (upper >= low) & (lower <= high)
        rows = np.flatnonzero(np.repeat(wanted, RUN)[: len(self.ids)])
        return rows, _scores(self.rows[rows], anchor["vector"])


def _best(held: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` best of (score, id) pairs: high scores first, then small ids."""
    if len(scores) > count:
        enough = scores >= np.partition(scores, -count)[-count]
        scores, ids = scores[enough], ids[enough]
        first = np.lexsort((ids, -scores))[:count]
        scores, ids = scores[first], ids[first]
    return sorted([*held, *zip(scores.tolist(), ids.tolist())], key=lambda pair: (-pair[0], pair[1]))[:count]


def _open(held: list[tuple[int, int]], count: int) -> float:
    """The score from which a row can still be among the best."""
    return held[-1][0] if len(held) == count else -np.inf


def quantized(df: DataFrame, key: str, vector: str, label: Column) -> DataFrame:
    """(id, label, vector, angles, length) of the usable rows, near each other by angle.

    Rows with a null key or label, a null vector, or a null or non-finite component are left out.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = staged(
        df.select(F.col(key).cast("long").alias("id"), label.cast("long").alias("label"), F.when(sound, whole).alias("vector")).dropna(), "whole-vectors"
    )
    sample = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()]
    width = max(map(len, sample), default=0)
    references = _unit(np.array([v + [0] * (width - len(v)) for v in sample], float).reshape(len(sample), width))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = batch["vector"].map(lambda v: np.asarray(v, "<i8").tobytes())
            vectors = _matrix(raw).astype(float)
            wide = max(vectors.shape[1], references.shape[1])
            angles = angles_to(np.pad(vectors, ((0, 0), (0, wide - vectors.shape[1]))), np.pad(references, ((0, 0), (0, wide - references.shape[1]))))
            yield pd.DataFrame(
                {
                    "id": batch["id"], "label": batch["label"], "vector": raw, "angles": list(angles),
                    "length": np.linalg.norm(vectors, axis=1), "nearest": angles.argmin(1), "angle": angles.min(1),
                }
            )

    schema = "id long, label long, vector binary, angles array<double>, length double, nearest int, angle double"
    near = rows.mapInPandas(described, schema).repartitionByRange("nearest", "angle", "id").sortWithinPartitions("nearest", "angle", "id")
    return staged(near.drop("nearest", "angle"), "angle-vectors")


def _anchors(portion: pd.DataFrame) -> list[dict]:
    return [{**row, "angles": np.array(row["angles"]), "vector": np.frombuffer(row["vector"], "<i8")} for row in portion.to_dict("records")]


def hard_negatives(
    df: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: Column | str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Negatives for each anchor and positive, by descending score, ties by smaller id.

    ``anchors`` is a condition on ``id``.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  Its negatives for one of them are the first
    ``negatives`` rows of other labels whose score is within ``window``, in hundredths of the
    positive's score; a positive with a negative score has none.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows without a key, label or vector, or with a
    null or non-finite component, take no part.  A shorter vector counts as filled up with
    zeros.  Rows that repeat a key are rows of their own, except that an anchor is never
    matched with its own key.  Scores beyond 64 bits count as the largest or smallest such number.
    """
    rows = quantized(df, key, vector, F.col(label) if isinstance(label, str) else label)
    chosen = rows.where(anchors)
    size = chosen.agg(F.coalesce(F.sum(F.octet_length("vector") + 8 * REFERENCES + 200), F.lit(0))).first()[0]
    portions = max(1, -(-2 * size // PORTION_BYTES))
    context, low, high = df.sparkSession.sparkContext, *window
    found = None
    for portion in range(portions):
        # Anchors are dealt by hash into twice as many portions as would fill the bound.
        held = chosen.where(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toPandas()
        sent = context.broadcast(held)

        def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            wanted = _anchors(sent.value)
            best: list[list] = [[] for _ in wanted]
            for batch in batches:
                runs = Runs(batch)
                for n, anchor in enumerate(wanted):
                    at, scores = runs.within(anchor, [(_open(best[n], positives), np.inf)])
                    good = (runs.labels[at] == anchor["label"]) & (runs.ids[at] != anchor["id"])
                    best[n] = _best(best[n], scores[good], runs.ids[at][good], positives)
            yield pd.DataFrame([(n, i, s) for n, pairs in enumerate(best) for s, i in pairs], columns=["anchor", "id", "score"], dtype="int64")

        order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        top = rows.mapInPandas(closest, "anchor long, id long, score long").withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
        pairs = top.toPandas().sort_values(["anchor", "n"])
        # Of one anchor, equal positive scores share a window.
        windows = context.broadcast({a: [(-(-low * s // 100), high * s // 100) for s in sorted(set(g["score"].tolist()))] for a, g in pairs.groupby("anchor")})

        def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            wanted, ranges = _anchors(sent.value), windows.value
            best = {(n, w): [] for n, each in ranges.items() for w in each}
            for batch in batches:
                runs = Runs(batch)
                for n, each in ranges.items():
                    at, scores = runs.within(wanted[n], [(max(w[0], _open(best[n, w], negatives)), w[1]) for w in each if w[0] <= w[1]])
                    other = runs.labels[at] != wanted[n]["label"]
                    scores, ids = scores[other], runs.ids[at][other]
                    for w in each:
                        inside = (scores >= w[0]) & (scores <= w[1])
                        best[n, w] = _best(best[n, w], scores[inside], ids[inside], negatives)
            yield pd.DataFrame([(n, *w, i, s) for (n, w), each in best.items() for s, i in each], columns=["anchor", "low", "high", "negative_id", "negative_score"], dtype="int64")

        first = Window.partitionBy("anchor", "low", "high").orderBy(F.desc("negative_score"), "negative_id")
        lowest = rows.mapInPandas(below, "anchor long, low long, high long, negative_id long, negative_score long")
        ranked = lowest.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
        with_ids = pairs.assign(anchor_id=held["id"].to_numpy()[pairs["anchor"]], low=-(-low * pairs["score"] // 100), high=high * pairs["score"] // 100)
        positive = df.sparkSession.createDataFrame(
            with_ids[["anchor", "anchor_id", "id", "score", "low", "high"]].astype("int64"),
            "anchor long, anchor_id long, positive_id long, positive_score long, low long, high long",
        )
        part = staged(
            ranked.join(positive, ["anchor", "low", "high"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives"
        )
        found = part if found is None else found.union(part)
        sent.unpersist()
        windows.unpersist()
    return found
