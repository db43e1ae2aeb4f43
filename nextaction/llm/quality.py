"""Text quality: a linear support-vector model over naive-Bayes-scaled n-grams (NB-SVM).

Each text becomes the set of n-grams it holds, as 0/1 indicators: byte trigrams, and
runs of one to three word shapes.  A word's shape is the set of character kinds in
it, and whether it repeats the word before, so shouting, boilerplate tables, symbol
noise and stuttering look alike in any language.  Every indicator is scaled by its
class log-count ratio, log(p(n-gram | good) / p(n-gram | bad)), and a hinge-loss
linear model is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed into this many indicators, half for trigrams, half for shapes.
FEATURES = 1 << 16
#: At most about this many labelled texts are used for fitting.
TRAINING_ROWS = 6_000

_KINDS = np.zeros(256, np.uint32)
for _first, _last, _kind in ((0, 255, 0), (33, 126, 1), (48, 57, 2), (65, 90, 3), (97, 122, 4), (128, 255, 5)):
    _KINDS[_first : _last + 1] = _kind
# Each ASCII symbol has one of ten kinds of its own after the five above.
for _symbol in range(33, 127):
    if _KINDS[_symbol] == 1:
        _KINDS[_symbol] = 6 + _symbol % 10
_KIND_BITS = (np.uint32(1) << _KINDS).astype(np.uint32)
_PLACES = np.random.default_rng(1).integers(1, 1 << 62, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _hashed(values: np.ndarray, offset: int) -> np.ndarray:
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - 15)).astype(np.int64) + offset


def indicators(text: str | None) -> np.ndarray:
    """Sorted distinct n-gram numbers of a whole text; none for an empty or null one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    held = np.zeros(FEATURES, bool)
    if len(raw) >= 3:
        wide = raw.astype(np.uint32)
        held[_hashed(wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:], 0)] = True
    gap = _SPACE[raw]
    begins = ~gap & np.concatenate(([True], gap[:-1]))[: len(gap)]
    starts = np.flatnonzero(begins)
    if len(starts):
        shape = np.bitwise_or.reduceat(np.where(gap, 0, _KIND_BITS[raw]), starts).astype(np.uint64)
        place = np.arange(len(raw)) - starts[np.cumsum(begins) - 1]
        word = np.add.reduceat(np.where(gap, 0, raw * _PLACES[place & 255]), starts)
        shape[1:] |= (word[1:] == word[:-1]).astype(np.uint64) << np.uint64(20)
        for n in (1, 2, 3):
            grams = np.zeros(max(0, len(shape) - n + 1), np.uint64)
            for i in range(n):
                grams = grams * np.uint64(1_000_003) + shape[i : len(shape) - n + 1 + i] + np.uint64(n)
            held[_hashed(grams, FEATURES // 2)] = True
    return np.flatnonzero(held)


@dataclass(frozen=True)
class QualityModel:
    """One weight per indicator; ``score`` is 1/2 on the separating plane."""

    weights: np.ndarray
    bias: float
    slope: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        found = (indicators(t) for t in texts)
        margins = np.array([self.weights[x].sum() / max(1, len(x)) ** 0.5 for x in found]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins, -30, 30)))


def fit_nb_svm(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 30) -> QualityModel:
    """Fit the model to indicator sets; ``good`` holds their 0/1 labels.

    With labels of one kind only, every text scores on that kind's side.
    """
    good = np.asarray(good).astype(bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), 1.0 if good.any() else -1.0, 1.0)
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for row, label in zip(rows, good):
        counts[int(label)][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / max(1, len(r)) ** 0.5 for r in rows]
    sign = np.where(good, 1.0, -1.0)
    # The rarer class weighs more, so that both count alike.
    limit = cost * np.where(good, len(rows) / (2 * good.sum()), len(rows) / (2 * (~good).sum()))
    square = np.array([v @ v + 1 for v in values])
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = 1 - sign[i] * (weights[rows[i]] @ values[i] + bias)
            new = min(max(alpha[i] + slack / square[i], 0.0), limit[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step) * square[i])
                alpha[i] = new
        if moved < 1e-3:
            break
    return QualityModel(weights * ratio, bias, 3.0)


def fit_quality_model(
    labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", rows: int = TRAINING_ROWS
) -> QualityModel:
    """Fit on a bounded sample, about ``rows`` labelled texts chosen by a hash of their key.

    Rows without a 0/1 label are left out.  Indicators are computed in Spark; only
    the sample's n-gram sets, at most ``FEATURES`` small numbers each, come to one place.
    """
    usable = labelled.where(F.col(label).isin(0, 1))
    total = usable.count()
    share = min(1.0, rows / max(1, total))
    sample = usable.where(F.pmod(F.xxhash64(F.lit(5), key), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("good")
    )

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [indicators(t).astype("<u2").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grams": found, "good": batch["good"]})

    fitted = sample.mapInPandas(sets, "grams binary, good int").toPandas().sort_values(["grams", "good"])
    return fit_nb_svm([np.frombuffer(g, "<u2").astype(np.int64) for g in fitted["grams"]], fitted["good"].to_numpy())


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score, 0 to 1 and higher for better texts, of every whole text.

    Null and empty texts hold no n-grams and get the model's constant score.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return df.withColumn(score, scored(F.col(text)))


def good_texts(df: DataFrame, model: QualityModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``df`` whose text scores ``least`` or more."""
    packed = df.select(F.struct(*df.columns).alias("row"), F.col(text).alias("text"))
    return with_quality(packed, model).where(F.col("score") >= least).select("row.*")
