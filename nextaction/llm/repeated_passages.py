"""Removing repeated passages: every long enough string stays where it first appears.

Two equal strings of ``LENGTH`` bytes hold the same anchors: short strings whose hash
is smallest nearby.  Texts are therefore compared only around anchors they share.
Where the surroundings of two anchors are equal as a whole, the later ones are
repeats.  Surroundings that differ in places, at the edges of copied passages, go into
a run-length index: the suffixes of many of them are sorted, and their Burrows-Wheeler
transform is cut into runs of equal letters.  Only at the runs' ends is a suffix compared with
the one before it; streaming through the text gives all other matching statistics,
as they shrink by one per byte until the next run end.  Wherever such a match is long
enough, the string is a repeat of the earliest one in its stretch of the transform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextaction.llm.common import broadcast_if_small, staged

LENGTH, ANCHOR = 100, 32
#: Bytes indexed together, and the surroundings of one anchor above which they are compared by digest.
INDEX_BYTES, HOT = 2 << 20, 8192
#: Anchors of a text whose surroundings are looked at together; a text of one letter has one at every byte.
ANCHORS_AT_ONCE = 1 << 16
#: Pairs of suffixes compared together, 16 letters at a time.
PAIRS_AT_ONCE = 1 << 15

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_LETTERS = np.random.default_rng(31).integers(1, 1 << 63, 256, np.uint64)
_SHUFFLED = np.random.default_rng(32).permutation(256).astype(np.uint8)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Hashes:
    """Hashes of all substrings of one text, from the running sums of a polynomial."""

    def __init__(self, raw: np.ndarray):
        if len(_powers[0]) <= len(raw):
            for i, step in enumerate((_STEP, _INVERSE)):
                grown = np.full(2 * len(raw) + 1, step)
                grown[0] = 1
                _powers[i] = np.multiply.accumulate(grown)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LETTERS[raw] * _powers[0][: len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _powers[1][: len(self.sums)][start])


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every run of ``width`` values."""
    rows = -(-len(values) // width)
    padded = np.pad(values, (0, rows * width - len(values)), mode="edge").reshape(rows, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return best(back[:count], ahead[width - 1 : width - 1 + count])


def anchors(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Hash, surroundings' hash, start and end of the surroundings of each anchor of a text.

    Every string of ``length`` bytes holds an anchor, and which of its places are
    anchors because of it depends on nothing outside it.
    """
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes, width = Hashes(raw), length - anchor + 1
    each = hashes.of(slice(0, len(raw) - anchor + 1), slice(anchor, len(raw) + 1))
    least = _sliding(np.minimum, each, width)
    edges = np.zeros(width - 1, np.uint64)
    around = np.concatenate((edges, least, edges))
    place = np.flatnonzero(_sliding(np.maximum, around, width) == each)
    # The strings that have their anchor here start at ``start`` to ``end - length``.
    windows, start, end = np.lib.stride_tricks.sliding_window_view(around, width), np.empty_like(place), np.empty_like(place)
    for at in range(0, len(place), ANCHORS_AT_ONCE):
        part = slice(at, at + ANCHORS_AT_ONCE)
        here = place[part]
        chosen = windows[here] == each[here][:, None]
        start[part] = here - width + 1 + chosen.argmax(1)
        end[part] = here - chosen[:, ::-1].argmax(1) + length
    return each[place], hashes.of(start, end) ^ _mixed((place - start).astype(np.uint64)), start, end


def _anchor_rows(length: int):
    """Anchors of a task's texts; a repeat within the batch is marked at once and needs no comparing."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(t, length) for t in batch.column(1).to_pylist()]
            if not found:
                continue
            ids = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            anchor, around, start, end = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((start, ids, around, anchor))
            anchor, around, start, end, ids = (c[order] for c in (anchor, around, start, end, ids))
            fresh = np.ones(len(ids), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])
            if len(ids):
                first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
                again = (ids != ids[first]) | (start != start[first])
                # Marked rows need no partner, so they take a key of their own and spread out.
                anchor = np.where(again, _mixed(ids.astype(np.uint64) * _STEP + start.astype(np.uint64)), anchor)
                keep = fresh | again
                columns = [c[keep] for c in (anchor.view(np.int64), around.view(np.int64), ids, start, end, again)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "around", "id", "start", "end", "again"])

    return listed


def _sorted_places(key: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``key`` in order of their values, equal ones by place, and their ranks; ``key`` is used up.

    Values below ``top`` are sorted together with their places where both fit one number.
    """
    count = len(key)
    if top * count <= 1 << 64:
        key *= np.uint64(count)
        key += np.arange(count, dtype=np.uint64)
        key.sort()
        ordered = key // np.uint64(count)
        key -= ordered * np.uint64(count)
        order = key.view(np.int64)
    else:
        order = np.argsort(key, kind="stable")
        ordered = key[order]
    changes = ordered[1:] != ordered[:-1]
    del ordered
    rank = np.zeros(count, np.int64)
    rank[order[1:]] = np.cumsum(changes)
    return order, rank


def suffix_order(text: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """The sorted suffixes of texts that end, with a 0, at ``ends``; equal ones by place.

    Sorted by a few letters first, then by twice as many each time.
    """
    count = len(text)
    left = np.repeat(ends, np.diff(np.concatenate(([-1], ends)))) - np.arange(count)
    # Only letters that occur are told apart, so that more of them fit one number.
    held = np.bincount(text, minlength=1) > 0
    held[0] = False
    letters, base = np.cumsum(held).astype(np.uint64)[text], int(held.sum()) + 1
    key, width = letters.copy(), 1
    while width < longest and base ** (width + 1) * count <= 1 << 64:
        key *= np.uint64(base)
        key[:-width] += letters[width:] * (left[:-width] >= width)
        width += 1
    del letters
    order, rank = _sorted_places(key, base**width)
    while width < longest:
        ranks = int(rank[order[-1]]) + 1
        key = rank.view(np.uint64) * np.uint64(ranks + 1)
        key[:-width] += np.where(left[:-width] >= width, rank[width:] + 1, 0).view(np.uint64)
        order, rank = _sorted_places(key, ranks * (ranks + 1))
        width *= 2
    return order


def _common_lengths(text: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many letters from place ``one`` on equal those from place ``other`` on, pair by pair."""
    match, step = np.zeros(len(one), np.int64), np.arange(16)
    for at in range(0, len(one), PAIRS_AT_ONCE):
        going = np.arange(at, min(at + PAIRS_AT_ONCE, len(one)))
        while len(going):
            a, b = one[going] + match[going], other[going] + match[going]
            equal = text.take(a[:, None] + step, mode="clip") == text.take(b[:, None] + step, mode="clip")
            run = np.where(equal.all(1), 16, equal.argmin(1))
            match[going] += run
            going = going[run == 16]
    return match


def repeats_in(texts: list[bytes], length: int = LENGTH, starts: np.ndarray | None = None) -> list[np.ndarray]:
    """For each text, the places whose ``length`` bytes appear earlier.

    ``starts`` says where in the corpus each text begins, so that texts may overlap;
    by default they follow one another.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(int(ends[-1]) + 1, np.int32)
    held = np.ones(len(text), bool)
    held[ends] = False
    text[held] = np.frombuffer(b"".join(texts), np.uint8) + np.int32(1)
    order = suffix_order(text, ends, int(sizes.max()) + 1)
    text[ends] = -np.arange(len(texts))  # no match runs over the end of a text
    letters = text[order - 1]
    heads = np.concatenate(([True], letters[1:] != letters[:-1]))
    heads[order == 0] = True
    heads[np.flatnonzero(order[:-1] == 0) + 1] = True
    del letters
    # Matching statistics: sampled at the ends of runs, streamed through the text between them.
    sampled = np.flatnonzero(heads)
    one, other = order[sampled], order[np.maximum(sampled - 1, 0)]
    match = np.zeros(len(sampled), np.int64)
    match[1:] = _common_lengths(text, one[1:], other[1:])
    # In text order, each run end holds until the next one.
    placed = np.argsort(one)
    reached, until = (match + one)[placed], np.diff(one[placed], append=len(text))
    long = np.repeat(reached, until) - np.arange(len(text)) >= length
    same = long[order]
    same[0] = False
    stretch = np.flatnonzero(~same)
    where = np.arange(len(text))
    if starts is not None:
        where += np.repeat(starts - (ends - sizes), sizes + 1)
    where = where[order]
    earliest = np.minimum.reduceat(where, stretch)
    again = np.zeros(len(text), bool)
    again[order] = where != np.repeat(earliest, np.diff(np.append(stretch, len(order))))
    return [np.flatnonzero(again[end - size : end]) for end, size in zip(ends, sizes)]


def _runs(places: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """The stretches covered by strings of ``length`` bytes at sorted ``places``."""
    if len(places):
        cuts = np.flatnonzero(np.diff(places) > length)
        yield from zip(places[np.concatenate(([0], cuts + 1))].tolist(), (places[np.append(cuts, len(places) - 1)] + length).tolist())


def _indexed(length: int):
    """Repeats among surroundings of the same anchors, sorted by anchor, id and start."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def searched(rows: pd.DataFrame) -> pd.DataFrame:
            number = np.unique(rows["id"], return_inverse=True)[1]
            starts = number * int(rows["start"].max() + INDEX_BYTES) + rows["start"].to_numpy()
            found = repeats_in(rows["bytes"].tolist(), length, starts)
            spans = [(i, s + a, s + b) for i, s, f in zip(rows["id"], rows["start"], found) for a, b in _runs(f, length)]
            return pd.DataFrame(spans, columns=["id", "start", "end"], dtype="int64")

        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch])
            while len(waiting) and waiting["bytes"].str.len().sum() > INDEX_BYTES:
                keys, total = waiting["anchor"].to_numpy(), waiting["bytes"].str.len().cumsum().to_numpy()
                changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
                fits = changes[total[changes - 1] <= INDEX_BYTES]
                cut = fits[-1] if len(fits) else changes[0] if len(changes) else 0
                if not cut:
                    break
                yield searched(waiting.iloc[:cut])
                waiting = waiting.iloc[cut:]
        if waiting is not None and len(waiting):
            yield searched(waiting)

    return marked


def _by_digest(surroundings: DataFrame, length: int) -> DataFrame:
    """Repeats among the surroundings of anchors that very many texts share, string by string.

    Equal strings meet as digests, which combine before they are shuffled.
    """

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.iloc[at : at + 2000]
                sizes = batch["bytes"].str.len().to_numpy()
                raw = np.frombuffer(b"".join(batch["bytes"]), np.uint8)
                row = np.repeat(np.arange(len(batch)), sizes - length + 1)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
                first = (np.cumsum(sizes) - sizes)[row] + inside
                one, other = (Hashes(r).of(first, first + length) for r in (raw, _SHUFFLED[raw]))
                digest = {"one": one.view(np.int64), "other": other.view(np.int64)}
                yield pd.DataFrame({**digest, "id": batch["id"].to_numpy()[row], "start": batch["start"].to_numpy()[row] + inside})

    each = staged(surroundings.select("id", "start", "bytes").mapInPandas(strings, "one long, other long, id long, start long").distinct(), "string-digests")
    first = each.groupBy("one", "other").agg(F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last"))
    shared = first.where("first != last").select("one", "other", "first")
    return each.join(shared, ["one", "other"]).where(F.struct("id", "start") != F.col("first")).select("id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, start, end) stretches of bytes of ``texts`` (id, bytes) that repeat earlier ones; they may overlap."""
    rows = texts.mapInArrow(_anchor_rows(length), "anchor long, around long, id long, start long, end long, again boolean")
    anchor = Window.partitionBy("anchor")
    alike = anchor.orderBy("around", "id", "start")
    place = F.struct("around", "id", "start")
    compared = staged(
        rows.select("*", F.min("around").over(anchor).alias("low"), F.max("around").over(anchor).alias("high"), F.lag(place).over(alike).alias("before"))
        .withColumn("follows", F.coalesce(F.col("before.around") == F.col("around"), F.lit(False)))
        # Rows that repeat a whole document under its own id are not earlier than it.
        .withColumn("again", F.col("again") | (F.col("follows") & (F.col("before") != place)))
        .where(F.col("again") | (~F.col("follows") & (F.col("low") != F.col("high"))))
        .select("anchor", "id", "start", "end", "again"),
        "anchor-repeats",
    )
    edges = compared.where("not again").select("anchor", "id", "start", "end")
    involved = staged(edges.select("id").distinct(), "edge-texts")
    nearby = texts.join(broadcast_if_small(involved), "id", "left_semi").dropDuplicates(["id"])
    surroundings = staged(
        edges.join(nearby, "id")
        .select("anchor", "id", "start", F.substring("bytes", (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int")).alias("bytes"))
        .withColumn("n", F.count("*").over(anchor)),
        "anchor-surroundings",
    )
    sorted_edges = surroundings.where(F.col("n") <= HOT).drop("n").repartition("anchor").sortWithinPartitions("anchor")
    return (
        compared.where("again")
        .select("id", "start", "end")
        .union(sorted_edges.mapInPandas(_indexed(length), "id long, start long, end long"))
        .union(_by_digest(surroundings.where(F.col("n") > HOT), length))
    )


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    A byte goes when a string of ``length`` bytes that covers it also starts earlier:
    in a text with a smaller key, or before in its own text.  Strings are judged on the
    input and never run from one text into the next.  Null texts count as empty.  Rows
    with a null key are left whole; rows that repeat a key and text are judged as one.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))
    spans = repeated_spans(texts.where("id is not null"), length)
    by_text = spans.groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, runs = [], [], [], []
            for raw, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                change = np.zeros(len(raw) + 1, np.int64)
                for cut in cuts or []:
                    change[cut["start"]] += 1
                    change[cut["end"]] -= 1
                stays = np.cumsum(change)[:-1] == 0
                kept.append(np.frombuffer(raw, np.uint8)[stays].tobytes() if cuts else raw)
                sizes.append(len(raw))
                gone.append(len(raw) - len(kept[-1]))
                runs.append(int((~stays).sum() and np.diff(np.concatenate(([0], ~stays))).clip(0).sum()))
            columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, gone, runs))]
            yield pa.record_batch([batch.column(0), *columns], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts.join(by_text, F.col("id") == F.col("of"), "left").select("id", "bytes", "spans")
    return joined.mapInArrow(removed, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
