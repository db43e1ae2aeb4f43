"""Packing tokenized documents into fixed-length training sequences, best-two-fit.

A sequence is filled greedily, always with the largest piece that still fits.  If a
gap is left, its smallest piece is taken out again when two waiting pieces together
fill the widened gap more tightly.  Pieces are dealt into groups of bounded size,
each packed on its own; a group wastes about one sequence.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.llm.common import staged

CAPACITY = 4096
#: Pieces packed together in one task.
GROUP_PIECES = 100_000
#: Words whose ids a worker remembers; then it starts afresh.
REMEMBERED_WORDS = 600_000


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes as: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words, for vocabularies that drop white space.

    Such a vocabulary lower-cases a text and never joins tokens across white space
    or between letters and symbols, so a text's ids are those of its words in turn.
    Most words of a corpus repeat, which makes looking them up several times faster than
    tokenizing whole texts.  Texts with an added token, such as an end mark, or with a
    separator that only Python counts as white space are tokenized whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_file(path), _byte_letters()
        self.unsplit = [*"\x1c\x1d\x1e\x1f", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = word.rstrip(string.punctuation)
        # In lower case, İ ends in a combining dot, which joins the symbols after it.
        if core and len(core) < len(word) and core[-1].isalnum() and core[-1] != "İ":
            ids = self[core] + self[word[len(core) :]]
        elif word.isalpha() and max(word) < "ƀ" and "İ" not in word and unicodedata.is_normalized("NFC", word):
            lower = word.lower()
            if lower != word:
                ids = self[lower]
            else:
                ids = self._numbers(t.id for t in self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(self.letters)))
        else:
            ids = self._numbers(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    @staticmethod
    def _numbers(ids) -> bytes:
        return np.fromiter(ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if any(part in text for part in self.unsplit):
            return self._numbers(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


_known: dict[str, WordIds] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(
    df: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = 1, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize whole texts, end each with ``end`` and cut those longer than ``capacity``.

    Columns: the key, ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).  Empty and null texts give
    one piece that holds ``end`` alone.  ``tokenizer`` is a file that every executor
    can read, of a vocabulary that lower-cases and drops white space.
    """
    path = tokenizer or default_tokenizer()
    last = np.array([end], "<u4").tobytes()
    kind = df.schema[key].dataType.simpleString()
    names = ["key", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _known:
            _known[path] = WordIds(path)
        words = _known[path]
        for batch in batches:
            rows, pieces, held = [], [], 0
            for number, value in enumerate(batch.column(1).to_pylist()):
                ids = words.of(value or "") + last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(number)
                    pieces.append((piece, at // 4, len(part) // 4, part))
                    held += len(part)
                if held > 32 << 20:
                    yield _pieces(batch, rows, pieces, names)
                    rows, pieces, held = [], [], 0
            if rows:
                yield _pieces(batch, rows, pieces, names)

    return (
        df.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary")
        .withColumnRenamed("key", key)
    )


def _pieces(batch: pa.RecordBatch, rows: list[int], pieces: list[tuple], names: list[str]) -> pa.RecordBatch:
    piece, start, length, ids = zip(*pieces)
    columns = [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
    return pa.record_batch(columns, names=names)


class Waiting:
    """Pieces not yet packed, by length; sets of lengths are the bits of whole numbers."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity, self.by_length = capacity, [[] for _ in range(capacity + 1)]
        for number, length in enumerate(lengths.tolist()):
            self.by_length[length].append(number)
        self.lengths = sum(1 << n for n, held in enumerate(self.by_length) if held)
        self.mirrored = sum(1 << (capacity - n) for n, held in enumerate(self.by_length) if held)

    def largest(self, room: int) -> int:
        """The greatest waiting length of at most ``room``, or -1."""
        return (self.lengths & ((1 << (room + 1)) - 1)).bit_length() - 1

    def take(self, length: int) -> int:
        number = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        return number

    def put_back(self, length: int, number: int) -> None:
        self.by_length[length].append(number)
        self.lengths |= 1 << length
        self.mirrored |= 1 << (self.capacity - length)

    def pair(self, room: int, above: int) -> tuple[int, int] | None:
        """Two waiting lengths with the greatest sum of at most ``room`` and over ``above``."""
        for total in range(room, above, -1):
            both = self.lengths & (self.mirrored >> (self.capacity - total))
            while both:
                length = both.bit_length() - 1
                if 2 * length != total or len(self.by_length[length]) > 1:
                    return length, total - length
                both ^= 1 << length
        return None


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; lengths are 1 to ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting, number = Waiting(np.asarray(lengths), capacity), 0
    while waiting.lengths:
        held, room = [], capacity
        while (length := waiting.largest(room)) > 0:
            held.append((length, waiting.take(length)))
            room -= length
        if room and len(held) > 1 and waiting.lengths:
            smallest = held[-1]
            if two := waiting.pair(room + smallest[0], smallest[0]):
                held[-1:] = [(n, waiting.take(n)) for n in two]
                waiting.put_back(*smallest)
        at = 0
        for length, piece in held:
            sequence[piece], offset[piece] = number, at
            at += length
        number += 1
    return sequence, offset


def packed(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, group: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences hold at most ``capacity`` ids.

    All other columns pass through, so drop wide ones first.  Lengths must be 1 to
    ``capacity``; repeated rows are packed as often as they occur.
    """
    rows = staged(pieces.drop("sequence_id", "offset"), "packing-pieces")
    groups = max(1, -(-rows.count() // group))
    # The staged files fix each row's number, so a retried task deals it to the same group.
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(held: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(held[length].to_numpy(), capacity)
        return held.assign(sequence_id=(held["_group"].to_numpy() << 32) + sequence, offset=offset).drop(columns="_group")

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return dealt.groupBy("_group").applyInPandas(pack, f"{kept}, sequence_id long, offset long")
