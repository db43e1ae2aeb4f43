"""Exact duplicates: radix tries hold each distinct text once, with its owner.

Texts are dealt out by byte length and content hash, so equal texts meet.  Each task
inserts all of its texts as whole byte strings into one compressed radix (Patricia) trie,
whose terminal nodes keep the owner and the number of rows.  Equality is decided by the
bytes along a path, never by a hash.  When the trie outgrows its bound, its largest
subtree is written out and cut off.  Each task first merges the copies in its own input,
so a text behind a third of all rows sends a few rows per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Subtrees of a task's trie are written out while it holds more than this many bytes.
TRIE_BYTES = 64 << 20


def shared_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that ``a`` and ``b`` have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Compressed radix trie from byte strings to [owner, rows, content hash].

    A node is [its edges by first byte, its terminal entry or None]; an edge is [label, node].
    """

    def __init__(self, owner=max):
        self.choose, self.root = owner, [{}, None]
        #: Bytes held below the root by first byte; the empty text has none.
        self.held: Counter[int | None] = Counter()

    def insert(self, text: bytes, owner: int | None, rows: int, content: int = 0) -> None:
        node, at, first = self.root, 0, text[0] if text else None
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                leaf = [{}, None]
                node[0][text[at]] = [text[at:], leaf]
                self.held[first] += len(text) - at
                node, at = leaf, len(text)
            elif text.startswith(edge[0], at):
                node, at = edge[1], at + len(edge[0])
            else:
                common = shared_prefix(edge[0], text[at:])
                middle = [{edge[0][common]: [edge[0][common:], edge[1]]}, None]
                edge[:] = [edge[0][:common], middle]
                node, at = middle, at + common
        if node[1] is None:
            node[1] = [owner, rows, content]
            self.held[first] += 300
        else:
            known = [x for x in (node[1][0], owner) if x is not None]
            node[1] = [self.choose(known) if known else None, node[1][1] + rows, content]

    def spilled(self) -> Iterator[tuple[bytes, int | None, int, int]]:
        """Cut off the subtree below the root that holds most, and give its texts with their entries."""
        (first, _), = self.held.most_common(1)
        del self.held[first]
        if first is None:
            ahead, self.root[1] = [(b"", [{}, self.root[1]])], None
        else:
            ahead = [tuple(self.root[0].pop(first))]
        while ahead:
            text, (edges, terminal) = ahead.pop()
            if terminal:
                yield text, *terminal
            ahead += [(text + label, child) for label, child in edges.values()]


def _merge(keep: str, sorted_input: bool):
    """Merge (bytes, content, text, owner, rows) batches into one row per text.

    In sorted input a text's rows come together, so what is written between two texts is
    whole.  From unsorted input a text can come out in several rows, to be merged later.
    """
    names = ["bytes", "content", "text", "owner", "rows"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = OwnerTrie(max if keep == "largest" else min), None

        def spilled(most: int) -> Iterator[pa.RecordBatch]:
            while trie.held.total() > most:
                found = [(len(text), content, text, owner, rows) for text, owner, rows, content in trie.spilled()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

        for batch in batches:
            for size, content, text, owner, rows in zip(*(batch.column(n).to_pylist() for n in names)):
                if (size, content) != last or not sorted_input:
                    yield from spilled(TRIE_BYTES)
                trie.insert(text, owner, rows, content)
                last = size, content
        yield from spilled(0)

    return merged


def with_owner(df: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row of ``df``.

    Rows are copies when their texts are equal byte for byte; a null text counts
    as empty.  Of each group the row with the largest (or ``keep="smallest"``) key
    stays; null keys lose to any other.  ``group_size`` counts rows, repeated rows
    included, and every row that carries the owner's key is kept.  Columns of
    ``df`` with one of the four names are replaced.  An empty table gives no rows.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.octet_length(whole).cast("long").alias("bytes"),
        F.xxhash64(whole).alias("content"),
        whole.cast("binary").alias("text"),
        F.col(key).cast("long").alias("owner"),
        F.lit(1).cast("long").alias("rows"),
    )
    owners = (
        rows.mapInArrow(_merge(keep, sorted_input=False), rows.schema)
        .repartition("bytes", "content")
        .sortWithinPartitions("bytes", "content")
        .mapInArrow(_merge(keep, sorted_input=True), rows.schema)
        .where("rows > 1")
        .select(F.sha2("text", 256).alias("of"), "owner", F.col("rows").alias("same"))
    )
    added = {
        "text_sha256": F.col("digest"),
        "keep_id": F.when(F.col("same").isNull(), F.col("key")).otherwise(F.col("owner")),
        "group_size": F.coalesce("same", F.lit(1).cast("long")),
    }
    kept = [F.col("row")[name].alias(name) for name in df.columns if name not in (*added, "kept")]
    packed = df.select(F.struct(*df.columns).alias("row"), F.col(key).cast("long").alias("key"), F.sha2(whole.cast("binary"), 256).alias("digest"))
    found = packed.join(owners, F.col("digest") == F.col("of"), "left").withColumns(added)
    return found.select(*kept, *added, F.col("keep_id").eqNullSafe(F.col("key")).alias("kept"))


def without_copies(df: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``df`` that stay, with the columns of ``df``."""
    packed = df.select(F.struct(*df.columns).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return with_owner(packed, "key", "text", keep).where("kept").select("row.*")
