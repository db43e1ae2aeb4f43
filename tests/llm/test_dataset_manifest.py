"""The manifest's root, proofs and tamper check against a plain recursive version."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from nextaction.llm import dataset_manifest, jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, rank int"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes: list[str]) -> tuple[str, list[str]]:
    """The digest that ``nodes`` end in, and for each node the digests beside its way."""
    beside, places = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, at in enumerate(places):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            beside[n] += "".join(run[: at % 8] + run[at % 8 + 1 :])
        places = [at // 8 for at in places]
        nodes = [h("".join(nodes[n : n + 8])) for n in range(0, len(nodes), 8)]
    return nodes[0], beside


def plain_proofs(rows) -> dict[int, tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r["doc_id"], leaf_of(r, r["text"])) for r in rows if r["lang"] == lang) for lang in langs]
    trees = [grown([leaf for _, leaf in group]) for group in groups]
    root, above = grown([subroot for subroot, _ in trees])
    return {
        key: (leaf, subroot, root, h(beside + over))
        for group, (subroot, ways), over in zip(groups, trees, above)
        for (key, leaf), beside in zip(group, ways)
    }


def check(df, proved) -> None:
    rows = {r["doc_id"]: r for r in df.collect()}
    want, got = plain_proofs(list(rows.values())), {r.doc_id: r for r in proved.collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[key]
        text = rows[key]["text"]
        changed = zlib.crc32(str(key).encode()) % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r.verified == (r.folded_root == r.root) == (not changed)


@pytest.mark.parametrize("counts", [(1,), (8,), (9, 1), (65, 2, 1), (200, 3, 9, 1, 1, 1, 1, 2, 1, 1)])
def test_proofs_of_every_row(spark, tmp_path, counts):
    texts = [None, "", "Plain TEXT", "plain text", "ÉÀ only", "A" * 5000]
    rows, key = [], 0
    for lang, count in enumerate(counts):
        for n in range(count):
            key += 7
            rows.append((key, texts[key % 6], None if lang == 0 else f"l{lang}", None if n % 5 == 0 else "s", None if n % 4 == 0 else n, "x", 1))
    df = spark.createDataFrame(rows, SCHEMA)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    check(df, jobs.verified_documents(spark, str(tmp_path)))


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    row = (5, "Same", "en", "s", 4, None, None)
    df = spark.createDataFrame([row] * 70, SCHEMA)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.verified_documents(spark, str(tmp_path)).collect()
    assert len(got) == 70 and all(r.verified == (r.folded_root == r.root) for r in got) and len({r.root for r in got}) == 1
    df.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert jobs.verified_documents(spark, str(tmp_path)).collect() == []


def test_proofs_of_requested_rows_only(spark):
    df = spark.range(600).select("id", (F.col("id") % 2).alias("lang"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"))
    made = dataset_manifest.manifest(df, "lang", ["id"])
    some = dataset_manifest.with_proofs(made, made.leaves.where(F.col("row.id").isin(3, 300, 599)))
    folded = some.select("id", dataset_manifest.folded(F.col("leaf")).alias("root")).collect()
    assert {r.id for r in folded} == {3, 300, 599} and {r.root for r in folded} == {made.root}


def test_job_on_stored_documents(spark, sf_small):
    check(jobs.table(spark, sf_small, "documents"), jobs.verified_documents(spark, sf_small))
