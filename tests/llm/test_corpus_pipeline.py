"""The pipeline's stages one by one, and the whole run, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score double, _tie long, _rows string, row string, of int, copies int"


def words(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 10_000, count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad texts with labels, nulls, copies, near copies and repeated rows."""
    base = words(1, 100)
    near = [" ".join(base[:n] + ["new"] + base[n:]) for n in range(10, 90, 20)]
    texts = [None, "", "one", " ".join(base), " ".join(base), *near, *(" ".join(words(n, 60)) for n in range(10, 40))]
    texts += ["!!! $$$ ### buy buy @@@ %%% " * 8 + f"x{n}" for n in range(20)]
    rows = [(n, t, None if n % 9 == 0 else "en", ["a", "b", None][n % 3], None, 9.5, 7, "r", "s", 3, 5) for n, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[12], rows[12]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int("$$$" not in (t or "")), 0) for n, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_keeps_whole_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {tuple(r) for r in docs.collect()}
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert {tuple(r) for r in docs.collect()} <= rows
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3]
    assert not any("$$$" in (r.text or "") for r in docs.collect())


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    held: dict[int, list] = {}
    for r in packed:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in held.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    base = {r.doc_id for r in packed} & set(range(3, 9))
    assert len(base) <= 1


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
