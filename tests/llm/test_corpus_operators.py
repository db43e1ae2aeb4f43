"""Each text operation against a brute-force version, on small rows made up for the tests."""

from __future__ import annotations

import re
import tracemalloc
import zlib

import numpy as np
import pytest

from nextaction.llm import (
    exact_copies,
    jobs,
    mixing,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    shingles,
    similar_texts,
    similar_vectors,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, copies string"


def words(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 10_000, count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a shared passage, nulls, empty and long texts, and columns named like results."""
    base, shared = words(1, 120), " ".join(words(2, 60))
    texts = [" ".join(base)] * 6 + [" ".join(base[:n] + ["new"] + base[n:]) for n in range(20, 100, 10)]
    texts += [f"{' '.join(words(10 + n, 40))} {shared} {' '.join(words(50 + n, 40))}" for n in range(8)]
    texts += [None, "", " \n", "one two", "one two", "ONE two", "Ünï cödé " * 30, "a" * 500, " ".join(words(99, 9000))]
    rows = [(n, t, "en", ["x", "y", None][n % 3], "s", None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in df.collect()}


def test_shards_match_the_mixture(documents, empty):
    rows = sharding.interleaved_shards(documents, 4).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sum(map(len, by_shard.values())) == documents.count()
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    for source in ("x", "y", None):
        counts = [sum(r.source == source for r in rows if r.shard == s) for s in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(empty, 4).count() == 0


def test_mix_meets_its_targets(documents, empty):
    rows = mixing.with_copies(documents).collect()
    assert all(r["copies"] in (0, 1, 2) and r["size"] == len((r["text"] or "").split()) for r in rows)
    for source in ("x", "y", None):
        held = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in held} == {sum(r["size"] for r in held)}
        # Texts are taken whole, so half the longest one can be missing or too much.
        assert abs(sum(r["size"] * r["copies"] for r in held) - held[0]["target"]) <= max(r["size"] for r in held) / 2 + 1
    assert mixing.mixed(documents).count() == sum(r["copies"] for r in rows)
    assert mixing.with_copies(empty).count() == 0


def test_tilted_rates_solve_the_constraint():
    size = np.array([1.0, 5, 9, 700])
    for target in (1.0, 300.0, 715.0, 1200.0, 1430.0):
        tilt = mixing.tilt_for(size, size, target, 2)
        assert np.exp(np.minimum(tilt * size / 700, np.log(2))) @ size == pytest.approx(target, rel=1e-6)


def plain_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def good(kind: str, found: str) -> bool:
        digits = [int(d) for d in found if d.isdigit()]
        luhn = sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if good(k, m[0])]


def test_exact_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = [
        None, "", "a@b.c_d@e.f x@y..z @ a@b", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "+1 (017) 555-7713 +12345678",
        "4111 1111 1111 1111 4111111111111112", "é😀 joe@x.org ü 5500-0000-0000-0004", "7" * 3000, "1 " * 3000, "a" * 3000 + "@b.c",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.with_personal_data(df).collect():
        assert [tuple(s) for s in row.exact_spans] == plain_spans(row.text or "")
        assert set(row.exact_spans) <= set(row.spans)
    marked = personal_data.redacted(df, forms=[]).where("doc_id = 6").first().text
    assert marked == "é😀 [email] ü [card]"


def test_trees_add_personal_data_beyond_the_exact_formats(spark):
    # Keys and numbers made up for the test.
    key = "9f8b03c1d2e4a5b6c7d8e9f0a1b2c3d4e5f60718"
    added = {
        f'the token = "{key}" is': [("secret", 13, 53)],
        f"commit {key} of the file": [],
        "phone (017) 555-7713, order 0175557713": [("phone", 6, 20)],
        "joe@x.org and 4111111111111111 5500000000000004": [("card", 14, 30), ("card", 31, 47)],
        "4111111111111112 4111111111111112": [],
    }
    df = spark.createDataFrame(list(enumerate(added)), "doc_id long, text string")
    for row in personal_data.with_personal_data(df).collect():
        assert [tuple(s) for s in row.spans if s not in row.exact_spans] == added[row.text]


def test_spans_apart_from_others(spark):
    random = np.random.default_rng(1)

    def spans(count: int) -> list[tuple]:
        starts = random.integers(0, 400, count)
        return [("k", int(a), int(a + n)) for a, n in zip(starts, random.integers(1, 12, count))]

    rows = [(spans(n % 30), spans(n % 7)) for n in range(60)]
    df = spark.createDataFrame(rows, "a array<struct<kind: string, start: long, end: long>>, b array<struct<kind: string, start: long, end: long>>")
    for row in df.select("a", "b", personal_data._apart(df["a"], df["b"]).alias("free")).collect():
        want = sorted(x for x in row.a if not any(y.start < x.end and x.start < y.end for y in row.b))
        assert sorted(row.free) == want


def test_a_text_with_thousands_of_addresses(spark):
    text = " ".join(f"user{n}@mail.example.com 555-123-{n % 10_000:04d}" for n in range(20_000))
    row = personal_data.with_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in row.exact_spans] == plain_spans(text) and len(row.exact_spans) == 20_000


def test_repeated_strings_are_removed(documents, empty):
    seen, want = set(), {}
    for key, text in sorted(texts_of(documents).items()):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for n in range(len(raw) - 99):
            if raw[n : n + 100] in seen:
                gone[n : n + 100] = True
            seen.add(raw[n : n + 100])
        want[key] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    got = {r.id: bytes(r.kept) for r in repeated_passages.without_repeats(documents).collect()}
    assert got == want
    assert repeated_passages.without_repeats(empty).count() == 0


def test_anchors_of_one_repeated_letter_take_bounded_memory():
    text = b"a" * 1_000_000
    tracemalloc.start()
    place, _, start, end = repeated_passages.anchors(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(place) == len(text) - 31 and (end - start).max() == 168
    assert peak < 300 * len(text)


def test_index_finds_every_repeat():
    random = np.random.default_rng(0)
    for _ in range(100):
        texts = [bytes(random.integers(97, 99, random.integers(1, 60)).astype(np.uint8)) for _ in range(5)]
        seen, want = set(), []
        for text in texts:
            places = []
            for n in range(len(text) - 3):
                places += [n] if text[n : n + 4] in seen else []
                seen.add(text[n : n + 4])
            want.append(places)
        assert [f.tolist() for f in repeated_passages.repeats_in(texts, 4)] == want


def test_index_takes_little_memory():
    random = np.random.default_rng(0)
    texts = [bytes(random.integers(97, 123, 168).astype(np.uint8)) for _ in range(3_000)] * 2
    tracemalloc.start()
    found = repeated_passages.repeats_in(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(f) for f in found] == [0] * 3_000 + [69] * 3_000
    assert peak < 100 * sum(map(len, texts))


def test_places_are_sorted_alike_with_and_without_packing():
    key = np.random.default_rng(0).integers(0, 50, 1_000).astype(np.uint64)
    packed, wide = (repeated_passages._sorted_places(key.copy(), top) for top in (50, 1 << 63))
    assert (packed[0] == np.argsort(key, kind="stable")).all() and (packed[0] == wide[0]).all()
    assert (packed[1] == np.unique(key, return_inverse=True)[1]).all() and (packed[1] == wide[1]).all()


def test_two_texts_of_very_different_sizes_are_not_compared(spark):
    rows = [(1, 10, 10, 100), (1, 11, 11, 79), (2, 10, 10, 100), (2, 12, 12, 80), (3, 10, 10, 100), (3, 11, 11, 79), (3, 12, 12, 80)]
    listed = spark.createDataFrame(rows, "list long, id long, component long, size long")
    assert sorted(r.list for r in similar_texts._lists(listed, 80).collect()) == [2, 3]


def test_exact_copies(documents, empty):
    texts = texts_of(documents)
    for row in exact_copies.with_owner(documents).collect():
        same = [k for k, t in texts.items() if t == texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
    assert exact_copies.with_owner(empty).count() == 0


def test_similar_texts(documents, empty):
    sets = {}
    for key, text in texts_of(documents).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[key] = {tuple(w[n : n + 5]) for n in range(max(1, len(w) - 4))} if w else set()
    part = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    part[a] = part[b] = min(part[a], part[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(documents).collect()}
    assert got == {k: (len(s), part[k]) for k, s in sets.items()}
    assert similar_texts.similar_groups(empty).count() == 0


def test_shingles_of_a_lone_short_text():
    texts = [" ".join(words(7, n)).encode() for n in range(7)]
    alone = [next(shingles.shingle_sets([t])).tolist() for t in texts]
    assert [len(s) for s in alone] == [0, 1, 1, 1, 1, 1, 2]
    assert alone == [s.tolist() for s in shingles.shingle_sets(texts)]


def test_similar_vectors(spark):
    random = np.random.default_rng(4)
    rows = random.normal(size=(60, 8))
    rows[20:40] = rows[0] + random.normal(size=(20, 8)) * 0.1
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = units @ units.T >= 0.9
    data = [(n, v.tolist()) for n, v in enumerate(rows)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [1.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {r.id: r.n_links for r in similar_vectors.similar_vectors(df).collect()}
    assert got == {n: int(near[n].sum()) - 1 if n < 60 else 0 for n in range(64)}
    assert similar_vectors.similar_vectors(df.limit(0)).count() == 0


def check_vector_groups(spark, rows: np.ndarray) -> None:
    """Compare links and components with those of all pairs."""
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = units @ units.T >= 0.9
    part, before = np.arange(len(rows)), None
    while before is None or (part != before).any():
        part, before = np.where(near, part, len(rows)).min(1), part
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(df).collect()}
    assert got == {n: (int(near[n].sum()) - 1, int(part[n])) for n in range(len(rows))}


def test_large_groups_of_equal_and_nearly_equal_vectors(spark):
    random = np.random.default_rng(5)
    rows = random.normal(size=(3000, 32))
    rows[:1200] = rows[0]
    rows[1200:2400] = rows[1200] + random.normal(size=(1200, 32)) * 1e-6
    check_vector_groups(spark, rows)


def test_groups_linked_beyond_their_closest_vectors(spark):
    random = np.random.default_rng(6)
    one, other = np.eye(8)[0], 0.93 * np.eye(8)[0] + np.sqrt(1 - 0.93**2) * np.eye(8)[1]
    check_vector_groups(spark, np.repeat([one, other], 20, axis=0) + random.normal(size=(40, 8)) * 1e-4)


def test_small_groups_beside_a_large_one(spark, monkeypatch):
    # A single table and no extension miss many pairs, which only comparing all vectors then finds.
    monkeypatch.setattr(similar_vectors, "TABLES", 1)
    monkeypatch.setattr(similar_vectors, "EXTENSIONS", 0)
    random = np.random.default_rng(7)
    rows = random.normal(size=(1400, 32))
    rows[:400] = rows[0] + random.normal(size=(400, 32)) * 1e-3
    rows[900:] = rows[400:900] + random.normal(size=(500, 32)) * 0.4
    check_vector_groups(spark, rows)


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 50
    data = [(5, "u\r\nX: y", long), (3, None, long), (4, "u", "short"), (9, "u", "short"), (7, "u", None)]
    pages = spark.createDataFrame(data, "page_id long, url string, html string")
    rows = {r.page_id: r for r in web_archive.archived(pages).collect()}
    assert {k: bytes(r.payload).decode() for k, r in rows.items()} == {k: h or "" for k, _, h in data}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items() if r.record_type == "revisit"} == {5: ("revisit", 3)}


def test_quality_on_held_out_documents(spark, sf_mid):
    scores = jobs.scored_documents(spark, sf_mid).where("held_out")
    judged = scores.join(jobs.table(spark, sf_mid, "labels"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in judged]) >= 0.97
    assert len(quality.indicators(None)) == len(quality.indicators("")) == 0


def test_token_ids_and_packing(documents, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for k, t in texts_of(documents).items()}
    pieces = packing.token_pieces(documents)
    got = {k: [] for k in want}
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == len(got[row.doc_id]) and row.length <= 4096
        got[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert got == want
    held: dict[int, list] = {}
    for row in packing.packed(pieces.drop("ids")).collect():
        held.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in held.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(held) == -(-sum(map(len, want.values())) // 4096)
    assert packing.packed(packing.token_pieces(empty).drop("ids")).count() == 0


def test_token_ids_around_end_marks_and_separators():
    from tokenizers import Tokenizer

    # Marks and control characters put into texts for the test.
    texts = ["one two<|endoftext|>", "<|startoftext|>One<|endoftext|> two", "one\x1ctwo", "a \x1d b\x1e", "\x1f", "one\x85two\u2003three", "İki İ!"]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = packing.WordIds(packing.default_tokenizer())
    for text in texts:
        assert np.frombuffer(ids.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_held_out_rule(spark):
    rows = spark.range(50).select("id", jobs.held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 3 == 1) for r in rows)


def test_tries_branch_and_spill_by_subtree():
    texts = [bytes([97 + n % 3]) + b"shared stem " + bytes([65 + n % 7]) * (n % 5 + 1) for n in range(200)] + [b"", b""]
    trie = exact_copies.OwnerTrie(max)
    for n, text in enumerate(texts):
        trie.insert(text, n, 1)
    assert len(trie.root[0]) == 3 and len(trie.root[0][97][1][0]) == 7
    found = {}
    while trie.held:
        part = {text: (owner, rows) for text, owner, rows, _ in trie.spilled()}
        assert len({text[:1] for text in part}) == 1
        found |= part
    assert found == {t: (max(n for n, x in enumerate(texts) if x == t), texts.count(t)) for t in texts}


def test_exact_copies_in_small_tries(documents, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(exact_copies, "TRIE_BYTES", 2000)
    texts = sorted((len(t.encode()), hash(t), t.encode(), k, 1) for k, t in texts_of(documents).items())
    names = ["bytes", "content", "text", "owner", "rows"]
    batches = [pa.record_batch([pa.array(c) for c in zip(*texts[n : n + 5])], names=names) for n in range(0, len(texts), 5)]
    merged = list(exact_copies._merge("largest", sorted_input=True)(iter(batches)))
    rows = [r for batch in merged for r in batch.to_pylist()]
    assert len(merged) > 3 and len(rows) == len({t[2] for t in texts})
    assert all(r["rows"] == sum(t[2] == r["text"] for t in texts) for r in rows)


def test_pairs_reported_for_a_large_group_grow_with_its_texts(spark, monkeypatch):
    """Near copies around the threshold, compared in many small blocks, against all pairs."""
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 40)
    random = np.random.default_rng(12)
    base, rows = words(3, 150), []
    for n in range(260):
        text = list(base)
        for at in random.integers(0, 150, random.integers(0, 7)):
            text[at] = f"n{n}x{at}"
        rows.append((n, " ".join(text)))
    sets = [{tuple(w[n : n + 5]) for n in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    near = np.array([[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    part, before = np.arange(len(rows)), None
    while before is None or (part != before).any():
        part, before = np.where(near, part, len(rows)).min(1), part
    assert near.sum() > 2000 and len(set(part)) > 10
    reported, compared = [], similar_texts._compared
    monkeypatch.setattr(similar_texts, "_compared", lambda *a: reported.append(similar_texts.staged(compared(*a), "pairs")) or reported[-1])
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.id: r.component_id for r in similar_texts.similar_groups(df).collect()} == dict(enumerate(part.tolist()))
    assert len(reported) == 2 and reported[1].count() <= 10 * len(rows)
