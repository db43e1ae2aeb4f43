"""License labels against a plain scan of every sentence, on texts made up for the tests."""

from __future__ import annotations

import re

from nextaction.llm import jobs, licenses

SCHEMA = "doc_id long, text string, labels string, word string, number long"


def words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def plain_scan(text: str | None) -> tuple:
    text = text or ""
    held, places, base = words(text), [], set()
    for phrase, label in licenses.PHRASES.items():
        wanted = phrase.split()
        at = [n for n in range(len(held)) if held[n : n + len(wanted)] == wanted]
        places += at
        base |= {label} if at else set()
    labels, score = set(base), 0.0
    for sentence in re.split(r"[.!?;]\s+|\n\s*\n", text):
        for label, wording in licenses.NOTICES:
            notice = set(words(wording))
            share = len(notice & set(words(sentence))) / len(notice)
            if share >= 0.9:
                labels.add(label)
                score = max(score, share)
    return len(held), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(labels), 1.0 if places else score


def test_same_as_a_scan_of_every_sentence(spark):
    notice = dict((wording, label) for label, wording in licenses.NOTICES)
    texts = [None, "", " \n..", "MIT License", "the mit license, apache\nlicense! MIT-LICENSE cc.by", "mit licenses", "cc\tby cc by", "é GNU General Public License"]
    texts += [f"Some words first. {wording}. More words." for wording in notice]
    texts += [wording.replace("software", "code").upper() for wording in notice]
    texts += ["Released under it. The MIT wrote a license", "word " * 5000 + "Licensed under CC BY-ND 4.0", "Lİcensed ünder the MIT License"]
    df = spark.createDataFrame([(n, t, "x", "y", 1) for n, t in enumerate(texts)] + [(3, "MIT License", "x", "y", 1)], SCHEMA)
    rows = licenses.with_licenses(df).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == plain_scan(texts[r.doc_id])
    assert licenses.with_licenses(df.limit(0)).count() == 0


def test_job_on_stored_documents(spark, sf_mid):
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf_mid, "documents").collect()}
    rows = jobs.licenses_in_documents(spark, sf_mid).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, n_base, first, last, base, labels, score = plain_scan(texts[r.doc_id])
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, n_base, first, last)
        assert (r.base_labels, r.labels, r.score) == (",".join(base), ",".join(labels), score)
    assert any("cc-by-nc" in r.labels for r in rows)
