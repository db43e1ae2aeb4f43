"""Licenses named in texts: exact phrases, plus sentences that hold the wording of a license notice.

The phrases are found as consecutive words.  The wording is found by an exact
set-similarity join of sentences with the notices in ``NOTICES``: a sentence matches when
it holds at least ``SHARE`` of a notice's distinct words, in any order.  Words are ranked
by how many texts hold them, over all texts.  A sentence that holds enough of a notice
must share one of the notice's few rarest words (prefix), must have enough words itself
(length), and must have enough words left after the first one shared (position); only
pairs that pass all three are compared in full.

Everything is a projection, a small aggregate or a join of Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.llm.common import ascii_lower, staged

#: Phrases and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences of well-known license notices, and the labels they give.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
]
#: Share of a notice's distinct words that a sentence must hold, in hundredths.
SHARE = 90

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Sentences end at a stop followed by white space, and at blank lines.
_SENTENCE_END = r"[.!?;]\s+|\n\s*\n"


def spaced_words(text: Column) -> Column:
    """The lower-case words of ``text``, each with one space before it, and one space at the end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(text), _GAP, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_columns(words: Column, phrases: dict[str, str]) -> dict[str, Column]:
    """What the phrases give for texts whose words stand in the column ``words`` as :func:`spaced_words` writes them."""
    any_phrase = "|".join(phrases)
    # Cut before each phrase, so that words can be counted up to the first and from the last one.
    cut = F.when(words.rlike(f" (?:{any_phrase}) "), F.split(words, f" (?=(?:{any_phrase}) )", -1))
    labels = [F.when(words.contains(f" {phrase} "), F.lit(label)) for phrase, label in phrases.items()]
    count = F.when(words == "  ", F.lit(0).cast("long")).otherwise(_spaces(words) - 1)
    return {
        "n_words": count,
        "n_base": F.coalesce(F.size(cut) - 1, F.lit(0)).cast("long"),
        "first_word": _spaces(F.element_at(cut, 1)),
        "last_word": count - _spaces(F.element_at(cut, -1)),
        "base_labels": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def _word_set(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(spaced_words(text), " ")), "")


def ranked_words(texts: DataFrame, wanted: list[str]) -> list[str]:
    """The ``wanted`` words from rare to frequent, by the number of all ``texts`` (words) that hold them."""
    held = F.explode(F.array_intersect(F.split("words", " "), F.lit(wanted))).alias("word")
    counts = {row.word: row.texts for row in texts.select(held).groupBy("word").agg(F.count(F.lit(1)).alias("texts")).collect()}
    return sorted(wanted, key=lambda word: (counts.get(word, 0), word))


def notice_index(texts: DataFrame, notices: list[tuple[str, str]], share: int) -> tuple[DataFrame, list[str]]:
    """One row per notice and rare word of it, and all words of the notices from rare to frequent.

    A row has the ``word``, its ``place`` (from 1) among the notice's ``words`` from rare to
    frequent, the number ``least`` of them that a sentence must hold, and the ``label``.
    Its size depends on the notices only.
    """
    one = texts.sparkSession.range(1)
    sets = one.select(F.explode(F.array(*[F.struct(F.lit(label).alias("label"), _word_set(F.lit(wording)).alias("words")) for label, wording in notices])).alias("n")).collect()
    order = ranked_words(texts, sorted({word for row in sets for word in row.n.words}))
    rows = []
    for label, words in (row.n for row in sets):
        words, least = sorted(words, key=order.index), -(-share * len(words) // 100)
        for place, word in enumerate(words[: len(words) - least + 1], 1):
            rows.append(F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.lit(words).alias("words"), F.lit(least).alias("least"), F.lit(label).alias("label")))
    return one.select(F.inline(F.array(*rows))), order


def with_licenses(
    df: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    share: int = SHARE,
) -> DataFrame:
    """Replace the column ``text`` of every row of ``df`` by what it says about licenses.

    Added are ``n_words``; the number of places where a phrase stands (``n_base``) and the
    number of words before the first and the last of them (``first_word``, ``last_word``,
    else null); ``base_labels`` of the phrases; ``labels`` of the phrases and of all notices
    that a sentence holds, both sorted; and ``score``.  The score is 1 where a phrase
    stands, else the largest share of a notice's words in one sentence if that reaches
    ``share`` hundredths, else 0.

    Null and empty texts have no words and no labels.  Rows that repeat are judged one by
    one.  Columns of ``df`` with one of the names above are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    index, order = notice_index(df.select(spaced_words(whole).alias("words")), notices, share)
    rare = sorted({row.word for row in index.select("word").collect()})

    def holds_rare(words: Column) -> Column:
        return F.arrays_overlap(F.split(words, " "), F.lit(rare))

    kept = [name for name in df.columns if name != text]
    texts = df.select(F.struct(*kept).alias("row"), whole.alias("text"), spaced_words(whole).alias("words"))
    sentences = F.filter(F.split("text", _SENTENCE_END, -1), lambda s: holds_rare(spaced_words(s)))
    rows = staged(
        texts.select("row", F.monotonically_increasing_id().alias("number"), F.when(holds_rare(F.col("words")), sentences).alias("sentences"), "words")
        .withColumns(_phrase_columns(F.col("words"), phrases))
        .drop("words"),
        "license-phrases",
    )
    # The order of the first array stays, so a sentence's words also go from rare to frequent.
    blocks = rows.select("number", F.explode("sentences").alias("s")).select("number", F.array_intersect(F.lit(order), F.split(spaced_words(F.col("s")), " ")).alias("held"))
    after = F.size("held") - F.array_position("held", F.col("word")) + 1
    pairs = (
        blocks.withColumn("word", F.explode(F.array_intersect("held", F.lit(rare))))
        .join(F.broadcast(index), "word")
        .where((F.size("held") >= F.col("least")) & (F.least(after, F.size("words") - F.col("place") + 1) >= F.col("least")))
        .select("number", "label", F.size(F.array_intersect("words", "held")).alias("shared"), F.size("words").alias("size"), "least")
        .where("shared >= least")
    )
    found = pairs.groupBy("number").agg(F.collect_set("label").alias("more"), F.max(F.col("shared") / F.col("size")).alias("share"))
    added = {
        **{name: F.col(name) for name in ("n_words", "n_base", "first_word", "last_word", "base_labels")},
        "labels": F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))),
        "score": F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))),
    }
    return rows.join(found, "number", "left").select(
        *[F.col("row")[name].alias(name) for name in kept if name not in added], *[column.alias(name) for name, column in added.items()]
    )
