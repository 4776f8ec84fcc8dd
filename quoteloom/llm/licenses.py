"""Finding licence notices: exact phrases, and blocks that contain most words of a known notice.

The second part is a set-similarity join between blocks and notices. Notices are
often wrapped, so a block is a line with as many of the words after it as the
longest notice has. Words are
ordered by how many documents hold them, rarest first. A block that contains the
required share of a notice's words must share one of the notice's rarest
words, hold enough of its words at all, and have enough of them left after
the first shared one. These filters leave few blocks, and lose none; the
overlap of the rest is counted exactly.

Null and empty texts have no words. Words are counted once per block. Repeated
rows of one id share their labels.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.expressions import ascii_lower, count_matches, let, whole_text

# Runs of digits, ASCII letters and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"apache license": "apache", "general public license": "gpl", "mit license": "mit"}
# Wording of public licence notices, by the label that it stands for.
NOTICES: tuple[tuple[str, str], ...] = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "you should have received a copy of the gnu general public license along with this program"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission"),
)
LEAST_CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), ascii_lower)


def phrase_places(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Where phrases start: structs of word number and label. Texts without a phrase's last word are not split."""
    def at(words, i, phrase):
        parts = phrase.split(" ")
        return F.coalesce(all_of([F.get(words, i + k) == p for k, p in enumerate(parts)]), F.lit(False))

    def places(words):
        starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))
        hits = F.transform(starts, lambda i: F.array(*(
            F.when(at(words, i, p), F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))
            for p, label in phrases.items())))
        return F.filter(F.flatten(hits), lambda x: x.isNotNull())

    last_words = "|".join(sorted({p.split(" ")[-1] for p in phrases}))
    none = F.array().cast("array<struct<word:bigint,label:string>>")
    return F.when(text.rlike(f"(?i){last_words}"), F.coalesce(let(words_of(text), places), none)).otherwise(none)


def all_of(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def notice_lines(docs: DataFrame, id_col: str = "doc_id", notices: Sequence[tuple[str, str]] = NOTICES,
                 least: float = LEAST_CONTAINMENT) -> DataFrame:
    """Blocks that contain at least the share ``least`` of a notice's distinct words.

    Columns: ``id_col``, ``line`` (number from 0, where the block starts), ``label`` and ``containment``.
    """
    longest = max(len(text.split(" ")) for _, text in notices)
    sets = [(label, sorted(set(text.split(" ")))) for label, text in notices]
    vocabulary = sorted({w for _, s in sets for w in s})
    fewest = min(math.ceil(least * len(s)) for _, s in sets)

    def known_words(text: Column, order: list[str]) -> Column:
        """The distinct notice words of a text, in the given order."""
        return F.array_intersect(F.array(*map(F.lit, order)), F.split(F.lower(text), BETWEEN))

    def blocks_of(lines: Column) -> Column:
        """The words of each line and the ``longest`` words after it."""
        words = F.transform(lines, lambda x: F.array_remove(F.split(F.lower(x), BETWEEN), ""))
        return let(words, lambda w: let(F.transform(w, lambda x: F.slice(x, 1, longest)), lambda heads: F.transform(
            w, lambda x, i: F.concat(x, F.slice(F.flatten(F.slice(heads, i + 2, F.lit(longest))), 1, longest)))))

    counts = docs.select(F.explode(known_words(whole_text(), vocabulary)).alias("word")).groupBy("word").count()
    # As many numbers as the notices have words.
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for label, words in sets:
        words, needed = sorted(words, key=rank.get), math.ceil(least * len(words))
        index += [(w, i, label, words, needed) for i, w in enumerate(words[: len(words) - needed + 1])]
    rare = F.array(*(F.lit(w) for w in sorted({x[0] for x in index})))
    index = docs.sparkSession.createDataFrame(
        index, "word string, at int, label string, notice array<string>, needed int")
    lines = (docs.where(F.arrays_overlap(F.split(F.lower(whole_text()), BETWEEN), rare))
             .select(id_col, F.posexplode(blocks_of(F.split(whole_text(), "\n"))).alias("line", "block")))
    in_order = F.array_intersect(F.array(*map(F.lit, order)), "block")
    blocks = lines.select(id_col, "line", in_order.alias("words")).where(
        F.size("words") >= fewest)
    starts = blocks.select("*", F.posexplode("words").alias("line_at", "word"))
    left = F.least(F.size("notice") - F.col("at"), F.size("words") - F.col("line_at"))
    pairs = starts.join(F.broadcast(index), "word").where(
        (F.size("words") >= F.col("needed")) & (left >= F.col("needed")))
    overlap = F.size(F.array_intersect("words", "notice"))
    return (pairs.where(overlap >= F.col("needed"))
            .groupBy(id_col, "line", "label").agg(F.max(overlap / F.size("notice")).alias("containment")))


def scan(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: words, phrase places, labels of phrases and of notices, and a score.

    The score is 1 where a phrase occurs, else the greatest share of a notice that a block contains.
    """
    text = whole_text()
    by_notice = notice_lines(docs, id_col, **options).groupBy(id_col).agg(
        F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment"))
    base = docs.select(id_col, count_matches(text, WORD).alias("n_words"), phrase_places(text).alias("places"))
    return base.join(by_notice, id_col, "left").withColumns({
        "base_labels": F.array_sort(F.array_distinct("places.label")),
        "labels": F.array_sort(F.array_union("places.label", F.coalesce("notice_labels", F.array().cast("array<string>")))),
        "score": F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))),
    }).drop("notice_labels", "containment")
