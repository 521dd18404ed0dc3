"""Find licence notices in documents by diagonal voting.

Every run of a few words in a document is hashed and joined to the places
where it stands in known notices. A notice that occurs in a document gives
many matches with the same distance between the two places: a diagonal. Votes
are counted for each diagonal. An inserted or missing word moves the rest of a
notice to a neighbouring diagonal, so close ones are merged. The span that
they cover is then verified against the length of the notice.

All work is done by DataFrame operations. The joined table of notices is a
constant of this module, so it is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that name a licence wherever they stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wording of common notices, by licence. Matching ignores case and punctuation.
NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ],
    "apache-2.0": ["Apache License, Version 2.0", "Apache-2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
        "BSD License",
    ],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla Public License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: Words of a hashed run. Each has a vote.
GRAM_WORDS = 3
#: Words that may be inserted or missing between two matches of one notice.
MOST_SHIFT = 2
#: Share of a notice's words that a span must hold, and words up to which a notice must stand word for word.
LEAST_SHARE = 0.8
EXACT_WORDS = 10
#: The score of a licence that is only named.
NAMED_SCORE = 0.5

#: Between words: all of ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """The result of `use`, for a value that is worked out once however often it is referred to."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grams(words: Column) -> Column:
    places = F.sequence(F.lit(1), F.size(words) - GRAM_WORDS + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, GRAM_WORDS)))
    return F.when(F.size(words) >= GRAM_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """(label, place) of a phrase, wherever its words stand together."""

    def stands(place: Column) -> Column:
        same = F.lit(True)
        for k, word in enumerate(phrase.split(" ")):
            same = same & (F.get(words, place + k) == word)
        return same

    places = F.filter(F.sequence(F.lit(0), F.size(words)), stands)
    return F.transform(places, lambda place: F.struct(F.lit(label).alias("label"), place.cast("long").alias("place")))


def notice_grams(docs: DataFrame) -> DataFrame:
    """(notice, label, n, at, gram): the hashed runs of every notice, a fixed number of rows."""
    rows = [(number, label, text) for number, (label, text) in enumerate((label, text) for label, texts in NOTICES.items() for text in texts)]
    notices = docs.sparkSession.createDataFrame(rows, "notice int, label string, text string").withColumn("words", _words(F.col("text")))
    return notices.select("notice", "label", F.size("words").alias("n"), F.posexplode(_grams(F.col("words"))).alias("at", "gram"))


def _content(text: Column) -> list[Column]:
    """Two hashes that stand for a text."""
    return [F.xxhash64(text).alias("content_a"), F.xxhash64(F.lit(1), text).alias("content_b")]


def verified_notices(docs: DataFrame) -> DataFrame:
    """(content_a, content_b, label, start, end, share) of the notices in each distinct text; `share` of a notice's words are there."""
    content = ["content_a", "content_b"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    grams = docs.select(*_content(text), F.posexplode(_once(_words(text), _grams)).alias("place", "gram"))
    votes = grams.join(F.broadcast(notice_grams(docs)), "gram").withColumn("diagonal", F.col("place") - F.col("at"))
    # on a diagonal a notice has each place at most once
    diagonals = votes.groupBy(*content, "notice", "label", "n", "diagonal").agg(F.collect_set("at").alias("at"))

    order = Window.partitionBy(*content, "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > MOST_SHIFT
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(order))
    spans = merged.groupBy(*content, "notice", "label", "n", "span").agg(
        F.min(F.col("diagonal") + F.array_min("at")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("at") + GRAM_WORDS).alias("end"),
        F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
    )
    covered = F.array_distinct(F.flatten(F.transform("at", lambda at: F.sequence(at, at + GRAM_WORDS - 1))))
    share, length = F.size(covered) / F.col("n"), F.col("end") - F.col("start")
    exact = (F.col("share") == 1) & (length == F.col("n"))
    close = (F.col("share") >= LEAST_SHARE) & (length * LEAST_SHARE <= F.col("n"))
    fits = F.when(F.col("n") <= EXACT_WORDS, exact).otherwise(close)
    return spans.withColumn("share", share).filter(fits).select(*content, "label", "start", "end", "share")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences it names or quotes.

    Words are runs of digits, letters and all characters beyond ASCII, with A-Z
    in lower case; their places count from 0. Columns: doc_id; n_words; n_base
    (places where a phrase names a licence), first_word and last_word (the
    first and last of them, or null); base_labels (the licences so named) and
    labels (those found in notices too), each distinct, sorted and joined by
    commas; score, from 0 for none to 1 for a notice quoted in full.

    A null text is empty. Equal texts are scanned together, and every row gets
    a result of its own. An empty table stays empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # every phrase has one of these words
    hopeful = F.translate(text, UPPER, LOWER).rlike("license|cc")
    none = F.array().cast("array<struct<label:string,place:bigint>>")

    def named(words: Column) -> Column:
        return F.concat(*(_phrase_places(words, phrase, label) for phrase, label in PHRASES.items()))

    def read(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.when(hopeful, named(words)).otherwise(none).alias("named"))

    rows = docs.select("doc_id", *_content(text), _once(_words(text), read).alias("read"))
    found = verified_notices(docs).groupBy("content_a", "content_b").agg(F.collect_set("label").alias("quoted"), F.max("share").alias("share"))
    found = found.withColumnsRenamed({"content_a": "_a", "content_b": "_b"})
    joined = rows.join(found, (F.col("content_a") == F.col("_a")) & (F.col("content_b") == F.col("_b")), "left")
    names, places = F.array_distinct("read.named.label"), F.col("read.named.place")
    labels = F.array_union(names, F.coalesce("quoted", F.array().cast("array<string>")))
    return joined.select(
        "doc_id",
        "read.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(names), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size(names) > 0, NAMED_SCORE).otherwise(0.0)).alias("score"),
    )
