"""License notices: known phrases, and an exact set-similarity join with notice texts.

Texts are cut into overlapping blocks of consecutive words, across line ends
and a little longer than the notice, so that every notice lies whole in one.
A block matches a notice if it holds at least ``CONTAINMENT`` of the notice's
distinct tokens.  Tokens are ordered by how many blocks of the corpus hold
them, rarest first.  A matching block must then hold one of the first few
tokens of the notice (prefix filter), have enough tokens (length filter), and
have enough of them left from its first common token on (positional filter).
Only such pairs are compared.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.columns import indices, let, words_by
from tardy.llm.staging import stage
from tardy.tables import table_path

CONTAINMENT = 0.8
# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words of a phrase and the license it names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GNU = ("this program is free software you can redistribute it and or modify it under the terms of the gnu {} "
       "as published by the free software foundation")
COMMONS = "this work is licensed under a creative commons attribution{} 4 0 international license"
# Sentences that license notices consist of, and the words that set a license apart from similar ones.
# A block that holds these words of a more special license as well names that one only.
NOTICES = (
    ("apache-2", "licensed under the apache license version 2 0", "apache"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses license 2 0", "apache"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction", "deal"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies", "fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "redistribution"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license to use reproduce display distribute execute and "
              "transmit the software", "transmit"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be "
             "held liable for any damages arising from the use of this software", "held"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general"),
    ("gpl", GNU.format("general public license"), "gnu general"),
    ("lgpl", GNU.format("lesser general public license"), "gnu general lesser"),
    ("lgpl", GNU.format("library general public license"), "gnu general library"),
    ("agpl", GNU.format("affero general public license"), "gnu general affero"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public "
              "license 2 0", "eclipse"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work", "waived"),
    ("cc-by", COMMONS.format(""), "commons attribution"),
    ("cc-by-sa", COMMONS.format(" sharealike"), "commons attribution sharealike"),
    ("cc-by-nd", COMMONS.format(" noderivatives"), "commons attribution noderivatives"),
    ("cc-by-nc", COMMONS.format(" noncommercial"), "commons attribution noncommercial"),
    ("cc-by-nc-sa", COMMONS.format(" noncommercial sharealike"), "commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", COMMONS.format(" noncommercial noderivatives"), "commons attribution noncommercial noderivatives"),
)
# Lengths of the blocks that texts are cut into; a notice is looked for in the shortest that can hold it.
BLOCK_WORDS = (15, 25, 40)

# Names in license tags of source files, and their labels.
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)"
TAGGED = {
    "MIT": "mit", "ISC": "isc", "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "BSL-1.0": "boost",
    "Zlib": "zlib", "Unlicense": "unlicense", "MPL-2.0": "mpl-2", "EPL-2.0": "epl-2", "CC0-1.0": "cc0",
} | {f"{name}-{version}{which}": name.lower() for name, versions in (("GPL", "2.0 3.0"), ("LGPL", "2.1 3.0"), ("AGPL", "3.0"))
     for version in versions.split() for which in ("", "+", "-only", "-or-later")} | {
    f"{name}-{version}": name.lower() for version in ("3.0", "4.0")
    for name in ("CC-BY", "CC-BY-SA", "CC-BY-ND", "CC-BY-NC", "CC-BY-NC-SA", "CC-BY-NC-ND")}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Array of (label, word) for every place where a phrase's words stand consecutively."""
    def pattern(phrase: str) -> str:
        return f"[{SEPARATORS}]+".join(phrase.split())

    def places(words: Column, phrase: str, label: str) -> Column:
        parts = phrase.split()
        starts = F.filter(indices(F.size(words) - len(parts) + 1), lambda i: reduce(
            and_, (F.get(words, i + k) == part for k, part in enumerate(parts))))
        return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("word")))

    def find(words: Column) -> Column:
        return F.concat(*(places(words, phrase, label) for phrase, label in phrases.items()))

    # Few texts hold a phrase: one pattern tells before their words are compared.
    any_phrase = "(?i)" + "|".join(map(pattern, phrases))
    none = F.array().cast("array<struct<label: string, word: bigint>>")
    return F.when(text.rlike(any_phrase), let(words_by(lower_ascii(text), SEPARATORS), find)).otherwise(none)


def tagged_licenses(text: Column) -> Column:
    """Labels of the licenses that tags of source files name."""
    labels = F.create_map(*[F.lit(x) for pair in TAGGED.items() for x in pair])
    named = F.transform(F.regexp_extract_all(text, F.lit(TAG)), lambda name: F.try_element_at(labels, name))
    return F.when(text.contains("SPDX-License-Identifier:"), F.array_compact(named)).otherwise(
        F.array().cast("array<string>"))


def least_common(tokens: list[str], containment: float) -> int:
    """How many of a notice's tokens a matching block has at least."""
    return -int(-containment * len(tokens) // 1)


def notice_matches(docs: DataFrame, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``version``, ``label`` and ``score`` of every block that matches a notice.

    ``notices`` have a label, a text, and the words that a block has to hold
    for it; those of a more special notice include those of a general one.
    ``version`` is a hash of the text; ``score`` the share of the notice's
    tokens in the block.
    """
    spark = docs.sparkSession
    lengths = [*BLOCK_WORDS, max(len(text.split()) for _, text, _ in notices)]
    tokens = [(n, label, sorted(set(text.split())), next(size for size in lengths if size >= len(text.split())))
              for n, (label, text, _) in enumerate(notices)]
    marks = [set(words.split()) for *_, words in notices]
    rivals = [[sorted(other) for other in marks if other > own] for own in marks]
    vocabulary = sorted({t for _, _, own, _ in tokens for t in own})
    known = F.array(*map(F.lit, vocabulary))
    words = words_by(lower_ascii(F.col("text")), SEPARATORS)

    def enough(used: Column) -> Column:
        return reduce(or_, (F.size(F.array_intersect(used, F.array(*map(F.lit, own)))) >= least_common(own, containment)
                            for _, _, own, _ in tokens))

    # A text without enough tokens of any notice needs no further look.
    texts = (docs.where(let(F.array_intersect(words, known), enough))
             .select("doc_id", F.xxhash64("text").alias("version"), words.alias("words")))

    def blocks(length: int) -> Column:
        """Blocks for notices of ``length`` words: each run of so many words lies whole in one."""
        step = max(length // 4, 1)
        starts = indices(F.ceil(F.greatest(F.size("words") - length, F.lit(0)) / step) + 1)
        return F.transform(starts, lambda i: F.struct(
            F.lit(length).alias("length"),
            F.array_intersect(F.slice("words", i * step + 1, length + step), known).alias("tokens")))

    least = {size: min(least_common(own, containment) for _, _, own, n in tokens if n == size)
             for size in sorted({size for *_, size in tokens})}

    def full_enough(size: int) -> Column:
        return F.filter(blocks(size), lambda b: F.size(b["tokens"]) >= least[size])

    found = F.concat(*map(full_enough, least))
    parts = stage(texts.select("doc_id", "version", F.explode(found).alias("block"))
                  .select("doc_id", "version", "block.*"), "notice-blocks")
    # Bounded by the notices: one row for each of their tokens.
    frequency = {r["token"]: r["count"] for r in
                 parts.select(F.explode("tokens").alias("token")).groupBy("token").count().collect()}
    order = sorted(vocabulary, key=lambda t: (frequency.get(t, 0), t))
    rank = {t: i for i, t in enumerate(order)}
    prefixes = []
    for n, label, own, length in tokens:
        own = sorted(own, key=rank.get)
        fewest = least_common(own, containment)
        for place, token in enumerate(own[:len(own) - fewest + 1]):
            prefixes.append((n, label, token, place, own, fewest, length, sorted(marks[n]), rivals[n]))
    templates = spark.createDataFrame(
        prefixes, "notice int, label string, token string, place int, own array<string>, least int, length int, "
                  "marks array<string>, rivals array<array<string>>")
    ordered = F.array_intersect(F.array(*map(F.lit, order)), F.col("tokens"))
    probes = (parts.withColumn("tokens", ordered)
              .select("doc_id", "version", "length", "tokens", F.posexplode("tokens").alias("at", "token")))
    common = F.size(F.array_intersect("tokens", "own"))

    def held(words: Column) -> Column:
        return F.size(F.array_except(words, F.col("tokens"))) == 0

    return (probes.join(F.broadcast(templates), ["length", "token"])
            .where("size(tokens) >= least")
            .where("least(size(tokens) - at, size(own) - place) + least(at, place) >= least")
            .withColumn("common", common).where("common >= least")
            .where(held(F.col("marks")) & ~F.exists("rivals", held))
            .select("doc_id", "version", "label", (F.col("common") / F.size("own")).alias("score")))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices=NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """License phrases, notices and tags of every document.

    Returns ``doc_id``, ``n_words``, ``places`` (label and word number of each
    phrase), ``labels`` (of phrases, notices and tags, distinct and sorted) and
    ``score`` (1 for a phrase or tag, else the best containment, 0 without any).
    A null or empty text has no words and no labels.  Repeated rows get equal
    results.
    """
    matches = (notice_matches(docs, notices, containment).groupBy("doc_id", "version")
               .agg(F.collect_set("label").alias("noticed"), F.max("score").alias("best"))
               .select(F.col("doc_id").alias("of"), F.col("version").alias("text_version"), "noticed", "best"))
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select("doc_id", F.xxhash64("text").alias("version"),
                          F.size(words_by(text, SEPARATORS)).cast("long").alias("n_words"),
                          phrase_places(text, phrases).alias("places"), tagged_licenses(text).alias("tagged"))
    joined = scanned.join(matches, F.expr("doc_id <=> of AND version = text_version"), "left")
    named = F.transform("places", lambda p: p["label"])
    none = F.array().cast("array<string>")
    return joined.select(
        "doc_id", "n_words", "places",
        F.array_sort(F.array_union(F.array_union(named, F.col("tagged")), F.coalesce("noticed", none))).alias("labels"),
        F.when((F.size("places") > 0) | (F.size("tagged") > 0), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places of license phrases, and the licenses that phrases and notices name."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    places = F.transform("places", lambda p: p["word"])
    named = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
