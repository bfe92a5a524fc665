"""License scan: license phrases by position, and license texts by set similarity.

Phrases are found where their words stand consecutively.  License texts are
found with an exact set-similarity join between text blocks (separated by blank
lines) and the templates below: a block matches when it holds at least
`THRESHOLD` of a template's distinct words.  Template words are ordered by how
many documents hold them, rarest first.  A block that meets the threshold must
hold one of the template's first `size - needed + 1` words (the prefix: any later
word leaves too few behind it), so an index of these words finds the templates
that a block can match.  Only blocks with enough words for such a template are
intersected with it.  The plan is the same for any number of templates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.stored import small_or_shuffled, stored
from tunestar.llm.words import let, plain_words

# License phrases and the label each one carries.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that projects place in their files, and the label each one carries.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
    "in compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: Redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for "
    "any purpose, commercial or non-commercial, and by any means.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
    "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
    "software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to "
    "the following restrictions:",
    "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
    "execute, and transmit the Software, and to prepare derivative works of the Software",
    "cc0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
    "to this software to the public domain worldwide. This software is distributed without any warranty.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
}

THRESHOLD = 0.8


def phrase_places(words: Column, phrase: str) -> Column:
    """Struct of n, first and last: how often the phrase's words stand
    consecutively in `words`, and the smallest and largest starting word index.

    Words are joined with a blank on either side of each, so a match never
    shares a character with the next one and a prefix's blanks count its words.
    """
    parts = phrase.split(" ")
    needle = "".join(f" {w} " for w in parts)

    def count(text: Column, part: str) -> Column:
        return ((F.char_length(text) - F.char_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("long")

    def places(text: Column) -> Column:
        n = count(text, needle)
        before = count(F.substring_index(text, needle, 1), " ") / 2
        behind = count(F.substring_index(text, needle, -1), " ") / 2
        return F.struct(
            n.alias("n"),
            F.when(n > 0, before.cast("long")).alias("first"),
            F.when(n > 0, (F.size(words) - len(parts) - behind).cast("long")).alias("last"),
        )

    return let(F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" ")), places)


def template_index(docs_words: DataFrame, templates: dict[str, str], threshold: float) -> DataFrame:
    """word, label, template, needed: each template's prefix words, with its whole set of
    words and how many of them a block must hold."""
    spark = docs_words.sparkSession
    rows = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in templates.items()])
    sets = spark.range(1).select(F.inline(rows.cast("array<struct<label:string,text:string>>"))).select(
        "label", F.array_distinct(plain_words(F.col("text"))).alias("template")
    )
    # The templates are given on the driver, so their words fit into every task.
    vocabulary = F.broadcast(sets.select(F.explode("template").alias("word")).distinct())
    documents = docs_words.select(F.explode(F.array_distinct("words")).alias("word")).join(vocabulary, "word").groupBy("word").count()
    needed = F.ceil(threshold * F.size("template") - 1e-9).cast("int")
    words = sets.select("label", "template", needed.alias("needed"), F.explode("template").alias("word"))
    rarest_first = Window.partitionBy("label").orderBy(F.coalesce("count", F.lit(0)), "word")
    ranked = words.join(documents, "word", "left").withColumn("rank", F.row_number().over(rarest_first))
    return stored(ranked.where(F.col("rank") <= F.size("template") - F.col("needed") + 1).select("word", "label", "template", "needed"), "license-words")


def contained_templates(docs: DataFrame, index: DataFrame) -> DataFrame:
    """key, found, share: for each document with a license text, the labels of the templates that
    one of its blocks holds, and the greatest share held.  `docs` has key and text."""
    least = index.agg(F.min("needed")).first()[0]
    if least is None:
        return docs.limit(0).select("key", F.lit(None).cast("array<string>").alias("found"), F.lit(None).cast("double").alias("share"))
    blocks = docs.select("key", F.explode(F.split("text", r"\n\s*\n")).alias("block"))
    sets = blocks.select("key", F.array_distinct(plain_words(F.col("block"))).alias("held")).where(F.size("held") >= least)
    met = sets.select("key", "held", F.explode("held").alias("word")).join(F.broadcast(index), "word").where(F.size("held") >= F.col("needed"))
    shared = met.select("key", "label", "needed", F.size("template").alias("size"), F.size(F.array_intersect("held", "template")).alias("shared"))
    return (
        shared.where(F.col("shared") >= F.col("needed"))
        .groupBy("key")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("shared") / F.col("size")).alias("share"))
    )


def scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_base (all phrase places),
    first_word and last_word (their smallest and largest start, else NULL),
    base_labels, labels (with those of matched templates; both distinct, sorted,
    comma-joined) and score: 1 for a phrase, else the best template containment,
    else 0.

    NULL and empty texts have no words and no labels.  Columns other than doc_id
    and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), text.alias("text"), plain_words(text).alias("words"))
    found = contained_templates(worded.select("key", "text"), template_index(worded, templates, threshold))
    # Documents without the first word of a phrase skip the dearer steps.
    starts = F.array(*[F.lit(w) for w in sorted({p.split(" ")[0] for p in phrases})])
    nothing = F.lit(None).cast("struct<n:bigint,first:bigint,last:bigint>")
    places = [F.when(F.arrays_overlap("words", starts), phrase_places(F.col("words"), p)).otherwise(nothing) for p in phrases]

    phrased = worded.select("doc_id", "key", F.size("words").cast("long").alias("n_words"), F.array(*places).alias("places"))
    matched = phrased.join(small_or_shuffled(stored(found, "license-texts")), "key", "left")

    labels = list(phrases.values())
    place = [F.col("places")[i] for i in range(len(labels))]
    n_base = reduce(lambda a, b: a + b, [F.coalesce(p["n"], F.lit(0)) for p in place])
    of_phrases = F.array(*[F.when(p["n"] > 0, F.lit(label)) for p, label in zip(place, labels, strict=True)])
    of_texts = F.coalesce("found", F.array().cast("array<string>"))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(names))), ",")

    return matched.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min(F.array(*[p["first"] for p in place])).alias("first_word"),
        F.array_max(F.array(*[p["last"] for p in place])).alias("last_word"),
        joined(of_phrases).alias("base_labels"),
        joined(F.concat(of_phrases, of_texts)).alias("labels"),
        F.when(n_base > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
