"""Find licence notices and licence texts inside documents.

Lines, sentences and paragraphs are normalised and compared with templates by the
Dice coefficient of their word pairs. Lines without letters or digits separate
paragraphs, so notices in the comment block of a source file are found too. Twice the shared pairs over all pairs can only
reach the threshold if both sides are of similar size, so most templates are
ruled out by size alone.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barogram.session import Tables

#: Notices by which works name their licence, and paragraphs of short licences.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ],
    "MIT": [
        "This project is licensed under the MIT License.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

#: A line without letters or digits.
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
#: The end of a sentence, with what a comment block puts in front of the next one.
SENTENCE_END = r"(?<=[.!?:][\"')]?)\s[^\p{L}\p{N}]*(?=\p{Lu})"


def _passages(text: Column) -> Column:
    """All lines, paragraphs and sentences."""
    lines = F.regexp_replace(text, "\r\n?", "\n")
    paragraphs = F.split(lines, BLANK_LINE)
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_END)))
    return F.array_distinct(F.concat(F.split(lines, "\n"), paragraphs, sentences))


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Distinct neighbouring words of an array."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(heads, following, lambda a, b: F.concat_ws(" ", a, b)))


def _anchors(notice: str, ratio: float) -> set[str]:
    """Words of a template of which every text that is similar enough has at least one.

    Such a text has at least ``ratio`` of the template's word pairs. Words are
    chosen, the longest first, until a text without any of them lacks more.
    """
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs, chosen = set(zip(words, words[1:])), set()
    least = ratio * len(pairs)
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(pairs) < least:
            break
        chosen.add(word)
        pairs = {p for p in pairs if word not in p}
    return chosen


def find_licences(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence that it names: id, ``licence``, ``similarity`` and ``passage``.

    A line, sentence or paragraph has the licence of its most similar template,
    the first by name among equals. ``passage`` is the most similar one of that
    licence. Repeated rows are separate documents. Documents with null or empty
    text have no row, and an empty table gives an empty result. Very long texts are
    searched whole. Other columns are ignored.
    """
    ratio = threshold / (2 - threshold)
    # The templates are arguments of this function, so their pairs can be broadcast.
    notices = [(i, name, text) for i, (name, text) in enumerate((name, text) for name, texts in templates.items() for text in texts)]
    known = docs.sparkSession.createDataFrame(notices, "template int, licence string, notice string").withColumn("pairs", _pairs(_words(F.col("notice"))))
    known = known.select("template", "licence", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))

    paired = F.transform(_passages(F.col(text_col)), lambda p: F.struct(p.alias("passage"), _pairs(_words(p)).alias("pairs")))
    # Most documents have none of the telling words and are done after one look.
    anchors = sorted(set().union(*[_anchors(notice, ratio) for _, _, notice in notices]))
    telling = docs.filter(F.arrays_overlap(_words(F.col(text_col)), F.array(*[F.lit(w) for w in anchors])))
    numbered = telling.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("doc"), paired.alias("passages"))
    found = numbered.select("id", "doc", F.posexplode("passages").alias("place", "p"))
    pairs = found.select("id", "doc", "place", "p.passage", F.size("p.pairs").alias("n"), F.explode("p.pairs").alias("pair"))
    fits = F.col("n").between(F.col("size") * ratio, F.col("size") / ratio)
    shared = pairs.join(F.broadcast(known), "pair").filter(fits).groupBy("doc", "place", "template", "licence", "size", "n").agg(F.count("*").alias("shared"), F.first("id").alias("id"), F.first("passage").alias("passage"))
    alike = shared.withColumn("similarity", 2 * F.col("shared") / (F.col("n") + F.col("size"))).filter(F.col("similarity") >= threshold)
    best = alike.groupBy("doc", "place").agg(F.min_by(F.struct("id", "licence", "similarity", "passage"), F.struct(-F.col("similarity"), "licence", "template")).alias("best"))
    named = best.groupBy("doc", "best.licence").agg(F.min_by("best", F.struct(-F.col("best.similarity"), "place")).alias("best"))
    # A part of a notice may look like another licence, as when a line ends before the version.
    core = lambda m: F.regexp_replace(m["passage"], r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    is_part = lambda m: F.exists("all", lambda other: (other["similarity"] > m["similarity"]) & F.contains(other["passage"], core(m)))
    matches = named.groupBy("doc").agg(F.collect_list("best").alias("all")).select(F.explode(F.filter("all", lambda m: ~is_part(m))).alias("best"))
    return matches.select(F.col("best.id").alias(id_col), "best.licence", "best.similarity", "best.passage")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return find_licences(Tables(spark, tables_dir).table("documents"))
