"""Licence texts and notices in documents, by the Dice coefficient over word bigrams.

Only built-in column expressions are used.  Texts are reduced to lower-case words,
and templates are compared with windows of them, so a notice is found inside a
longer line and across line breaks.  A window can only match when it holds enough of the
template's bigrams and isn't much longer than the template, so windows start where a
template's bigrams lie close together.  Words that tell licences apart (version numbers,
"Lesser", "Affero", "NC", "SA") must match exactly.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CC_KINDS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Identifiers of the SPDX licence list, with the endings that the GNU licences take.
SPDX = dict.fromkeys(["MIT", "Apache-2.0", "Apache-1.1", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Unlicense", "EPL-1.0",
                      "EPL-2.0", "CC0-1.0", *(f"CC-{kind}-4.0" for kind in CC_KINDS)], ("",)) | dict.fromkeys(
    ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"], ("", "-only", "-or-later"))

# Standard notices, and the texts of short licences by paragraph.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("GPL", "Licensed under the GNU General Public License."),
    ("GPL", "Released under the terms of the GNU General Public License."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("LGPL", "Licensed under the GNU Lesser General Public License."),
    *((f"LGPL-{version}", notice) for version in ("2.1", "3.0") for notice in (
        f"Licensed under the GNU Lesser General Public License, version {version.removesuffix('.0')}.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version "
        f"{version.removesuffix('.0')} of the License, or (at your option) any later version.")),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    *((f"EPL-{version}", notice) for version in ("1.0", "2.0") for notice in (
        f"Licensed under the Eclipse Public License {version}.",
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{version}",
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version}")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in CC_KINDS),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License.")
      for kind, words in CC_KINDS.items()),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is released under the CC0 1.0 Universal Public Domain Dedication."),
    ("All-Rights-Reserved", "All rights reserved."),
    *((name, f"SPDX-License-Identifier: {name}{suffix}") for name, suffixes in SPDX.items() for suffix in suffixes),
]

COMMON = {"a", "an", "and", "any", "are", "as", "be", "by", "for", "from", "in", "is", "it", "not", "of", "on", "or",
          "that", "the", "this", "to", "under", "with", "you", "0", "1", "2", "3", "4"}

# Bigrams with one of these words, or with a number, must be the same in text and template.
TELLING = {"lesser", "affero", "nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives"}
PLAIN, NEEDED, FOREIGN = 0, 1, 2


def telling(pair: str) -> bool:
    return any(w.isdigit() or w in TELLING for w in pair.split())


def template_bounds(templates: list[tuple[str, str]], percent: int) -> list[tuple[str, list[str], int, int]]:
    """(licence, bigrams, fewest shared bigrams, most bigrams of a window) of every template."""
    rows = []
    for name, text in templates:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        # 2 * min(a, b) / (a + b) >= t holds from t / (2 - t) to (2 - t) / t times the size.
        least = math.ceil(len(pairs) * percent / (200 - percent))
        rows.append((name, pairs, max(least, 1), (len(words) - 1) * (200 - percent) // percent))
    return rows


def key_words(templates: list[tuple[str, list[str], int, int]]) -> list[str]:
    """Words of which every matching window has at least one.

    Once the chosen words touch more of a template's bigrams than may be missing,
    one of them is in the window.  Long and uncommon words are chosen first, since fewer
    texts have them.
    """
    keys: set[str] = set()
    for pairs, least in sorted({(tuple(pairs), least) for _, pairs, least, _ in templates}):
        for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in COMMON, -len(w), w)):
            if sum(not keys.isdisjoint(p.split()) for p in pairs) > len(pairs) - least:
                break
            keys.add(word)
    return sorted(keys)


def listed_bigrams(known: list[tuple[str, list[str], int, int]]) -> list[tuple[str, int, int]]:
    """(bigram, template, role): foreign ones tell that the text isn't the template's licence."""
    every = {pair for _, pairs, *_ in known for pair in pairs}
    own = [(pair, t, NEEDED if telling(pair) else PLAIN) for t, (_, pairs, *_) in enumerate(known) for pair in pairs]
    return own + [(pair, t, FOREIGN) for t, (_, pairs, *_) in enumerate(known) for pair in every - set(pairs)
                  if not TELLING.isdisjoint(pair.split())]


def best_end(percent: int) -> Column:
    """(similarity, end) of the most similar window that starts at ``place``, similarity 0 if none matches.

    Reads ``ahead``, the listed bigrams from there on.  A template's bigram counts once in a window,
    other bigrams each time.
    """
    def look(seen: Column, hit: Column) -> Column:
        foreign = seen["foreign"] | (hit["role"] == FOREIGN)
        new = F.coalesce(hit["before"] < F.col("place"), F.lit(True)) & ~foreign
        shared = seen["shared"] + new.cast("int")
        needed = seen["needed"] + (new & (hit["role"] == NEEDED)).cast("int")
        size = hit["place"] - F.col("place") + 1
        others = size - seen["hits"] - 1
        dice = 2 * shared / (others + shared + F.col("size"))
        fits = ~foreign & (needed == F.col("needed")) & (size <= F.col("longest")) & (100 * dice >= percent) & (dice >= seen["dice"])
        return F.struct(foreign.alias("foreign"), shared.alias("shared"), needed.alias("needed"), (seen["hits"] + 1).alias("hits"),
                        F.when(fits, dice).otherwise(seen["dice"]).alias("dice"), F.when(fits, hit["place"]).otherwise(seen["end"]).alias("end"))

    nothing = F.struct(F.lit(False).alias("foreign"), *[F.lit(0).alias(c) for c in ("shared", "needed", "hits")],
                       F.lit(0.0).alias("dice"), F.lit(-1).alias("end"))
    return F.aggregate("ahead", nothing, look)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, percent: int = 80) -> DataFrame:
    """One row per licence text or notice: id, passage, license, similarity.

    ``passage`` is the line, counted from 0, on which it begins; other words may stand
    before and after it.  A run of words matches from a similarity of ``percent``, if it has all
    version numbers and other telling words of the template and no different ones.  Where
    matches overlap, the one with most telling words wins, so that a version isn't lost, then the
    most similar one, then the longer one, then the first name.
    A licence named twice on a line has one row.  Null and empty texts, texts without licences
    and empty tables have no rows.  Rows of the input are scanned separately, also when their
    ids are null or equal, and further columns are ignored.
    """
    known = template_bounds(templates or TEMPLATES, percent)
    listed = listed_bigrams(known)
    candidates = docs.where(F.arrays_overlap(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), F.lit(key_words(known))))
    lines = F.split(F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{N}\n]+", " "), "\n")
    words = F.flatten(F.transform(lines, lambda line, i: F.transform(
        F.filter(F.split(line, " "), lambda w: w != ""), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    pairs = F.transform("_words", lambda w, i: F.struct(
        F.concat_ws(" ", w["word"], F.get("_words", i + 1)["word"]).alias("pair"), i.alias("place"), w["line"].alias("line")))
    # Ids may be null or repeated, so a number tells the rows apart.
    found = (candidates.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), words.alias("_words"))
             .select("_row", "_id", F.explode(F.filter(pairs, lambda p: p["pair"].isin(sorted({pair for pair, *_ in listed})))).alias("p"))
             .select("_row", "_id", "p.*"))
    spark = docs.sparkSession
    # The template lists are fixed and small.
    roles = spark.createDataFrame(listed, "pair string, template int, role int")
    sizes = spark.createDataFrame(
        [(t, name, len(pairs), sum(map(telling, pairs)), least, longest) for t, (name, pairs, least, longest) in enumerate(known)],
        "template int, license string, size int, needed int, least int, longest int")
    hits = found.join(F.broadcast(roles), "pair").join(F.broadcast(sizes), "template")
    same = Window.partitionBy("_row", "template", "pair").orderBy("place")
    # Places in units of a thousandth of the longest window, so that one frame serves all templates.
    scaled = hits.withColumn("before", F.lag("place").over(same)).withColumn("at", F.floor(F.col("place") * 1000 / F.col("longest")))
    window = Window.partitionBy("_row", "template").orderBy("at").rangeBetween(0, 1000)
    starts = (scaled.withColumn("near", F.count_if(F.col("role") != FOREIGN).over(window))
              .withColumn("ahead", F.collect_list(F.struct("place", "before", "role")).over(window))
              .where((F.col("near") >= F.col("least")) & (F.col("role") != FOREIGN))
              .withColumn("ahead", F.filter(F.array_sort("ahead"), lambda h: h["place"] >= F.col("place"))))
    matches = starts.withColumn("best", best_end(percent)).where("best.dice > 0").select(
        "_row", "_id", "line", F.struct((-F.col("needed")).alias("plain"), (-F.col("best.dice")).alias("far"), (F.col("place") - F.col("best.end")).alias("short"),
                                        "license", "place").alias("match"))
    # A match stays when it is the best one at all of its places.
    winners = matches.select("_row", "_id", "line", "match", F.explode(F.sequence("match.place", F.col("match.place") - F.col("match.short"))).alias("at")).groupBy(
        "_row", "_id", "at").agg(F.min(F.struct("match", "line")).alias("best"))
    kept = winners.groupBy("_row", "_id", "best").agg(F.count("*").alias("places")).where("places = 1 - best.match.short")
    return kept.groupBy("_row", F.col("_id").alias(id_col), F.col("best.line").alias("passage"), F.col("best.match.license").alias("license")).agg(
        (-F.min("best.match.far")).alias("similarity")).drop("_row")


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
