"""Licence notices found by a trained paragraph classifier.

A paragraph is a run of lines that continue each other. It is read as a whole, in windows if it is
long, and line by line. Word n-grams that occur in known notices are the features of a logistic
regression over the licence families, `unknown`, notices of no family, and `none`, ordinary text. The
model learns from pieces of the notices, from ordinary sentences with the same words and from every
ordinary paragraph of the corpus. What it takes for a notice belongs to the likeliest family of which it holds a
usual wording, with the name and version, or else to `unknown`.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

NONE, UNKNOWN = "none", "unknown"
# Usual names of licences, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL 3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL 3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL 3.0"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL 2.0"],
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# Usual wordings of notices: with a licence's name, its tag, and those that do without either.
NOTICES = [
    *((family, f"{start} {name}.") for family, names in NAMES.items() for name in names
      for start in ("Licensed under the", "Released under the", "This work is licensed under the")),
    *((family, f"SPDX-License-Identifier: {family}") for family in NAMES),
    ("AGPL-3.0", _GNU.format("Affero General Public", 3)),
    ("GPL-2.0", _GNU.format("General Public", 2)),
    ("GPL-3.0", _GNU.format("General Public", 3)),
    ("LGPL-3.0", _GNU.format("Lesser General Public", 3)),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (UNKNOWN, "All rights reserved."),
    (UNKNOWN, "Copyright (c) by the authors. All rights reserved."),
    (UNKNOWN, "Alle Rechte vorbehalten."),
    (UNKNOWN, "Tous droits réservés."),
    (UNKNOWN, "Todos los derechos reservados."),
    (UNKNOWN, "SPDX-License-Identifier:"),
    (UNKNOWN, "Licensed under the terms of the license."),
    (UNKNOWN, "Released under the Public License."),
    (UNKNOWN, "Distributed under the terms of the license agreement."),
    (UNKNOWN, "This software is licensed under a proprietary license."),
    (UNKNOWN, "Use of this source code is governed by a license that can be found in the LICENSE file."),
    (UNKNOWN, "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted"),
    (UNKNOWN, "No part of this publication may be reproduced without the prior written permission of the publisher."),
    (UNKNOWN, "Unauthorized copying of this file is strictly prohibited."),
    (UNKNOWN, "This work is dedicated to the public domain."),
]
# Sentences that use the words of notices for something else.
ORDINARY = [
    "She got her driving license at the age of eighteen.", "The bar lost its license last year.",
    "A fishing license is sold at the office.", "He is a licensed electrician.", "Any person can obtain a license plate.",
    "The museum is free of charge for the public.", "The new version of the software was released in May.",
    "They reserved all the rooms of the hotel.", "All seats are reserved.", "The rights of the people are in the constitution.",
    "Civil rights and human rights are general terms.", "The author asked for permission to leave.",
    "The source of the river is in the north.", "Read the file and copy the code.", "The work of the foundation is international.",
    "The library is open to the public.", "Copyright is a part of the law.", "The agreement was published by the general.",
    "Public work is subject to modification.", "The creative commons of the city is a park.",
    "An identifier is the name of a variable in the program.", "Smoking is strictly prohibited.",
    "The domain of the function is the source form.", "Apache helicopters and Mozilla browsers have versions.",
    "She studied at MIT.", "The distribution of the software is permitted.", "The GNU project published free software.",
]
# Words that every text has; n-grams of these and of numbers alone say nothing about licences.
_COMMON = set("a an and any are as at be by can c either for in is it may no of on option or other part s that the this to "
              "use v with without you your de los".split())
# Words by which a paragraph of the corpus may be a notice that no wording above covers.
_MARKS = ["copyright", "copyrighted", "licence", "licensed", "license", "licenses", "licences", "reserved", "spdx", "warranty"]
# From so many ordinary paragraphs on, the corpus counts as much as all notices together, however large it is.
EVEN_FROM = 5_000
# Share of a notice's words that a paragraph must hold to belong to its family.
CONFIRMED_FROM = 0.8
# Long paragraphs are read in windows of two steps.
STEP = 32
_BREAKS = r"[^a-z0-9\x80-\x{10FFFF}]+"
# A paragraph ends with a line that ends a sentence, or before one without letters and digits.
_PARAGRAPH_END = r"(?<=[.!?])[ \t\r]*\n|\n[^\p{L}\p{N}\n]*(?=\n)"


def _words(text: str) -> list[str]:
    return [w for w in re.split("[^a-z0-9\x80-\U0010ffff]+", text.lower()) if w]


def _split(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BREAKS), lambda w: w != "")


def _telling(gram: str) -> bool:
    return any(w not in _COMMON and not w.isdigit() for w in gram.split(" "))


def _vocabulary() -> list[str]:
    split = [_words(notice) for _, notice in NOTICES]
    return sorted({g for words in split for n in (1, 2, 3) for i in range(len(words) - n + 1)
                   if _telling(g := " ".join(words[i:i + n]))})


def _literals(words) -> Column:
    return F.array(*map(F.lit, words))


def _confirmed(words: Column, family: str) -> Column:
    """Whether the paragraph holds most words of one of the family's notices, and all words of the licence's name there."""
    out = F.lit(False)
    names = [set(_words(name)) for name in (family, *NAMES[family])]
    for own in sorted({tuple(sorted(set(_words(notice)))) for name, notice in NOTICES if name == family}):
        named = sorted(set().union(*(name for name in names if name <= set(own))) - {"version", "v", "license"})
        held = F.size(F.array_intersect(words, _literals(own))) >= CONFIRMED_FROM * len(own)
        out |= held & (F.size(F.array_intersect(words, _literals(named))) == len(named)) if named else held
    return out


def readings(docs: DataFrame) -> DataFrame:
    """(row, doc_id, paragraph, words) of every window and line that has a feature of the classifier.

    Each feature has a telling word, so text without these words has no features and is ordinary.
    """
    telling = _literals(w for w in _vocabulary() if " " not in w)
    parts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        F.posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "part"))
    # Exploding an array of one keeps the test below from splitting the text again.
    whole = parts.select("*", F.explode(F.array(_split(F.col("part")))).alias("all")).where(F.arrays_overlap("all", telling))
    last = F.greatest(F.lit(0), F.ceil(F.size("all") / STEP).cast("int") - 2)
    windows = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice("all", k * STEP + 1, 2 * STEP))
    lines = F.when(F.col("part").contains("\n"), F.transform(F.split("part", "\n"), _split))
    read = F.concat(windows, F.coalesce(lines, F.array().cast("array<array<string>>")))
    return whole.select("row", "doc_id", "paragraph", F.explode(read).alias("words")).where(F.arrays_overlap("words", telling))


def with_features(paragraphs: DataFrame) -> DataFrame:
    """paragraphs (column words) and `features`, which n-grams of notices occur in them."""
    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - (n - 1))
        found = F.transform(starts, lambda i: F.concat_ws(" ", F.slice("words", i, n)))
        return F.when(F.size("words") >= n, found).otherwise(F.array().cast("array<string>"))

    counted = CountVectorizerModel.from_vocabulary(_vocabulary(), "grams", "features").setBinary(True)
    return counted.transform(paragraphs.withColumn("grams", F.concat(*map(grams, (1, 2, 3))))).drop("grams")


def ordinary_features(docs: DataFrame) -> DataFrame:
    """(features, n) of all readings of the corpus that are ordinary text, equal features counted in one row."""
    ordinary = readings(docs).where(~F.arrays_overlap("words", _literals(_MARKS)))
    for name in NAMES:
        ordinary = ordinary.where(~_confirmed(F.col("words"), name))
    return with_features(ordinary.select("words")).groupBy("features").agg(F.count(F.lit(1)).alias("n"))


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, list[str], float]:
    """(model, classes by number, least probability of a notice from which its family counts)."""
    spark = docs.sparkSession
    classes = [NONE, UNKNOWN, *NAMES]
    pieces = [(0.0, _words(sentence), 0.5) for sentence in ORDINARY]
    for family, notice in NOTICES:
        words = _words(notice)
        own = [words[i:i + n] for n in range(max(min(3, len(words)), len(words) * 3 // 4), len(words) + 1)
               for i in range(len(words) - n + 1)]
        # Short notices count as much as long ones, of which there are more pieces.
        pieces += [(float(classes.index(family)), piece, 1 / len(own)) for piece in own]
    known = spark.createDataFrame(pieces, "label double, words array<string>, weight double")
    background = ordinary_features(docs).persist()
    try:
        weight = len(NOTICES) / max(EVEN_FROM, background.agg(F.sum("n")).first()[0] or 0)
        ordinary = background.select(F.lit(0.0).alias("label"), "features", (F.col("n") * weight).alias("weight"))
        examples = with_features(known).select("label", "features", "weight").coalesce(1).unionByName(ordinary)
        fitted = LogisticRegression(regParam=0.002, maxIter=60, family="multinomial", weightCol="weight").fit(examples)
        notice = 1 - vector_to_array("probability")[0]
        # A row for each ten-thousandth at most goes to the task that finds the percentile.
        levels = fitted.transform(background).groupBy(F.round(notice, 4).alias("level")).agg(F.sum("n").alias("n"))
        reached = levels.agg(F.percentile("level", 0.999, F.col("n"))).first()[0]
    finally:
        background.unpersist()
    return fitted, classes, max(0.5, min(0.9, reached or 0.0))


def notices(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, score) of every paragraph with a licence notice; `unknown` stands alone."""
    model, classes, least = train(docs)
    scored = model.transform(with_features(readings(docs))).withColumn("p", vector_to_array("probability"))
    score = 1 - F.col("p")[0]
    likeliest = F.greatest(*[F.when(_confirmed(F.col("words"), name), F.struct(F.col("p")[i].alias("p"), F.lit(name).alias("name")))
                             for i, name in enumerate(classes) if name in NAMES])
    found = scored.where(score >= 0.5).select("row", "doc_id", "paragraph", score.alias("score"),
                                              F.when(score >= least, likeliest["name"]).alias("family"))
    families = F.collect_set("family")
    return (found.groupBy("row", "doc_id", "paragraph")
            .agg(F.when(F.size(families) > 0, families).otherwise(F.array(F.lit(UNKNOWN))).alias("licences"),
                 F.max("score").alias("score")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, n_notices, score) of every document (columns doc_id, text).

    `licences` lists the families found, sorted, `unknown` among them; `n_notices` adds up the
    licences of each paragraph; `score` is the probability of the surest notice. Documents without
    notices, with null or empty text have an empty list, 0 notices and a null score. Rows that
    repeat a doc_id share their notices.
    """
    found = notices(docs).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("licences")))).alias("licences"),
        F.sum(F.size("licences")).alias("n_notices"), F.max("score").alias("score"))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
                    F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "score"))
