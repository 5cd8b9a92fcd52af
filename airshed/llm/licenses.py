"""Finding licence notices in documents, paragraph by paragraph.

A logistic regression over word pairs names the licence family of each line, or
``unknown``. Its features are the pairs that occur in public notices and hold a
content word, so most lines have none and need no model: they are ordinary,
unless they use the words of a grant. It
learns from notices, from written examples that only mention licences, and from
all ordinary lines that hold a pair. The probability it must reach is set so that
held-out ordinary lines pass at most once in a thousand. A notice must then also
share most pairs with a template of its family to be confirmed.

Every line is looked at alone, and every sentence that is wrapped over several
lines also as a whole, without comment markers.

Null and empty texts have no paragraphs. Repeated rows give repeated results.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored

# Short public notices by licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "creative_commons": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "public_domain": ["This work is in the public domain", "Released into the public domain"],
    "all_rights_reserved": ["All rights reserved", "Copyright. All rights reserved"],
}
# Names and SPDX identifiers by licence family.
NAMES = {
    "apache": ["Apache-2.0", "Apache-1.1", "Apache License 2.0"],
    "mit": ["MIT", "MIT-0", "MIT License"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause", "0BSD", "BSD License"],
    "gpl": [
        *(f"{name}-{end}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("only", "or-later")),
        "GPL-2.0", "GPL-3.0", "GNU Lesser General Public License", "GNU Affero General Public License",
    ],
    "mpl": ["MPL-2.0", "MPL-1.1", "Mozilla Public License 2.0"],
    "creative_commons": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-3.0"],
    "public_domain": ["CC0-1.0", "Unlicense"],
}
for _family, _names in NAMES.items():
    TEMPLATES[_family] += [f"SPDX-License-Identifier: {name}" for name in _names if " " not in name]
    TEMPLATES[_family] += [f"Licensed under the {name}" for name in _names]
TEMPLATES["public_domain"] += [
    "CC0 1.0 Universal",
    "This is free and unencumbered software released into the public domain",
]
FAMILIES = ["unknown", *TEMPLATES]
# Sentences that use the words of notices without granting anything.
MENTIONS = [
    "The driver renewed a license at the office before the trip",
    "Software source code can be compiled into binary forms",
    "A copy of the book was free of charge for every person in the room",
    "The general public may visit the museum without limitation on the first day",
    "She holds the rights to the film and the version shown in cinemas",
    "International law defines the conditions and terms of use",
    "The domain name was registered by a public library",
]
# Notices of licences that belong to no family above.
OTHERS = [
    f"{start} {name}"
    for start in ("SPDX-License-Identifier:", "Licensed under the")
    for name in ("Zlib", "ISC", "Artistic-2.0", "EPL-2.0", "BSL-1.0", "EUPL-1.2", "PostgreSQL")
]
# Word pairs that grant rights, by themselves or beside one of the words below.
GRANTS = ["spdx license", "license identifier", "licensed under", "licenced under", "hereby granted", "public license"]
GRANTS_BESIDE = [
    "released under", "distributed under", "available under", "provided under", "published under", "under the", "subject to",
    "governed by", "permission is", "permission to", "is granted",
]
LICENCE_WORDS = ["license", "licence", "licenses", "licences", "software"]
FUNCTION_WORDS = (
    "a all an and any are as be by can for from in into is it may no not of on or that the this to under with you"
    " only or later"
)


# Ends of sentences and blank lines, in a text whose lines start with their number and a control character.
BREAK = r"[.!?:][^\p{L}\p{N}\n]{0,8}\n|\x01[^\p{L}\p{N}\n]*\n|\n(?=\d+\x01[^\p{L}\p{N}\n]*(?:\n|$))"
LINE_START = r"(?i)(?:^|\n)\d+\x01\s*(?:(?:rem|dnl)\s)?"


def _tokens(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def _pairs(tokens: Column) -> Column:
    """Pairs of neighbouring words."""
    following = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens), F.lit(1)))
    both = F.zip_with(tokens, following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(both, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))))


def _notices(spark: SparkSession) -> DataFrame:
    """Written examples as ``label, pairs``."""
    texts = {"unknown": [*MENTIONS, *OTHERS]} | TEMPLATES
    rows = ", ".join(f"({FAMILIES.index(name)}D, '{text}')" for name in texts for text in texts[name])
    examples = spark.sql(f"SELECT * FROM VALUES {rows} AS t(label, line)").withColumn("tokens", _tokens(F.col("line")))
    return examples.select("label", _pairs(F.col("tokens")).alias("pairs"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, n_lines, tokens`` for every line and every sentence over several lines.

    ``paragraph`` is the number of the first line.
    """
    lines = F.split("text", "\n")

    def row(first: Column, n_lines: Column, tokens: Column) -> Column:
        return F.struct(first.alias("paragraph"), n_lines.alias("n_lines"), tokens.alias("tokens"))

    single = F.transform(lines, lambda line, i: row(i, F.lit(1), _tokens(line)))
    numbered = F.array_join(F.transform(lines, lambda line, i: F.concat(i.cast("string"), F.lit("\x01"), line)), "\n")
    wrapped = F.transform(
        F.filter(F.split(numbered, BREAK), lambda part: part.contains("\n")),
        lambda part: row(
            F.substring_index(part, "\x01", 1).cast("int"),
            F.size(F.split(part, "\n")),
            _tokens(F.regexp_replace(part, LINE_START, " ")),
        ),
    )
    # Splitting inside the generator keeps later filters from splitting again.
    return docs.select("doc_id", F.inline(F.concat(single, wrapped)))


def _without_parts(found: DataFrame) -> DataFrame:
    """One row for a notice over several lines: its confirmed lines if there are any, otherwise the whole."""
    wrapped = F.col("n_lines") > 1
    before = Window.partitionBy("doc_id").orderBy("paragraph", F.desc("n_lines"))
    whole = F.last(F.when(wrapped, F.struct("paragraph", "n_lines", "family")), ignorenulls=True).over(before)
    inside = F.col("paragraph") < F.col("_whole.paragraph") + F.col("_whole.n_lines")
    found = found.withColumn("_whole", whole).withColumn("_whole", F.when(inside, F.col("_whole")))
    lines = F.collect_set(F.when(~wrapped & F.col("confirmed"), F.col("family"))).over(
        Window.partitionBy("doc_id", "_whole")
    )
    found = found.withColumn("_lines", lines)
    covered = F.when(wrapped, F.array_contains("_lines", F.col("family"))).otherwise(
        ~F.col("confirmed") & F.col("family").isin("unknown", F.col("_whole.family"))
    )
    return found.where(F.isnull("_whole") | ~covered).drop("_whole", "_lines", "n_lines")


def _known(pairs: set[str]) -> list[str]:
    """The pairs with a word that says something: not only function words and numbers."""
    plain = set(FUNCTION_WORDS.split())
    return sorted(pair for pair in pairs if not all(word in plain or word.isdigit() for word in pair.split()))


def _features(lines: DataFrame, known: list[str]) -> DataFrame:
    """Lines that hold a known pair or grant rights: the known pairs as ``terms``, and ``grants``."""
    content = {word for pair in [*known, *GRANTS] for word in pair.split()} | set(LICENCE_WORDS)
    content = sorted(word for word in content - set(FUNCTION_WORDS.split()) if not word.isdigit())
    found = lines.where(F.arrays_overlap("tokens", F.lit(content))).withColumn("pairs", _pairs(F.col("tokens")))
    beside = F.arrays_overlap("pairs", F.lit(GRANTS_BESIDE)) & F.arrays_overlap("tokens", F.lit(LICENCE_WORDS))
    return (
        found.withColumn("terms", F.array_intersect("pairs", F.lit(known)))
        .withColumn("grants", F.arrays_overlap("pairs", F.lit(GRANTS)) | beside)
        .where((F.size("terms") > 0) | F.col("grants"))
    )


def train(found: DataFrame, known: list[str]) -> tuple[PipelineModel, float]:
    """The classifier and the least probability at which it may name a family.

    ``found`` has the lines with a known pair. All ordinary ones are used, a
    fifth of them to set the threshold. Lines that grant rights, have three known
    pairs or have half of their pairs known may be notices and are left out.
    Ordinary lines thus have at most two known pairs, so they are few different
    examples however many lines there are, and each weighs as much as its lines.
    """
    notices = _notices(found.sparkSession).withColumn("terms", F.array_intersect("pairs", F.lit(known)))
    ordinary = found.where(~F.col("grants") & (F.size("terms") < 3)).where(F.size("terms") * 2 < F.size("pairs"))
    apart = F.pmod(F.xxhash64("tokens"), F.lit(5)) == 0
    ordinary = ordinary.groupBy(F.array_sort("terms").alias("terms"), apart.alias("apart")).agg(F.count("*").alias("n"))
    ordinary = stored(ordinary, "ordinary-lines")
    lines = ordinary.agg(F.sum("n")).first()[0] or 0
    examples = notices.select("label", "terms", F.lit(1 + lines / 50).alias("weight")).union(
        ordinary.where(~F.col("apart")).select(F.lit(0.0), "terms", F.col("n").cast("double"))
    )
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 12, binary=True)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, family="multinomial")
    fitted = Pipeline(stages=[hashing, model]).fit(examples.coalesce(1))
    rest = 1 - F.get(vector_to_array("probability"), F.lit(0))
    held = fitted.transform(ordinary.where("apart")).agg(F.percentile(rest, F.lit(0.999), F.col("n"))).first()[0]
    return fitted, min(0.9, max(0.5, held or 0.0))


def scan(docs: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Licence notices as ``doc_id, paragraph, family, probability, overlap, confirmed``.

    One row per line or wrapped sentence that the classifier gives a family, or that
    grants rights by a licence of no known family, which is ``unknown``.
    ``overlap`` is the largest share of the word pairs of a template that it holds, and
    ``confirmed`` tells whether it reaches ``min_overlap``.
    """
    notices = _notices(docs.sparkSession).where("label > 0")
    pairs = {pair for row in notices.collect() for pair in row["pairs"]}
    known = _known(pairs)
    found = stored(_features(paragraphs(docs), known), "licence-lines")
    model, threshold = train(found, known)
    scored = model.transform(found).withColumn("_p", vector_to_array("probability"))
    best = F.array_max("_p")
    sure = (best >= threshold) & (F.size("terms") > 0)
    at = F.when(sure, F.array_position("_p", best) - 1).otherwise(0)
    named = scored.withColumn("_at", at).where((F.col("_at") > 0) | F.col("grants"))
    templates = notices.groupBy("label").agg(F.collect_list("pairs").alias("_known"))
    share = F.transform("_known", lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.size(t))
    found = (
        named.join(F.broadcast(templates), F.col("_at") == F.col("label"), "left")
        .withColumn("overlap", F.coalesce(F.array_max(share), F.lit(0.0)))
        .select(
            "doc_id",
            "paragraph",
            "n_lines",
            F.get(F.lit(FAMILIES), F.col("_at").cast("int")).alias("family"),
            F.get("_p", F.col("_at").cast("int")).alias("probability"),
            "overlap",
            (F.col("overlap") >= min_overlap).alias("confirmed"),
        )
    )
    return _without_parts(found)
