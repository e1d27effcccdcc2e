"""License scan by diagonal voting: short word runs of a text are joined to their places in known notices.

A shared run at word p of the text and word t of a notice votes for the diagonal
p - t. A copied notice gathers its votes on one diagonal, or on a few
neighbouring ones where words were added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Label and text of short phrases that name a license. All of their words must follow each other.
BASE_PHRASES = [
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("mit", "mit license"),
]
PHRASES = [
    ("cc", "creative commons attribution"),
    ("cc", "creative commons license"),
    ("cc", "licensed under cc by"),
    ("mpl", "mozilla public license"),
]
#: Label and text of notices that stand in works under a license. Half of one is enough.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at"),
]
#: Words in a run that votes: phrases are short, so theirs are pairs.
PHRASE_RUN, NOTICE_RUN = 2, 5
#: Diagonals of a notice count together if they are at most so far apart.
NEIGHBOURS = 4
LEAST_SHARE = 0.5


def license_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hashed_runs(words: str, width: int) -> Column:
    """Hash of every run of `width` words, by its place; none for a shorter text."""
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(F.size(words) >= width, hashed).otherwise(F.array().cast("array<bigint>"))


def template_runs(spark: SparkSession, base=BASE_PHRASES, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Every voting run of the given texts: its hash and words, its place, and how many votes its text can get."""
    rows = [(n, label, text, kind) for n, (kind, label, text) in enumerate(
        [(kind, *x) for kind, texts in (("base", base), ("phrase", phrases), ("notice", notices)) for x in texts])]
    table = spark.createDataFrame(rows, "template int, label string, text string, kind string").withColumn(
        "words", license_words(F.col("text")))
    parts = []
    for width, chosen in ((PHRASE_RUN, F.col("kind") != "notice"), (NOTICE_RUN, F.col("kind") == "notice")):
        parts.append(table.where(chosen).select(
            "template", "label", "kind", "words", F.lit(width).alias("width"),
            F.posexplode_outer(_hashed_runs("words", width)).alias("place", "hash")))
    return parts[0].union(parts[1]).select(
        "hash", "template", "label", "kind", "width", "place", (F.size("words") - F.col("width") + 1).alias("votes_needed"),
        F.slice("words", F.col("place") + 1, F.col("width")).alias("run"))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Licenses that each whole text names or quotes: one row for every row of `docs`, also without a license.

    Reads `doc_id` and `text`; a null text counts as empty, and repeated rows
    are treated one by one. Returns `doc_id`, `n_words`, `n_base` (places of the
    base phrases), `first_word` and `last_word` (their smallest and largest
    start), `base_labels`, `labels` and `score`, the largest share of a notice
    that was found, 1 for a phrase.

    `templates` comes from `template_runs`; it stays small whatever the texts,
    so the join sends it to all tasks and no text is shuffled. All texts' runs
    are joined in one pass, and each text adds a mark of its own, by which texts
    without a hit stay in the result.
    """
    templates = templates or template_runs(docs.sparkSession)
    mark = F.lit(-1)
    own = docs.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("hash"), mark.alias("template"), F.lit(None).cast("string").alias("label"),
        F.lit("mark").alias("kind"), F.lit(0).alias("width"), F.lit(0).alias("place"), F.lit(1).alias("votes_needed"),
        F.array().cast("array<string>").alias("run"))
    known = F.broadcast(templates.union(own))

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        license_words(F.coalesce("text", F.lit(""))).alias("words"))
    runs = F.concat(F.array(F.lit(0).cast("bigint")), _hashed_runs("words", PHRASE_RUN), _hashed_runs("words", NOTICE_RUN))
    listed = texts.select("row", "doc_id", "words", F.size("words").alias("n_words"), runs.alias("runs")).select(
        "row", "doc_id", "words", "n_words", F.posexplode_outer("runs").alias("at", "hash"))
    pairs = F.greatest(F.col("n_words") - (PHRASE_RUN - 1), F.lit(0))
    start = F.col("at") - 1 - F.when(F.col("kind") == "notice", pairs).otherwise(0)
    same = F.when(F.col("at") == 0, F.col("template") == mark).otherwise(
        F.when(F.col("template") != mark, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("width")) == F.col("run")))
    votes = (
        listed.join(known, "hash").where(same)
        .groupBy("row", "doc_id", "n_words", "template", "label", "kind", "votes_needed",
                 F.when(F.col("at") > 0, start - F.col("place")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("kind") == "notice", NEIGHBOURS).otherwise(0)
    bands = (
        votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("band", F.sum("_new").over(along))
        .groupBy("row", "doc_id", "n_words", "template", "label", "kind", "votes_needed", "band")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("start"))
        .withColumn("share", F.least(F.col("votes") / F.col("votes_needed"), F.lit(1.0)))
    )
    base = (F.col("kind") == "base") & (F.col("share") == 1)
    found = base | (F.col("kind") == "phrase") & (F.col("share") == 1) | (F.col("kind") == "notice") & (
        F.col("share") >= LEAST_SHARE)

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return bands.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
