"""License scans by diagonal voting, with DataFrame functions only.

Every pair of neighbouring words of every document is joined by its hash to the
places where the license templates hold the same pair.  A passage that follows
a template gives many matches with the same offset between document and
template: they vote for one diagonal.  Diagonals are counted, neighbouring ones
are merged (a word added or left out shifts the offset), and the merged spans
are verified by the share of the template that they cover.

Variants of a license, such as cc-by and cc-by-nc, have labels that are equal up
to the first hyphen.  Their notices differ in a word or two, so one passage may
cover enough of several; only the notice with the most matches counts there.

Phrases are templates that count only in full, word after word.  Words are runs
of ASCII digits, letters (A-Z folded) and non-ASCII characters; null and empty
texts have none.  Rows that share an id are scanned as one document; rows
without an id get their word count and no labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

#: Short phrases that name a license: (label, phrase).
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Spellings of the restrictions that a Creative Commons license may add.
_NC = ("NonCommercial", "Non-Commercial")
_SA = ("ShareAlike", "Share-Alike")
_ND = ("NoDerivatives", "NoDerivs", "No-Derivatives")
_RESTRICTED = (
    *(("cc-by-nc", nc) for nc in _NC), *(("cc-by-sa", sa) for sa in _SA), *(("cc-by-nd", nd) for nd in _ND),
    *(("cc-by-nc-sa", f"{nc}-{sa}") for nc in _NC for sa in _SA),
    *(("cc-by-nc-nd", f"{nc}-{nd}") for nc in _NC for nd in _ND))

#: Notices as they stand in licensed works: (label, text).
NOTICES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    *((f"cc-{short.lower()}", f"Licensed under CC {short} 4.0") for short in ("BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *((label, f"This work is licensed under a Creative Commons Attribution-{words} 4.0 International License") for label, words in _RESTRICTED),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Largest difference of offsets between diagonals that are merged.
_NEAR = 3


def _words(text: Column) -> Column:
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(folded, _SEPARATORS), "")


def _pairs(words: str) -> Column:
    """Neighbouring words as (first, second) structs."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.slice(words, 1, n).alias("first"), F.slice(words, 2, n).alias("second"))


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, least_share: float = 0.75,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named in each document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their first and last start),
    ``base_labels`` (labels of phrases), ``labels`` (with those of notices of
    which at least ``least_share`` is covered, the best variant of each) and ``score``, the largest
    covered share of any template.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])],
        "template int, label string, text string, phrase boolean").withColumn("w", _words(F.col("text")))
    places = (templates.select("template", "label", "phrase", (F.size("w") - 1).alias("length"), F.posexplode(_pairs("w")).alias("at", "t"))
              .select(F.xxhash64("t.first", "t.second").alias("hash"), "template", "label", "phrase", "length", "at",
                      F.col("t.first").alias("t1"), F.col("t.second").alias("t2")))

    words = docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("w"))
    pairs = (words.select("doc_id", F.posexplode(_pairs("w")).alias("pos", "p"))
             .select("doc_id", "pos", F.col("p.first").alias("w1"), F.col("p.second").alias("w2"),
                     F.xxhash64("p.first", "p.second").alias("hash")))
    # The templates are a short list given by the caller, so they go to every task.
    votes = (pairs.join(F.broadcast(places), "hash").where("w1 = t1 and w2 = t2 and doc_id is not null")
             .withColumn("diagonal", F.col("pos") - F.col("at")))
    diagonals = votes.groupBy("doc_id", "template", "label", "phrase", "length", "diagonal").agg(
        F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))

    # A new span starts where the next diagonal is far off, and at every diagonal of a phrase.
    order = W.Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > _NEAR, F.lit(True))
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(order))
             .groupBy("doc_id", "template", "label", "phrase", "length", "span")
             .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("length"))))
    whole = F.col("phrase") & (F.col("votes") >= F.col("length"))
    # Overlapping notices of one family share a place, where the best of them wins.
    notice = ~F.col("phrase") & (F.col("share") >= least_share)
    family = W.Window.partitionBy("doc_id", "family")
    along = family.orderBy("first", "last", "template", "span")
    before = F.max(F.when(notice, F.col("last"))).over(along.rowsBetween(W.Window.unboundedPreceding, -1))
    spans = (spans.withColumn("family", F.substring_index("label", "-", 1))
             .withColumn("begins", (notice & F.coalesce(F.col("first") > before, F.lit(True))).cast("int"))
             .withColumn("place", F.sum("begins").over(along.rowsBetween(W.Window.unboundedPreceding, 0)))
             .withColumn("rank", F.when(notice, F.struct("votes", "share")))
             .withColumn("best", F.max("rank").over(W.Window.partitionBy("doc_id", "family", "place"))))
    valid = whole | (notice & (F.col("rank") == F.col("best")))
    found = spans.groupBy("doc_id").agg(
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("first"))).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(whole, F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(valid, F.col("label"))))).alias("labels"),
        F.max("share").alias("score"))
    return (words.select("doc_id", F.size("w").cast("long").alias("n_words")).join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
