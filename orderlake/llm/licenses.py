"""Finding licence notices by diagonal voting.

Documents and licence templates are compared by the hashes of all their word
pairs.  A pair at word ``p`` of a document and ``t`` of a template votes for the
diagonal ``p - t``, the place where the template would start.  The templates
are few and short, so they are broadcast, and documents only shuffle their
votes.  Words that were added or left out move the rest of a notice to a nearby
diagonal, so neighbouring diagonals of a long template are merged.  A span
counts if its votes, checked word for word, cover enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents

#: Names that must appear in full.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common licences and notices; most of their words must appear, in order.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}

#: Words by which the rest of a notice may shift.
MAX_SHIFT = 5
#: Share of a notice's word pairs that a span must have.
MIN_COVER = 0.6

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and all characters beyond ASCII."""
    # Two characters beyond ASCII have ASCII letters as their lower case; texts with them are mapped letter by letter.
    special = text.contains("K") | text.contains("İ")
    lower = F.when(special, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_pairs(words: Column) -> Column:
    """One row for each two neighbouring words: ``pos`` and ``pair``, a struct of the two."""
    return F.posexplode(F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("a"), F.slice(words, 2, F.size(words)).alias("b"))).alias("pos", "pair")


def templates(spark: SparkSession) -> DataFrame:
    """The word pairs of all templates, with the place of each."""
    rows = [
        (number, label, exact, len(words) - 1, at, words[at], words[at + 1])
        for number, (text, label, exact) in enumerate([*((t, k, True) for t, k in PHRASES.items()), *((t, k, False) for t, k in NOTICES.items())])
        for words in [text.split()]
        for at in range(len(words) - 1)
    ]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, at int, first string, second string")
    return table.withColumn("hash", F.xxhash64("first", "second"))


def licence_spans(docs: DataFrame) -> DataFrame:
    """Places of licence phrases and notices: ``document``, ``label``, ``exact``, ``start``, ``end`` (words from 0) and ``cover``.

    ``docs`` has ``document``, a key of its rows, and ``words``.  Rows with the same key count as one.
    """
    pairs = docs.select("document", word_pairs(F.col("words"))).select("document", "pos", "pair", F.xxhash64("pair.a", "pair.b").alias("hash"))
    votes = pairs.join(F.broadcast(templates(docs.sparkSession)), "hash").select(
        "document", "template", "label", "exact", "pairs", "at", (F.col("pos") - F.col("at")).alias("diagonal"),
        F.struct("first", "second").eqNullSafe(F.struct("pair.a", "pair.b")).alias("same"),
    )
    lines = votes.groupBy("document", "template", "label", "exact", "pairs", "diagonal").agg(F.collect_set(F.when(F.col("same"), F.col("at"))).alias("places"))
    notice = Window.partitionBy("document", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(notice) > MAX_SHIFT)
    lines = lines.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(notice))
    spans = lines.groupBy("document", "template", "label", "exact", "pairs", "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places") + 1).alias("end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
    )
    cover = F.col("found") / F.col("pairs")
    return spans.where(cover >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVER)).select("document", "label", "exact", "start", "end", cover.alias("cover"))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document: word count, places of licence phrases, labels and score.

    ``base_labels`` come from phrases, ``labels`` also from notices; ``score``
    is the largest cover of a span, 0 without one.  A document without words
    has no label.  Rows that repeat come back with the same result each.
    """
    docs = id_and_text(docs, id_col, text_col).select("doc_id", F.xxhash64("doc_id", "text").alias("document"), words_of(F.col("text")).alias("words"))
    found = licence_spans(docs).groupBy("document").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("cover").alias("score"),
    )
    return docs.select("doc_id", "document", F.size("words").cast("long").alias("n_words")).join(found, "document", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licences(read_documents(spark, data_dir))
