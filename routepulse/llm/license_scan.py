"""Licence notices found by diagonal voting.

Every run of three words of a document is joined to the places where it stands in a template.
A template that is quoted word for word puts all its votes on one diagonal (document position
minus template position); a word more or less moves the rest to a neighbouring diagonal, so
the votes of close diagonals are merged before the span is verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routepulse.llm.common import id_and_text, window_hash, word_windows

GRAM_WORDS = 3
# Short notices that name a licence by themselves: phrase and label.
NOTICES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# Sentences of well-known licence texts and file headers: phrase and label.
PASSAGES = (
    ("licensed under the gnu general public license version", "gpl"),
    ("under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("you may not use this file except in compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)


def template_grams(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """(gram, phrase, label, phrase_words, offset): a small table of fixed size."""
    rows = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(n).alias("label")) for p, n in templates])
    table = spark.range(1).select(F.inline(rows))
    grams = word_windows(table.select(F.struct("phrase", "label").alias("doc_id"), F.col("phrase").alias("text")), GRAM_WORDS)
    return grams.select(
        window_hash(0, GRAM_WORDS).alias("gram"),
        "doc_id.phrase",
        "doc_id.label",
        F.col("n_words").alias("phrase_words"),
        F.col("first_word").alias("offset"),
    )


def license_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[tuple[str, str], ...] = NOTICES + PASSAGES,
    slack: int = 2,
    min_score: float = 0.8,
) -> DataFrame:
    """Places where a document quotes a licence template, word for word or nearly.

    Returns one row per document: doc_id, n_words and ``spans``, an array of (first_word,
    phrase, label, score, exact) in ascending order. ``score`` is the share of the phrase's
    words found in order within ``slack`` diagonals; spans below ``min_score`` are left out.
    ``exact`` marks phrases whose words stand consecutively. Templates need three words or
    more. Documents without text or without a notice have an empty array.
    """
    grams = F.broadcast(template_grams(docs.sparkSession, templates))
    windows = word_windows(id_and_text(docs, id_col, text_col), GRAM_WORDS)
    whole = F.when(F.col("n_words") >= GRAM_WORDS, window_hash(0, GRAM_WORDS))
    votes = windows.select("doc_id", "n_words", "first_word", whole.alias("gram")).join(grams, "gram", "left")
    # The first window of every document stays, so that each document has a row.
    votes = votes.where("phrase is not null or first_word = 0")

    diagonal = F.when(F.col("phrase").isNotNull(), F.col("first_word") - F.col("offset")).alias("diagonal")
    votes = votes.groupBy("doc_id", "n_words", "phrase", "label", "phrase_words", diagonal)
    votes = votes.agg(F.collect_set("offset").alias("offsets"))

    near = Window.partitionBy("doc_id", "phrase").orderBy("diagonal").rangeBetween(0, slack)
    merged = F.array_distinct(F.flatten(F.collect_list("offsets").over(near)))
    covered = F.array_distinct(F.flatten(F.transform(merged, lambda o: F.sequence(o, o + GRAM_WORDS - 1))))
    score = F.when(F.col("phrase").isNotNull(), F.size(covered) / F.col("phrase_words"))
    exact = F.size("offsets") == F.col("phrase_words") - GRAM_WORDS + 1
    span = F.struct(F.col("diagonal").alias("first_word"), "phrase", "label", "score", "exact")
    spans = votes.withColumn("score", score).withColumn("exact", exact)
    spans = spans.withColumn("span", F.when(F.col("score") >= min_score, span))
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_list("span")).alias("spans")
    )
