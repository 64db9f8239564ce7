"""License notices in texts, found by votes of word triples for alignments with notice templates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import map_text, mix, table, utf8, word_hashes

GRAM = 3
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Phrases whose every place counts, with their labels.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
#: Wording of common notices, with their labels. Places may differ from it in some words.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
     "the license", "apache-2"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]


def gram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each row's rolling word triples in a row, how many each row has, and each row's words."""
    words, owner = word_hashes(data + np.uint8(32) * ((data >= 65) & (data <= 90)), offsets, WORD)
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    if len(words) < GRAM:
        return np.zeros(0, np.uint64), np.zeros_like(n_words), n_words
    grams = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(5) + words[2:]))
    return grams[owner[:-2] == owner[2:]], np.maximum(0, n_words - GRAM + 1), n_words


def _grams(batch: pa.RecordBatch) -> pa.RecordBatch:
    grams, sizes, n_words = gram_hashes(*utf8(batch.column("text")))
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_words": pa.array(n_words, pa.int64()),
                                       "grams": pa.ListArray.from_arrays(offsets, pa.array(grams.view(np.int64)))})


def _words(docs: DataFrame) -> DataFrame:
    """The words' number and triples of each row, which its id and a hash of its text name."""
    return map_text(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), _grams,
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, grams array<long>")


def _templates(spark: SparkSession) -> DataFrame:
    """A row per word triple of each phrase and notice: a table of fixed size."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES, *NOTICES]):
        grams, _, _ = gram_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        rows += [(int(gram), number, label, number < len(PHRASES), at, len(grams)) for at, gram in enumerate(grams.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, label string, phrase boolean, at int, n_grams int")


def license_spans(docs: DataFrame, least_share: float = 0.7, gap: int = 3) -> DataFrame:
    """Places of license notices: doc_id, text_hash, label, phrase, first_word, n_words of the span, and share.

    Every rolling word triple of every text is joined with the triples of the templates. Matches vote
    for the diagonal (word in the text minus word in the template) on which they lie. A phrase stands
    where its diagonal has all its triples. Diagonals of a notice that lie within ``gap`` words of each
    other are one place with words put in or left out; it counts if its votes are at least
    ``least_share`` of the template's triples.

    Texts that are null, empty or under three words have no places, and an empty table gives no rows.
    The places of a repeated row are given once; different texts under one id keep their own places.
    """
    hits = (_words(docs).select("doc_id", "text_hash", F.posexplode("grams").alias("word", "gram"))
            .join(F.broadcast(_templates(docs.sparkSession)), "gram").drop("gram").distinct())
    text = ["doc_id", "text_hash", "template", "label", "phrase", "n_grams"]
    diagonals = (hits.groupBy(*text, (F.col("word") - F.col("at")).alias("diagonal"))
                 .agg(F.count("*").alias("votes"), F.min("word").alias("low"), F.max("word").alias("high")))
    by_place = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    new = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_place) > gap, F.lit(True))
    return (diagonals.withColumn("new", new.cast("int")).withColumn("place", F.sum("new").over(by_place))
            .groupBy(*text, "place").agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"))
            .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
            .where(F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(least_share))
            .select("doc_id", "text_hash", "label", "phrase", F.col("low").cast("long").alias("first_word"),
                    (F.col("high") - F.col("low") + GRAM).cast("long").alias("n_words"), "share"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its number of words, places of the phrases, labels and best share.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are of the phrases; ``labels`` has
    those of the notices too; ``score`` is the largest share of a template that stands in the text.
    Repeated rows and different texts under one id, or under none, each have their own text's values.
    """
    base = F.when(F.col("phrase"), F.col("first_word"))
    found = license_spans(docs).groupBy(F.col("doc_id").alias("doc"), F.col("text_hash").alias("hash")).agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    joined = lambda name: F.concat_ws(",", F.array_sort(F.coalesce(name, F.array().cast("array<string>")))).alias(name)
    return _words(docs).select("doc_id", "text_hash", "n_words").join(found, F.expr("doc_id <=> doc and text_hash = hash"), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return license_report(table(spark, folder, "documents"))
