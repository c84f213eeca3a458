"""Licence mentions by an exact set-similarity join of text blocks and templates.

Texts are read as overlapping blocks of words.  A block matches a template when
it holds at least ``THRESHOLD`` of the template's distinct words.  Words are
ordered by their frequency over all documents: a matching block must hold one
of the rarest words of the template (prefix filter), there must be enough
template words left after the first one shared (positional filter), and the
block must hold enough words at all (length filter).  Only blocks that pass are
compared.  In blocks that hold a short phrase completely, the places where its
words stand one after another are counted.

Defined results: a NULL text is an empty one; NULL ids and repeated rows are
reported row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.llm.common import load, text_or_empty
from swapkit.sources.store import cut_lineage

#: Words of lower-cased text: ASCII digits, ASCII letters and all non-ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

THRESHOLD = 0.8

#: Phrases whose exact places are counted, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Sentences that identify a licence by most of their words.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you may not use this file except in compliance with the license": "apache-2",
    "under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "creative commons attribution share alike": "cc-by-sa",
}


def _template_table(found: DataFrame, phrases: dict[str, str], sentences: dict[str, str]) -> DataFrame:
    """One row per template with its distinct words, rarest first.  Its size is
    that of the template list."""
    spark = found.sparkSession
    rows = [(text, label, True) for text, label in phrases.items()]
    rows += [(text, label, False) for text, label in sentences.items()]
    templates = spark.createDataFrame(rows, "template string, label string, phrase boolean")
    counts = found.select(F.explode("hits.word").alias("word")).groupBy("word").count()
    words = templates.select("*", F.explode(F.array_distinct(F.split("template", " "))).alias("word"))
    ordered = words.join(counts, "word", "left").groupBy("template", "label", "phrase").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("ordered")
    )
    return ordered.select(
        "template",
        "label",
        "phrase",
        F.split("template", " ").alias("phrase_words"),
        F.col("ordered.word").alias("words"),
        F.ceil(F.size("ordered") * F.lit(THRESHOLD) - F.lit(1e-9)).cast("int").alias("need"),
    )


def _starts(block: Column, hits: Column, words: Column, stride: int) -> Column:
    """Places in the first half of a block where ``words`` stand in a row."""
    coded = F.transform(hits, lambda h: F.concat_ws(" ", h["at"], h["word"]))
    first = F.filter(hits, lambda h: (h["word"] == words[0]) & (F.floor(h["at"] / stride) == block))
    return F.filter(
        F.transform(first, lambda h: h["at"]),
        lambda at: F.forall(
            F.transform(words, lambda w, i: F.concat_ws(" ", at + i, w)), lambda code: F.array_contains(coded, code)
        ),
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    sentences: dict[str, str] = SENTENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n_words, n_base (places of phrases), first_word
    and last_word (their smallest and largest start), base_labels, labels (of
    all matching templates), and score (the largest share of a template's words
    found in one block)."""
    texts = [*phrases, *sentences]
    vocabulary = sorted({word for text in texts for word in text.split(" ")})
    stride = max(len(text.split(" ")) for text in texts)
    least = min(math.ceil(THRESHOLD * len(set(text.split(" "))) - 1e-9) for text in texts)

    words = F.regexp_extract_all(
        F.translate(text_or_empty(text_col), CAPITALS, CAPITALS.lower()), F.lit(WORD), F.lit(0)
    )
    hit = lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("at"), w.alias("word")))
    found = cut_lineage(
        docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), words.alias("_words"))
        .select(
            "_row", "_id", F.size("_words").cast("long").alias("n_words"),
            F.filter(F.transform("_words", hit), lambda h: h.isNotNull()).alias("hits"),
        )
    )
    templates = F.broadcast(cut_lineage(_template_table(found, phrases, sentences)))

    # Blocks that hold one of the rare words that every match needs.
    prefixes = templates.select(
        F.explode(F.slice("words", F.lit(1), F.size("words") - F.col("need") + 1)).alias("word")
    ).distinct()
    rare = F.array(*[F.lit(r["word"]) for r in prefixes.collect()])
    part = lambda h: F.floor(h["at"] / stride)
    spots = F.filter(
        F.transform(
            "hits",
            lambda h, i: F.when(F.array_contains(rare, h["word"]), F.struct(i.alias("index"), part(h).alias("part"))),
        ),
        lambda spot: spot.isNotNull(),
    )

    def block_at(spot: Column, block: Column) -> Column:
        near = F.slice("hits", F.greatest(F.lit(1), spot["index"] - 2 * stride), F.lit(4 * stride + 1))
        inside = F.filter(near, lambda h: (part(h) == block) | (part(h) == block + 1))
        return F.struct(block.alias("block"), inside.alias("hits"))

    def new_blocks(spot: Column, i: Column) -> Column:
        """The two blocks around a spot without those of the spot before."""
        before = F.get(F.col("spots"), i - 1)["part"]
        new = F.filter(F.array(spot["part"] - 1, spot["part"]), lambda b: before.isNull() | (b > before))
        return F.transform(new, lambda b: block_at(spot, b))

    blocks = (
        found.where(F.size("hits") >= least)
        .select("_row", "hits", spots.alias("spots"))
        .select("_row", F.explode(F.flatten(F.transform("spots", new_blocks))).alias("at"))
        .select("_row", "at.*", F.array_distinct("at.hits.word").alias("held"))
        .where(F.size("held") >= least)
    )
    index = templates.select("*", F.posexplode(F.slice("words", F.lit(1), F.size("words") - F.col("need") + 1)).alias("position", "rare_word"))
    shared = F.array_intersect("words", "held")
    pairs = (
        blocks.select("*", F.explode("held").alias("held_word"))
        .join(F.broadcast(index), F.col("held_word") == F.col("rare_word"))
        .where((F.size("held") >= F.col("need")) & (F.size("words") - F.col("position") >= F.col("need")))
        .withColumn("shared", shared)
        .where((F.size("shared") >= F.col("need")) & (F.col("shared")[0] == F.col("rare_word")))
    )
    places = F.when(
        F.col("phrase") & (F.size("shared") == F.size("words")),
        _starts(F.col("block"), F.col("hits"), F.col("phrase_words"), stride),
    )
    matches = (
        pairs.select("_row", "label", (F.size("shared") / F.size("words")).alias("share"), places.alias("places"))
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("places").isNotNull(), F.size("places")).otherwise(0)).alias("n_base"),
            F.min(F.array_min("places")).cast("long").alias("first_word"),
            F.max(F.array_max("places")).cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(F.size("places") > 0, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("share").alias("score"),
        )
    )
    return found.select("_row", "_id", "n_words").join(matches, "_row", "left").select(
        F.col("_id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions in all documents."""
    return scan_licenses(load(spark, data_dir, "documents"))
