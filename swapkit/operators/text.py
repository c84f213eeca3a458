"""Text operators over free-text comments: tokenising, top words per group
and keyword-category checks.  Tokens are produced JVM-side with
``regexp_extract_all`` and exploded, so the work is distributed by comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def words(df: DataFrame, text_col: str, min_len: int = 3, stop_words=()) -> DataFrame:
    """One row per word occurrence: the comment lower-cased (full Unicode),
    split into maximal runs of ASCII letters a-z; short and stop words
    dropped.  Other columns of ``df`` are carried."""
    tokens = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit("[a-z]+"), F.lit(0))
    out = df.withColumn("word", F.explode(tokens)).filter(F.length("word") >= min_len)
    if stop_words:
        out = out.filter(~F.col("word").isin(*stop_words))
    return out


def top_words(word_rows: DataFrame, group_col: str, k: int) -> DataFrame:
    """The ``k`` most frequent words per group (ties by word ascending).

    Counts are aggregated per (group, word) first, so the ranking window sees
    one row per distinct word of a group, never the raw occurrences.
    """
    counts = word_rows.groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    w = Window.partitionBy(group_col).orderBy(F.desc("n_occurrences"), F.asc("word"))
    return counts.withColumn("word_rank", F.row_number().over(w)).filter(F.col("word_rank") <= k)


def keyword_votes(word_rows: DataFrame, id_col: str, keywords: DataFrame) -> DataFrame:
    """Per document and keyword category, the number of keyword hits.

    ``keywords`` has columns (word, kw_category); it is a fixed, small table,
    so the join broadcasts it."""
    return (
        word_rows.join(F.broadcast(keywords), "word", "inner")
        .groupBy(id_col, "kw_category")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
