"""Importance resampling of documents towards a target distribution.

Texts are cut into words by an untrained regular-expression split of the
``tokenizers`` library, which also gives each word's place.  Windows over these
places are the features: single words and pairs of neighbours.  Each falls into
one of ``BUCKETS`` buckets by its CRC-32, so the whole corpus and the whole target
collection shrink to two histograms of fixed size.  A bucket's gain is the
logarithm of its share in the target over its share in the corpus; a document's
weight is the mean gain of its features.  With a seeded Gumbel number added to
the weights, the highest scores are a draw without replacement in proportion to
the exponentiated weights.

Texts are split once: the buckets of their features are kept in the checkpoint
folder, two bytes each, for the histogram and for the weights.

Defined results: a NULL text, or one without words, has no features and weight
0; a NULL id is hashed like an empty one and ranks after others of the same
score; repeated rows are scored and drawn each on their own; an empty table gives
an empty result, and an empty target collection is allowed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from swapkit.llm.common import load, small_side
from swapkit.sources.store import cut_lineage

#: What stands between the words of lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7


def feature_buckets(splitter: pre_tokenizers.Split, text: str) -> np.ndarray:
    """Buckets of all words, then of all pairs of neighbouring words."""
    words = PreTokenizedString(text)
    splitter.pre_tokenize(words)
    places = [place for _, place, _ in words.get_splits("original", "byte")]
    data = memoryview(text.encode())
    single = [crc32(data[begin:end]) for begin, end in places]
    # A pair's checksum goes on from that of its first word.
    pairs = [crc32(data[begin:end], crc32(b" ", first)) for first, (begin, end) in zip(single, places[1:])]
    return (np.array(single + pairs, dtype=np.uint32) % BUCKETS).astype("<u2")


def with_features(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with ``features`` instead of the text: buckets of two bytes."""

    @F.pandas_udf("binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        for some in batches:
            yield some.map(lambda text: feature_buckets(splitter, text).tobytes())

    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), CAPITALS, CAPITALS.lower())
    return texts.withColumn("features", features(lowered)).drop(text_col)


def bucket_counts(features: DataFrame) -> DataFrame:
    """Columns bucket and n.  Each task sends one histogram of its rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for rows in batches:
            for some in itertools.batched(rows["features"], 1000):
                total += np.bincount(np.frombuffer(b"".join(some), dtype="<u2"), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    return features.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of every bucket, in thousandths, from two tables of counts.  Both
    hold ``BUCKETS`` rows at most, whatever was counted."""
    counts = (
        corpus.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
        .join(corpus.select("bucket", F.col("n").alias("s")), "bucket", "left")
        .join(target.select("bucket", F.col("n").alias("t")), "bucket", "left")
        .select("bucket", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("s", "t")])
    )
    sums = counts.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = (F.col("t") + 1) * (F.col("all_s") + BUCKETS) / ((F.col("s") + 1) * (F.col("all_t") + BUCKETS))
    rows = counts.crossJoin(F.broadcast(sums)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))
    return np.array([r["gain"] for r in rows.orderBy("bucket").collect()], dtype=np.int64)


def _with_ranks(scored: DataFrame, percent: int) -> DataFrame:
    """Ranks of the highest scores among eligible rows.

    Scores are whole thousandths spread by the Gumbel numbers, so none is shared
    by more than one row in two thousand or so and there are only some ten thousand
    of them: the rows above each score are counted, and rows are put in order
    only within their score."""
    by_score = scored.where("eligible").groupBy("score").count()
    above = small_side(
        by_score.select(
            F.lit(True).alias("eligible"),
            "score",
            (F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).alias("above"),
            F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("drawn"),
        )
    )
    place = F.row_number().over(Window.partitionBy("eligible", "score").orderBy(F.asc_nulls_last("id"))) + F.col("above")
    ranked = scored.join(above, ["eligible", "score"], "left").withColumn("place", place)
    return ranked.withColumn("rank", F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = SHARE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, n_features, weight, score (both in thousandths),
    and rank, which is NULL unless the document is drawn.  ``percent`` of the
    documents with at least ``min_words`` words are drawn."""
    features = cut_lineage(with_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))
    wanted = with_features(target.select(F.col(text_col).alias("text")))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    @F.pandas_udf("long")
    def weigh(some: pd.Series) -> pd.Series:
        found = (gains[np.frombuffer(x, dtype="<u2")] for x in some)
        return pd.Series([int(x.sum()) // len(x) if len(x) else 0 for x in found], dtype="int64")

    text_id = F.coalesce(F.col("id").cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), text_id), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    n_features = (F.octet_length("features") / 2).cast("long")
    scored = features.select("id", n_features.alias("n_features"), weigh("features").alias("weight")).select(
        "*", (F.col("weight") + gumbel).alias("score"), (F.col("n_features") >= 2 * min_words - 1).alias("eligible")
    )
    return _with_ranks(cut_lineage(scored), percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def keep_drawn(docs: DataFrame, resampled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The drawn documents with all their columns."""
    return docs.join(resampled.where("rank IS NOT NULL").select(id_col), id_col, "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their draw towards the texts of the benchmark."""
    return resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
