"""Language identification by compression.

A text is compressed once per language, each time with a zstandard dictionary
of raw text in that language; the language whose dictionary makes it smallest
wins.  Dictionaries come from a bounded sample of labelled documents: one
document for each of ``SAMPLE_SLOTS`` hash slots and language, ``SLOT_CHARS``
characters of each.  Texts are compressed whole, in blocks short enough for the
dictionary to matter in all of them.

Defined results: a NULL text or one without a letter is ``und`` with score 0;
ties go to the language first in code point order; without any labelled text
every document is ``und``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.llm.common import load

SAMPLE_SLOTS = 64
SLOT_CHARS = 512
BLOCK_CHARS = 2048
LEVEL = 6
UNDETERMINED = "und"

#: Relative gain over the second language below which a text is rejected.
MIN_MARGIN = 0.003


def learn_dictionaries(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, bytes]:
    """Raw dictionary content per language from a bounded sample.

    The sample takes, per language and hash slot, the text with the smallest
    hash, so that copies of one text fill one slot at most."""
    texts = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
    ).where("lang IS NOT NULL AND length(text) > 0")
    chosen = texts.groupBy("lang", F.pmod("hash", F.lit(SAMPLE_SLOTS)).alias("slot")).agg(
        F.min("hash").alias("hash")
    )
    sample = (
        texts.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
        .select("lang", "hash", F.substring("text", 1, SLOT_CHARS).alias("text"))
        .dropDuplicates(["lang", "hash"])
        .orderBy("lang", "hash")
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for row in sample:
        parts.setdefault(row["lang"], []).append(row["text"].lower())
    return {lang: "\n".join(texts).encode() for lang, texts in parts.items()}


class CompressionClassifier:
    """Scores single texts against a set of language dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)
            )

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its relative gain over the next best one."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        text = text.lower()
        blocks = [text[i : i + BLOCK_CHARS].encode("utf-8", "replace") for i in range(0, len(text), BLOCK_CHARS)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        if len(sizes) == 1:
            return self.languages[best], 1.0
        second = min(size for i, size in enumerate(sizes) if i != best)
        return self.languages[best], (second - sizes[best]) / second


def language_of(dictionaries: dict[str, bytes], text: Column) -> Column:
    """A struct column ``(lang, score)`` for a text column."""

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang", "score"])

    return classify(text)


def predict_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, lang_pred, score, and whether the margin is
    too narrow to trust the prediction."""
    guess = docs.select(F.col(id_col), language_of(dictionaries, F.col(text_col)).alias("_guess"))
    return guess.select(
        id_col,
        F.col("_guess.lang").alias("lang_pred"),
        F.col("_guess.score").alias("score"),
        (F.col("_guess.score") < MIN_MARGIN).alias("rejected"),
    )


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The documents whose language is clear, with their columns unchanged."""
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
        language_of(dictionaries, F.col(text_col)).alias("_guess"),
    )
    return rows.where(F.col("_guess.score") >= MIN_MARGIN).select("_row.*")


def _fold(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from the two folds that are not
    held out."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id") == 1, F.lit(False))
    predicted = predict_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
