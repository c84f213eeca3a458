"""The training corpus, from raw documents to packed sequences.

The stages run in this order, each on all that its predecessor kept:

1. ``identify_language``: documents without a clear language go.
2. ``drop_exact_copies``: of equal texts one document stays.
3. ``drop_near_copies``: of each class of near-duplicates one document stays.
4. ``mix_sources``: documents are repeated or sampled to reach source weights.
5. ``pack_sequences``: tokens are laid out in training sequences.

All but the last return the columns of the documents.  ``run`` writes each
result to the folder that the cluster shares and reads it again, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from swapkit.llm import exact_copies, language_id, near_copies, sequence_packing, source_mixing
from swapkit.llm.common import load
from swapkit.sources.store import new_run_id, shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language_id.keep_identified(docs, language_id.learn_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_copies.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER_FILE)
    return sequence_packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = load(spark, data_dir, "documents"), f"{shared_dir(spark)}/corpus/run={new_run_id()}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
