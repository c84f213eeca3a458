"""Exact duplicate removal that never sends a frequent text through one task.

A Misra-Gries pass (Spark's ``freqItems``) names the digests that may hold
more than ``support`` of all rows.  Their true counts and winners are computed
with map-side aggregation and broadcast, at most ``1 / support`` rows, so that
losing copies are settled where they are read.  All other digests are rare by
construction and are settled by an ordinary shuffle.

Defined results: a NULL text counts as the empty text; of equal texts the row
with the largest id stays, a NULL id being smallest; of rows that also agree in
the id, one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.llm.common import load, text_or_empty
from swapkit.sources.store import cut_lineage

#: DuckDB statement of the same result.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY sha256(coalesce(text, '')))
"""


def _frequent_winners(digests: DataFrame, support: float) -> DataFrame:
    """The row that stays and the size of each group that is truly frequent."""
    likely = digests.stat.freqItems(["_digest"], support).select(
        F.explode("_digest_freqItems").alias("_digest")
    )
    return (
        digests.join(F.broadcast(likely), "_digest")
        .groupBy("_digest")
        .agg(F.max("_id").alias("_top_id"), F.count(F.lit(1)).alias("_top_size"))
        .where("_top_size > 1")
    )


def _settle(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into losers known from the broadcast and all others, the
    latter ranked within their digest."""
    looked_up = rows.join(F.broadcast(winners), "_digest", "left")
    beaten = F.coalesce(F.col("_top_id") > F.col("_id"), F.col("_top_id").isNotNull() & F.col("_id").isNull())
    same = Window.partitionBy("_digest")
    others = (
        looked_up.where(~beaten)
        .withColumn("_rank", F.row_number().over(same.orderBy(F.desc_nulls_last("_id"))))
    )
    return looked_up.where(beaten), others


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001
) -> DataFrame:
    """One row per input row: its id, the id that stays (``keep_id``), the size
    of its group, whether it stays, and the SHA-256 of its text."""
    digests = cut_lineage(
        docs.select(F.col(id_col).alias("_id"), F.sha2(text_or_empty(text_col), 256).alias("_digest"))
    )
    losers, others = _settle(digests, _frequent_winners(digests, support))
    same = Window.partitionBy("_digest")

    def result(keep: Column, size: Column, kept: Column) -> list[Column]:
        return [
            F.col("_id").alias(id_col),
            keep.alias("keep_id"),
            size.alias("group_size"),
            kept.alias("kept"),
            F.col("_digest").alias("text_sha256"),
        ]

    return others.select(
        *result(
            F.max("_id").over(same),
            F.coalesce(F.col("_top_size"), F.count(F.lit(1)).over(same)),
            F.col("_rank") == 1,
        )
    ).unionByName(losers.select(*result(F.col("_top_id"), F.col("_top_size"), F.lit(False))))


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001
) -> DataFrame:
    """The input rows that stay, with all their columns unchanged."""
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
        F.col(id_col).alias("_id"),
        F.sha2(text_or_empty(text_col), 256).alias("_digest"),
    )
    winners = _frequent_winners(cut_lineage(rows.select("_id", "_digest")), support)
    _, others = _settle(rows, winners)
    return others.where("_rank = 1").select("_row.*")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return mark_copies(load(spark, data_dir, "documents"))
