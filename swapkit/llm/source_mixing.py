"""Mixing sources to target weights with a limit on repetition.

The words to draw are shared among sources by weight.  A source may be
repeated at most ``max_epochs`` times; what it cannot take is shared again
among the others by weight (water-filling).  A source whose target is ``e``
times its size gives every document ``floor(e)`` times, and the rest of the
target once more from its documents in a seeded order; the last of these is
taken in part, so that the drawn words equal the target to the nearest word.

Defined results: a NULL text has size 0; NULL is a source of its own, ordered
last; sources without words get the target 0; rows that agree in all columns
are drawn independently; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.llm.common import load, small_side, text_or_empty
from swapkit.sources.store import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"

#: Share of each source's hash range that is ordered exactly: one in so many.
SLICES = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Targets by water-filling.  ``sizes`` has one row (source, source_size)
    per source; ``weights`` repeat over the sources in code point order."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    caps = sizes.select(
        "source",
        "source_size",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            (F.row_number().over(by_name) - 1) % len(weights) + 1,
        ).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    ).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of full_at.  The level is what each unit of
    # weight gets once all sources before this one are full.
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = caps.withColumn(
        "level",
        (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _keyed(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each document with its place in the seeded order of its source."""
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("_source"),
        text_or_empty(text_col).alias("_text"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_order"),
    ).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))


def _size(text: str) -> Column:
    return F.regexp_count(F.col(text), F.lit(WORD)).cast("long")


def _plan(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Per source: its target, the whole repetitions, the words of the extra
    one, and the slice of the seeded order in which that one ends."""
    slices = cut_lineage(sized.groupBy("_source", "_slice").agg(F.sum("size").alias("slice_size")))
    sizes = slices.groupBy(F.col("_source").alias("source")).agg(F.sum("slice_size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, share, max_epochs).withColumn("repeats", repeats.cast("long"))
    targets = targets.withColumn(
        "extra", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")
    )
    running = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") <= F.col("extra")
    ends = (
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", "repeats", "extra")
        .agg(
            F.max(F.when(reached, F.col("_slice"))).alias("last_slice"),
            F.max(F.when(reached, F.col("before"))).alias("before_last"),
        )
    )
    return small_side(ends)


def _part_of_last_slice() -> Column:
    """Words of the extra repetition that fall on each row of a last slice."""
    order = Window.partitionBy("source").orderBy("_order", "_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.col("extra") - F.col("before_last") - start))


def draw_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, source, size in words, source_size, target of
    its source, whole repetitions, and the words taken in all."""
    keyed = _keyed(docs, seed, id_col, text_col, source_col)
    sized = cut_lineage(keyed.select("_id", "_source", "_order", "_slice", _size("_text").alias("size")))
    drawn = sized.join(_plan(sized, weights, share, max_epochs), F.col("_source").eqNullSafe(F.col("source")))
    last = drawn.where("_slice = last_slice")
    last = last.withColumn("part", _part_of_last_slice())
    others = drawn.where("_slice <> last_slice").withColumn(
        "part", F.when(F.col("_slice") < F.col("last_slice"), F.col("size")).otherwise(F.lit(0))
    )
    return last.unionByName(others).select(
        F.col("_id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        "repeats",
        (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: each document as often as it is drawn, with all its
    columns.  The one document per source that is drawn in part adds a row with
    its first words.  Texts move between executors only in the last slices."""
    keyed = _keyed(docs, seed, id_col, text_col, source_col)
    sized = keyed.select("_id", "_source", "_order", "_slice", _size("_text").alias("size"))
    plan = _plan(sized, weights, share, max_epochs)
    drawn = keyed.join(plan, F.col("_source").eqNullSafe(F.col("source")))
    last = drawn.where("_slice = last_slice").withColumn("size", _size("_text"))
    last = last.withColumn("part", _part_of_last_slice())
    whole = F.col("repeats") + (F.col("part") == F.col("size")).cast("long")
    in_part = (F.col("part") > 0) & (F.col("part") < F.col("size"))
    last = last.withColumn(
        "copies",
        F.concat(
            F.array_repeat(F.lit(0).cast("long"), whole.cast("int")),
            F.when(in_part, F.array(F.col("part"))).otherwise(F.array().cast("array<bigint>")),
        ),
    )
    more = (F.col("_slice") < F.col("last_slice")).cast("long")
    others = drawn.where("_slice <> last_slice").withColumn(
        "copies", F.array_repeat(F.lit(0).cast("long"), (F.col("repeats") + more).cast("int"))
    )
    columns = ["_row", "_text", "copies"]
    rows = last.select(columns).unionByName(others.select(columns)).select("_row", "_text", F.explode("copies").alias("_words"))
    first_words = F.array_join(
        F.slice(F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_words").cast("int")), " "
    )
    return rows.select(
        *[
            (F.when(F.col("_words") > 0, first_words).otherwise(F.col(f"_row.`{c}`")) if c == text_col else F.col(f"_row.`{c}`")).alias(c)
            for c in docs.columns
        ]
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words drawn from every document for the mix by source weights."""
    return draw_mix(load(spark, data_dir, "documents"))
