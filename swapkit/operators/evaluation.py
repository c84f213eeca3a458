"""Hold-out evaluation: exact stratified split and ranking metrics.

The split orders rows by a seeded hash inside each class and sends the first
round(frac * n_class) rows to the test side.  To avoid one task per class,
the hash range is cut into buckets: bucket counts (a small table) locate the
bucket where each class crosses its quota, and only rows of that bucket are
ranked.  ROC-AUC (average ranks for tied scores) and step-wise average
precision come from per-score counts and running sums without a global
single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapkit.operators.prefix import prefix_sums

_BUCKETS = 4096


def stratified_split(df: DataFrame, label: str, id_col: str, test_frac: float, seed: int) -> DataFrame:
    """Add boolean ``is_test``: exactly round(test_frac * n_c) rows of each
    class c, chosen by a seeded hash of ``id_col`` (reproducible)."""
    h = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    keyed = df.withColumns({"_h": h, "_b": F.pmod(h, F.lit(_BUCKETS))})
    per_bucket = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w = Window.partitionBy(label).orderBy("_b")
    quota = (
        per_bucket.withColumn("_cum", F.sum("_nb").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_nb").over(Window.partitionBy(label)))
        .withColumn("_k", F.round(F.col("_n") * F.lit(test_frac)))
        .withColumn("_before", F.col("_cum") - F.col("_nb"))
        .select(label, "_b", "_k", "_before")
    )
    joined = keyed.join(F.broadcast(quota), [label, "_b"], "inner")
    in_bucket = Window.partitionBy(label, "_b").orderBy("_h", F.col(id_col).cast("string"))
    ranked = joined.withColumn("_r", F.row_number().over(in_bucket))
    return ranked.withColumn("is_test", F.coalesce(F.col("_before") + F.col("_r") <= F.col("_k"), F.lit(False))).drop(
        "_h", "_b", "_k", "_before", "_r"
    )


def roc_auc(scored: DataFrame, label: str, score: str) -> F.Column:
    """Area under the ROC curve (ties count one half), as a scalar Column."""
    per = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("neg"),
    )
    cum = prefix_sums(per, "_s", ["neg"])
    return cum.agg(
        F.try_divide(
            F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg"))),
            F.sum("pos") * F.sum("neg"),
        )
    ).scalar()


def average_precision(scored: DataFrame, label: str, score: str) -> F.Column:
    """Step-wise average precision: sum over score thresholds (descending)
    of recall increase x precision at that threshold."""
    per = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("pos"),
        F.count(F.lit(1)).cast("double").alias("cnt"),
    )
    cum = prefix_sums(per, "_s", ["pos", "cnt"], descending=True)
    return cum.agg(
        F.try_divide(F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_cnt")), F.sum("pos"))
    ).scalar()
