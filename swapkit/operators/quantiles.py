"""Quantiles: approximate per-group sketches and exact global ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_group_quantiles(df: DataFrame, key: str, value: str, probs, rel_error: float) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles.

    ``percentile_approx`` keeps a fixed-size sketch per group and task, merged
    after the shuffle, so memory does not grow with the group.  Its result is
    always an actual value whose rank is within ``rel_error * n`` of the
    target rank.  Quantiles are returned as ``q_0``, ``q_1``, ...
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    agg = df.groupBy(key).agg(
        F.count(value).alias("n_waits"),
        F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), F.lit(accuracy)).alias("_q"),
    )
    return agg.select(
        key, "n_waits", *[F.col("_q")[i].cast("double").alias(f"q_{i}") for i in range(len(probs))]
    )
