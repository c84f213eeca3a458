"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.sources.store import cut_lineage

#: Rows up to which a lookup side is sent to every executor.  Larger sides
#: are joined through an ordinary shuffle.
BROADCAST_ROWS = 200_000


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` lazily with the columns it has."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise a lookup of narrow rows and mark it for broadcast only if
    its counted size is within ``max_rows``."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
