"""The cleaned store: versioned tables that are replaced whole.

Each write goes to a fresh folder ``<root>/<table>/data/run=<run_id>``; only
after Spark's commit of that folder succeeds is a one-row marker written to
``<root>/<table>/_commits/run=<run_id>``.  Readers take the newest committed
run.  A job stopped half way therefore leaves an uncommitted folder that no
reader sees, and a rerun never doubles rows.  Nothing is ever deleted here;
pruning old runs is an operational choice outside this library.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_SUBDIR = "swapkit_store"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``.  Only a session on
    one machine may leave it unset; its warehouse folder then serves."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def default_store(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), STORE_SUBDIR)


def new_run_id() -> str:
    """Sortable, unique id of one write."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: tuple[str, ...] = (),
    run_id: str | None = None,
) -> str:
    """Write ``df`` as a new version of ``table`` and commit it; return the run id."""
    run_id = run_id or new_run_id()
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(root, table, "data", f"run={run_id}"))
    commit(spark, root, table, run_id, spark.range(1).select(F.current_timestamp().alias("committed_at")))
    return run_id


def commit(spark: SparkSession, root: str, table: str, run_id: str, notes: DataFrame) -> None:
    """Make a written run visible.  ``notes`` are kept with the marker."""
    notes.select(F.lit(run_id).alias("run_id"), "*").coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(root, table, "_commits", f"run={run_id}")
    )


def latest_run(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest committed run, or None before the first.  Any other trouble
    with reading is an error: taking it for an empty store would lose rows."""
    path = os.path.join(root, table, "_commits")
    try:
        commits = spark.read.schema("run_id string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.agg(F.max("run_id")).first()[0]


def read_table(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """Read the newest committed version of ``table``."""
    run_id = latest_run(spark, root, table)
    if run_id is None:
        raise FileNotFoundError(f"no committed version of {table!r} under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = os.path.join(root, table, "data", f"run={run_id}")
    return reader.option("basePath", path).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder (reliable
    checkpoint), so iterative jobs reread it instead of recomputing its
    lineage, and a lost executor only costs a reread.  Uses the session's
    checkpoint folder; sets one under the shared folder only when unset."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "checkpoints"))
    return df.checkpoint(eager=True)
