"""Merge newly received swap events into the stored cleaned event table.

The table holds every distinct event, kept or dropped as a retry, with its
retry decision, in one part per month of the event time.  A retry depends only
on a predecessor at most ``retry_window_sec`` earlier, so a new row can change
its own month and, from the last seconds of a month, the next one.  A merge
reads and rewrites these months only; all other parts keep their files.

Each merge writes its parts to a folder of its own and then commits them with
one small file that names them.  Readers take the newest committed part of each
month: a merge that stops half way changes nothing, and a batch that is merged
again adds nothing.  After any merge the table equals the batch cleaning of all
rows merged so far, whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as dt
import os
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, CleaningRules
from swapkit.operators import clean as C
from swapkit.sources import store
from swapkit.sources.schemas import cleaned_schema

EVENTS_TABLE = "swap_events_decided"
LEDGER_TABLE = "merged_batches"

#: The part of events without a time.
NO_MONTH = "none"


def _part(ts: str | Column = "event_ts_fixed") -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit(NO_MONTH))


def _next_month(part: str, step: int = 1) -> str:
    year, month = map(int, part.split("-"))
    months = year * 12 + month - 1 + step
    return f"{months // 12:04d}-{months % 12 + 1:02d}"


def committed_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest run that wrote each month; a few entries per year of data."""
    if store.latest_run(spark, root, EVENTS_TABLE) is None:
        return {}
    commits = spark.read.schema("run_id string, part string").parquet(os.path.join(root, EVENTS_TABLE, "_commits"))
    return {r["part"]: r["run"] for r in commits.groupBy("part").agg(F.max("run_id").alias("run")).collect()}


def _read_parts(spark: SparkSession, root: str, parts: dict[str, str]) -> DataFrame:
    schema = cleaned_schema("swap_events").add("_is_retry", "boolean")
    paths = [os.path.join(root, EVENTS_TABLE, "data", f"run={run}", f"part={part}") for part, run in sorted(parts.items())]
    events = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return events.select(*C.CLEAN_EVENT_COLUMNS, "_is_retry")


def read_cleaned(spark: SparkSession, root: str, months: list[dt.date] | None = None) -> DataFrame:
    """The cleaned event table as currently stored (retries left out), or only
    the given months of it."""
    parts = committed_parts(spark, root)
    if not parts:
        raise FileNotFoundError(f"no cleaned events under {root}")
    if months is not None:
        wanted = {m.strftime("%Y-%m") for m in months}
        parts = {part: run for part, run in parts.items() if part in wanted}
    return _read_parts(spark, root, parts).filter(~F.col("_is_retry")).select(*C.CLEAN_EVENT_COLUMNS)


def months_changed_since(spark: SparkSession, root: str, run_id: str | None) -> list[dt.date]:
    """Months with a part committed after ``run_id`` (None: all months)."""
    changed = [p for p, run in committed_parts(spark, root).items() if p != NO_MONTH and run > (run_id or "")]
    return [dt.date.fromisoformat(f"{part}-01") for part in sorted(changed)]


def merged_batches(spark: SparkSession, root: str) -> DataFrame | None:
    if store.latest_run(spark, root, LEDGER_TABLE) is None:
        return None
    return spark.read.parquet(os.path.join(root, LEDGER_TABLE, "_commits")).groupBy("batch_id").agg(
        F.min("merged_at").alias("merged_at")
    )


def merge_batch(
    spark: SparkSession,
    root: str,
    raw_batch: DataFrame,
    batch_ids: list[str],
    rules: CleaningRules = DEFAULT.cleaning,
) -> list[str]:
    """Merge raw swap-event rows into the stored table; record ``batch_ids``.
    Returns the rewritten parts, none when the batch held nothing new.  The
    batch is read up to three times, twice for its ids and times only."""
    current = committed_parts(spark, root)
    read = lambda parts: _read_parts(spark, root, {p: current[p] for p in parts if p in current})
    batch = C.with_event_flags(raw_batch.select(*C.RAW_EVENT_COLUMNS), rules).withColumn("_part", _part())
    later = F.col("event_ts_fixed") + F.make_dt_interval(secs=F.lit(rules.retry_window_sec + 1))
    # Only ids are compared here; whole events are shuffled once, by the retry rule.
    fresh = batch.select("event_id", "_part", _part(later).alias("next"))
    if current:
        times = [r["_part"] for r in batch.select("_part").distinct().collect()]
        fresh = fresh.join(read(times).select("event_id"), "event_id", "left_anti")
    reached = fresh.select("_part", "next").distinct().collect()
    # A next month without events has no part to rewrite.
    own = {r["_part"] for r in reached} | {r["next"] for r in reached if r["next"] in current}
    rewritten = sorted(own)
    if rewritten:
        before = {_next_month(p, -1) for p in own if p != NO_MONTH} - own
        ends = F.add_months(F.trunc("event_ts_fixed", "month"), 1).cast("timestamp_ntz")
        in_tail = C.whole_seconds(ends) - C.whole_seconds("event_ts_fixed") <= rules.retry_window_sec
        stored = read(own).unionByName(read(before).filter(in_tail)).drop("_is_retry")
        known = stored.unionByName(batch.filter(F.col("_part").isin(rewritten)).drop("_part"))
        decided = C.mark_retries(known, rules, resent=True).withColumn("part", _part())
        run_id = store.new_run_id()
        decided.filter(F.col("part").isin(rewritten)).write.partitionBy("part").parquet(
            os.path.join(root, EVENTS_TABLE, "data", f"run={run_id}")
        )
        store.commit(spark, root, EVENTS_TABLE, run_id, spark.createDataFrame([(p,) for p in rewritten], "part string"))
    merged = spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
    store.commit(spark, root, LEDGER_TABLE, store.new_run_id(), merged.withColumn("merged_at", F.current_timestamp()))
    return rewritten


def received_dates(raw: DataFrame) -> list[dt.date | None]:
    """Calendar dates of received_ts present in the raw events, None first for
    rows without one."""
    dates = raw.select(F.to_date("received_ts").alias("d")).distinct().orderBy(F.asc_nulls_first("d"))
    return [r["d"] for r in dates.collect()]


def merge_daily_batches(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    dates: list[dt.date | None] | None = None,
    catch_up: bool = True,
    rules: CleaningRules = DEFAULT.cleaning,
    after_merge=None,
) -> list[dt.date | None]:
    """Merge the daily batches (by received date) in date order.

    With ``catch_up`` the listed dates of one calendar month are merged
    together, with the same result, and each is recorded; otherwise each date is
    a merge of its own.  ``after_merge`` is called after every merge.  Returns
    the dates merged."""
    dates = received_dates(raw) if dates is None else list(dates)
    day = F.to_date("received_ts")
    month = lambda d: (d.year, d.month) if d else None
    for batch in [list(g) for _, g in groupby(dates, month)] if catch_up else [[d] for d in dates]:
        known = [d for d in batch if d]
        rows = raw.filter(day.between(min(known), max(known)) & day.isin(known)) if known else raw.filter(day.isNull())
        merge_batch(spark, root, rows, [str(d) for d in batch], rules)
        if after_merge:
            after_merge()
    return dates
