"""Jobs that keep the cleaned events and monthly tables current as new
device messages arrive: daily batch merges and a streaming form.

Each call works in its own folder under the cluster's shared folder (or
``store_root``), so runs over different inputs never mix state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from swapkit.config import DEFAULT, Settings
from swapkit.plans.cleaning import CLEAN_SWAP_EVENTS_SQL as MERGED_EVENTS_SQL
from swapkit.plans.network import NETWORK_KPIS_MONTHLY_SQL as REFRESHED_SCORECARD_SQL
from swapkit.sources import store
from swapkit.sources.tables import Tables
from swapkit.streaming import merge as M
from swapkit.streaming import monthly as MO
from swapkit.streaming import shortages as SH
from swapkit.streaming.stream import run_clean_stream


def _job_root(spark: SparkSession, job: str, store_root: str | None) -> str:
    if store_root:
        return store_root
    return os.path.join(store.shared_dir(spark), "swapkit_jobs", job, store.new_run_id())


def incremental_swap_events_merge(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                  settings: Settings = DEFAULT) -> DataFrame:
    """Merge daily batches of received swap events into the cleaned table
    (idempotent per batch); returns the cleaned table after all batches."""
    root = _job_root(spark, "incremental_merge", store_root)
    raw = Tables(spark, data_dir).swap_events
    M.merge_daily_batches(spark, raw, root, rules=settings.cleaning)
    return M.read_cleaned(spark, root)


def incremental_monthly_kpis_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                     settings: Settings = DEFAULT) -> DataFrame:
    """After each daily merge, rebuild only the scorecard months that the
    batch touched; returns the stored scorecard after all batches."""
    root = _job_root(spark, "incremental_kpis", store_root)
    tables = Tables(spark, data_dir)

    refresh = lambda: MO.refresh_scorecard(spark, root, tables.stations, tables.batteries)
    M.merge_daily_batches(spark, tables.swap_events, root, rules=settings.cleaning, after_merge=refresh)
    return MO.read_month_table(spark, root, MO.SCORECARD_TABLE)


def streaming_clean_swap_events(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                settings: Settings = DEFAULT) -> DataFrame:
    """Clean swap events as a stream (checkpointed, restartable); returns the
    stored cleaned table once everything available has been consumed."""
    root = _job_root(spark, "stream_clean", store_root)
    source = Tables(spark, data_dir).path("swap_events")
    checkpoint = os.path.join(root, "_stream_checkpoint")
    run_clean_stream(spark, source, root, checkpoint, rules=settings.cleaning)
    # A second run resumes from the checkpoint and finds nothing new.
    run_clean_stream(spark, source, root, checkpoint, rules=settings.cleaning)
    return M.read_cleaned(spark, root)


def streaming_monthly_network_counts(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                     allowed_lateness_days: int = 60, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly attempt / completion / failure / revenue counts kept current
    from the event stream; rows later than the allowed lateness are counted
    in late_dropped.  Late rows update their month in place."""
    root = _job_root(spark, "stream_counts", store_root)
    source = Tables(spark, data_dir).path("swap_events")

    refresh = lambda: MO.refresh_counts(spark, root, allowed_lateness_days)
    run_clean_stream(spark, source, root, os.path.join(root, "_stream_checkpoint"), after_merge=refresh,
                     rules=settings.cleaning)
    return MO.read_month_table(spark, root, MO.COUNTS_TABLE).select(
        "month", "total_attempts", "completed_swaps", "failed_attempts", "revenue_inr", "late_dropped"
    )


def streaming_station_shortages(spark: SparkSession, data_dir: str, store_root: str | None = None,
                                settings: Settings = DEFAULT) -> DataFrame:
    """Times each station had no charged battery to hand out, per vehicle class,
    kept current from the event stream; late rows correct what is listed."""
    root = _job_root(spark, "stream_shortages", store_root)
    tables = Tables(spark, data_dir)

    refresh = lambda: SH.refresh_gaps(spark, root, tables.riders)
    run_clean_stream(spark, tables.path("swap_events"), root, os.path.join(root, "_stream_checkpoint"),
                     after_merge=refresh, rules=settings.cleaning)
    return SH.read_shortages(spark, root)


# ---------------------------------------------------------------- reference SQL
# The continuous jobs must end where the batch jobs are.

STREAMED_MONTHLY_COUNTS_SQL = f"""
WITH e AS (
  SELECT *, date_trunc('month', event_ts_fixed)::DATE AS month,
         coalesce(received_ts > event_ts_fixed + INTERVAL 60 DAY, false) AS late
  FROM ({MERGED_EVENTS_SQL}) c WHERE NOT is_test_station AND event_ts_fixed IS NOT NULL)
SELECT month, count(*) FILTER (WHERE NOT late) AS total_attempts,
       count(*) FILTER (WHERE NOT late AND event_type = 'swap_completed') AS completed_swaps,
       count(*) FILTER (WHERE NOT late AND event_type <> 'swap_completed') AS failed_attempts,
       coalesce(sum(amount_charged_inr) FILTER (WHERE NOT late AND event_type = 'swap_completed'), 0) AS revenue_inr,
       count(*) FILTER (WHERE late) AS late_dropped
FROM e GROUP BY month
"""

STATION_SHORTAGES_SQL = f"""
WITH e AS (
  SELECT station_id, vehicle_class, rider_id, event_id, event_ts_fixed AS ts, event_type = 'swap_completed' AS done
  FROM ({MERGED_EVENTS_SQL}) c JOIN riders USING (rider_id)
  WHERE NOT is_test_station AND event_ts_fixed IS NOT NULL
    AND event_type IN ('swap_completed', 'failed_no_charged_battery')),
g AS (SELECT *, count(*) FILTER (WHERE done) OVER w AS gap, min(ts) FILTER (WHERE done) OVER n AS next_swap
      FROM e
      WINDOW w AS (PARTITION BY station_id, vehicle_class ORDER BY ts, event_id),
             n AS (PARTITION BY station_id, vehicle_class ORDER BY ts, event_id
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, vehicle_class, arg_min(event_id, (ts, event_id)) AS first_event_id, min(ts) AS started_at,
       any_value(next_swap) AS ended_at, count(*) AS failed_attempts, count(DISTINCT rider_id) AS riders_affected
FROM g WHERE NOT done GROUP BY station_id, vehicle_class, gap
"""
