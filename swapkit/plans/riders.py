"""Rider cohort jobs: first attempt, 30-day return and activity, monthly
cohorts and the pricing-pilot revenue trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, Settings
from swapkit.functions.columns import is_completed, month_start, safe_div
from swapkit.operators import cohorts as H
from swapkit.plans.cleaning import CLEAN_RIDERS_SQL, CLEAN_SWAP_EVENTS_SQL
from swapkit.plans.workspace import Data, Workspace


def cohorts_of(w: Workspace) -> DataFrame:
    days = w.settings.retention_window_days
    latest = w.rider_events.agg(F.max("event_ts_fixed")).scalar()
    base = H.attach_rider_attributes(w.rider_windows, w.riders)
    return base.select(
        "rider_id",
        F.col("first_ts").alias("first_event_ts"),
        F.col("first_outcome").alias("first_swap_outcome"),
        "first_queue_wait_sec",
        "first_station_id",
        "vehicle_class",
        "signup_channel",
        "home_city",
        (F.col("swaps_in_window") > 0).cast("int").alias("returned_within_window"),
        (F.col("first_ts") > latest - F.make_dt_interval(F.lit(days))).alias("is_censored"),
    )


def activity_of(w: Workspace) -> DataFrame:
    base = H.attach_rider_attributes(w.rider_windows, w.riders)
    return base.select(
        "rider_id",
        "first_ts",
        "first_outcome",
        "first_queue_wait_sec",
        F.col("swaps_in_window").alias("swaps_30d"),
        "vehicle_class",
        "signup_channel",
        "home_city",
    )


def retention_cohorts(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Per rider: first attempt, 30-day return flag, attributes, censoring."""
    return cohorts_of(Workspace.of(spark, data_dir, settings))


def retention_activity_30d(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Per rider: completed swaps in the 30 days after the first attempt."""
    return activity_of(Workspace.of(spark, data_dir, settings))


def cohort_return_rate(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Return rate by first outcome plus an 'ALL' row (censored riders kept)."""
    c = cohorts_of(Workspace.of(spark, data_dir, settings))
    return (
        c.rollup("first_swap_outcome")
        .agg(
            F.count(F.lit(1)).alias("n_riders"),
            F.avg("returned_within_window").alias("return_rate"),
            F.grouping("first_swap_outcome").alias("_g"),
        )
        .withColumn(
            "first_swap_outcome",
            F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("first_swap_outcome")),
        )
        .drop("_g")
    )


def monthly_new_riders(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """New riders per month of first attempt and their 30-day return rate."""
    c = cohorts_of(Workspace.of(spark, data_dir, settings))
    return (
        c.groupBy(month_start("first_event_ts").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("new_riders"),
            F.sum("returned_within_window").cast("long").alias("returned"),
            F.count_if(F.col("is_censored")).cast("long").alias("censored_riders"),
        )
        .withColumn("return_rate", safe_div(F.col("returned"), F.col("new_riders")))
        .select("cohort_month", "new_riders", "returned", "return_rate", "censored_riders")
    )


def pilot_swaps_of(w: Workspace) -> DataFrame:
    """Completed non-test swaps of riders known to the cleaned rider table,
    with the rider's home city and vehicle class."""
    return w.service_events.filter(is_completed()).join(
        w.riders.select("rider_id", "home_city", "vehicle_class"), "rider_id", "inner"
    )


def pilot_revenue_trend(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly mean revenue per completed swap, pilot-city riders vs others."""
    w = Workspace.of(spark, data_dir, settings)
    sw = pilot_swaps_of(w)
    return sw.groupBy(
        month_start("event_ts_fixed").alias("month"),
        F.col("home_city").isin(*settings.pilot_cities).alias("is_pilot"),
    ).agg(F.avg("amount_charged_inr").alias("avg_revenue"), F.count(F.lit(1)).alias("n_swaps"))


def monthly_rider_movement(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly active riders split into first-time, retained and returning ones,
    with those lost since the month before."""
    completed = Workspace.of(spark, data_dir, settings).rider_events.filter(is_completed())
    return H.rider_movement(completed)


# ---------------------------------------------------------------- reference SQL

RIDER_EVENTS_SQL = f"""
SELECT * FROM ({CLEAN_SWAP_EVENTS_SQL}) c
WHERE NOT is_test_station AND rider_id IS NOT NULL AND event_ts_fixed IS NOT NULL
"""

RIDER_WINDOWS_SQL = f"""
WITH e AS ({RIDER_EVENTS_SQL}),
f AS (SELECT rider_id, arg_min(event_id, (event_ts_fixed, event_id)) AS first_id FROM e GROUP BY rider_id),
fe AS (SELECT e.rider_id, e.event_ts_fixed AS first_ts, e.event_type AS first_outcome,
              e.queue_wait_sec AS first_queue_wait_sec, e.station_id AS first_station_id
       FROM e JOIN f ON f.first_id = e.event_id),
w AS (SELECT fe.rider_id, count(e.event_id) AS n
      FROM fe LEFT JOIN e ON e.rider_id = fe.rider_id AND e.event_type = 'swap_completed'
           AND e.event_ts_fixed > fe.first_ts AND e.event_ts_fixed <= fe.first_ts + INTERVAL 30 DAY
      GROUP BY fe.rider_id)
SELECT fe.*, w.n AS swaps_in_window, r.vehicle_class, r.signup_channel, r.home_city
FROM fe JOIN w USING (rider_id) LEFT JOIN ({CLEAN_RIDERS_SQL}) r USING (rider_id)
"""

RETENTION_COHORTS_SQL = f"""
SELECT rider_id, first_ts AS first_event_ts, first_outcome AS first_swap_outcome, first_queue_wait_sec,
       first_station_id, vehicle_class, signup_channel, home_city,
       (swaps_in_window > 0)::INTEGER AS returned_within_window,
       first_ts > (SELECT max(event_ts_fixed) FROM ({RIDER_EVENTS_SQL})) - INTERVAL 30 DAY AS is_censored
FROM ({RIDER_WINDOWS_SQL})
"""

RETENTION_ACTIVITY_30D_SQL = f"""
SELECT rider_id, first_ts, first_outcome, first_queue_wait_sec, swaps_in_window AS swaps_30d,
       vehicle_class, signup_channel, home_city
FROM ({RIDER_WINDOWS_SQL})
"""

COHORT_RETURN_RATE_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT first_swap_outcome, count(*) AS n_riders, avg(returned_within_window) AS return_rate FROM c GROUP BY 1
UNION ALL SELECT 'ALL', count(*), avg(returned_within_window) FROM c
"""

MONTHLY_NEW_RIDERS_SQL = f"""
SELECT date_trunc('month', first_event_ts)::DATE AS cohort_month, count(*) AS new_riders,
       sum(returned_within_window) AS returned, sum(returned_within_window)::DOUBLE / count(*) AS return_rate,
       count(*) FILTER (WHERE is_censored) AS censored_riders
FROM ({RETENTION_COHORTS_SQL}) GROUP BY 1
"""

PILOT_REVENUE_TREND_SQL = f"""
SELECT date_trunc('month', c.event_ts_fixed)::DATE AS month, r.home_city IN ('Bengaluru', 'Pune') AS is_pilot,
       avg(c.amount_charged_inr) AS avg_revenue, count(*) AS n_swaps
FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN ({CLEAN_RIDERS_SQL}) r USING (rider_id)
WHERE NOT c.is_test_station AND c.event_type = 'swap_completed'
GROUP BY ALL
"""

MONTHLY_RIDER_MOVEMENT_SQL = f"""
WITH a AS (SELECT DISTINCT rider_id, date_trunc('month', event_ts_fixed)::DATE AS month
           FROM ({RIDER_EVENTS_SQL}) WHERE event_type = 'swap_completed'),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM a),
x AS (SELECT m.month, r.rider_id, first_month,
             EXISTS (SELECT 1 FROM a WHERE a.rider_id = r.rider_id AND a.month = m.month) AS now,
             EXISTS (SELECT 1 FROM a WHERE a.rider_id = r.rider_id AND a.month = m.month - INTERVAL 1 MONTH) AS before
      FROM m, (SELECT rider_id, min(month) AS first_month FROM a GROUP BY rider_id) r)
SELECT month, count(*) FILTER (WHERE now) AS active_riders,
       count(*) FILTER (WHERE now AND month = first_month) AS first_time_riders,
       count(*) FILTER (WHERE now AND before) AS retained_riders,
       count(*) FILTER (WHERE now AND NOT before AND month > first_month) AS returning_riders,
       count(*) FILTER (WHERE before AND NOT now) AS lapsed_riders,
       count(*) FILTER (WHERE now AND before)::DOUBLE / nullif(count(*) FILTER (WHERE before), 0) AS retention_rate
FROM x GROUP BY month
"""
