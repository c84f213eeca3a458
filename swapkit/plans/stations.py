"""Station and service jobs: segment ranking, expansion waves, service
quality, map tables and their anomaly and top-n views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, FAILURE_TYPE_RATES, Settings
from swapkit.functions import columns as X
from swapkit.operators import kpis as K
from swapkit.operators import quantiles as Q
from swapkit.operators.asof import nearest_event
from swapkit.operators.openings import net_new_swaps
from swapkit.plans.cleaning import CLEAN_SWAP_EVENTS_SQL
from swapkit.plans.network import NETWORK_EVENTS_SQL
from swapkit.plans.riders import RIDER_EVENTS_SQL
from swapkit.plans.workspace import Data, Workspace


def segmentation_of(w: Workspace) -> DataFrame:
    return K.segment_ranking(
        w.real_stations,
        K.station_activity(w.events),
        K.station_charge_time(w.raw.station_hourly_status),
        K.station_tickets(w.raw.support_tickets),
    )


def station_segmentation(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Failure rate, charge time and complaints per attempt by station segment
    (charger generation x location type x expansion wave)."""
    return segmentation_of(Workspace.of(spark, data_dir))


def top_failure_segments(spark: SparkSession, data_dir: Data, n: int = 10) -> DataFrame:
    """The ``n`` segments with the highest failure rate."""
    seg = segmentation_of(Workspace.of(spark, data_dir))
    order = [F.col("failure_rate").desc_nulls_last(), *[F.col(c).asc() for c in K.SEGMENT_COLS]]
    return K.top_n(seg, n, order).select("rank_no", *seg.columns)


def segment_failure_anomalies(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Segments whose failure rate lies above the upper IQR fence."""
    seg = segmentation_of(Workspace.of(spark, data_dir))
    return K.upper_iqr_outliers(seg, "failure_rate").select(
        *K.SEGMENT_COLS, "n_stations", "failure_rate", "fence"
    )


def expansion_wave_targeting(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Siting difficulty and reached failure / complaint rates per expansion wave."""
    w = Workspace.of(spark, data_dir)
    stations = w.real_stations.filter(F.col("expansion_wave") != "Launch")
    return K.wave_comparison(stations, K.station_activity(w.events), K.station_tickets(w.raw.support_tickets))


def service_kpis_by_station(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Attempts, mean and exact median queue wait and failure-type rates per station."""
    return K.service_kpis(Workspace.of(spark, data_dir).service_events, ["station_id"])


def service_kpis_by_segment(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Service KPIs by hour of day, season and rider vehicle class."""
    w = Workspace.of(spark, data_dir)
    ev = w.service_events.join(w.raw.riders.select("rider_id", "vehicle_class"), "rider_id", "left")
    ev = ev.withColumns(
        {"hour_of_day": F.hour("event_ts_fixed"), "season": X.season("event_ts_fixed")}
    )
    return K.service_kpis(ev, ["hour_of_day", "season", "vehicle_class"])


def failure_types_by_hour_bucket(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rate of each failure type in the four fixed day parts (always four rows)."""
    w = Workspace.of(spark, data_dir)
    ev = w.service_events.withColumn(
        "hour_bucket", X.hour_bucket("event_ts_fixed", X.DAY_PARTS_DISPLAY, X.DAY_PART_REST_DISPLAY)
    )
    rates = ev.groupBy("hour_bucket").agg(*K.failure_type_rates(suffix=""))
    labels = [p[0] for p in X.DAY_PARTS_DISPLAY] + [X.DAY_PART_REST_DISPLAY]
    buckets = spark.createDataFrame(
        [(i + 1, b) for i, b in enumerate(labels)], "bucket_order int, hour_bucket string"
    )
    cols = [stem for _, stem in FAILURE_TYPE_RATES]
    return buckets.join(rates, "hour_bucket", "left").select("bucket_order", "hour_bucket", *cols)


def map_points_of(w: Workspace) -> DataFrame:
    activity = K.station_activity(w.events)
    pts = w.real_stations.select("station_id", "city", "latitude", "longitude").join(
        activity.select("station_id", F.col("attempts").alias("total_attempts"), "failure_rate"),
        "station_id",
        "inner",
    )
    biggest = pts.agg(F.max("total_attempts")).scalar()
    return pts.withColumn("marker_size", F.lit(20.0) + F.lit(300.0) * X.safe_div(F.col("total_attempts"), biggest))


def station_map_points(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Location, attempt volume, failure rate and marker size per station."""
    return map_points_of(Workspace.of(spark, data_dir))


def city_map_labels(spark: SparkSession, data_dir: Data, lat_offset: float = 0.15) -> DataFrame:
    """Label anchor per city: mean longitude, northernmost latitude + offset."""
    pts = map_points_of(Workspace.of(spark, data_dir))
    return pts.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("longitude").alias("label_lon"),
        (F.max("latitude") + F.lit(lat_offset)).alias("label_lat"),
    )


def approx_service_wait_quantiles(spark: SparkSession, data_dir: Data, rel_error: float = 0.005) -> DataFrame:
    """Approximate median and 90th-percentile queue wait per station in one
    bounded-memory pass (Greenwald-Khanna sketches merged across tasks)."""
    ev = Workspace.of(spark, data_dir).service_events
    return Q.approx_group_quantiles(ev, "station_id", "queue_wait_sec", (0.5, 0.9), rel_error).select(
        "station_id",
        "n_waits",
        F.col("q_0").alias("approx_median_wait_sec"),
        F.col("q_1").alias("approx_p90_wait_sec"),
    )


def station_hourly_availability(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Share of telemetry hours with no charged battery per station and day
    part, beside the failure rates for want of a battery and for any other
    reason, to tell supply shortage from other failures."""
    w = Workspace.of(spark, data_dir)
    return K.supply_against_failures(
        w.real_stations,
        K.station_daypart_supply(w.raw.station_hourly_status),
        K.station_daypart_outcomes(w.network_events),
    )


def failed_attempt_recovery(
    spark: SparkSession, data_dir: Data, within_hours: int = 24, settings: Settings = DEFAULT
) -> DataFrame:
    """Whether riders complete a swap within ``within_hours`` of a failed attempt,
    at the same station or another, per station and outcome."""
    attempts = Workspace.of(spark, data_dir, settings).rider_events.select(
        "rider_id", "event_ts_fixed", "event_id", "station_id", "event_type"
    )
    swaps = attempts.filter(X.is_completed()).drop("event_type")
    failed = attempts.filter(X.is_failure()).drop("event_id")
    found = nearest_event(failed, swaps, "rider_id", "event_ts_fixed", within_hours * 3600, later=True)
    same = F.col("nearest.station_id") == F.col("station_id")
    return found.groupBy("station_id", "event_type").agg(
        F.count("*").alias("failed_attempts"),
        F.count_if(same).alias("recovered_same_station"),
        F.count_if(~same).alias("recovered_elsewhere"),
        F.count_if(F.col("nearest").isNull()).alias("lost_attempts"),
        F.avg(X.seconds_between("event_ts_fixed", "nearest.event_ts_fixed") / 60).alias("avg_minutes_to_recovery"),
    )


def station_capacity_queue_effects(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Mean queue wait and abandon rate beside the slot counts of each station and
    day part, with their correlations over the stations of the day part."""
    w = Workspace.of(spark, data_dir, settings)
    return K.capacity_effects(w.service_events, w.raw.stations)


def charger_energy_per_soc_point(spark: SparkSession, data_dir: Data, settings: Settings = DEFAULT) -> DataFrame:
    """Energy to recharge for each point of charge that swaps restored, per
    station and vehicle class, against the station's charger generation."""
    w = Workspace.of(spark, data_dir, settings)
    return K.energy_per_point(w.service_events.filter(X.is_completed()), w.raw.stations, w.raw.riders)


def new_station_net_swaps(
    spark: SparkSession, data_dir: Data, days: int = 90, settings: Settings = DEFAULT
) -> DataFrame:
    """Whether each expansion station brought additional swaps or took them from
    its nearest older neighbour, in the ``days`` after it opened."""
    w = Workspace.of(spark, data_dir, settings)
    return net_new_swaps(w.network_events.filter(X.is_completed()), w.real_stations, days)


# ---------------------------------------------------------------- reference SQL

_STATION_PARTS_SQL = f"""
act AS (SELECT station_id, count(*) AS attempts,
               count(*) FILTER (WHERE event_type <> 'swap_completed') AS failed,
               avg(queue_wait_sec) AS avg_wait
        FROM ({CLEAN_SWAP_EVENTS_SQL}) c GROUP BY station_id),
chg AS (SELECT station_id, avg(avg_charge_minutes) AS charge FROM station_hourly_status GROUP BY station_id),
tk AS (SELECT station_id, count(*) AS tickets FROM support_tickets WHERE station_id IS NOT NULL GROUP BY station_id)
"""

STATION_SEGMENTATION_SQL = f"""
WITH {_STATION_PARTS_SQL}
SELECT charger_generation, location_type, expansion_wave, count(*) AS n_stations,
       sum(failed)::DOUBLE / nullif(sum(attempts), 0) AS failure_rate,
       avg(charge) AS avg_charge_minutes,
       coalesce(sum(tickets), 0)::DOUBLE / nullif(sum(attempts), 0) AS complaint_rate
FROM stations s LEFT JOIN act USING (station_id) LEFT JOIN chg USING (station_id) LEFT JOIN tk USING (station_id)
WHERE NOT starts_with(s.station_id, 'STN-TST')
GROUP BY ALL
"""

TOP_FAILURE_SEGMENTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY failure_rate DESC NULLS LAST, charger_generation, location_type,
        expansion_wave))::INTEGER AS rank_no, *
FROM ({STATION_SEGMENTATION_SQL}) ORDER BY rank_no LIMIT 10
"""

SEGMENT_FAILURE_ANOMALIES_SQL = f"""
WITH s AS ({STATION_SEGMENTATION_SQL}),
q AS (SELECT quantile_cont(failure_rate, 0.25) AS q1, quantile_cont(failure_rate, 0.75) AS q3
      FROM s WHERE failure_rate IS NOT NULL)
SELECT charger_generation, location_type, expansion_wave, n_stations, failure_rate, q3 + 1.5 * (q3 - q1) AS fence
FROM s, q WHERE failure_rate > q3 + 1.5 * (q3 - q1)
"""

EXPANSION_WAVE_TARGETING_SQL = f"""
WITH {_STATION_PARTS_SQL}
SELECT expansion_wave, count(*) AS n_stations,
       avg((competitor_within_1_5km_since IS NOT NULL)::INT) AS pct_contested_site,
       avg((location_type = 'residential')::INT) AS pct_easy_residential_site,
       avg(failed::DOUBLE / nullif(attempts, 0)) AS avg_failure_rate,
       coalesce(sum(tickets), 0)::DOUBLE / nullif(sum(attempts), 0) AS complaint_rate
FROM stations s LEFT JOIN act USING (station_id) LEFT JOIN tk USING (station_id)
WHERE NOT starts_with(s.station_id, 'STN-TST') AND expansion_wave <> 'Launch'
GROUP BY expansion_wave
"""

_SERVICE_MEASURES_SQL = """
count(*) AS total_attempts, avg(queue_wait_sec) AS avg_queue_wait_sec,
median(queue_wait_sec) AS median_queue_wait_sec,
count(*) FILTER (WHERE event_type = 'failed_no_charged_battery')::DOUBLE / count(*) AS failed_no_battery_rate,
count(*) FILTER (WHERE event_type = 'abandoned_queue')::DOUBLE / count(*) AS abandoned_rate,
count(*) FILTER (WHERE event_type = 'cancelled_by_rider')::DOUBLE / count(*) AS cancelled_rate,
count(*) FILTER (WHERE event_type = 'failed_system_error')::DOUBLE / count(*) AS system_error_rate
"""

SERVICE_KPIS_BY_STATION_SQL = f"""
SELECT station_id, {_SERVICE_MEASURES_SQL}
FROM ({CLEAN_SWAP_EVENTS_SQL}) c WHERE NOT is_test_station GROUP BY station_id
"""

SERVICE_KPIS_BY_SEGMENT_SQL = f"""
SELECT hour(event_ts_fixed)::INTEGER AS hour_of_day,
       CASE WHEN month(event_ts_fixed) IN (12, 1, 2) THEN 'winter'
            WHEN month(event_ts_fixed) IN (3, 4, 5) THEN 'summer'
            WHEN month(event_ts_fixed) IN (6, 7, 8, 9) THEN 'monsoon' ELSE 'post_monsoon' END AS season,
       r.vehicle_class, {_SERVICE_MEASURES_SQL}
FROM ({CLEAN_SWAP_EVENTS_SQL}) c LEFT JOIN riders r USING (rider_id)
WHERE NOT is_test_station GROUP BY ALL
"""

FAILURE_TYPES_BY_HOUR_BUCKET_SQL = f"""
WITH e AS (
  SELECT CASE WHEN hour(event_ts_fixed) BETWEEN 6 AND 10 THEN 'Morning peak'
              WHEN hour(event_ts_fixed) BETWEEN 11 AND 16 THEN 'Midday'
              WHEN hour(event_ts_fixed) BETWEEN 17 AND 21 THEN 'Evening peak' ELSE 'Night' END AS hour_bucket,
         event_type
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c WHERE NOT is_test_station),
r AS (SELECT hour_bucket,
        count(*) FILTER (WHERE event_type = 'failed_no_charged_battery')::DOUBLE / count(*) AS failed_no_battery,
        count(*) FILTER (WHERE event_type = 'abandoned_queue')::DOUBLE / count(*) AS abandoned,
        count(*) FILTER (WHERE event_type = 'cancelled_by_rider')::DOUBLE / count(*) AS cancelled,
        count(*) FILTER (WHERE event_type = 'failed_system_error')::DOUBLE / count(*) AS system_error
      FROM e GROUP BY hour_bucket)
SELECT b.bucket_order, b.hour_bucket, failed_no_battery, abandoned, cancelled, system_error
FROM (VALUES (1, 'Morning peak'), (2, 'Midday'), (3, 'Evening peak'), (4, 'Night')) b(bucket_order, hour_bucket)
LEFT JOIN r USING (hour_bucket)
"""

STATION_MAP_POINTS_SQL = f"""
WITH a AS (SELECT station_id, count(*) AS total_attempts,
                  count(*) FILTER (WHERE event_type <> 'swap_completed')::DOUBLE / count(*) AS failure_rate
           FROM ({CLEAN_SWAP_EVENTS_SQL}) c GROUP BY station_id),
p AS (SELECT s.station_id, s.city, s.latitude, s.longitude, a.total_attempts, a.failure_rate
      FROM stations s JOIN a USING (station_id) WHERE NOT starts_with(s.station_id, 'STN-TST'))
SELECT *, 20 + 300.0 * total_attempts / max(total_attempts) OVER () AS marker_size FROM p
"""

CITY_MAP_LABELS_SQL = f"""
SELECT city, count(*) AS n_stations, avg(longitude) AS label_lon, max(latitude) + 0.15 AS label_lat
FROM ({STATION_MAP_POINTS_SQL}) GROUP BY city
"""

_DAY_PART_SQL = """CASE WHEN hour({ts}) BETWEEN 6 AND 10 THEN 'morning_peak'
     WHEN hour({ts}) BETWEEN 11 AND 16 THEN 'midday'
     WHEN hour({ts}) BETWEEN 17 AND 21 THEN 'evening_peak' ELSE 'night' END"""

STATION_HOURLY_AVAILABILITY_SQL = f"""
WITH sup AS (
  SELECT station_id, {_DAY_PART_SQL.format(ts="status_hour")} AS hour_bucket, count(*) AS telemetry_hours,
         count(charged_batteries_available) AS counted_hours,
         count(*) FILTER (WHERE charged_batteries_available = 0) AS stockout_hours,
         avg(charged_batteries_available) AS avg_charged_available
  FROM station_hourly_status GROUP BY ALL),
ev AS (
  SELECT station_id, {_DAY_PART_SQL.format(ts="event_ts_fixed")} AS hour_bucket, count(*) AS attempts,
         count(*) FILTER (WHERE event_type = 'failed_no_charged_battery') AS no_battery_failures,
         count(*) FILTER (WHERE event_type NOT IN ('swap_completed', 'failed_no_charged_battery')) AS other_failures
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c WHERE NOT is_test_station AND event_ts_fixed IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(sup.station_id, ev.station_id) AS station_id, coalesce(sup.hour_bucket, ev.hour_bucket) AS hour_bucket,
         coalesce(telemetry_hours, 0) AS telemetry_hours, coalesce(counted_hours, 0) AS counted_hours,
         coalesce(stockout_hours, 0) AS stockout_hours, avg_charged_available,
         coalesce(attempts, 0) AS attempts, coalesce(no_battery_failures, 0) AS no_battery_failures,
         coalesce(other_failures, 0) AS other_failures
  FROM sup FULL JOIN ev ON sup.station_id = ev.station_id AND sup.hour_bucket = ev.hour_bucket)
SELECT j.station_id, s.city, hour_bucket, telemetry_hours, counted_hours, stockout_hours,
       stockout_hours::DOUBLE / nullif(counted_hours, 0) AS stockout_share, avg_charged_available,
       attempts, no_battery_failures, other_failures,
       no_battery_failures::DOUBLE / nullif(attempts, 0) AS no_battery_failure_rate,
       other_failures::DOUBLE / nullif(attempts, 0) AS other_failure_rate
FROM j JOIN stations s ON s.station_id = j.station_id
WHERE NOT starts_with(s.station_id, 'STN-TST')
"""

FAILED_ATTEMPT_RECOVERY_SQL = f"""
WITH a AS ({RIDER_EVENTS_SQL}),
r AS (SELECT f.event_id, f.station_id, f.event_type, f.event_ts_fixed,
             arg_min(s, (s.event_ts_fixed, s.event_id)) AS s
      FROM a f LEFT JOIN a s ON s.rider_id = f.rider_id AND s.event_type = 'swap_completed'
        AND s.event_ts_fixed > f.event_ts_fixed AND s.event_ts_fixed <= f.event_ts_fixed + INTERVAL 24 HOUR
      WHERE f.event_type <> 'swap_completed' GROUP BY ALL)
SELECT station_id, event_type, count(*) AS failed_attempts,
       count(*) FILTER (WHERE s.station_id = station_id) AS recovered_same_station,
       count(*) FILTER (WHERE s.station_id <> station_id) AS recovered_elsewhere,
       count(*) FILTER (WHERE s.event_id IS NULL) AS lost_attempts,
       avg(epoch_us(s.event_ts_fixed) - epoch_us(event_ts_fixed)) / 6e7 AS avg_minutes_to_recovery
FROM r GROUP BY ALL
"""

STATION_CAPACITY_QUEUE_EFFECTS_SQL = f"""
WITH e AS (
  SELECT station_id, slots_2w, slots_3w, event_type, queue_wait_sec,
         CASE WHEN hour(event_ts_fixed) BETWEEN 6 AND 10 THEN 'Morning peak'
              WHEN hour(event_ts_fixed) BETWEEN 11 AND 16 THEN 'Midday'
              WHEN hour(event_ts_fixed) BETWEEN 17 AND 21 THEN 'Evening peak' ELSE 'Night' END AS hour_bucket
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN stations USING (station_id) WHERE NOT is_test_station),
g AS (SELECT station_id, hour_bucket, slots_2w, slots_3w, count(*) AS attempts, avg(queue_wait_sec) AS wait,
             count(*) FILTER (WHERE event_type = 'abandoned_queue')::DOUBLE / count(*) AS gone
      FROM e GROUP BY ALL),
r AS (SELECT hour_bucket,
             CASE WHEN count(DISTINCT slots_2w) FILTER (WHERE wait IS NOT NULL) > 1 AND count(DISTINCT wait) > 1
                  THEN corr(wait, slots_2w) END AS wait_r_slots_2w,
             CASE WHEN count(DISTINCT slots_3w) FILTER (WHERE wait IS NOT NULL) > 1 AND count(DISTINCT wait) > 1
                  THEN corr(wait, slots_3w) END AS wait_r_slots_3w,
             CASE WHEN count(DISTINCT slots_2w) > 1 AND count(DISTINCT gone) > 1 THEN corr(gone, slots_2w) END
               AS abandoned_r_slots_2w,
             CASE WHEN count(DISTINCT slots_3w) > 1 AND count(DISTINCT gone) > 1 THEN corr(gone, slots_3w) END
               AS abandoned_r_slots_3w
      FROM g GROUP BY 1)
SELECT g.* EXCLUDE (wait, gone), wait AS avg_queue_wait_sec, gone AS abandoned_rate, r.* EXCLUDE (hour_bucket)
FROM g JOIN r USING (hour_bucket)
"""

CHARGER_ENERGY_PER_SOC_POINT_SQL = f"""
WITH e AS (
  SELECT station_id, r.vehicle_class, s.charger_generation, energy_to_recharge_kwh AS kwh,
         soc_out_pct - soc_in_pct AS points, coalesce(kwh IS NOT NULL AND points > 0, false) AS ok
  FROM ({CLEAN_SWAP_EVENTS_SQL}) c JOIN stations s USING (station_id) LEFT JOIN riders r USING (rider_id)
  WHERE NOT is_test_station AND event_type = 'swap_completed'),
g AS (SELECT charger_generation, vehicle_class, sum(kwh) / sum(points) AS generation_kwh_per_soc_point
      FROM e WHERE ok GROUP BY ALL),
s AS (SELECT station_id, vehicle_class, charger_generation, count(*) FILTER (WHERE ok) AS n_swaps,
             count(*) FILTER (WHERE NOT ok) AS n_unusable,
             sum(kwh) FILTER (WHERE ok) / sum(points) FILTER (WHERE ok) AS kwh_per_soc_point
      FROM e GROUP BY ALL)
SELECT s.*, generation_kwh_per_soc_point,
       kwh_per_soc_point / nullif(generation_kwh_per_soc_point, 0) AS ratio_to_generation
FROM s LEFT JOIN g ON g.charger_generation = s.charger_generation
  AND g.vehicle_class IS NOT DISTINCT FROM s.vehicle_class
"""

NEW_STATION_NET_SWAPS_SQL = f"""
WITH s AS (SELECT *, radians(latitude) AS la, radians(longitude) AS lo FROM stations
           WHERE NOT starts_with(station_id, 'STN-TST')),
w AS (SELECT station_id, event_ts_fixed AS ts FROM ({NETWORK_EVENTS_SQL}) WHERE event_type = 'swap_completed'),
p AS (SELECT n.station_id, n.commissioned_date AS opened, o.station_id AS older,
             2 * 6371 * asin(sqrt(least(1, sin((o.la - n.la) / 2) ** 2
               + cos(o.la) * cos(n.la) * sin((o.lo - n.lo) / 2) ** 2))) AS km
      FROM s n JOIN s o ON o.city = n.city AND o.commissioned_date <= n.commissioned_date - INTERVAL 90 DAY
      WHERE n.expansion_wave <> 'Launch'),
b AS (SELECT station_id, opened, arg_min(older, (km, older)) FILTER (WHERE km IS NOT NULL) AS neighbour_id,
             min(km) AS distance_km FROM p GROUP BY ALL),
c AS (SELECT p.station_id, p.older, count(ts) FILTER (WHERE ts < p.opened) AS n_before,
             count(ts) FILTER (WHERE ts >= p.opened) AS n_after
      FROM p LEFT JOIN w ON w.station_id = p.older AND ts >= p.opened - INTERVAL 90 DAY AND ts < p.opened + INTERVAL 90 DAY
      GROUP BY ALL),
g AS (SELECT b.station_id, b.neighbour_id, b.distance_km,
             sum(n_before) FILTER (WHERE older = neighbour_id)::BIGINT AS neighbour_before,
             sum(n_after) FILTER (WHERE older = neighbour_id)::BIGINT AS neighbour_after,
             sum(n_after) FILTER (WHERE older <> neighbour_id)::DOUBLE
               / nullif(sum(n_before) FILTER (WHERE older <> neighbour_id), 0) AS city_growth
      FROM b JOIN c USING (station_id) WHERE neighbour_id IS NOT NULL GROUP BY ALL),
o AS (SELECT n.station_id, count(ts) AS new_swaps
      FROM s n LEFT JOIN w ON w.station_id = n.station_id AND ts >= commissioned_date
        AND ts < commissioned_date + INTERVAL 90 DAY
      WHERE expansion_wave <> 'Launch' GROUP BY ALL)
SELECT o.*, g.* EXCLUDE (station_id), neighbour_before * city_growth - neighbour_after AS taken_swaps,
       new_swaps - (neighbour_before * city_growth - neighbour_after) AS net_swaps
FROM o LEFT JOIN g USING (station_id)
"""
