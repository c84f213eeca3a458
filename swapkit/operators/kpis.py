"""Network, station, service and asset KPI operators.

All are declarative aggregations: Catalyst prunes columns and pushes filters
into the scan, and each ``groupBy`` runs a partial (map-side) aggregate before
its shuffle, so a hot station or rider only ever ships one partial row per
task.  Per-station inputs are aggregated first and joined at station level
(pre-aggregate before join), because Catalyst does not push aggregates below
joins on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapkit.config import FAILURE_TYPE_RATES
from swapkit.operators.clean import whole_seconds
from swapkit.operators.economics import margin_rollup
from swapkit.functions.columns import (
    DAY_PART_REST_DISPLAY,
    DAY_PARTS_DISPLAY,
    band,
    count_if,
    is_completed,
    hour_bucket,
    is_failure,
    month_start,
    safe_div,
)


# ------------------------------------------------------------------ scopes


def non_test(events: DataFrame) -> DataFrame:
    """Cleaned events outside test stations (the flag is set by cleaning)."""
    return events.filter(~F.col("is_test_station"))


def timed(events: DataFrame) -> DataFrame:
    """Events with a known (repaired) time, plus their month."""
    return events.filter(F.col("event_ts_fixed").isNotNull()).withColumn(
        "month", month_start("event_ts_fixed")
    )


# ------------------------------------------------------------------ network


def monthly_counts(events: DataFrame) -> DataFrame:
    """Attempts, completed, failed, rates and revenue per month."""
    return (
        events.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_attempts"),
            count_if(is_completed()).alias("completed_swaps"),
            F.coalesce(
                F.sum(F.when(is_completed(), F.col("amount_charged_inr"))), F.lit(0.0)
            ).alias("revenue_inr"),
        )
        .withColumns(
            {
                "failed_attempts": F.col("total_attempts") - F.col("completed_swaps"),
                "completion_rate": safe_div(F.col("completed_swaps"), F.col("total_attempts")),
            }
        )
        .withColumn("failure_rate", safe_div(F.col("failed_attempts"), F.col("total_attempts")))
    )


NETWORK_KPI_COLUMNS = (
    "month",
    "completed_swaps",
    "failed_attempts",
    "total_attempts",
    "completion_rate",
    "failure_rate",
    "revenue_inr",
    "avg_contribution_margin_per_swap",
)


def network_kpis(events: DataFrame, margins: DataFrame) -> DataFrame:
    """Monthly scorecard: counts of ``events`` joined to the mean margin of
    ``margins`` (row-level unit margins; months without one drop out)."""
    avg_margin = margins.groupBy("month").agg(
        F.avg("contribution_margin_inr").alias("avg_contribution_margin_per_swap")
    )
    return monthly_counts(events).join(avg_margin, "month", "inner").select(*NETWORK_KPI_COLUMNS)


def network_scorecard(events: DataFrame, stations: DataFrame, batteries: DataFrame) -> DataFrame:
    """Monthly scorecard with one pass over the events: the margin part is a
    (station, month) roll-up (see ``economics.margin_rollup``), joined at
    month level to the monthly counts; months without a completed swap at a
    known station drop out."""
    margins = margin_rollup(events, stations, batteries, ["month"]).filter(F.col("_n_completed_known") > 0)
    return monthly_counts(events).join(
        margins.select("month", F.col("avg_margin").alias("avg_contribution_margin_per_swap")), "month", "inner"
    ).select(*NETWORK_KPI_COLUMNS)


def indexed_series(kpis: DataFrame, metrics=("completed_swaps", "revenue_inr", "failure_rate")) -> DataFrame:
    """Each metric divided by its value in the earliest month, times 100.

    The base comes from a one-row scalar subquery, so the monthly table is
    never funnelled through a single-partition window.
    """
    out = kpis
    for m in metrics:
        base = kpis.agg(F.min_by(F.col(m), F.col("month"))).scalar()
        out = out.withColumn(
            f"{m}_idx", safe_div(F.col(m), F.nullif(base.cast("double"), F.lit(0.0))) * F.lit(100.0)
        )
    return out


# ------------------------------------------------------------------ service


def failure_type_rates(prefix: str = "", suffix: str = "_rate") -> list[Column]:
    return [
        safe_div(count_if(F.col("event_type") == etype), F.count(F.lit(1))).alias(f"{prefix}{stem}{suffix}")
        for etype, stem in FAILURE_TYPE_RATES
    ]


def service_kpis(events: DataFrame, group_cols, exact_median: bool = True) -> DataFrame:
    """Attempts, queue-wait mean and median, and the rate of each failure type
    per group.  The exact median buffers a group's waits; pass
    ``exact_median=False`` for the bounded-memory approximate percentile."""
    median = (
        F.median("queue_wait_sec")
        if exact_median
        else F.percentile_approx("queue_wait_sec", F.lit(0.5), F.lit(10000)).cast("double")
    )
    return events.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.avg("queue_wait_sec").alias("avg_queue_wait_sec"),
        median.alias("median_queue_wait_sec"),
        *failure_type_rates(),
    )


# ------------------------------------------------------------------ stations


def station_activity(events: DataFrame) -> DataFrame:
    """Per station: attempts, failures, failure rate and mean queue wait."""
    return events.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(is_failure()).alias("failed"),
        F.avg("queue_wait_sec").alias("avg_queue_wait_sec"),
    ).withColumn("failure_rate", safe_div(F.col("failed"), F.col("attempts")))


def station_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("tickets")
    )


def station_charge_time(status: DataFrame) -> DataFrame:
    return status.groupBy("station_id").agg(F.avg("avg_charge_minutes").alias("station_charge_minutes"))


SEGMENT_COLS = ("charger_generation", "location_type", "expansion_wave")


def segment_ranking(stations: DataFrame, activity: DataFrame, charge: DataFrame, tickets: DataFrame) -> DataFrame:
    """Failure rate (ratio of sums), mean of station charge times and
    complaints per attempt for each station segment."""
    per_station = (
        stations.select("station_id", *SEGMENT_COLS)
        .join(activity.select("station_id", "attempts", "failed"), "station_id", "left")
        .join(charge, "station_id", "left")
        .join(tickets, "station_id", "left")
    )
    return per_station.groupBy(*SEGMENT_COLS).agg(
        F.count(F.lit(1)).alias("n_stations"),
        safe_div(F.sum("failed"), F.sum("attempts")).alias("failure_rate"),
        F.avg("station_charge_minutes").alias("avg_charge_minutes"),
        safe_div(F.coalesce(F.sum("tickets"), F.lit(0)), F.sum("attempts")).alias("complaint_rate"),
    )


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank_no") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` plans as TakeOrderedAndProject: each task keeps
    its own top n and only those reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def upper_iqr_outliers(df: DataFrame, value_col: str) -> DataFrame:
    """Rows whose value lies strictly above Q3 + 1.5 IQR of the non-NULL values
    (linear interpolation between order statistics), with the fence."""
    q = df.filter(F.col(value_col).isNotNull()).agg(
        F.percentile(F.col(value_col), F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    fence = q.select(
        (F.col("q")[1] + F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("fence")
    ).scalar()
    return df.withColumn("fence", fence).filter(F.col(value_col) > F.col("fence"))


def wave_comparison(stations: DataFrame, activity: DataFrame, tickets: DataFrame) -> DataFrame:
    per_station = (
        stations.select("station_id", "expansion_wave", "competitor_within_1_5km_since", "location_type")
        .join(activity.select("station_id", "attempts", "failure_rate"), "station_id", "left")
        .join(tickets, "station_id", "left")
    )
    return per_station.groupBy("expansion_wave").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg(F.col("competitor_within_1_5km_since").isNotNull().cast("double")).alias("pct_contested_site"),
        F.avg(F.coalesce(F.col("location_type") == "residential", F.lit(False)).cast("double")).alias(
            "pct_easy_residential_site"
        ),
        F.avg("failure_rate").alias("avg_failure_rate"),
        safe_div(F.coalesce(F.sum("tickets"), F.lit(0)), F.sum("attempts")).alias("complaint_rate"),
    )


# ------------------------------------------------------------------ assets


def degradation_by_lot(batteries: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean daily health loss per (supplier, lot) and its ratio to the median
    of the other lots."""
    days = F.datediff(F.coalesce(F.col("retired_date"), F.lit(as_of)), F.col("manufacture_date"))
    rate = safe_div(F.col("initial_soh_pct") - F.col("current_soh_pct"), F.nullif(days, F.lit(0)))
    lots = (
        batteries.withColumn("_rate", rate)
        .groupBy("supplier", "manufacturing_lot")
        .agg(
            F.count(F.lit(1)).alias("n_batteries"),
            F.avg("initial_soh_pct").alias("avg_initial_soh"),
            F.avg("current_soh_pct").alias("avg_current_soh"),
            F.avg("_rate").alias("avg_degradation_rate_per_day"),
        )
    )
    return lots.withColumn(
        "ratio_to_peer_median",
        safe_div(
            F.col("avg_degradation_rate_per_day"),
            F.nullif(median_of_others(lots, "avg_degradation_rate_per_day"), F.lit(0.0)),
        ),
    )


def median_of_others(df: DataFrame, value_col: str) -> Column:
    """Median of ``value_col`` over all other rows, for each row.

    With the non-NULL values sorted as v_1..v_n and this row's value at
    position k, removing it shifts later values down by one, so the median of
    the remaining n-1 values is read from the sorted list with an index
    correction.  The sorted list holds one value per group of the input
    (lots here), and is collected once into a scalar subquery.
    """
    sorted_vals = df.filter(F.col(value_col).isNotNull()).agg(
        F.sort_array(F.collect_list(F.col(value_col))).alias("v")
    ).scalar()
    n = F.size(sorted_vals)
    x = F.col(value_col)
    # 1-based position of this row's value among equals (first occurrence).
    k = F.array_position(sorted_vals, x)
    m = F.when(x.isNull(), n).otherwise(n - 1)  # size of the "others" list

    def others_at(i: Column) -> Column:  # i is 1-based within the others list
        j = F.when(x.isNull() | (i < k), i).otherwise(i + 1)
        return F.element_at(sorted_vals, j.cast("int"))

    lo = others_at(F.floor((m + 1) / 2))
    hi = others_at(F.ceil((m + 1) / 2))
    return F.when(m > 0, (lo + hi) / 2)


# ------------------------------------------------------------------ supply and context

NO_BATTERY = "failed_no_charged_battery"


def station_daypart_supply(status: DataFrame) -> DataFrame:
    """Per station and day part of the hourly telemetry: snapshot hours, hours
    with a battery count, hours with no charged battery and the mean count."""
    avail = F.col("charged_batteries_available")
    return status.groupBy("station_id", hour_bucket("status_hour").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("telemetry_hours"),
        F.count(avail).alias("counted_hours"),
        count_if(avail == 0).alias("stockout_hours"),
        F.avg(avail).alias("avg_charged_available"),
    )


def station_daypart_outcomes(events: DataFrame) -> DataFrame:
    """Per station and day part of the (timed) events: attempts, failures for
    want of a charged battery and all other failures."""
    no_battery = F.col("event_type") == NO_BATTERY
    return events.groupBy("station_id", hour_bucket("event_ts_fixed").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(no_battery).alias("no_battery_failures"),
        count_if(is_failure() & ~no_battery).alias("other_failures"),
    )


def supply_against_failures(stations: DataFrame, supply: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stock-out share of telemetry hours beside the failure rates of the same
    station and day part.  Both inputs are already one row per station and day
    part, so the outer join runs on small tables; a side that is missing
    counts as zero hours or attempts."""
    keys = ["station_id", "hour_bucket"]
    counts = ("telemetry_hours", "counted_hours", "stockout_hours", "attempts",
              "no_battery_failures", "other_failures")
    joined = supply.join(outcomes, keys, "full").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts}
    )
    return (
        stations.select("station_id", "city")
        .join(joined, "station_id", "inner")
        .withColumns({
            "stockout_share": safe_div(F.col("stockout_hours"), F.col("counted_hours")),
            "no_battery_failure_rate": safe_div(F.col("no_battery_failures"), F.col("attempts")),
            "other_failure_rate": safe_div(F.col("other_failures"), F.col("attempts")),
        })
        .select("station_id", "city", "hour_bucket", "telemetry_hours", "counted_hours", "stockout_hours",
                "stockout_share", "avg_charged_available", "attempts", "no_battery_failures",
                "other_failures", "no_battery_failure_rate", "other_failure_rate")
    )


def city_day_outcomes(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Attempts, failures and queue-wait sums per city and day.

    Events are first reduced to one row per station and day (partial
    aggregation absorbs a hot station), and only that table meets the
    station dimension, so the big side never shuffles on the join key."""
    per_station_day = events.groupBy("station_id", F.to_date("event_ts_fixed").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(is_failure()).alias("failed"),
        count_if(F.col("event_type") == NO_BATTERY).alias("no_battery"),
        count_if(F.col("event_type") == "abandoned_queue").alias("abandoned"),
        F.sum("queue_wait_sec").alias("wait_sum"),
        F.count("queue_wait_sec").alias("wait_n"),
    )
    sums = ("attempts", "failed", "no_battery", "abandoned", "wait_sum", "wait_n")
    return (
        per_station_day.join(stations.select("station_id", "city"), "station_id", "left")
        .groupBy("city", "day")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )


def context_effects(outcomes: DataFrame, days: DataFrame, rain_bands, temp_bands) -> DataFrame:
    """Failure and queue-wait rates by rainfall band, temperature band and
    holiday, plus an ``all`` baseline row, over the city-days with attempts.

    Each city-day is tagged once per factor (unpivot), so all factors come
    out of a single aggregation; city-days without context fall in
    ``unknown``."""
    d = outcomes.join(
        days.withColumnRenamed("context_date", "day"), ["city", "day"], "left"
    )
    holiday = (
        F.when(F.col("is_public_holiday"), "holiday")
        .when(~F.col("is_public_holiday"), "working_day")
        .otherwise("unknown")
    )
    tags = F.array(
        F.struct(F.lit("all").alias("factor"), F.lit("all").alias("level")),
        F.struct(F.lit("rainfall").alias("factor"), band("rainfall_mm", rain_bands).alias("level")),
        F.struct(F.lit("temperature").alias("factor"), band("avg_temp_c", temp_bands).alias("level")),
        F.struct(F.lit("holiday").alias("factor"), holiday.alias("level")),
    )
    tagged = d.select("*", F.inline(tags))
    agg = tagged.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("city_days"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("failed").alias("_failed"),
        F.sum("no_battery").alias("_no_battery"),
        F.sum("abandoned").alias("_abandoned"),
        F.sum("wait_sum").alias("_wait_sum"),
        F.sum("wait_n").alias("_wait_n"),
    )
    return agg.select(
        "factor",
        "level",
        "city_days",
        "attempts",
        safe_div(F.col("_failed"), F.col("attempts")).alias("failure_rate"),
        safe_div(F.col("_no_battery"), F.col("attempts")).alias("no_battery_rate"),
        safe_div(F.col("_abandoned"), F.col("attempts")).alias("abandoned_queue_rate"),
        safe_div(F.col("_wait_sum"), F.col("_wait_n")).alias("avg_queue_wait_sec"),
    )


# ------------------------------------------------------------------ pack health from swaps


def pack_health_readings(events: DataFrame, pct_max: float = 100.0) -> DataFrame:
    """(battery_id, day, soh) readings of completed swaps: the health of the
    pack handed out and of the pack handed back, on a zone-free day axis.
    Readings outside 0..``pct_max`` or without a pack id are left out."""
    day = whole_seconds("event_ts_fixed") / 86400.0
    both = F.array(
        F.struct(F.col("battery_out_id").alias("battery_id"), day.alias("day"), F.col("soh_out_pct").alias("soh")),
        F.struct(F.col("battery_in_id").alias("battery_id"), day.alias("day"), F.col("soh_in_pct").alias("soh")),
    )
    return events.filter(is_completed()).select(F.inline(both)).filter(
        F.col("battery_id").isNotNull() & F.col("soh").between(0.0, pct_max)
    )


def pack_health_trend(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Per pack: least-squares health slope over time and the loss per swap.

    The slope is a grouped ``regr_slope`` (moment sums, partial aggregation),
    so a pack with a huge share of readings still ships one partial row per
    task.  Loss per swap spreads the fitted loss over the reading span across
    the swap steps between the first and last reading.  Packs with fewer than
    ``min_readings`` readings or a zero time span have no trend."""
    per = readings.groupBy("battery_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        (F.max("day") - F.min("day")).alias("span_days"),
        F.regr_slope("soh", "day").alias("_slope"),
    )
    return per.filter(
        (F.col("n_readings") >= min_readings) & (F.col("span_days") > 0) & F.col("_slope").isNotNull()
    ).select(
        "battery_id",
        "n_readings",
        "span_days",
        (-F.col("_slope")).alias("loss_per_day"),
        (-F.col("_slope") * F.col("span_days") / (F.col("n_readings") - 1)).alias("loss_per_swap"),
    )


def health_loss_by_supplier(trend: DataFrame, batteries: DataFrame) -> DataFrame:
    """Mean per-pack health loss per day and per 100 swaps by supplier (packs
    missing from the battery table form a NULL supplier group)."""
    return (
        trend.join(batteries.select("battery_id", "supplier"), "battery_id", "left")
        .groupBy("supplier")
        .agg(
            F.count(F.lit(1)).alias("n_batteries"),
            F.sum("n_readings").alias("n_readings"),
            F.avg("loss_per_day").alias("avg_soh_loss_per_day"),
            (F.avg("loss_per_swap") * 100.0).alias("avg_soh_loss_per_100_swaps"),
        )
    )


# ------------------------------------------------------------------ equipment


def _varying_corr(y: str, x: str) -> Column:
    """Pearson correlation over rows with both values; NULL if one is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    varies = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    return F.when(varies[0] & varies[1], F.corr(F.col(y).cast("double"), F.col(x).cast("double")))


def capacity_effects(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Queue wait and abandon rate per station and day part beside the station's
    slots, and their correlations over all stations of the day part."""
    per_station = events.groupBy("station_id", hour_bucket("event_ts_fixed", DAY_PARTS_DISPLAY, DAY_PART_REST_DISPLAY).alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("queue_wait_sec").alias("avg_queue_wait_sec"),
        safe_div(count_if(F.col("event_type") == "abandoned_queue"), F.count(F.lit(1))).alias("abandoned_rate"),
    )
    slots = ("slots_2w", "slots_3w")
    rows = per_station.join(stations.select("station_id", *slots), "station_id")
    measures = (("wait", "avg_queue_wait_sec"), ("abandoned", "abandoned_rate"))
    effects = rows.groupBy("hour_bucket").agg(
        *[_varying_corr(measure, slot).alias(f"{name}_r_{slot}") for name, measure in measures for slot in slots]
    )
    return rows.join(effects, "hour_bucket").select(
        "station_id", "hour_bucket", *slots, "attempts", "avg_queue_wait_sec", "abandoned_rate", *effects.columns[1:]
    )


def energy_per_point(swaps: DataFrame, stations: DataFrame, riders: DataFrame) -> DataFrame:
    """Energy for each point of charge restored, per station and vehicle class,
    with the same ratio over all stations of the charger generation.

    Swaps are summed per station and rider before riders are looked up, so a
    busy rider is joined once for each station, not for each swap."""
    points = F.col("soc_out_pct") - F.col("soc_in_pct")
    usable = F.coalesce(F.col("energy_to_recharge_kwh").isNotNull() & (points > 0), F.lit(False))
    per_rider = swaps.groupBy("station_id", "rider_id").agg(
        count_if(usable).alias("n_swaps"),
        count_if(~usable).alias("n_unusable"),
        F.sum(F.when(usable, F.col("energy_to_recharge_kwh"))).alias("_kwh"),
        F.sum(F.when(usable, points)).alias("_points"),
    )
    total = [F.sum(c).alias(c) for c in ("n_swaps", "n_unusable", "_kwh", "_points")]
    per_station = (
        per_rider.join(riders.select("rider_id", "vehicle_class"), "rider_id", "left")
        .groupBy("station_id", "vehicle_class").agg(*total)
        .join(stations.select("station_id", "charger_generation"), "station_id")
    )
    of_generation = Window.partitionBy("charger_generation", "vehicle_class")
    ratio = safe_div(F.col("_kwh"), F.col("_points"))
    usual = safe_div(F.sum("_kwh").over(of_generation), F.sum("_points").over(of_generation))
    return per_station.select(
        "station_id", "vehicle_class", "charger_generation", "n_swaps", "n_unusable",
        ratio.alias("kwh_per_soc_point"), usual.alias("generation_kwh_per_soc_point"),
        safe_div(ratio, usual).alias("ratio_to_generation"),
    )


# ------------------------------------------------------------------ pack whereabouts


def last_sightings(swaps: DataFrame) -> DataFrame:
    """Where each battery pack was last seen in completed swaps: the pack handed
    back stays at the station, the one issued leaves with the rider."""

    def seen(battery: str, with_rider: bool) -> Column:
        return F.struct(
            F.col(battery).alias("battery_id"),
            F.struct(
                F.col("event_ts_fixed").alias("ts"), "event_id", F.lit(with_rider).alias("with_rider"), "station_id",
                F.when(F.lit(with_rider), F.col("rider_id")).alias("rider_id"),
            ).alias("seen"),
        )

    both = swaps.select(F.inline(F.array(seen("battery_in_id", False), seen("battery_out_id", True))))
    last = both.filter(F.col("battery_id").isNotNull()).groupBy("battery_id").agg(F.max("seen").alias("_s"))
    return last.select(
        "battery_id",
        F.when(F.col("_s.with_rider"), "with_rider").otherwise("at_station").alias("last_place"),
        F.col("_s.ts").alias("last_seen_ts"),
        F.col("_s.station_id").alias("last_station_id"),
        F.col("_s.rider_id").alias("holder_rider_id"),
    )
