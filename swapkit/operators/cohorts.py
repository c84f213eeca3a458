"""Rider cohorts: first attempt, 30-day return and 30-day activity.

Plan: (1) the first event per rider is a grouped ``min`` of a struct ordered
by (time, event_id) - a partial aggregate, safe for a rider with a huge
share of rows; (2) counting the rider's completed swaps in
(first, first + window] is a range join.  Rather than a window over the
rider (one task per rider), each rider's anchor row is repeated once per day
of the window and joined to events on (rider, day): a busy rider's events
spread over as many tasks as days, and the expansion is bounded by the
window length.  (3) The matches are counted per rider with a partial
aggregate and joined back to the anchors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapkit.functions.columns import is_completed, month_start, safe_div


def first_events(events: DataFrame, key: str = "rider_id") -> DataFrame:
    """One row per key with the earliest event (ties by smallest event_id)."""
    first = F.min(
        F.struct(
            F.col("event_ts_fixed").alias("ts"),
            F.col("event_id").alias("event_id"),
            F.col("event_type").alias("outcome"),
            F.col("queue_wait_sec").alias("wait"),
            F.col("station_id").alias("station"),
        )
    )
    return events.groupBy(key).agg(first.alias("_f")).select(
        key,
        F.col("_f.ts").alias("first_ts"),
        F.col("_f.outcome").alias("first_outcome"),
        F.col("_f.wait").alias("first_queue_wait_sec"),
        F.col("_f.station").alias("first_station_id"),
    )


def count_within_days_after(
    anchors: DataFrame,
    events: DataFrame,
    days: int,
    key: str = "rider_id",
    anchor_ts: str = "first_ts",
    event_ts: str = "event_ts_fixed",
    out_col: str = "n_in_window",
) -> DataFrame:
    """For each anchor row, count ``events`` of the same key with
    anchor_ts < event_ts <= anchor_ts + ``days`` days (0 when none)."""
    day = F.to_date
    spread = anchors.select(key, anchor_ts).withColumn(
        "_day", F.explode(F.sequence(day(anchor_ts), F.date_add(day(anchor_ts), days)))
    )
    ev = events.select(key, F.col(event_ts).alias("_ts")).withColumn("_day", day("_ts"))
    upper = F.col(anchor_ts) + F.make_dt_interval(F.lit(days))
    hits = (
        spread.join(ev, [key, "_day"], "inner")
        .filter((F.col("_ts") > F.col(anchor_ts)) & (F.col("_ts") <= upper))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out_col))
    )
    return anchors.join(hits, key, "left").withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)).cast("long"))


def rider_windows(events: DataFrame, days: int) -> DataFrame:
    """Per rider: first event and the number of completed swaps in the
    ``days`` after it (``events`` already scoped: non-test, timed, rider known)."""
    firsts = first_events(events)
    completed = events.filter(is_completed())
    return count_within_days_after(firsts, completed, days, out_col="swaps_in_window")


def attach_rider_attributes(df: DataFrame, riders_clean: DataFrame) -> DataFrame:
    return df.join(
        riders_clean.select("rider_id", "vehicle_class", "signup_channel", "home_city"), "rider_id", "left"
    )


def retention_by_partner(windows: DataFrame, riders_clean: DataFrame, partners: DataFrame,
                         latest_ts, days: int) -> DataFrame:
    """30-day return and activity of fleet-partner riders against other riders.

    ``windows`` is one row per rider (``rider_windows``).  Riders fall in
    ``fleet_partner`` (a partner id on the rider record), ``other`` (known
    rider without a partner) or ``unknown_rider`` (not in the rider table).
    One roll-up gives a row per partner, a total per group (partner_id
    'ALL') and a grand total (group 'ALL'); partner names are joined to the
    few aggregated rows only.  Censored riders (first attempt within
    ``days`` of the latest event) are counted and also left out of
    ``uncensored_return_rate``.
    """
    r = riders_clean.select("rider_id", "partner_id", F.lit(True).alias("_known"))
    group = (
        F.when(F.col("_known").isNull(), "unknown_rider")
        .when(F.col("partner_id").isNotNull(), "fleet_partner")
        .otherwise("other")
    )
    returned = F.col("swaps_in_window") > 0
    censored = F.col("first_ts") > latest_ts - F.make_dt_interval(F.lit(days))
    base = windows.join(r, "rider_id", "left").select(
        group.alias("rider_group"), "partner_id", "swaps_in_window",
        returned.alias("_returned"), censored.alias("_censored"),
    )
    rolled = base.rollup("rider_group", "partner_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_riders"),
        F.count_if(F.col("_returned")).alias("returned"),
        F.avg("swaps_in_window").alias("avg_swaps_30d"),
        F.count_if(F.col("_censored")).alias("censored_riders"),
        F.count_if(F.col("_returned") & ~F.col("_censored")).alias("_returned_uncensored"),
    )
    kept = rolled.filter((F.col("_g") > 0) | (F.col("rider_group") == "fleet_partner")).select(
        F.when(F.col("_g") == 3, "ALL").otherwise(F.col("rider_group")).alias("rider_group"),
        F.when(F.col("_g") > 0, "ALL").otherwise(F.col("partner_id")).alias("partner_id"),
        "n_riders",
        "returned",
        F.try_divide(F.col("returned").cast("double"), F.col("n_riders")).alias("return_rate"),
        "avg_swaps_30d",
        "censored_riders",
        F.try_divide(
            F.col("_returned_uncensored").cast("double"), F.col("n_riders") - F.col("censored_riders")
        ).alias("uncensored_return_rate"),
    )
    names = partners.select("partner_id", "partner_name", "partner_segment")
    return kept.join(names, "partner_id", "left").select(
        "rider_group", "partner_id", "partner_name", "partner_segment", "n_riders", "returned",
        "return_rate", "avg_swaps_30d", "censored_riders", "uncensored_return_rate",
    )


def rider_movement(events: DataFrame) -> DataFrame:
    """Riders per month of ``events`` by what they did the month before, with a row
    for every month from the first to the last.

    Events shrink to one row per rider and month before any window.  A rider who
    skips the next month counts as lapsed there, so all columns are sums over
    these rows, and the active riders of the month before are the retained and
    the lapsed ones together."""
    active = events.select("rider_id", month_start("event_ts_fixed").alias("month")).distinct()
    by_rider = Window.partitionBy("rider_id").orderBy("month")
    before, after = F.lag("month").over(by_rider), F.lead("month").over(by_rider)
    next_month = F.add_months("month", 1)
    # 1: the month of activity; 2: the next month, if the rider is not active in it.
    moves = active.withColumns({"_before": before, "_stays": F.coalesce(after == next_month, F.lit(False))}).select(
        F.explode(
            F.array(
                F.struct(
                    F.col("month"),
                    F.when(F.col("_before").isNull(), "first_time")
                    .when(F.col("_before") == F.add_months("month", -1), "retained")
                    .otherwise("returning").alias("move"),
                ),
                F.when(~F.col("_stays"), F.struct(next_month.alias("month"), F.lit("lapsed").alias("move"))),
            )
        ).alias("_m")
    ).where("_m IS NOT NULL")
    number = lambda *names: F.count_if(F.col("_m.move").isin(*names))
    counts = moves.groupBy("_m.month").agg(
        number("first_time", "retained", "returning").alias("active_riders"),
        *[number(name).alias(f"{name}_riders") for name in ("first_time", "retained", "returning", "lapsed")],
    )
    # The last month with activity is the one before the last with lapsed riders.
    span = counts.agg(F.min("month").alias("lo"), F.add_months(F.max("month"), -1).alias("hi")).where("lo IS NOT NULL")
    months = span.select(F.explode(F.sequence("lo", "hi", F.make_ym_interval(months=F.lit(1)))).alias("month"))
    filled = months.join(counts, "month", "left").na.fill(0)
    return filled.withColumn(
        "retention_rate", safe_div(F.col("retained_riders"), F.col("retained_riders") + F.col("lapsed_riders"))
    )
