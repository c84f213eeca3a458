"""Times at which a station had no charged battery, kept current from the merged
event table.

Packs differ by vehicle class, so each station and class is followed on its own.
A shortage lies between two completed swaps: it starts at the first attempt that
failed for want of a pack and ends at the next completed swap.  The store holds
one row for each such gap and month, the first gap of a month always, the others
if attempts failed in them.  After a merge only the months that it rewrote are
computed again, so late rows can split, join, move or remove shortages.  The list
itself is put together when it is read: numbering the gaps by all completed swaps
before them joins the parts of a shortage that crosses months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapkit.functions.columns import is_completed
from swapkit.operators import kpis as K
from swapkit.streaming import monthly as MO

GAPS_TABLE = "shortage_gaps"
NO_BATTERY = "failed_no_charged_battery"
PLACE = ("station_id", "vehicle_class")


def gaps_for_months(cleaned: DataFrame, riders: DataFrame) -> DataFrame:
    """Failed attempts between completed swaps, per station, class and month."""
    wanted = is_completed() | (F.col("event_type") == NO_BATTERY)
    events = K.timed(K.non_test(cleaned)).filter(wanted).join(riders.select("rider_id", "vehicle_class"), "rider_id")
    month = Window.partitionBy(*PLACE, "month")
    so_far = F.count_if(is_completed()).over(month.orderBy("event_ts_fixed", "event_id"))
    rows = events.select(
        *PLACE, "month", "event_ts_fixed", "event_id", "rider_id", is_completed().alias("ends"),
        # A completed swap ends the gap before it.
        (so_far - F.when(is_completed(), 1).otherwise(0)).alias("gap"),
        F.count_if(is_completed()).over(month).alias("completed"),
    )
    failed = ~F.col("ends")
    return rows.groupBy(*PLACE, "month", "gap", "completed").agg(
        F.min(F.when(failed, F.struct("event_ts_fixed", "event_id"))).alias("started"),
        F.count_if(failed).alias("failed_attempts"),
        F.collect_set(F.when(failed, F.col("rider_id"))).alias("riders"),
        F.max(F.when(F.col("ends"), F.col("event_ts_fixed"))).alias("ended_at"),
    ).filter("gap = 0 OR failed_attempts > 0")


def refresh_gaps(spark: SparkSession, root: str, riders: DataFrame) -> None:
    """Bring the stored gaps up to date with the merged events."""
    MO.refresh_months(spark, root, GAPS_TABLE, lambda events, months: gaps_for_months(events, riders), one_file=False)


def read_shortages(spark: SparkSession, root: str) -> DataFrame:
    """All shortages up to the last refresh; ``ended_at`` is NULL while one lasts."""
    gaps = MO.read_month_table(spark, root, GAPS_TABLE)
    number = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy(*PLACE).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.when(F.col("gap") == 0, F.col("completed"))).over(earlier), F.lit(0))
    whole = gaps.withColumn("gap", F.col("gap") + before).groupBy(*PLACE, "gap").agg(
        F.min("started").alias("started"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("riders")))).cast("long").alias("riders_affected"),
    )
    return whole.filter("failed_attempts > 0").select(
        *PLACE,
        F.col("started.event_id").alias("first_event_id"),
        F.col("started.event_ts_fixed").alias("started_at"),
        "ended_at",
        "failed_attempts",
        "riders_affected",
    )
