"""Nearest event of the same key before or after a point in time.

Time is cut into slices as long as the allowed gap, so the wanted event lies in
the point's own slice or in the one next to it.  From that neighbour only the
event nearest to the border can be wanted: it is found by a partial aggregate
and sent along as a guest.  Each (key, slice) is then one small window, and a
busy key is spread over as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapkit.operators.clean import whole_seconds


def nearest_event(
    points: DataFrame, events: DataFrame, key: str, ts: str, seconds: int, event_id: str = "event_id", later: bool = False
) -> DataFrame:
    """``points`` with ``nearest``, a struct of all columns of ``events``.

    It is the latest event of the point's key at or before its time, ties going
    to the largest id, or with ``later`` the earliest one after it, ties going to
    the smallest id; NULL if that is more than ``seconds`` away.  Keys and times
    must not be NULL."""
    slice_of = F.floor(whole_seconds(ts) / seconds)
    event = F.struct(ts, event_id, *[c for c in events.columns if c not in (ts, event_id)])
    own = events.select(key, slice_of.alias("_slice"), event.alias("_event"))
    pick, step = (F.min, -1) if later else (F.max, 1)
    guests = own.groupBy(key, (F.col("_slice") + step).alias("_slice")).agg(pick("_event").alias("_event"))
    asked = points.select(key, slice_of.alias("_slice"), F.struct(*points.columns).alias("_point"))
    rows = own.unionByName(guests).unionByName(asked, allowMissingColumns=True)
    # Read forwards an event comes before the points of its own time, read
    # backwards after them.
    order = [
        F.coalesce(F.col(f"_event.{ts}"), F.col(f"_point.{ts}")), F.col("_point").isNotNull(), F.col(f"_event.{event_id}")
    ]
    window = Window.partitionBy(key, "_slice").orderBy(*[c.desc() if later else c.asc() for c in order])
    found = rows.withColumn("nearest", F.last("_event", ignorenulls=True).over(window)).filter(F.col("_point").isNotNull())
    first, second = F.col(f"_point.{ts}"), F.col(f"nearest.{ts}")
    if not later:
        first, second = second, first
    near = second <= first + F.make_dt_interval(secs=F.lit(seconds))
    return found.select("_point.*", F.when(near, F.col("nearest")).alias("nearest"))
