"""What a new station adds to the network and what it takes from a neighbour.

Swaps are first counted per station and day; everything after that works on
these counts and on the station table, whose sizes do not depend on how busy a
station is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapkit.functions.columns import safe_div

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance of two points on a sphere (haversine); NULL if a coordinate is."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon_b) - F.radians(lon_a))
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord))))


def _around(day: str, opened: str, days: int) -> tuple[Column, Column]:
    """Whether a day lies in the ``days`` before the opening, or from it on."""
    since = F.datediff(F.col(day), F.col(opened))
    return since.between(-days, -1), since.between(0, days - 1)


def net_new_swaps(swaps: DataFrame, stations: DataFrame, days: int = 90) -> DataFrame:
    """Per expansion station: its swaps in the ``days`` after opening, and the swaps
    that its nearest older neighbour lost against the growth of all other older
    stations of the city."""
    daily = swaps.groupBy("station_id", F.to_date("event_ts_fixed").alias("day")).agg(F.count("*").alias("n"))
    new = stations.filter(F.col("expansion_wave") != "Launch").select(
        "station_id", "city", F.col("commissioned_date").alias("opened"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    older = stations.select(
        "city", F.col("station_id").alias("older_id"), F.col("commissioned_date").alias("since"), "latitude", "longitude"
    )
    is_older = F.col("since") <= F.date_sub("opened", days)
    km = great_circle_km("lat", "lon", "latitude", "longitude")
    nearest = (
        new.join(older, "city").filter(is_older).withColumn("km", km).filter("km IS NOT NULL")
        .groupBy("station_id", "city", "opened").agg(F.min(F.struct("km", "older_id")).alias("_n"))
        .select("station_id", "city", "opened", F.col("_n.older_id").alias("neighbour_id"), F.col("_n.km").alias("distance_km"))
    )

    def counted(of: DataFrame, id_col: str, before: str, after: str) -> DataFrame:
        """Swaps of one station around an opening."""
        in_before, in_after = _around("day", "opened", days)
        rows = of.join(daily.withColumnRenamed("station_id", "_of"), (F.col(id_col) == F.col("_of")) & (in_before | in_after))
        return rows.groupBy("station_id").agg(
            F.sum(F.when(in_before, F.col("n")).otherwise(0)).alias(before), F.sum(F.when(in_after, F.col("n")).otherwise(0)).alias(after)
        )

    # Growth of a city depends on the opening day alone: stations that opened on
    # one day share it, and older stations are summed by their own opening day.
    by_age = (
        daily.join(older.select("older_id", "city", "since"), F.col("station_id") == F.col("older_id"))
        .groupBy("city", "since", "day").agg(F.sum("n").alias("n"))
    )
    in_before, in_after = _around("day", "opened", days)
    city = (
        nearest.select("city", "opened").distinct().join(by_age, "city").filter(is_older & (in_before | in_after))
        .groupBy("city", "opened").agg(
            F.sum(F.when(in_before, F.col("n")).otherwise(0)).alias("city_before"), F.sum(F.when(in_after, F.col("n")).otherwise(0)).alias("city_after")
        )
    )
    own = counted(new.select("station_id", "opened"), "station_id", "_unused", "new_swaps").drop("_unused")
    beside = counted(nearest.select("station_id", "opened", "neighbour_id"), "neighbour_id", "neighbour_before", "neighbour_after")
    known = F.col("neighbour_id").isNotNull()
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    out = (
        new.select("station_id").join(own, "station_id", "left").join(nearest, "station_id", "left")
        .join(beside, "station_id", "left").join(city, ["city", "opened"], "left")
        .select(
            "station_id", "neighbour_id", "distance_km", zero("new_swaps").alias("new_swaps"),
            *[F.when(known, zero(c)).alias(c) for c in ("neighbour_before", "neighbour_after")],
            *[zero(c).alias(c) for c in ("city_before", "city_after")],
        )
    )
    growth = safe_div(F.col("city_after") - F.col("neighbour_after"), F.col("city_before") - F.col("neighbour_before"))
    return (
        out.withColumn("city_growth", growth).drop("city_before", "city_after")
        .withColumn("taken_swaps", F.col("neighbour_before") * F.col("city_growth") - F.col("neighbour_after"))
        .withColumn("net_swaps", F.col("new_swaps") - F.col("taken_swaps"))
    )
