"""Edge cases of the operators on small hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from swapkit.config import RAIN_BANDS_MM
from swapkit.functions.columns import band
from swapkit.operators import clean as C
from swapkit.operators import cohorts as H
from swapkit.operators import evaluation as EV
from swapkit.operators import kpis as K
from swapkit.sources.schemas import SWAP_EVENTS

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def events(spark, rows):
    """Swap events from partial dicts (missing columns are NULL)."""
    names = SWAP_EVENTS.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {"event_id": i + 1, "station_id": "STN-A", "event_type": "swap_completed",
                "station_firmware": "v3.1.4", "rider_id": "R1", "tariff_code": "STD", "sync_mode": "realtime"}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, SWAP_EVENTS)


def kept_ids(df):
    return sorted(r["event_id"] for r in C.clean_swap_events(df).collect())


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_cleaning_moves_events_once(spark):
    rows = [{"event_id": 1, "event_ts": T0}] * 3 + [
        {"event_id": 2, "event_ts": T0 + dt.timedelta(seconds=60)}, {"event_id": 3, "rider_id": None, "event_ts": None},
        {"event_id": 3, "rider_id": None, "event_ts": None}, {"event_id": 4, "event_ts": T0 + dt.timedelta(seconds=181)},
    ]
    cleaned = C.clean_swap_events(events(spark, rows))
    assert shuffles(cleaned) == 1
    assert sorted(r["event_id"] for r in cleaned.collect()) == [1, 3, 4]


def test_clock_repair_window_bounds(spark):
    rows = [
        {"event_ts": dt.datetime(2025, 3, 10, 0, 0, 0), "station_firmware": "v3.2.0"},
        {"event_ts": dt.datetime(2025, 4, 14, 23, 59, 59), "station_firmware": "v3.2.0"},
        {"event_ts": dt.datetime(2025, 4, 14, 23, 59, 59, 500000), "station_firmware": "v3.2.0"},
        {"event_ts": dt.datetime(2025, 4, 15, 0, 0, 0), "station_firmware": "v3.2.0"},
        {"event_ts": dt.datetime(2025, 3, 20, 0, 0, 0), "station_firmware": "v3.1.0"},
        {"event_ts": None, "station_firmware": "v3.2.0"},
    ]
    df = C.with_event_flags(events(spark, rows)).orderBy("event_id")
    got = [r["event_ts_fixed"] for r in df.collect()]
    shift = dt.timedelta(hours=5, minutes=30)
    want = [rows[0]["event_ts"] + shift, rows[1]["event_ts"] + shift, rows[2]["event_ts"], rows[3]["event_ts"],
            rows[4]["event_ts"], None]
    assert got == want


def test_flags_are_three_valued(spark):
    rows = [{"km_since_last_swap": v, "event_ts": T0} for v in (-1.0, 0.0, 500.0, 500.1, None)]
    rows += [
        {"soc_in_pct": 101.0, "soc_out_pct": None, "soh_in_pct": 50.0, "soh_out_pct": 50.0},
        {"soc_in_pct": 50.0, "soc_out_pct": None, "soh_in_pct": 50.0, "soh_out_pct": 50.0},
        {"soc_in_pct": 50.0, "soc_out_pct": 50.0, "soh_in_pct": 50.0, "soh_out_pct": 50.0},
        {"station_id": "STN-TST-01"},
        {"station_id": "stn-tst-01"},
    ]
    out = C.with_event_flags(events(spark, rows)).orderBy("event_id").collect()
    assert [r["is_km_outlier"] for r in out[:5]] == [True, False, False, True, None]
    assert [r["is_soc_soh_over_100"] for r in out[5:8]] == [True, None, False]
    assert [r["is_test_station"] for r in out[8:10]] == [True, False]


def _t(seconds, micros=0):
    return T0 + dt.timedelta(seconds=seconds, microseconds=micros)


def test_retry_chain_compares_with_previous_raw_row(spark):
    df = events(spark, [{"event_ts": _t(s)} for s in (0, 100, 200, 321)])
    assert kept_ids(df) == [1, 4]


def test_retry_boundary_is_inclusive(spark):
    df = events(spark, [
        {"event_ts": _t(0)}, {"event_ts": _t(120)},
        {"event_ts": _t(0), "rider_id": "R2"}, {"event_ts": _t(121), "rider_id": "R2"},
    ])
    assert kept_ids(df) == [1, 3, 4]


def test_retry_counts_second_boundaries(spark):
    # 0.9 s and 2 min 1.1 s: 121 boundaries, although only 120.2 s elapse.
    df = events(spark, [{"event_ts": _t(0, 900000)}, {"event_ts": _t(121, 100000)}])
    assert kept_ids(df) == [1, 2]


def test_retry_across_midnight_slice(spark):
    midnight = dt.datetime(2024, 5, 2)
    rows = [{"event_ts": midnight - dt.timedelta(seconds=50)}, {"event_ts": midnight + dt.timedelta(seconds=30)},
            {"event_ts": midnight + dt.timedelta(seconds=140)}]
    assert kept_ids(events(spark, rows)) == [1]


def test_null_rider_and_null_time_always_kept(spark):
    df = events(spark, [{"event_ts": _t(0), "rider_id": None}, {"event_ts": _t(10), "rider_id": None},
                        {"event_ts": None}, {"event_ts": None}])
    assert kept_ids(df) == [1, 2, 3, 4]


def test_retry_key_uses_battery_in_when_present(spark):
    df = events(spark, [
        {"event_ts": _t(0), "battery_in_id": "B1"},
        {"event_ts": _t(30), "battery_in_id": "B2"},
        {"event_ts": _t(60), "battery_in_id": "B1"},
        {"event_ts": _t(90), "battery_in_id": None, "event_type": "abandoned_queue"},
    ])
    assert kept_ids(df) == [1, 2, 4]


def test_resent_copies_count_once_and_ties_order_by_event_id(spark):
    rows = [{"event_ts": _t(0)}, {"event_ts": _t(0)}, {"event_ts": _t(500)}]
    df = events(spark, rows)
    df = df.unionByName(df.filter("event_id = 3"))  # a re-sent copy
    audit = {r["step"]: r["rows"] for r in C.cleaning_audit(C.annotate_swap_events(df)).collect()}
    assert audit == {"raw": 4, "after_resent_removed": 3, "after_fix_and_flags": 3,
                     "after_retry_collapse": 2, "retries_dropped": 1}
    assert kept_ids(df) == [1, 3]


def test_cleaning_does_not_depend_on_session_zone(spark):
    rows = [{"event_ts": dt.datetime(2024, 3, 10, 1, 59, 30)}, {"event_ts": dt.datetime(2024, 3, 10, 3, 0, 30)}]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert kept_ids(events(spark, rows)) == [1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_city_map(spark):
    df = spark.createDataFrame([(" BLR ",), ("Hyd",), ("Delhi NCR",), ("Goa",), (None,), ("\tbombay",)], "home_city string")
    got = [r[0] for r in df.select(C.standardize_city("home_city")).collect()]
    assert got == ["Bengaluru", "Hyderabad", "Delhi NCR", "Goa", None, "bombay"]
    unmapped = {r["city_value"]: r["n_riders"] for r in C.unmapped_city_values(df).collect()}
    assert unmapped == {"Goa": 1, "bombay": 1}


def test_band_upper_bounds_are_inclusive(spark):
    vals = [None, 0.0, 0.05, 10.0, 10.01, 30.0, 31.0]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    got = [r[0] for r in df.select(band("r", RAIN_BANDS_MM)).collect()]
    assert got == ["unknown", "dry", "light", "light", "moderate", "moderate", "heavy"]


def test_city_days_merges_spelling_variants(spark):
    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    rows = [("Bengaluru", d1, 10.0, 20.0, False), (" BLR", d1, 20.0, None, True),
            ("Pune", d1, None, None, None), ("Goa", d2, 1.0, 25.0, False)]
    ctx = spark.createDataFrame(
        rows, "city string, context_date date, rainfall_mm double, avg_temp_c double, is_public_holiday boolean"
    )
    got = {(r["city"], r["context_date"]): (r["rainfall_mm"], r["avg_temp_c"], r["is_public_holiday"])
           for r in C.city_days(ctx).collect()}
    assert got == {("Bengaluru", d1): (15.0, 20.0, True), ("Pune", d1): (None, None, None),
                   ("Goa", d2): (1.0, 25.0, False)}


def test_supply_against_failures_keeps_one_sided_rows(spark):
    status = spark.createDataFrame(
        [("S1", dt.datetime(2024, 5, 1, 7), 0), ("S1", dt.datetime(2024, 5, 2, 8), 5),
         ("S1", dt.datetime(2024, 5, 3, 9), None), ("S2", dt.datetime(2024, 5, 1, 23), 0),
         ("STN-TST-1", dt.datetime(2024, 5, 1, 7), 0)],
        "station_id string, status_hour timestamp_ntz, charged_batteries_available int",
    )
    ev = events(spark, [
        {"station_id": "S1", "event_ts": dt.datetime(2024, 5, 1, 7, 5), "event_type": "failed_no_charged_battery"},
        {"station_id": "S1", "event_ts": dt.datetime(2024, 5, 1, 7, 9), "event_type": "abandoned_queue"},
        {"station_id": "S1", "event_ts": dt.datetime(2024, 5, 1, 12, 0)},
    ]).withColumn("event_ts_fixed", F.col("event_ts"))
    stations = spark.createDataFrame([("S1", "Pune"), ("S2", "Pune")], "station_id string, city string")
    out = K.supply_against_failures(stations, K.station_daypart_supply(status), K.station_daypart_outcomes(ev))
    got = {(r["station_id"], r["hour_bucket"]): r for r in out.collect()}
    assert set(got) == {("S1", "morning_peak"), ("S1", "midday"), ("S2", "night")}
    m = got[("S1", "morning_peak")]
    assert (m["telemetry_hours"], m["counted_hours"], m["stockout_hours"]) == (3, 2, 1)
    assert (m["stockout_share"], m["avg_charged_available"]) == (0.5, 2.5)
    assert (m["attempts"], m["no_battery_failure_rate"], m["other_failure_rate"]) == (2, 0.5, 0.5)
    mid = got[("S1", "midday")]
    assert (mid["telemetry_hours"], mid["stockout_share"], mid["attempts"], mid["other_failure_rate"]) == (0, None, 1, 0.0)
    night = got[("S2", "night")]
    assert (night["stockout_share"], night["attempts"], night["no_battery_failure_rate"]) == (1.0, 0, None)


def test_retention_by_partner_groups_and_censoring(spark):
    t = dt.datetime(2024, 1, 1)
    windows = spark.createDataFrame(
        [("R1", t, 3), ("R2", t, 0), ("R3", t, 1), ("R4", dt.datetime(2024, 3, 1), 0), ("R5", t, 2)],
        "rider_id string, first_ts timestamp_ntz, swaps_in_window long",
    )
    riders = spark.createDataFrame(
        [("R1", "P1"), ("R2", "P1"), ("R4", None), ("R5", "P9")], "rider_id string, partner_id string"
    )
    partners = spark.createDataFrame([("P1", "Alpha", "parcel")], "partner_id string, partner_name string, partner_segment string")
    latest = F.lit(dt.datetime(2024, 3, 15)).cast("timestamp_ntz")
    got = {(r["rider_group"], r["partner_id"]): r for r in H.retention_by_partner(windows, riders, partners, latest, 30).collect()}
    assert set(got) == {("fleet_partner", "P1"), ("fleet_partner", "P9"), ("fleet_partner", "ALL"),
                        ("other", "ALL"), ("unknown_rider", "ALL"), ("ALL", "ALL")}
    p1 = got[("fleet_partner", "P1")]
    assert (p1["partner_name"], p1["n_riders"], p1["returned"], p1["return_rate"], p1["avg_swaps_30d"]) == ("Alpha", 2, 1, 0.5, 1.5)
    assert got[("fleet_partner", "P9")]["partner_name"] is None
    other = got[("other", "ALL")]
    assert (other["n_riders"], other["censored_riders"], other["uncensored_return_rate"]) == (1, 1, None)
    assert (got[("unknown_rider", "ALL")]["n_riders"], got[("ALL", "ALL")]["n_riders"]) == (1, 5)
    assert got[("ALL", "ALL")]["uncensored_return_rate"] == 0.75


def test_pack_health_trend_and_supplier_means(spark):
    day0 = dt.datetime(2024, 5, 1, 9, 0)
    rows = []
    for i in range(5):
        # Pack P1 is handed out once a day and loses 0.1 health points per day.
        rows.append({"event_ts": day0 + dt.timedelta(days=i), "battery_out_id": "P1", "soh_out_pct": 90.0 - 0.1 * i})
    rows += [
        {"event_ts": day0, "battery_in_id": "P2", "soh_in_pct": 80.0},
        {"event_ts": day0 + dt.timedelta(days=1), "battery_in_id": "P2", "soh_in_pct": 130.0},
        {"event_ts": day0 + dt.timedelta(days=2), "battery_in_id": "P2", "soh_in_pct": 79.0},
        {"event_ts": day0, "battery_out_id": "P3", "soh_out_pct": 70.0, "event_type": "abandoned_queue"},
    ]
    ev = events(spark, rows).withColumn("event_ts_fixed", F.col("event_ts"))
    readings = K.pack_health_readings(ev)
    trend = {r["battery_id"]: r for r in K.pack_health_trend(readings).collect()}
    assert set(trend) == {"P1"}
    assert trend["P1"]["n_readings"] == 5
    assert math.isclose(trend["P1"]["loss_per_day"], 0.1, rel_tol=1e-9)
    assert math.isclose(trend["P1"]["loss_per_swap"], 0.1, rel_tol=1e-9)
    batteries = spark.createDataFrame([("P1", "Acme")], "battery_id string, supplier string")
    out = K.health_loss_by_supplier(K.pack_health_trend(readings), batteries).collect()
    assert [(r["supplier"], r["n_batteries"], r["n_readings"]) for r in out] == [("Acme", 1, 5)]
    assert math.isclose(out[0]["avg_soh_loss_per_100_swaps"], 10.0, rel_tol=1e-9)


def test_upper_iqr_fence(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 1, 2, 2, 3, 50)], "v double")
    out = K.upper_iqr_outliers(df, "v").collect()
    assert [r["v"] for r in out] == [50.0]
    assert math.isclose(out[0]["fence"], 2.75 + 1.5 * 1.5)


def test_median_of_others(spark):
    df = spark.createDataFrame([(k, float(v)) for k, v in [("a", 1), ("b", 2), ("c", 4), ("d", 10)]] + [("e", None)],
                               "k string, v double")
    got = {r["k"]: r["m"] for r in df.select("k", K.median_of_others(df, "v").alias("m")).collect()}
    assert got == {"a": 4.0, "b": 4.0, "c": 2.0, "d": 2.0, "e": 3.0}


def test_auc_and_average_precision(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.8, 0.0), (0.7, 1.0), (0.6, 0.0)], "score double, label double")
    assert math.isclose(df.select(EV.roc_auc(df, "label", "score")).first()[0], 0.75)
    assert math.isclose(df.select(EV.average_precision(df, "label", "score")).first()[0], 0.833333333, rel_tol=1e-6)


def test_stratified_split_is_exact_per_class(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("rid"), (F.col("id") % 7 == 0).cast("double").alias("label"))
    out = EV.stratified_split(df, "label", "rid", 0.3, 42)
    counts = {(r["label"], r["is_test"]): r["count"] for r in out.groupBy("label", "is_test").count().collect()}
    n1 = counts[(1.0, True)] + counts[(1.0, False)]
    n0 = counts[(0.0, True)] + counts[(0.0, False)]
    assert counts[(1.0, True)] == round(0.3 * n1) and counts[(0.0, True)] == round(0.3 * n0)
    again = EV.stratified_split(df, "label", "rid", 0.3, 42).filter("is_test").select("rid")
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in out.filter("is_test").select("rid").collect())
