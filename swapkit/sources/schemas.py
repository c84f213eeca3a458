"""Declared schemas of the eight raw tables.

Reading with a declared schema (never inference) keeps types stable across
files and lets the reader skip columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DATE = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SWAP_EVENTS = _struct(
    ("event_id", L),
    ("rider_id", S),
    ("station_id", S),
    ("battery_in_id", S),
    ("battery_out_id", S),
    ("event_type", S),
    ("event_ts", TS),
    ("received_ts", TS),
    ("station_firmware", S),
    ("km_since_last_swap", D),
    ("soc_in_pct", D),
    ("soc_out_pct", D),
    ("soh_in_pct", D),
    ("soh_out_pct", D),
    ("queue_wait_sec", D),
    ("amount_charged_inr", D),
    ("energy_to_recharge_kwh", D),
    ("tariff_code", S),
    ("sync_mode", S),
)

STATIONS = _struct(
    ("station_id", S),
    ("city", S),
    ("latitude", D),
    ("longitude", D),
    ("slots_2w", I),
    ("slots_3w", I),
    ("monthly_rent_inr", D),
    ("monthly_maintenance_inr", D),
    ("grid_tariff_inr_kwh", D),
    ("commissioned_date", DATE),
    ("charger_generation", S),
    ("location_type", S),
    ("expansion_wave", S),
    ("competitor_within_1_5km_since", DATE),
)

RIDERS = _struct(
    ("rider_id", S),
    ("home_city", S),
    ("vehicle_class", S),
    ("signup_channel", S),
    ("partner_id", S),
    ("signup_date", DATE),
)

BATTERIES = _struct(
    ("battery_id", S),
    ("supplier", S),
    ("manufacturing_lot", S),
    ("initial_soh_pct", D),
    ("current_soh_pct", D),
    ("purchase_cost_inr", D),
    ("manufacture_date", DATE),
    ("retired_date", DATE),
)

STATION_HOURLY_STATUS = _struct(
    ("station_id", S),
    ("status_hour", TS),
    ("telemetry_status", S),
    ("avg_charge_minutes", D),
    ("charged_batteries_available", I),
)

SUPPORT_TICKETS = _struct(
    ("ticket_id", L),
    ("created_ts", TS),
    ("rider_id", S),
    ("station_id", S),
    ("category", S),
    ("resolution_status", S),
    ("rider_comment", S),
    ("resolution_hours", D),
    ("csat_score", D),
)

FLEET_PARTNERS = _struct(
    ("partner_id", S),
    ("partner_name", S),
    ("partner_segment", S),
    ("discount_pct", D),
)

CITY_DAILY_CONTEXT = _struct(
    ("city", S),
    ("context_date", DATE),
    ("avg_temp_c", D),
    ("rainfall_mm", D),
    ("is_public_holiday", B),
    ("aqi", I),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "swap_events": SWAP_EVENTS,
    "stations": STATIONS,
    "riders": RIDERS,
    "batteries": BATTERIES,
    "station_hourly_status": STATION_HOURLY_STATUS,
    "support_tickets": SUPPORT_TICKETS,
    "fleet_partners": FLEET_PARTNERS,
    "city_daily_context": CITY_DAILY_CONTEXT,
}

# Order in which reports list the tables.
TABLE_ORDER = tuple(RAW_SCHEMAS)

# Columns the cleaning jobs add to each table.
CLEANED_EXTRA_COLUMNS = {
    "swap_events": (
        ("event_ts_fixed", TS),
        ("is_km_outlier", B),
        ("is_soc_soh_over_100", B),
        ("is_test_station", B),
    ),
    "stations": (("is_test_station", B),),
    "batteries": (("is_soh_over_100", B),),
}


def cleaned_schema(table: str) -> T.StructType:
    """Schema of the cleaned form of a raw table."""
    extra = [T.StructField(n, t, True) for n, t in CLEANED_EXTRA_COLUMNS.get(table, ())]
    return T.StructType(list(RAW_SCHEMAS[table].fields) + extra)
