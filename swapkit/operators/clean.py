"""Cleaning operators for the raw tables.

Swap events arrive dirty: re-sent copies of a device message, a firmware
clock bug, impossible readings, test stations and device retries of one
attempt.  ``annotate_swap_events`` decides every rule in one lazy plan and
keeps the decision columns, so the cleaned table, the step audit and the
incremental jobs all share the same logic.

Scale notes.  Re-sent copies are whole-row identical, so they stand side by
side in the order of the retry rule: one shuffle and one sort serve both rules,
and no task holds a table of the events it has seen.  Columns that a job does
not read leave the plan, down to the scan.  The retry rule needs each row's
predecessor within a retry key; a window over the bare key would put a hot key (one busy rider at
the hub station) into one task.  Each key is therefore cut into time slices
(a day by default) and the window runs per (key, slice).  A predecessor
matters only when it is at most ``retry_window_sec`` earlier, so every row
in the last ``retry_window_sec`` seconds of its slice is also copied, as a
marker-only "ghost", into the next slice: each window then sees every
predecessor that can matter, with a single shuffle and no join.  Ghosts are
discarded after the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapkit.config import CITY_MAP, CleaningRules, DEFAULT
from swapkit.functions.columns import col, starts_with, strip_ws
from swapkit.sources.schemas import SWAP_EVENTS

RAW_EVENT_COLUMNS = tuple(f.name for f in SWAP_EVENTS.fields)
NEW_EVENT_COLUMNS = ("event_ts_fixed", "is_km_outlier", "is_soc_soh_over_100", "is_test_station")
CLEAN_EVENT_COLUMNS = RAW_EVENT_COLUMNS + NEW_EVENT_COLUMNS
ALL_TEXTS = tuple(f.name for f in SWAP_EVENTS.fields if f.dataType.simpleString() == "string")

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz(value: dt.datetime) -> Column:
    """A timestamp_ntz literal (wall-clock, independent of the session zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def whole_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp_ntz (fraction truncated),
    computed from its wall-clock parts, so no session time zone is involved.

    Differences of these values count second boundaries between two times,
    e.g. 00:00:00.9 -> 00:02:01.1 is 121, not 120.
    """
    t = col(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def repair_clock(ts: str | Column, firmware: str | Column, rules: CleaningRules = DEFAULT.cleaning) -> Column:
    """Event time with the firmware clock bug undone (NULL stays NULL)."""
    ts, firmware = col(ts), col(firmware)
    affected = (firmware == rules.clock_bug_firmware) & ts.between(
        ntz(rules.clock_bug_start), ntz(rules.clock_bug_end)
    )
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(rules.clock_bug_offset_minutes))
    return F.when(affected, ts + shift).otherwise(ts)


def km_outlier_flag(km: str | Column, rules: CleaningRules = DEFAULT.cleaning) -> Column:
    """True outside [km_min, km_max]; NULL when the reading is NULL."""
    return (col(km) < rules.km_min) | (col(km) > rules.km_max)


def any_above_flag(cols, limit: float) -> Column:
    """OR of ``c > limit`` over columns, with SQL three-valued logic."""
    expr = None
    for c in cols:
        term = col(c) > limit
        expr = term if expr is None else (expr | term)
    return expr


def with_event_flags(events: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    """Add the repaired event time and the three data-quality flags."""
    return events.withColumns(
        {
            "event_ts_fixed": repair_clock("event_ts", "station_firmware", rules),
            "is_km_outlier": km_outlier_flag("km_since_last_swap", rules),
            "is_soc_soh_over_100": any_above_flag(
                ("soc_in_pct", "soc_out_pct", "soh_in_pct", "soh_out_pct"), rules.pct_max
            ),
            "is_test_station": starts_with("station_id", rules.test_station_prefix),
        }
    )


#: Text columns that the cleaning rules read.
RULE_TEXTS = ("rider_id", "station_id", "battery_in_id", "event_type", "station_firmware")


def drop_resent_copies(events: DataFrame, texts=(), keep_copy_count: bool = False) -> DataFrame:
    """One row per event_id.  Copies are whole-row identical, so any copy's
    values will do; copies are combined map-side before the shuffle.

    Columns outside the grouping are aggregates, which Spark drops, down to
    the scan, when nothing reads them.  Text among them would turn the hash
    aggregate into a slower sorting one: ``texts`` names the text columns, other
    than those of the cleaning rules, that the caller is going to read.

    With ``keep_copy_count`` an ``_n_copies`` column counts how many raw rows
    each kept row stands for (for audits).
    """
    keys = list(dict.fromkeys(["event_id", *RULE_TEXTS, *texts]))
    kept = [F.first(c).alias(c) for c in events.columns if c not in keys]
    copies = [F.count(F.lit(1)).alias("_n_copies")] if keep_copy_count else []
    one = events.groupBy(*keys).agg(*kept, *copies)
    return one.select(*events.columns, *(["_n_copies"] if keep_copy_count else []))


_SLICE_SECONDS = {"hour": 3600, "day": 86400, "week": 7 * 86400}


def mark_retries(events: DataFrame, rules: CleaningRules = DEFAULT.cleaning, resent: bool = False) -> DataFrame:
    """Add ``_is_retry``: true for a row at most ``retry_window_sec`` whole
    seconds after its immediate predecessor in its retry key.  With ``resent``
    the events may hold re-sent copies; one row of each event_id stays.

    Retry key = (rider_id, station_id, battery_in_id) when battery_in_id is
    set, else (rider_id, station_id, event_type).  Predecessor = previous row
    of the key ordered by (event_ts_fixed, event_id), whether or not that row
    is itself a retry.  Rows without rider_id or event_ts_fixed never retry
    and are never a predecessor: each gets a key of its own.
    """
    slice_len = _SLICE_SECONDS[rules.retry_slice]
    if slice_len <= rules.retry_window_sec:
        raise ValueError("time slices must be longer than the retry window")
    eligible = F.col("rider_id").isNotNull() & F.col("event_ts_fixed").isNotNull()
    sec = whole_seconds("event_ts_fixed")
    time_slice = F.floor(sec / slice_len)
    # Rows near the end of their slice are also sent, as ghosts, to the next one.
    in_tail = sec >= (time_slice + 1) * slice_len - rules.retry_window_sec
    slices = (
        F.when(~eligible, F.array("event_id"))
        .when(in_tail, F.array(time_slice, time_slice + 1))
        .otherwise(F.array(time_slice))
    )
    # The key is made of the events' own columns: whatever is added here is shuffled with every row.
    spread = events.withColumn("_k_type", F.when(F.col("battery_in_id").isNull(), F.col("event_type"))).select(
        "*", F.posexplode(slices).alias("_ghost", "_s")
    )
    # A row without a time comes first in its window, where it is nobody's predecessor.
    window = Window.partitionBy("rider_id", "station_id", "battery_in_id", "_k_type", "_s").orderBy(
        F.asc_nulls_first("event_ts_fixed"), "event_id"
    )
    marked = spread.withColumn("_prev_ts", F.lag("event_ts_fixed").over(window))
    if resent:
        marked = marked.withColumn("_prev_id", F.lag("event_id").over(window))
        marked = marked.filter(~F.col("_prev_id").eqNullSafe(F.col("event_id")))
    marked = marked.filter(F.col("_ghost") == 0)
    is_retry = F.coalesce(eligible & (sec - whole_seconds("_prev_ts") <= rules.retry_window_sec), F.lit(False))
    return marked.withColumn("_is_retry", is_retry).select(*events.columns, "_is_retry")


def annotate_swap_events(raw: DataFrame, rules: CleaningRules = DEFAULT.cleaning, texts=()) -> DataFrame:
    """Raw swap events -> one row per event_id with the cleaned columns plus
    ``_n_copies`` (raw rows it stands for) and ``_is_retry`` (dropped by the
    retry rule)."""
    deduped = drop_resent_copies(raw.select(*RAW_EVENT_COLUMNS), texts, keep_copy_count=True)
    return mark_retries(with_event_flags(deduped, rules), rules)


def clean_swap_events(raw: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    """The cleaned event table: copies removed, clock repaired, flags added,
    device retries collapsed."""
    marked = mark_retries(with_event_flags(raw.select(*RAW_EVENT_COLUMNS), rules), rules, resent=True)
    return marked.filter(~F.col("_is_retry")).select(*CLEAN_EVENT_COLUMNS)


def cleaning_audit(annotated: DataFrame) -> DataFrame:
    """Row counts after each cleaning step, from ``annotate_swap_events``."""
    totals = annotated.agg(
        F.sum("_n_copies").cast("long").alias("raw"),
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(~F.col("_is_retry")).cast("long").alias("kept"),
    )
    steps = (
        ("raw", F.coalesce(F.col("raw"), F.lit(0)).cast("long")),
        ("after_resent_removed", F.col("deduped")),
        ("after_fix_and_flags", F.col("deduped")),
        ("after_retry_collapse", F.col("kept")),
        ("retries_dropped", F.col("deduped") - F.col("kept")),
    )
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("step"), c.alias("rows")) for s, c in steps]))
    )


# ---------------------------------------------------------------- dimensions


def city_map_frame(spark) -> DataFrame:
    """The city spelling map as a small DataFrame (variant, city)."""
    return spark.createDataFrame(sorted(CITY_MAP.items()), "variant string, city string")


def standardize_city(c: str | Column, mapping: dict[str, str] = CITY_MAP) -> Column:
    """Strip white space, then map known spellings to canonical names;
    unknown values stay stripped, NULL stays NULL."""
    stripped = strip_ws(c)
    lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    return F.coalesce(F.try_element_at(lookup, stripped), stripped)


def clean_riders(riders: DataFrame, mapping: dict[str, str] = CITY_MAP) -> DataFrame:
    """Riders with canonical home cities, all other columns unchanged."""
    return riders.withColumn("home_city", standardize_city("home_city", mapping))


def unmapped_city_values(riders: DataFrame, mapping: dict[str, str] = CITY_MAP) -> DataFrame:
    """Stripped home-city values the map cannot standardise, with rider counts."""
    stripped = strip_ws("home_city")
    return (
        riders.select(stripped.alias("city_value"))
        .filter(F.col("city_value").isNotNull() & ~F.col("city_value").isin(*mapping))
        .groupBy("city_value")
        .agg(F.count(F.lit(1)).alias("n_riders"))
    )


def clean_batteries(batteries: DataFrame, limit: float = 100.0) -> DataFrame:
    """Batteries plus ``is_soh_over_100`` (false, not NULL, for missing health)."""
    return batteries.withColumn(
        "is_soh_over_100", F.coalesce(F.col("current_soh_pct") > limit, F.lit(False))
    )


def clean_stations(stations: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    """Stations plus ``is_test_station`` by id prefix."""
    return stations.withColumn("is_test_station", starts_with("station_id", rules.test_station_prefix))


def non_canonical_cities(context: DataFrame, canonical) -> DataFrame:
    """City values of a table that are not exactly a canonical city, with row counts."""
    return (
        context.filter(~F.col("city").isin(*canonical) | F.col("city").isNull())
        .groupBy(F.col("city").alias("city_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def city_days(context: DataFrame, mapping: dict[str, str] = CITY_MAP) -> DataFrame:
    """One row per canonical city and day of the daily city context.

    Spelling variants are standardised with the rider city map; if two rows
    then describe the same city and day, their measures are averaged and the
    day counts as a holiday when any row says so (NULLs are ignored).
    """
    return (
        context.withColumn("city", standardize_city("city", mapping))
        .groupBy("city", "context_date")
        .agg(
            F.avg("rainfall_mm").alias("rainfall_mm"),
            F.avg("avg_temp_c").alias("avg_temp_c"),
            F.bool_or("is_public_holiday").alias("is_public_holiday"),
        )
    )
