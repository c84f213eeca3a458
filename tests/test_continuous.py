"""The incremental and streaming jobs end where the batch jobs are, for any
batch boundaries, re-runs and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from swapkit.plans import continuous
from swapkit.sources import store
from swapkit.sources.schemas import SWAP_EVENTS
from swapkit.sources.tables import Tables
from swapkit.streaming import merge as M
from swapkit.streaming import monthly, shortages
from swapkit.streaming.stream import run_clean_stream
from tests.frames import TABLES, assert_matches_sql


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_rewrites_only_the_months_it_touches(spark, odd):
    raw, root = Tables(spark, odd).swap_events, _scratch()
    dates = [d for d in M.received_dates(raw) if d]
    M.merge_daily_batches(spark, raw, root, dates[:200])
    before = M.committed_parts(spark, root)
    again = M.merge_batch(spark, root, raw.filter(F.to_date("received_ts") == dates[150]), ["again"])
    assert again == [] and M.committed_parts(spark, root) == before
    touched = M.merge_batch(spark, root, raw.filter(F.to_date("received_ts") == dates[200]), ["next"])
    after = M.committed_parts(spark, root)
    assert touched and {p for p, run in after.items() if before.get(p) != run} == set(touched) < set(after)


#: Each month's last events are seconds before its end; the month after has none at first.
MONTH_ENDS = ("2025-01-10 08:00:00", "2025-01-31 23:59:30", "2025-02-03 09:00:00", "2025-02-28 23:59:10")


@pytest.fixture(scope="module")
def month_ends(spark, odd):
    """A data folder with few events, made up for the test, each received when it happened."""
    tables, folder = Tables(spark, odd), _scratch()
    station = tables.stations.filter("station_id NOT LIKE 'STN-TST%'").agg(F.min("station_id")).first()[0]
    rider = tables.riders.agg(F.min("rider_id")).first()[0]
    names = ("event_id", "event_ts", "received_ts", "event_type", "amount_charged_inr", "station_id", "rider_id")
    types = ("failed_no_charged_battery", "swap_completed")
    rows = [(i, time, time, types[i % 2], 50.0, station, rider) for i, time in enumerate(MONTH_ENDS)]
    given = spark.createDataFrame(rows, names)
    events = given.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in SWAP_EVENTS])
    events.coalesce(1).write.parquet(os.path.join(folder, "events"))
    (part,) = [f for f in os.listdir(os.path.join(folder, "events")) if f.endswith(".parquet")]
    os.link(os.path.join(folder, "events", part), os.path.join(folder, "swap_events.parquet"))
    for table in set(TABLES) - {"swap_events"}:
        os.symlink(os.path.join(odd, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    return folder


def test_scorecard_refresh_at_the_end_of_a_month(spark, month_ends):
    df = continuous.incremental_monthly_kpis_refresh(spark, month_ends, store_root=_scratch())
    assert df.count() == 2
    assert_matches_sql(df, month_ends, continuous.REFRESHED_SCORECARD_SQL)


def test_merge_at_the_end_of_a_month(spark, month_ends):
    root = _scratch()
    df = continuous.incremental_swap_events_merge(spark, month_ends, store_root=root)
    assert set(M.committed_parts(spark, root)) == {"2025-01", "2025-02"}
    assert_matches_sql(df, month_ends, continuous.MERGED_EVENTS_SQL)


def test_stream_that_stops_at_the_end_of_a_month(spark, month_ends):
    df = continuous.streaming_clean_swap_events(spark, month_ends, store_root=_scratch())
    assert_matches_sql(df, month_ends, continuous.MERGED_EVENTS_SQL)


def test_merge_shuffles_whole_events_once(spark, odd, monkeypatch):
    plans, mark_retries = [], M.C.mark_retries

    def kept_plan(*args, **options):
        marked = mark_retries(*args, **options)
        plans.append(marked._jdf.queryExecution().executedPlan().toString())
        return marked

    monkeypatch.setattr(M.C, "mark_retries", kept_plan)
    raw, root = Tables(spark, odd).swap_events, _scratch()
    for part in (0, 1):
        M.merge_batch(spark, root, raw.filter(F.col("event_id") % 2 == part), [str(part)])
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_events_sent_again_in_a_later_batch_stay_once(spark, odd):
    raw, root = Tables(spark, odd).swap_events, _scratch()
    M.merge_batch(spark, root, raw.filter(F.col("event_id") % 3 != 0), ["first"])
    M.merge_batch(spark, root, raw.filter(F.col("event_id") % 3 != 1), ["second"])
    assert_matches_sql(M.read_cleaned(spark, root), odd, continuous.MERGED_EVENTS_SQL)


@pytest.fixture(scope="module")
def backlog(spark, month_ends):
    """The same events, one file for each."""
    folder = _scratch()
    Tables(spark, month_ends).swap_events.repartitionByRange(len(MONTH_ENDS), "event_id").write.parquet(
        os.path.join(folder, "swap_events.parquet")
    )
    for table in set(TABLES) - {"swap_events"}:
        os.symlink(os.path.join(month_ends, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    return folder


def test_streamed_counts_of_a_backlog_take_one_merge(spark, backlog, month_ends):
    root = _scratch()
    df = continuous.streaming_monthly_network_counts(spark, backlog, store_root=root)
    assert M.merged_batches(spark, root).count() == 1
    assert_matches_sql(df, month_ends, continuous.STREAMED_MONTHLY_COUNTS_SQL)


def test_streamed_shortages_of_a_backlog_take_one_merge(spark, backlog, month_ends):
    root = _scratch()
    df = continuous.streaming_station_shortages(spark, backlog, store_root=root)
    assert M.merged_batches(spark, root).count() == 1
    assert_matches_sql(df, month_ends, continuous.STATION_SHORTAGES_SQL)


def test_stream_of_a_folder_named_like_a_file(spark, month_ends):
    source, root = os.path.join(_scratch(), "swap_events.parquet"), _scratch()
    Tables(spark, month_ends).swap_events.repartition(2).write.parquet(source)
    run_clean_stream(spark, source, root, os.path.join(root, "_cp"))
    assert M.read_cleaned(spark, root).count() == len(MONTH_ENDS)


def test_streamed_counts_at_the_end_of_a_month(spark, month_ends):
    df = continuous.streaming_monthly_network_counts(spark, month_ends, store_root=_scratch())
    assert_matches_sql(df, month_ends, continuous.STREAMED_MONTHLY_COUNTS_SQL)


def test_streamed_shortages_at_the_end_of_a_month(spark, month_ends):
    df = continuous.streaming_station_shortages(spark, month_ends, store_root=_scratch())
    assert_matches_sql(df, month_ends, continuous.STATION_SHORTAGES_SQL)


def test_refresh_after_a_stop_between_merge_and_refresh(spark, odd):
    tables, root = Tables(spark, odd), _scratch()
    M.merge_daily_batches(spark, tables.swap_events, root)
    M.merge_daily_batches(spark, tables.swap_events, root, M.received_dates(tables.swap_events)[-1:])
    monthly.refresh_scorecard(spark, root, tables.stations, tables.batteries)
    found = monthly.read_month_table(spark, root, monthly.SCORECARD_TABLE)
    assert_matches_sql(found, odd, continuous.REFRESHED_SCORECARD_SQL)


def test_read_error_is_not_an_empty_store(spark):
    root = _scratch()
    os.makedirs(os.path.join(root, "t", "_commits", "run=1"))
    with open(os.path.join(root, "t", "_commits", "run=1", "part-0.parquet"), "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception):
        store.latest_run(spark, root, "t")
    assert store.latest_run(spark, root, "other") is None


def test_registered_merge_matches_sql(spark, odd):
    df = continuous.incremental_swap_events_merge(spark, odd, store_root=_scratch())
    assert_matches_sql(df, odd, continuous.MERGED_EVENTS_SQL)


def test_scorecard_refresh_matches_sql(spark, odd):
    df = continuous.incremental_monthly_kpis_refresh(spark, odd, store_root=_scratch())
    assert_matches_sql(df, odd, continuous.REFRESHED_SCORECARD_SQL)


def test_streamed_counts_match_sql(spark, odd):
    df = continuous.streaming_monthly_network_counts(spark, odd, store_root=_scratch())
    assert_matches_sql(df, odd, continuous.STREAMED_MONTHLY_COUNTS_SQL)


def test_streamed_shortages_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        df = continuous.streaming_station_shortages(spark, folder, store_root=_scratch())
        assert_matches_sql(df, folder, continuous.STATION_SHORTAGES_SQL)


def test_late_rows_correct_listed_shortages(spark, odd):
    """Events arrive in three parts, dealt by id so that all times are mixed."""
    tables, root = Tables(spark, odd), _scratch()
    for part in (2, 0, 1):
        M.merge_batch(spark, root, tables.swap_events.filter(F.col("event_id") % 3 == part), [str(part)])
        shortages.refresh_gaps(spark, root, tables.riders)
    assert_matches_sql(shortages.read_shortages(spark, root), odd, continuous.STATION_SHORTAGES_SQL)
