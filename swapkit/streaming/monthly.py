"""Month-level tables kept current from the merged event table.

After each merge only the months that it rewrote are computed again;
the other months' rows are copied unchanged into the new table version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.functions.columns import count_if, is_completed
from swapkit.operators import economics as E
from swapkit.operators import kpis as K
from swapkit.sources import store
from swapkit.streaming import merge as M

SCORECARD_TABLE = "network_kpis_monthly"
COUNTS_TABLE = "monthly_network_counts"


def refresh_months(
    spark: SparkSession, root: str, table: str, compute: Callable[[DataFrame, list], DataFrame], one_file: bool = True
) -> None:
    """New version of ``table``: months merged since its last version are computed
    again, the others copied.  What is due follows from the commits alone, so a
    stop between a merge and its refresh is made up for by the next refresh.
    Tables of a few rows per month go to one file."""
    run_id, last = store.new_run_id(), store.latest_run(spark, root, table)
    months = M.months_changed_since(spark, root, last)
    if not months:
        return
    out = compute(M.read_cleaned(spark, root, months), months)
    if last is not None:
        kept = store.read_table(spark, root, table).filter(~F.col("month").isin(months))
        out = kept.select(*out.columns).unionByName(out)
    store.write_table(out.coalesce(1) if one_file else out, root, table, run_id=run_id)


def scorecard_for_months(cleaned: DataFrame, stations: DataFrame, batteries: DataFrame, months: list) -> DataFrame:
    """network_kpis_monthly restricted to ``months`` (pruned before the joins)."""
    ev = K.timed(K.non_test(cleaned)).filter(F.col("month").isin(months))
    margins = E.unit_margins(ev.filter(is_completed()), stations, batteries)
    return K.network_kpis(ev, margins)


def refresh_scorecard(spark: SparkSession, root: str, stations: DataFrame, batteries: DataFrame) -> None:
    refresh_months(spark, root, SCORECARD_TABLE, lambda ev, months: scorecard_for_months(ev, stations, batteries, months))


def counts_for_months(cleaned: DataFrame, months: list, allowed_lateness_days: int) -> DataFrame:
    """Monthly attempts / completed / failed / revenue of rows received within
    the allowed lateness; later rows are counted in ``late_dropped``."""
    ev = K.timed(K.non_test(cleaned)).filter(F.col("month").isin(months))
    late = F.coalesce(
        F.col("received_ts") > F.col("event_ts_fixed") + F.make_dt_interval(F.lit(allowed_lateness_days)),
        F.lit(False),
    )
    on_time = ~late
    return ev.groupBy("month").agg(
        count_if(on_time).alias("total_attempts"),
        count_if(on_time & is_completed()).alias("completed_swaps"),
        count_if(on_time & ~is_completed()).alias("failed_attempts"),
        F.coalesce(F.sum(F.when(on_time & is_completed(), F.col("amount_charged_inr"))), F.lit(0.0)).alias(
            "revenue_inr"
        ),
        count_if(late).alias("late_dropped"),
    )


def refresh_counts(spark: SparkSession, root: str, allowed_lateness_days: int) -> None:
    refresh_months(spark, root, COUNTS_TABLE, lambda ev, months: counts_for_months(ev, months, allowed_lateness_days))


def read_month_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return store.read_table(spark, root, table)
