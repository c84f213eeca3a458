"""Derived tables shared by the jobs of one data directory.

A ``Workspace`` builds lazy DataFrames (nothing runs until an action): the
raw tables read with declared schemas, the cleaned event table and the
cleaned riders, and the common event scopes.  Jobs compose these, so one
query plan contains the cleaning steps it needs and Catalyst prunes the rest.

In production the cleaned tables are written once (``clean_all_tables``) and
``Workspace.from_store`` reads them back instead of recomputing the cleaning.
Every job takes a data folder or such a workspace.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapkit.config import DEFAULT, Settings
from swapkit.operators import clean as C
from swapkit.operators import cohorts as H
from swapkit.operators.kpis import non_test, timed
from swapkit.sources.store import cut_lineage
from swapkit.sources.tables import StoredTables, Tables


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str | None, settings: Settings = DEFAULT,
                 fmt: str = "parquet", store_root: str | None = None):
        self.spark = spark
        self.settings = settings
        self.raw = StoredTables(spark, store_root) if store_root else Tables(spark, data_dir, fmt)
        self.store_root = store_root

    @classmethod
    def from_store(cls, spark: SparkSession, store_root: str, settings: Settings = DEFAULT) -> Workspace:
        """All eight tables as ``clean_all_tables`` wrote them to the store; no
        raw table is read."""
        return cls(spark, None, settings, store_root=store_root)

    @classmethod
    def of(cls, spark: SparkSession, data: Data, settings: Settings = DEFAULT) -> Workspace:
        """The given workspace, or a new one over a folder of raw tables."""
        return data if isinstance(data, Workspace) else cls(spark, data, settings)

    # ------------------------------------------------------------ cleaned

    @cached_property
    def events(self) -> DataFrame:
        """The cleaned swap events (all stations, all times)."""
        if self.store_root:
            return self.raw.swap_events
        return C.clean_swap_events(self.raw.swap_events, self.settings.cleaning)

    @cached_property
    def riders(self) -> DataFrame:
        if self.store_root:
            return self.raw.riders
        return C.clean_riders(self.raw.riders)

    @cached_property
    def stations(self) -> DataFrame:
        return C.clean_stations(self.raw.stations, self.settings.cleaning)

    @cached_property
    def batteries(self) -> DataFrame:
        return C.clean_batteries(self.raw.batteries, self.settings.cleaning.pct_max)

    # ------------------------------------------------------------ scopes

    @cached_property
    def network_events(self) -> DataFrame:
        """Non-test events with a known time and their month."""
        return timed(non_test(self.events))

    @cached_property
    def service_events(self) -> DataFrame:
        """Non-test events, unknown times included."""
        return non_test(self.events)

    @cached_property
    def rider_events(self) -> DataFrame:
        """Non-test events with a known rider and time."""
        return non_test(self.events).filter(
            F.col("rider_id").isNotNull() & F.col("event_ts_fixed").isNotNull()
        )

    @cached_property
    def rider_windows(self) -> DataFrame:
        """First event and completed swaps in the retention window, per rider.
        Computed once: the jobs of a run that follow riders share these rows."""
        return cut_lineage(H.rider_windows(self.rider_events, self.settings.retention_window_days))

    @cached_property
    def real_stations(self) -> DataFrame:
        """Stations that are not internal test stations."""
        return self.stations.filter(~F.col("is_test_station"))


#: What jobs read: a folder of raw tables, or a workspace.
Data = str | Workspace
