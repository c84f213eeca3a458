"""Loading the raw tables of one data directory."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from swapkit.sources import store
from swapkit.sources.schemas import RAW_SCHEMAS, cleaned_schema


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet is the default.  CSV exports are read leniently with a header,
    blank fields as NULL and mixed line endings accepted.
    """
    reader = spark.read.schema(RAW_SCHEMAS[table])
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "PERMISSIVE")
            .option("nullValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass
class Tables:
    """The raw tables of one data directory, read lazily with declared schemas.

    ``data_dir`` holds one ``<table>.parquet`` (file or folder) per table, or
    ``<table>.csv`` when ``fmt='csv'``.  Nothing is read until a table is used.
    """

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return os.path.join(self.data_dir, f"{table}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.path(name), name, self.fmt)

    @cached_property
    def swap_events(self) -> DataFrame:
        return self.table("swap_events")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def riders(self) -> DataFrame:
        return self.table("riders")

    @cached_property
    def batteries(self) -> DataFrame:
        return self.table("batteries")

    @cached_property
    def station_hourly_status(self) -> DataFrame:
        return self.table("station_hourly_status")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @cached_property
    def fleet_partners(self) -> DataFrame:
        return self.table("fleet_partners")

    @cached_property
    def city_daily_context(self) -> DataFrame:
        return self.table("city_daily_context")


class StoredTables(Tables):
    """The cleaned tables of a store, under the names of the raw ones.  Each
    has the columns of its raw table and those that cleaning added."""

    def table(self, name: str) -> DataFrame:
        schema = cleaned_schema(name)
        return store.read_table(self.spark, self.data_dir, name, schema).select(*schema.fieldNames())
