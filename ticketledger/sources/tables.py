"""Scans of the raw export, side feeds and curated lists by table name.

Tables are Parquet folders or files named ``<table>.parquet`` below one root.
Reading with an explicit column list lets Catalyst prune every other column
at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.functions.literals import ts_literal
from ticketledger.session import compile_wide_rows, deal_finely, join_few_partitions, read_finely

# Side feeds that name orders by the order numbers of one booking system.
ORDER_FEEDS = ("order_contacts", "web_shop_orders", "call_centre_orders", "booking_payments", "commission_overrides")

RAW_TABLES = (
    "sales_feed",
    "second_feed",
    *ORDER_FEEDS,
    "agent_master",
    "product_master",
    "supplier_master",
    "fx_rate_list",
    "spot_rates",
    "payment_methods",
    "bank_holidays",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Scan one table; with ``schema`` the read never infers types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class RawTables:
    """Lazy accessors for the input tables below one folder; tables passed as ``instead`` take the place of theirs."""

    def __init__(self, spark: SparkSession, root: str, **instead: DataFrame):
        self.spark = spark
        self.root = root
        self.__dict__.update(instead)
        deal_finely(spark, table_path(root, "sales_feed"))
        compile_wide_rows(spark)
        read_finely(spark)
        join_few_partitions(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_as_of(raw: DataFrame, as_of, arrival_col: str = "insert_date") -> DataFrame:
    """The raw export as it stood at ``as_of``: every row that had arrived by then."""
    return raw.filter(F.col(arrival_col) <= ts_literal(as_of))


def since_watermark(raw: DataFrame, watermark, arrival_col: str = "insert_date") -> DataFrame:
    """Rows that arrived strictly after the cursor (a pushed-down scan filter)."""
    return raw.filter(F.col(arrival_col) > ts_literal(watermark))


def next_watermark(batch: DataFrame, arrival_col: str = "insert_date") -> DataFrame:
    """One-row frame with the highest arrival time in the batch."""
    return batch.agg(F.max(arrival_col).alias("next_watermark"))
