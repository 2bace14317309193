"""Constraint checks re-aimed as a violations table: one row per broken rule
and offending row, instead of a failed insert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig


def duplicate_keys(df: DataFrame, key: list[str], rule: str = "duplicate_key") -> DataFrame:
    """Keys held by more than one row (primary-key and unique rules)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(
        F.lit(rule).alias("rule"), *key)


def staged_violations(staged: DataFrame, agent_master: DataFrame, product_master: DataFrame,
                      config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orphan agents and products against the curated lists, missing departures
    and overlong titles of staged transactions."""
    agents = agent_master.select(F.col("distributor_id").cast("int").alias("distributor_id")).distinct()
    pairs = product_master.select(F.col("product_id").cast("int").alias("product_id"),
                                  F.col("supplier_id").cast("int").alias("supplier_id")).distinct()
    orphan_agent = staged.filter(F.col("distributor_id").isNotNull()).join(
        agents, "distributor_id", "left_anti").select(F.lit("orphan_agent").alias("rule"), "transaction_id")
    orphan_product = staged.filter(F.col("product_id") > 0).join(
        pairs, ["product_id", "supplier_id"], "left_anti").select(F.lit("orphan_product").alias("rule"), "transaction_id")
    null_departure = staged.filter(F.col("departure_date").isNull()).select(
        F.lit("null_departure").alias("rule"), "transaction_id")
    long_title = staged.filter(F.length("product_title") > config.max_title_length).select(
        F.lit("long_title").alias("rule"), "transaction_id")
    return orphan_agent.unionByName(orphan_product).unionByName(null_departure).unionByName(long_title)
