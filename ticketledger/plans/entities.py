"""Entities keyed from staged transactions: suppliers, products, agents, channels,
resellers and orders, each with dense surrogate keys that never change once given.

Names survive by binary string order (``MIN`` for suppliers, ``MAX`` elsewhere);
an incoming NULL name never erases a stored one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.text import trim_spaces
from ticketledger.operators.maintenance import assign_keys, max_key, upsert_scd1
from ticketledger.operators.ranking import top_per_key


def has_version(col: str = "version"):
    return F.col(col).isNotNull() & (trim_spaces(col) != "")


def merge_entity(
    candidates: DataFrame,
    existing: DataFrame | None,
    key: Sequence[str],
    key_col: str,
    tracked: Sequence[str],
    defaults: dict | None = None,
) -> DataFrame:
    """Insert new members with keys after the current maximum; overwrite tracked
    attributes of existing members only with non-NULL values."""
    defaults = defaults or {}
    if existing is None:
        out = assign_keys(candidates, list(key), key_col)
        for c, v in defaults.items():
            out = out.withColumn(c, v)
        return out
    start = max_key(existing, key_col)
    merged = upsert_scd1(existing, candidates, key, tracked)
    old = merged.filter(~F.col("_is_new")).drop("_is_new")
    new = merged.filter(F.col("_is_new")).drop("_is_new", key_col)
    for c, v in defaults.items():
        new = new.withColumn(c, v)
    new = assign_keys(new, list(key), key_col, start_after=start)
    return old.unionByName(new.select(*old.columns))


# Suppliers ------------------------------------------------------------------

def supplier_candidates(staged: DataFrame) -> DataFrame:
    rows = staged.filter((F.col("supplier_id") > 0) & has_version())
    return rows.groupBy("supplier_id").agg(F.min("supplier_name").alias("supplier_name"))


def merge_suppliers(staged: DataFrame, suppliers: DataFrame | None = None) -> DataFrame:
    """One member per supplier ID with the smallest name of its versioned rows."""
    out = merge_entity(supplier_candidates(staged), suppliers, ["supplier_id"], "supplier_key",
                       ["supplier_name"])
    return out.select("supplier_key", "supplier_id", "supplier_name")


# Products -------------------------------------------------------------------

def _title_ok(config: WarehouseConfig):
    return F.col("product_title").isNotNull() & ~F.col("product_title").isin(*config.excluded_titles)


def product_candidates(staged: DataFrame, suppliers: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = staged.filter(
        (F.col("product_id") > 0)
        & (F.col("supplier_id") > 0)
        & ~F.col("product_id").isin(*config.excluded_products)
        & (F.length(trim_spaces("product_title")) > config.min_title_length)
        & _title_ok(config)
    )
    rows = rows.join(suppliers.select("supplier_id", "supplier_key"), "supplier_id", "inner")
    return rows.groupBy("product_id", "supplier_id", "supplier_key").agg(
        F.max("product_title").alias("product_name"))


def merge_products(staged: DataFrame, suppliers: DataFrame, products: DataFrame | None = None,
                   config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product members per (product, supplier) of a known supplier; name is the greatest title."""
    cand = product_candidates(staged, suppliers, config)
    out = merge_entity(cand, products, ["product_id", "supplier_id"], "product_key",
                       ["product_name", "supplier_key"])
    cols = ["product_key", "product_id", "supplier_id", "supplier_key", "product_name"]
    if products is not None and "is_package" in products.columns:
        cols.append("is_package")
    return out.select(*cols)


def repair_product_names(staged: DataFrame, products: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every member's name becomes the greatest eligible title of its product over
    all staged history, whatever the supplier."""
    names = staged.filter(
        (F.col("product_id") > 0) & (F.col("supplier_id") > 0) & _title_ok(config)
    ).groupBy("product_id").agg(F.max("product_title").alias("_repaired"))
    return products.join(names, "product_id", "left").withColumn(
        "product_name", F.coalesce("_repaired", "product_name")
    ).drop("_repaired").select(*products.columns)


def flag_packages(products: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """``is_package`` for members whose supplier is a curated package supplier;
    a mark set by an earlier load is never cleared."""
    listed = supplier_master.filter(F.col("is_package")).select(
        F.col("supplier_id").cast("int").alias("supplier_id")).distinct().withColumn("_pkg", F.lit(True))
    prior = F.col("is_package") if "is_package" in products.columns else F.lit(False)
    out = products.join(listed, "supplier_id", "left").withColumn(
        "is_package", F.coalesce(prior, F.lit(False)) | F.col("_pkg").isNotNull()
    ).drop("_pkg")
    cols = [c for c in products.columns if c != "is_package"] + ["is_package"]
    return out.select(*cols)


# Agents ---------------------------------------------------------------------

AGENT_COLUMNS = ("agent_key", "distributor_id", "agent_name", "is_trade", "is_net", "agent_type",
                 "markup", "agent_group", "recognition_days")


def agent_candidates(staged: DataFrame) -> DataFrame:
    rows = staged.filter(F.col("distributor_id").isNotNull() & has_version())
    return rows.groupBy("distributor_id").agg(F.max("distributor_name").alias("agent_name"))


def merge_agents(staged: DataFrame, agents: DataFrame | None = None) -> DataFrame:
    """Agent members per distributor with the greatest feed name; new agents are direct."""
    defaults = {
        "is_trade": F.lit(False), "is_net": F.lit(False), "agent_type": F.lit(None).cast("string"),
        "markup": F.lit(None).cast("decimal(19,4)"), "agent_group": F.lit(None).cast("string"),
        "recognition_days": F.lit(None).cast("int"),
    }
    out = merge_entity(agent_candidates(staged), agents, ["distributor_id"], "agent_key", ["agent_name"], defaults)
    return out.select(*AGENT_COLUMNS)


def curated_agents(agent_master: DataFrame) -> DataFrame:
    """One curated row per distributor: identical repeats collapse, and of
    differing rows the greatest (by all columns) is taken."""
    cols = [c for c in agent_master.columns if c != "distributor_id"]
    am = agent_master.withColumn("distributor_id", F.col("distributor_id").cast("int"))
    return top_per_key(am, ["distributor_id"], [F.col(c) for c in cols], cols)


def sync_master_data(agents: DataFrame, agent_master: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply the curated agent list to agent members: trade and net flags, type,
    markup, group and recognition days; the curated name when feed names are
    disallowed.  Unlisted agents are direct, gross agents."""
    cur = curated_agents(agent_master).select(
        "distributor_id",
        F.col("agent_name").alias("c_name"), F.col("is_trade").alias("c_trade"),
        F.col("is_net").alias("c_net"), F.col("agent_type").alias("c_type"),
        F.col("markup").alias("c_markup"), F.col("agent_group").alias("c_group"),
        F.col("recognition_days").alias("c_days"), F.col("use_feed_name").alias("c_use_feed"),
        F.lit(True).alias("_listed"),
    )
    j = agents.join(cur, "distributor_id", "left")
    listed = F.col("_listed").isNotNull()
    out = j.select(
        *[c for c in agents.columns if c not in AGENT_COLUMNS[2:]],
        F.when(listed & (F.col("c_use_feed") == F.lit(False)), trim_spaces("c_name"))
        .otherwise(F.col("agent_name")).alias("agent_name"),
        F.when(listed, F.coalesce("c_trade", F.lit(False))).otherwise(F.lit(False)).alias("is_trade"),
        F.when(listed, F.coalesce("c_net", F.lit(False))).otherwise(F.lit(False)).alias("is_net"),
        F.when(listed, F.col("c_type")).alias("agent_type"),
        F.when(listed, F.col("c_markup")).cast("decimal(19,4)").alias("markup"),
        F.when(listed, F.col("c_group")).alias("agent_group"),
        F.coalesce(F.when(listed, F.col("c_days")), F.lit(config.default_recognition_days))
        .cast("int").alias("recognition_days"),
    )
    return out.select(*[c for c in agents.columns])


# Channels, resellers, orders -------------------------------------------------

def merge_channels(staged: DataFrame, channels: DataFrame | None = None) -> DataFrame:
    """Sales channels per trimmed channel ID with the greatest type and name."""
    rows = staged.withColumn("channel_id", trim_spaces("channel_id")).filter(
        F.col("channel_id").isNotNull() & (F.col("channel_id") != ""))
    cand = rows.groupBy("channel_id").agg(
        F.max("channel_type").alias("channel_type"), F.max("channel_name").alias("channel_name"))
    out = merge_entity(cand, channels, ["channel_id"], "channel_key", ["channel_type", "channel_name"])
    return out.select("channel_key", "channel_id", "channel_type", "channel_name")


def merge_resellers(staged: DataFrame, resellers: DataFrame | None = None) -> DataFrame:
    """Resellers per trimmed reseller ID with the greatest name."""
    rows = staged.withColumn("reseller_id", trim_spaces("reseller_id")).filter(
        F.col("reseller_id").isNotNull() & (F.col("reseller_id") != ""))
    cand = rows.groupBy("reseller_id").agg(F.max("reseller_name").alias("reseller_name"))
    out = merge_entity(cand, resellers, ["reseller_id"], "reseller_key", ["reseller_name"])
    return out.select("reseller_key", "reseller_id", "reseller_name")


def assign_order_keys(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dense order keys: orders not keyed yet get keys after the current maximum,
    in ascending order ID.  Existing keys never change."""
    orders = raw.select(trim_spaces("order_id").alias("order_id")).distinct()
    if existing is None:
        return assign_keys(orders, ["order_id"], "order_key").select("order_id", "order_key")
    start = max_key(existing, "order_key")
    new = orders.join(existing.select("order_id"), "order_id", "left_anti")
    return existing.select("order_id", "order_key").unionByName(
        assign_keys(new, ["order_id"], "order_key", start_after=start).select("order_id", "order_key"))
