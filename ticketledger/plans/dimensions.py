"""Published dimensions, the fiscal calendar and the flat sales view."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.calendar import fiscal_month, fiscal_quarter_label, fiscal_year_label
from ticketledger.functions.literals import date_literal
from ticketledger.functions.text import blank_to_null
from ticketledger.operators.maintenance import sync_dimension
from ticketledger.operators.ranking import top_per_key
from ticketledger.operators.sizing import broadcast_if_small
from ticketledger.plans.entities import curated_agents
from ticketledger.plans.fact import booking_revenue


def publish_supplier_dimension(suppliers: DataFrame, supplier_master: DataFrame,
                               dim: DataFrame | None = None) -> DataFrame:
    """Supplier members with curated package flag, group, manager, set and category."""
    sm = supplier_master.select(
        F.col("supplier_id").cast("int").alias("supplier_id"),
        F.coalesce(F.col("is_package"), F.lit(False)).alias("_pkg"),
        *[blank_to_null(c).alias(c) for c in ("supplier_group", "account_manager", "supplier_set", "category")],
    )
    j = suppliers.join(sm, "supplier_id", "left").withColumn("is_package", F.coalesce("_pkg", F.lit(False))).drop("_pkg")
    src = j.select("supplier_key", "supplier_id", "supplier_name", "is_package", "supplier_group",
                   "account_manager", "supplier_set", "category")
    if dim is None:
        return src.withColumn("is_active", F.lit(True))
    upd = [c for c in src.columns if c not in ("supplier_id",)]
    return sync_dimension(dim.drop("is_active"), src, ["supplier_id"], upd)


def curated_products(product_master: DataFrame) -> DataFrame:
    """One curated row per (product, supplier): the smallest non-NULL trimmed value per column."""
    cols = ("city", "region", "country", "category")
    pm = product_master.select(F.col("product_id").cast("int").alias("product_id"),
                               F.col("supplier_id").cast("int").alias("supplier_id"),
                               *[blank_to_null(c).alias(c) for c in cols])
    return pm.groupBy("product_id", "supplier_id").agg(*[F.min(c).alias(c) for c in cols])


def publish_product_dimension(products: DataFrame, product_master: DataFrame,
                              dim: DataFrame | None = None) -> DataFrame:
    """Product members with curated city, region, country and category."""
    j = products.join(curated_products(product_master), ["product_id", "supplier_id"], "left")
    src = j.select("product_key", "product_id", "supplier_id", "product_name", "city", "region", "country",
                   "category", F.coalesce("is_package", F.lit(False)).alias("is_package"))
    if dim is None:
        return src.withColumn("is_active", F.lit(True))
    upd = [c for c in src.columns if c not in ("product_id", "supplier_id")]
    return sync_dimension(dim.drop("is_active"), src, ["product_id", "supplier_id"], upd)


def publish_plain_dimension(members: DataFrame, business_key: str, dim: DataFrame | None = None) -> DataFrame:
    """A dimension without curated attributes, such as channels and resellers; members that vanish become inactive."""
    if dim is None:
        return members.withColumn("is_active", F.lit(True))
    return sync_dimension(dim.drop("is_active"), members, [business_key], [c for c in members.columns if c != business_key])


AGENT_DIM_INSERT_ONLY = ("external_id", "trade_body_no")


def publish_agent_dimension(agents: DataFrame, agent_master: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Agent members after the curated sync, with curated channel, region and the
    insert-only external ID and trade-body number."""
    cur = curated_agents(agent_master).select(
        "distributor_id", *[blank_to_null(c).alias(c) for c in ("channel", "region", "external_id", "trade_body_no")])
    j = agents.join(cur, "distributor_id", "left")
    src = j.select("agent_key", "distributor_id", "agent_name", "is_trade", "is_net", "agent_type", "markup",
                   "channel", "region", "external_id", "trade_body_no")
    if dim is None:
        return src.withColumn("is_active", F.lit(True))
    upd = [c for c in src.columns if c not in ("distributor_id",) + AGENT_DIM_INSERT_ONLY]
    return sync_dimension(dim.drop("is_active"), src, ["distributor_id"], upd, insert_only=AGENT_DIM_INSERT_ONLY)


def all_members(dimensions: dict[str, DataFrame]) -> DataFrame:
    """The members of several dimensions in one table, named by ``dimension``; attributes that one lacks are NULL."""
    named = [members.select(F.lit(name).alias("dimension"), "*") for name, members in dimensions.items()]
    return reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), named)


def fiscal_calendar(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
                    config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per day with calendar parts, English names, ISO week, weekend
    flag and fiscal year, month and quarter."""
    start = start or config.calendar_start
    end = end or config.calendar_end
    d = F.col("date")
    days = spark.range(1).select(F.explode(F.sequence(date_literal(start), date_literal(end))).alias("date"))
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.weekofyear(d).alias("iso_week"), F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "MMMM").alias("month_name"),
        F.substring(F.date_format(d, "MMMM"), 1, 3).alias("month_short"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        fiscal_year_label(d, config.fiscal_start_month).alias("fiscal_year"),
        fiscal_month(d, config.fiscal_start_month).alias("fiscal_month"),
        fiscal_quarter_label(d, config.fiscal_start_month).alias("fiscal_quarter"),
    )


def trading_calendar(calendar: DataFrame, bookings: DataFrame, fact: DataFrame, as_of: dt.date) -> DataFrame:
    """The calendar with flags of the periods that hold ``as_of`` and the sales of bookings created on each day.

    Revenue also runs up within the fiscal year, beside the sum on the same day of the year before.
    """
    sales = booking_revenue(fact, "order_id", "product_id")
    created = bookings.select("order_id", "product_id", F.to_date("created_at").alias("date"))
    daily = created.join(sales, ["order_id", "product_id"], "left").groupBy("date").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("revenue").alias("revenue"))
    money, today, day = "decimal(38,4)", date_literal(as_of), F.col("date")
    to_date = Window.partitionBy("fiscal_year").orderBy("date")
    days = calendar.join(daily, "date", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(money))
    days = days.withColumn("revenue_to_date", F.sum("revenue").over(to_date).cast(money))
    earlier = days.select(day.alias("earlier"), F.col("revenue_to_date").alias("revenue_to_date_last_year"))

    def current(period: str):
        return F.date_trunc(period, day) == F.date_trunc(period, today)

    return days.join(earlier, F.add_months(day, -12) == F.col("earlier"), "left").select(
        day.alias("day"), F.col("iso_week").alias("week"), "quarter", "day_name", "month_name", "fiscal_year",
        "fiscal_month", "fiscal_quarter", "is_weekend", (day == today).alias("is_today"),
        current("week").alias("is_current_week"), current("month").alias("is_current_month"),
        current("year").alias("is_current_year"), F.coalesce("bookings", F.lit(0)).alias("bookings"), "revenue",
        "revenue_to_date", "revenue_to_date_last_year")


def sales_view(fact: DataFrame, products: DataFrame, suppliers: DataFrame, agents: DataFrame,
               calendar: DataFrame, channels: DataFrame | None = None, resellers: DataFrame | None = None) -> DataFrame:
    """Flat reporting view: fact with product, supplier and agent dimensions and
    the calendar in two roles (booking creation, departure), ``Unknown`` labels
    for missing members and places, and four flags.  Inactive members stay visible.

    The joins carry each fact row as one value: copying all its columns through every join costs most of the time."""
    p = products.select("product_key", "product_name", "city", F.col("region").alias("product_region"), "country",
                        F.col("category").alias("product_category"), F.col("is_package").alias("is_package_product"))
    s = suppliers.select("supplier_key", "supplier_name", "supplier_group",
                         F.col("account_manager").alias("supplier_manager"),
                         F.col("category").alias("supplier_category"))
    a = agents.select("agent_key", "agent_name", F.col("channel").alias("agent_channel"),
                      F.col("region").alias("agent_region"), "is_trade", "is_net", "agent_type")
    created = calendar.select(F.col("date").alias("created_date"), F.col("fiscal_year").alias("created_fiscal_year"),
                              F.col("year").alias("created_year"), F.col("month").alias("created_month"))
    departs = calendar.select(
        F.col("date").alias("departure_date"), F.col("year").alias("departure_year"),
        F.col("month").alias("departure_month"), F.col("month_name").alias("departure_month_name"),
        F.col("fiscal_month").alias("departure_fiscal_month"), F.col("fiscal_quarter").alias("departure_fiscal_quarter"),
        F.col("is_weekend").alias("departs_on_weekend"))
    members = {"product_key": broadcast_if_small(p), "supplier_key": broadcast_if_small(s), "agent_key": broadcast_if_small(a),
               "created_date": F.broadcast(created), "departure_date": F.broadcast(departs)}
    unknown = {}
    if channels is not None and "channel_key" in fact.columns:
        members["channel_key"] = broadcast_if_small(channels.select("channel_key", "channel_type", "channel_name"))
        unknown["channel_name"] = F.coalesce("channel_name", F.lit("Unknown Channel"))
    if resellers is not None and "reseller_key" in fact.columns:
        members["reseller_key"] = broadcast_if_small(resellers.select("reseller_key", "reseller_name"))
        unknown["reseller_name"] = F.coalesce("reseller_name", F.lit("Unknown Reseller"))
    v = fact.select(*members, F.struct(*[c for c in fact.columns if c not in members]).alias("_row"))
    for key, table in members.items():
        v = v.join(table, key, "left")
    found = [c for c in v.columns if c not in members and c != "_row"]
    return v.select(*reversed(members), "_row.*", *found).withColumns({
        **unknown,
        "product_name": F.coalesce("product_name", F.lit("Unknown Product")),
        "supplier_name": F.coalesce("supplier_name", F.lit("Unknown Supplier")),
        "agent_name": F.coalesce("agent_name", F.lit("Unknown Agent")),
        **{c: F.coalesce(c, F.lit("Unknown")) for c in ("city", "product_region", "country")},
        "is_revenue_line": F.col("invoice_type").isin("Revenue", "Refunds", "Discounts"),
        "is_commission_line": F.col("invoice_type").isin("Tour Commissions", "VAT Commissions"),
        "is_debit": F.col("marker") == "D",
        "is_cancelled": F.coalesce(F.col("booking_status") == "Cancelled", F.lit(False))
        | F.coalesce(F.col("invoice_type") == "Refunds", F.lit(False)),
    })
