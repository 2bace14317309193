"""Reports over the sales fact and the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.literals import date_literal
from ticketledger.functions.parse import DATE_PATTERN
from ticketledger.functions.text import trim_spaces

SUM_TYPE = "decimal(38,4)"


def _sign():
    return F.when(F.col("marker") == "C", F.lit(-1)).otherwise(F.lit(1))


def supplier_accruals(fact: DataFrame, agents: DataFrame, as_of, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recognition date = departure minus the agent's recognition days (default
    56); a line is accrued while ``as_of`` precedes that date."""
    a = agents.select("distributor_id", F.col("recognition_days").alias("_days"))
    j = fact.join(a, "distributor_id", "left")
    days = F.coalesce(F.col("_days"), F.lit(config.default_recognition_days))
    rec = F.date_sub(F.col("departure_date"), days)
    return j.withColumn("recognition_date", rec).withColumn(
        "is_accrued", date_literal(as_of) < F.col("recognition_date")).drop("_days")


def debtor_balance(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Signed invoiced amount minus payments received, per order and currency."""
    invoiced = lines.groupBy("order_id", "currency").agg(
        F.sum(_sign() * F.col("amount")).cast(SUM_TYPE).alias("invoiced"))
    paid = (
        payments.dropDuplicates(["payment_id"])
        .select(trim_spaces("order_id").alias("order_id"), trim_spaces("currency").alias("currency"), "amount")
        .filter(F.col("order_id").isNotNull() & F.col("currency").isNotNull())
        .groupBy("order_id", "currency").agg(F.sum("amount").cast(SUM_TYPE).alias("paid"))
    )
    j = invoiced.join(paid, ["order_id", "currency"], "full_outer")
    zero = F.lit(0).cast(SUM_TYPE)
    return j.withColumn("balance", (F.coalesce("invoiced", zero) - F.coalesce("paid", zero)).cast(SUM_TYPE))


def bookings_by_departure_month(pnl: DataFrame) -> DataFrame:
    """Per departure month: distinct bookings, net tickets and signed revenue."""
    return pnl.groupBy(F.date_format("departure_date", "yyyy-MM").alias("departure_month")).agg(
        F.count_distinct("order_id", "product_id").alias("bookings"),
        F.sum("net_quantity").cast("bigint").alias("tickets"),
        F.sum(F.col("turnover") - F.col("discounts") - F.col("cancelled")).cast(SUM_TYPE).alias("revenue"),
    )


def sales_summary(fact: DataFrame) -> DataFrame:
    """Signed base-currency sales rolled up by fiscal year, booking type and
    invoice type, with subtotals and a grand total; ``level`` counts rolled-up columns."""
    g = fact.rollup("fiscal_year", "booking_type", "invoice_type").agg(
        F.sum(_sign() * F.col("revenue_bc")).cast(SUM_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        (F.grouping("fiscal_year") + F.grouping("booking_type") + F.grouping("invoice_type")).alias("level"),
    )
    return g.select("fiscal_year", "booking_type", "invoice_type", F.col("level").cast("int"), "revenue", "lines")


def signed_revenue_by_fiscal_year(fact: DataFrame) -> DataFrame:
    """Signed GBP revenue and line count by departure fiscal year and booking type."""
    rev = fact.filter(F.col("invoice_type").isin("Revenue", "Refunds"))
    return rev.groupBy("fiscal_year", "booking_type").agg(
        F.sum(_sign() * F.col("revenue_bc")).cast(SUM_TYPE).alias("revenue_gbp"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_orders_by_agent_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per distributor and transaction month over the whole export."""
    d = trim_spaces("transaction_date")
    month = F.when(d.rlike(DATE_PATTERN), F.substring(d, 1, 7))
    return raw.groupBy(trim_spaces("distributor_id").alias("distributor_id"), month.alias("month")).agg(
        F.approx_count_distinct(trim_spaces("order_id"), rsd).cast("bigint").alias("orders"))


def lead_time_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of booking lead time in days per product."""
    rows = staged.filter(F.col("created_at").isNotNull() & F.col("departure_date").isNotNull()
                         & (F.col("product_id") > 0))
    lead = F.datediff("departure_date", F.to_date("created_at"))
    q = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(lead, [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("product_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def rate_coverage(fact: DataFrame) -> DataFrame:
    """Lines and signed base-currency revenue per currency and resolved rate type
    (NULL rate type: converted at 1 for want of a rate)."""
    return fact.groupBy("currency", "rate_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_sign() * F.col("revenue_bc")).cast(SUM_TYPE).alias("revenue_bc"),
    )


def agent_revenue_by_fiscal_year(pnl: DataFrame, agents: DataFrame) -> DataFrame:
    """Signed revenue (turnover - discounts - cancelled), commissions and lines per
    agent and departure fiscal year."""
    g = pnl.groupBy("distributor_id", "fiscal_year").agg(
        F.sum(F.col("turnover") - F.col("discounts") - F.col("cancelled")).cast(SUM_TYPE).alias("revenue"),
        F.sum("commissions").cast(SUM_TYPE).alias("commissions"),
        F.count(F.lit(1)).alias("lines"),
    )
    names = agents.select("distributor_id", "agent_name")
    return g.join(names, "distributor_id", "left").select(
        "distributor_id", "agent_name", "fiscal_year", "revenue", "commissions", "lines")
