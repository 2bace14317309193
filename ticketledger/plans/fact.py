"""The sales fact: invoice lines with booking attributes, commission rows per
trade order, product and currency, currency conversion and P&L measures.

Commission rows are summed per (order, product, currency) with a partial
aggregate, so a group order with many lines is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.text import trim_spaces
from ticketledger.operators.maintenance import assign_keys, max_key, replace_groups, update_from
from ticketledger.operators.ranking import top_per_key
from ticketledger.operators.sizing import MAX_NARROW_ROWS, broadcast_if_small

COMMISSION_COLUMNS = ("order_id", "product_id", "currency", "invoice_type", "amount", "marker", "category",
                      "version_num")
DEC = "decimal(19,4)"


def _standard_trade_lines(lines: DataFrame, bookings: DataFrame, agents: DataFrame) -> DataFrame:
    b = bookings.select("order_id", "product_id", F.col("booking_type").alias("_btype"))
    a = agents.select("distributor_id", F.col("is_net").alias("_net"), F.col("agent_type").alias("_atype"))
    j = lines.join(b, ["order_id", "product_id"], "inner").join(broadcast_if_small(a, MAX_NARROW_ROWS), "distributor_id", "left")
    return j.filter(
        (F.col("_btype") == "Trade")
        & ~F.coalesce(F.col("_net"), F.lit(False))
        & ~F.coalesce(F.col("_atype") == "CostPlus", F.lit(False))
        & (F.col("product_id") > 0)
    )


def _summed_rows(lines: DataFrame, value_col: str, invoice_type: str) -> DataFrame:
    g = lines.groupBy("order_id", "product_id", "currency").agg(
        F.sum(value_col).alias("_total"), F.max("version_num").alias("version_num"))
    g = g.filter(F.col("_total").isNotNull() & (F.col("_total") != 0))
    return g.select(
        "order_id", "product_id", "currency", F.lit(invoice_type).alias("invoice_type"),
        F.abs("_total").cast(DEC).alias("amount"),
        F.when(F.col("_total") > 0, F.lit("C")).otherwise(F.lit("D")).alias("marker"),
        F.lit(4).alias("category"), "version_num",
    )


def commission_lines(lines: DataFrame, bookings: DataFrame, agents: DataFrame) -> DataFrame:
    """One ``Tour Commissions`` row per (order, product > 0, currency) of standard
    trade agents: abs(sum of commission), marker C when the sum is positive."""
    priced = lines.filter(F.col("line_kind").isin("ticket", "reprice"))
    return _summed_rows(_standard_trade_lines(priced, bookings, agents), "commission", "Tour Commissions")


def vat_commission_lines(lines: DataFrame, bookings: DataFrame, agents: DataFrame) -> DataFrame:
    """``VAT Commissions`` rows from the distributor tax of the same lines, each
    transaction counted once."""
    priced = lines.filter(F.col("line_kind").isin("ticket", "reprice"))
    eligible = _standard_trade_lines(priced, bookings, agents).dropDuplicates(["transaction_id", "currency"])
    return _summed_rows(eligible, "distributor_tax", "VAT Commissions")


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """Per (order, product): the override entered last, ties to the larger commission."""
    o = overrides.filter(F.col("commission").isNotNull()).select(
        trim_spaces("order_id").alias("order_id"), F.col("product_id").cast("int").alias("product_id"),
        "entered_at", F.col("commission").cast(DEC).alias("commission"))
    return top_per_key(o, ["order_id", "product_id"], [F.col("entered_at"), F.col("commission")], ["commission"])


def override_commissions(commissions: DataFrame, overrides: DataFrame) -> DataFrame:
    """Commission rows take the latest manual amount for their order and product."""
    o = latest_overrides(overrides).withColumn("_hit", F.lit(True))
    j = commissions.join(o, ["order_id", "product_id"], "left")
    hit = F.col("_hit").isNotNull()
    return j.withColumn("amount", F.when(hit, F.col("commission")).otherwise(F.col("amount")).cast(DEC)).withColumn(
        "is_overridden", hit).drop("commission", "_hit")


def settled_commissions(lines: DataFrame, bookings: DataFrame, agents: DataFrame, overrides: DataFrame) -> DataFrame:
    """What agents are settled by: tour commissions after manual amounts, and VAT commissions."""
    tour = override_commissions(commission_lines(lines, bookings, agents), overrides)
    return tour.unionByName(vat_commission_lines(lines, bookings, agents), allowMissingColumns=True)


def name_payment_methods(rows: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """The reported name of each payment method; spellings that the list lacks stay as they are."""
    listed = payment_methods.groupBy(F.col("raw_method").alias("payment_method")).agg(F.min("method").alias("_method"))
    return rows.join(listed, "payment_method", "left").withColumn("payment_method", F.coalesce("_method", "payment_method")).drop("_method")


def fact_rows(lines: DataFrame, commissions: DataFrame, bookings: DataFrame, channels: DataFrame | None = None,
              resellers: DataFrame | None = None) -> DataFrame:
    """Invoice lines plus commission rows, each with its booking's attributes and
    the channel and reseller keys of its transaction.

    Commission rows carry the booking's distributor and no transaction code.
    """
    if channels is not None and "channel_id" in lines.columns:
        lines = lines.join(channels.select("channel_id", "channel_key"), "channel_id", "left")
    if resellers is not None and "reseller_id" in lines.columns:
        lines = lines.join(resellers.select("reseller_id", "reseller_key"), "reseller_id", "left")
    b = bookings.select(
        "order_id", "product_id", F.col("booking_key"), F.col("distributor_id").alias("_b_dist"),
        "booking_type", F.col("status").alias("booking_status"), "package_type", "cancelled_at",
        F.to_date("created_at").alias("created_date"), "departure_date", "fiscal_year")
    line_part = lines.join(b, ["order_id", "product_id"], "left").drop("_b_dist")
    comm = commissions.join(b, ["order_id", "product_id"], "left").withColumn(
        "distributor_id", F.col("_b_dist")).drop("_b_dist").withColumn("line_kind", F.lit("commission"))
    return line_part.unionByName(comm, allowMissingColumns=True)


def with_dimension_keys(rows: DataFrame, products: DataFrame, suppliers: DataFrame, agents: DataFrame) -> DataFrame:
    """Rows with ``product_key``, ``supplier_key`` and ``agent_key``; NULL where a row has no such member."""

    def keys(members: DataFrame, *columns: str) -> DataFrame:
        return broadcast_if_small(members.select(*columns), MAX_NARROW_ROWS)

    return (
        rows.join(keys(products, "product_id", "supplier_id", "product_key"), ["product_id", "supplier_id"], "left")
        .join(keys(suppliers, "supplier_id", "supplier_key"), "supplier_id", "left")
        .join(keys(agents, "distributor_id", "agent_key"), "distributor_id", "left")
    )


def profit_and_loss(fact: DataFrame) -> DataFrame:
    """Signed P&L measures per fact line in base currency (see README for the
    formulas); every measure is 0 on lines it does not concern, so they sum
    over any grouping and a full refund nets to zero."""
    zero = F.lit(0).cast(DEC)
    s = F.when(F.col("marker") == "C", F.lit(-1)).otherwise(F.lit(1))
    rate = F.coalesce(F.col("rate").cast("decimal(18,6)"), F.lit(1).cast("decimal(18,6)"))
    tax_bc = F.abs(F.round(F.coalesce(F.col("general_tax"), zero) * rate, 4))
    rev = F.coalesce(F.col("revenue_bc"), zero)
    t = F.col("invoice_type")

    def on(cond, value):
        return F.when(cond, value).otherwise(zero).cast(DEC)

    m = {
        "turnover": on(t == "Revenue", s * rev),
        "tax": on(t == "Revenue", s * tax_bc),
        "discounts": on(t == "Discounts", -s * rev),
        "cancelled": on(t == "Refunds", -s * (rev - tax_bc)),
        "commissions": on(t.isin("Tour Commissions", "VAT Commissions"), -s * rev),
        "product_costs": on(t.isin("Revenue", "Refunds"), s * F.abs(F.coalesce(F.col("cost_bc"), zero))),
        "net_quantity": F.when(F.col("line_kind") == "ticket", s * F.coalesce(F.col("quantity"), F.lit(0)))
        .otherwise(F.lit(0)).cast("int"),
    }
    # All measures in one step: each step on its own would copy every column of the fact.
    m["gross_order_value"] = (m["turnover"] - m["discounts"] - m["tax"]).cast(DEC)
    m["net_order_value"] = (m["gross_order_value"] - m["cancelled"]).cast(DEC)
    m["gross_margin"] = (m["net_order_value"] - m["commissions"] - m["product_costs"]).cast(DEC)
    return fact.withColumns({**m, "net_margin": m["gross_margin"]})


PNL_COLUMNS = ("turnover", "tax", "discounts", "cancelled", "commissions", "product_costs", "net_quantity",
               "gross_order_value", "net_order_value", "gross_margin", "net_margin")


def booking_revenue(fact: DataFrame, *key: str) -> DataFrame:
    """Net sales (turnover less discounts and cancellations) of the invoice lines, by ``key``."""
    lines = fact.filter(F.col("line_kind") != "commission")
    net = F.sum(F.col("turnover") - F.col("discounts") - F.col("cancelled"))
    return lines.groupBy(*key).agg(net.cast("decimal(38,4)").alias("revenue"))


#: What the fact tells about each sale, beside its amounts.
SALE_DETAILS = ("list_price", "list_price_bc", "ticket_type", "passenger_type", "channel_key", "ticket_number", "merchant",
                "actual_supplier", "payment_reference", "payment_method")


def passenger_type(c="product_type"):
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "Adult", F.lit("Adult")).when(col == "Child", F.lit("Child")).otherwise(F.lit("Other"))


def fact_business_key():
    """Business key of a fact row: (transaction code, invoice type) for invoice lines;
    (order, product, currency, invoice type) for commission rows."""
    return F.when(
        F.col("transaction_code").isNotNull(),
        F.concat_ws("|", F.lit("L"), F.col("transaction_code"), F.col("invoice_type")),
    ).otherwise(F.concat_ws("|", F.lit("C"), F.col("order_id"), F.col("product_id").cast("string"),
                            F.coalesce(F.col("currency"), F.lit("")), F.col("invoice_type")))


def key_fact(rows: DataFrame, previous: DataFrame | None = None, last_key: int | None = None) -> DataFrame:
    """Fact rows with the order-product-transaction code, passenger type and a
    dense ``fact_key``: rows already keyed keep their key, new rows get keys after
    the current maximum in line order (``last_key``, where ``previous`` holds some of
    the keyed rows only)."""
    rows = rows.withColumn("_fact_bk", fact_business_key()).withColumn(
        "opt_code", F.concat(F.coalesce(F.col("order_id"), F.lit("")), F.lit("-"),
                             F.coalesce(F.col("product_id").cast("string"), F.lit("")), F.lit("-"),
                             F.coalesce(F.col("transaction_code"), F.lit("")))
    ).withColumn("passenger_type", passenger_type()).withColumn("ticket_type", F.col("product_type"))
    start = 0
    if previous is not None and "fact_key" in previous.columns:
        known = previous.select(F.col("_fact_bk").alias("_known_bk"), F.col("fact_key"))
        rows = rows.join(known, rows["_fact_bk"] == known["_known_bk"], "left").drop("_known_bk")
        start = max_key(previous, "fact_key") if last_key is None else last_key
    else:
        rows = rows.withColumn("fact_key", F.lit(None).cast("long"))
    old = rows.filter(F.col("fact_key").isNotNull())
    new_keys = assign_keys(rows.filter(F.col("fact_key").isNull()).select("_fact_bk").distinct(), ["_fact_bk"],
                           "_new_key", start_after=start)
    new = rows.filter(F.col("fact_key").isNull()).drop("fact_key").join(new_keys, "_fact_bk", "inner").withColumnRenamed(
        "_new_key", "fact_key")
    return old.unionByName(new)


def load_fact(fact: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Insert fact rows not loaded yet, with dense fact keys in line order and an
    order-product-transaction code."""
    rows = new_rows.withColumn(
        "opt_code", F.concat(F.coalesce(F.col("order_id"), F.lit("")), F.lit("-"),
                             F.coalesce(F.col("product_id").cast("string"), F.lit("")), F.lit("-"),
                             F.coalesce(F.col("transaction_code"), F.lit(""))),
    ).withColumn("passenger_type", passenger_type())
    order = ["_k_code", "invoice_type", "order_id", "_k_product", "currency"]
    rows = rows.withColumn("_k_code", F.coalesce("transaction_code", F.lit(""))).withColumn(
        "_k_product", F.coalesce("product_id", F.lit(-1)))
    if fact is None:
        return assign_keys(rows, order, "fact_key").drop("_k_code", "_k_product")
    start = max_key(fact, "fact_key")
    fresh = rows.join(fact.select("transaction_code", "invoice_type", "order_id", "product_id", "currency"),
                      [rows["transaction_code"].eqNullSafe(fact["transaction_code"]),
                       rows["invoice_type"] == fact["invoice_type"],
                       rows["order_id"] == fact["order_id"],
                       rows["product_id"].eqNullSafe(fact["product_id"]),
                       rows["currency"].eqNullSafe(fact["currency"])], "left_anti")
    keyed = assign_keys(fresh, order, "fact_key", start_after=start).drop("_k_code", "_k_product")
    return fact.unionByName(keyed, allowMissingColumns=True)


def revise_fact(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Refresh fact rows from revised lines: amount, marker, commission, cost,
    version, currencies and order time."""
    cols = ["marker", "amount", "commission", "cost", "currency", "supplier_currency", "version_num", "order_time"]
    src = lines.filter(F.col("transaction_code").isNotNull()).select("transaction_code", "invoice_type", *cols)
    return update_from(fact, src, ["transaction_code", "invoice_type"], {c: F.col("src_" + c) for c in cols})


def regenerate_commissions(fact: DataFrame, commissions: DataFrame, touched_orders: DataFrame) -> DataFrame:
    """Delete commission rows of touched orders and add the regenerated ones."""
    return replace_groups(fact, commissions, touched_orders, ["order_id"],
                          F.col("invoice_type").isin("Tour Commissions", "VAT Commissions"))

