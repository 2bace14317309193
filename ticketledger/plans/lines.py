"""Invoice lines: ticket, reprice and discount lines from staged transactions,
net and cost-plus agent pricing, and the rejects that explain every
transaction that yields no line.

All three line kinds and the rejects come from one annotated pass over the
transactions, so every transaction lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.parse import version_number
from ticketledger.functions.text import trim_spaces
from ticketledger.operators.sizing import MAX_NARROW_ROWS, broadcast_if_small

LINE_COLUMNS = (
    "transaction_code", "invoice_type", "marker", "order_id", "product_id", "supplier_id",
    "distributor_id", "amount", "quantity", "commission", "cost", "currency", "category", "order_time",
)
# Transaction attributes carried on each line for pricing, rates and reports.
LINE_EXTRA_COLUMNS = (
    "transaction_id", "line_kind", "version_num", "supplier_currency", "general_tax",
    "distributor_tax", "product_type", "channel_id", "reseller_id", "is_pending",
)
# What only the line of a ticket tells, by the staged column that says it.
TICKET_DETAILS = {
    "ticket_number": "ticket_number", "merchant": "merchant", "actual_supplier": "flag_value",
    "payment_reference": "payment_reference", "payment_method": "payment_method",
}
# Staged columns that neither lines nor rejects are made from; they stay behind when transactions are joined.
UNUSED_COLUMNS = (
    "modified_at", "created_at", "departure_date", "product_title", "combi_type", "supplier_name", "distributor_name",
    "arrived_at", "file_name", "client_reference", "channel_type", "channel_name", "reseller_name", "net_sale_price",
    "net_supplier_price", "flag_name",
)


def invoice_status_seed(spark) -> DataFrame:
    """The seven invoice-status rows: status, invoice type, D/C marker and type/status IDs."""
    from ticketledger.config import INVOICE_STATUS_SEED

    return spark.createDataFrame(
        INVOICE_STATUS_SEED,
        "status_map_id int, status string, invoice_type string, marker string, type_id int, status_id int")


def line_kind(product_id: Column | str = "product_id", supplier_id: Column | str = "supplier_id") -> Column:
    """ticket: product and supplier > 0; reprice: product > 0 with supplier 0 or
    NULL; discount: product 0; NULL for anything else."""
    p = F.col(product_id) if isinstance(product_id, str) else product_id
    s = F.col(supplier_id) if isinstance(supplier_id, str) else supplier_id
    return (
        F.when((p > 0) & (s > 0), F.lit("ticket"))
        .when((p > 0) & (s.isNull() | (s == 0)), F.lit("reprice"))
        .when(p == 0, F.lit("discount"))
    )


def route_lines(staged: DataFrame) -> DataFrame:
    return staged.select("transaction_id", line_kind().alias("line_kind"))


def reprice_suppliers(products: DataFrame) -> DataFrame:
    """The supplier of each product's member with the lowest product key."""
    return products.groupBy("product_id").agg(
        F.min_by("supplier_id", "product_key").alias("_reprice_supplier"))


def annotate_transactions(
    staged: DataFrame, bookings: DataFrame, products: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Transactions with their line kind, booking, product match and the first
    reason, if any, that stops them from yielding a line."""
    bk = bookings.select(
        "order_id", "product_id",
        F.col("booking_type").alias("_booking_type"),
        F.col("created_at").alias("_booking_created_at"),
        F.lit(True).alias("_has_booking"),
    )
    pairs = products.select("product_id", "supplier_id").distinct().withColumn("_has_pair", F.lit(True))
    t = (
        staged.drop(*UNUSED_COLUMNS).withColumn("line_kind", line_kind())
        .join(bk, ["order_id", "product_id"], "left")
        .join(broadcast_if_small(pairs, MAX_NARROW_ROWS), ["product_id", "supplier_id"], "left")
        .join(broadcast_if_small(reprice_suppliers(products), MAX_NARROW_ROWS), "product_id", "left")
    )
    kind = F.col("line_kind")
    priced = kind.isin("ticket", "reprice")
    blank_version = F.col("version").isNull() | (trim_spaces("version") == "")
    known_status = F.coalesce(F.col("invoice_status").isin(*config.revenue_statuses, config.refund_status), F.lit(False))
    no_product = ((kind == "ticket") & F.col("_has_pair").isNull()) | (
        (kind == "reprice") & F.col("_reprice_supplier").isNull())
    reason = (
        F.when(kind.isNull(), F.lit("unroutable"))
        .when(F.col("distributor_id").isNull(), F.lit("no_distributor"))
        .when(priced & blank_version, F.lit("blank_version"))
        .when(priced & ~known_status, F.lit("unknown_status"))
        .when(F.col("_has_booking").isNull(), F.lit("no_booking"))
        .when(no_product, F.lit("no_product"))
    )
    return t.withColumn("reject_reason", reason)


def _shared_line_columns(t: DataFrame, config: WarehouseConfig) -> DataFrame:
    dist = F.col("distributor_id")
    commission = F.when(
        dist.isin(*config.reseller_fee_distributors),
        F.col("net_distributor_fee") + F.coalesce(F.col("net_reseller_fee"), F.lit(0).cast("decimal(19,4)")),
    ).otherwise(F.col("net_distributor_fee"))
    later = F.col("_booking_created_at") > F.col("transaction_at")
    return t.select(
        F.replace(F.col("transaction_id"), F.lit("-"), F.lit("")).alias("transaction_code"),
        "invoice_type", "marker", "order_id", "product_id",
        F.col("_line_supplier").cast("int").alias("supplier_id"),
        "distributor_id",
        F.abs("sale_price").cast("decimal(19,4)").alias("amount"),
        F.abs("pcs").cast("int").alias("quantity"),
        commission.cast("decimal(19,4)").alias("commission"),
        F.col("_cost").cast("decimal(19,4)").alias("cost"),
        F.when(dist.isin(*config.usd_billed_distributors), F.lit(config.usd_currency))
        .otherwise(F.col("sales_currency")).alias("currency"),
        F.when(F.col("_booking_type") == "Trade", F.lit(4)).otherwise(F.lit(2)).alias("category"),
        F.when(F.coalesce(later, F.lit(False)), F.col("_booking_created_at"))
        .otherwise(F.col("transaction_at")).alias("order_time"),
        "transaction_id", "line_kind",
        version_number("version").alias("version_num"),
        "supplier_currency", "general_tax", "distributor_tax", "product_type", "channel_id", "reseller_id",
        "is_pending", "list_price",
        *[F.when(F.col("line_kind") == "ticket", F.col(staged)).alias(name) for name, staged in TICKET_DETAILS.items()],
    )


def _status_type(config: WarehouseConfig) -> Column:
    s = F.col("invoice_status")
    return F.when(s.isin(*config.revenue_statuses), F.lit("Revenue")).when(s == config.refund_status, F.lit("Refunds"))


def ticket_lines(annotated: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue or refund lines of ticket transactions; the cost is the local price."""
    t = annotated.filter((F.col("line_kind") == "ticket") & F.col("reject_reason").isNull())
    inv = _status_type(config)
    marker = F.when(F.col("sale_price") < 0, F.lit("C")).when(inv == "Refunds", F.lit("C")).otherwise(F.lit("D"))
    t = t.withColumn("invoice_type", inv).withColumn("marker", marker).withColumn(
        "_line_supplier", F.col("supplier_id")).withColumn("_cost", F.col("local_currency_price"))
    return _shared_line_columns(t, config)


def reprice_lines(annotated: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reprice lines: the supplier comes from the product, the marker from the price sign."""
    t = annotated.filter((F.col("line_kind") == "reprice") & F.col("reject_reason").isNull())
    marker = F.when(F.col("sale_price") < 0, F.lit("C")).otherwise(F.lit("D"))
    t = t.withColumn("invoice_type", _status_type(config)).withColumn("marker", marker).withColumn(
        "_line_supplier", F.col("_reprice_supplier")).withColumn("_cost", F.lit(None).cast("decimal(19,4)"))
    return _shared_line_columns(t, config)


def discount_lines(annotated: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Discount lines of voucher transactions; the staff distributor earns nothing."""
    t = annotated.filter((F.col("line_kind") == "discount") & F.col("reject_reason").isNull())
    marker = F.when(F.col("sale_price") >= 0, F.lit("D")).otherwise(F.lit("C"))
    t = t.withColumn("invoice_type", F.lit("Discounts")).withColumn("marker", marker).withColumn(
        "_line_supplier", F.lit(None).cast("int")).withColumn("_cost", F.lit(None).cast("decimal(19,4)"))
    out = _shared_line_columns(t, config)
    return out.withColumn(
        "commission",
        F.when(F.col("distributor_id") == config.staff_distributor, F.lit(0).cast("decimal(19,4)"))
        .otherwise(F.col("commission")),
    )


def line_rejects(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.col("reject_reason").isNotNull()).select(
        "transaction_id", F.col("reject_reason").alias("reason"))


def _agent_terms(agents: DataFrame) -> DataFrame:
    terms = agents.select("distributor_id", F.col("is_net").alias("_is_net"),
                          F.col("agent_type").alias("_agent_type"), F.col("markup").alias("_markup"))
    return broadcast_if_small(terms, MAX_NARROW_ROWS)


def net_agent_pricing(lines: DataFrame, agents: DataFrame) -> DataFrame:
    """Net agents in trade bookings: the amount loses the commission, which becomes 0."""
    j = lines.join(_agent_terms(agents), "distributor_id", "left")
    hit = (F.col("category") == 4) & F.coalesce(F.col("_is_net"), F.lit(False)) & (F.col("amount") != 0)
    zero = F.lit(0).cast("decimal(19,4)")
    return j.withColumns({
        "amount": F.when(hit, F.col("amount") - F.abs(F.coalesce("commission", zero))).otherwise(F.col("amount"))
        .cast("decimal(19,4)"),
        "commission": F.when(hit, zero).otherwise(F.col("commission")),
    }).select(*lines.columns)


def cost_plus_pricing(lines: DataFrame, agents: DataFrame) -> DataFrame:
    """Cost-plus agents in trade bookings: amount = cost x (1 + markup), rounded
    half up to 4 places, no commission, billed in the supplier's currency."""
    j = lines.join(_agent_terms(agents), "distributor_id", "left")
    hit = (
        (F.col("category") == 4)
        & F.coalesce(F.col("_agent_type") == "CostPlus", F.lit(False))
        & (F.col("amount") != 0)
        & F.col("cost").isNotNull()
        & F.col("_markup").isNotNull()
    )
    factor = (F.lit(1).cast("decimal(10,4)") + F.col("_markup").cast("decimal(10,4)")).cast("decimal(10,4)")
    priced = F.round(F.col("cost") * factor, 4).cast("decimal(19,4)")
    return j.withColumns({
        "amount": F.when(hit, priced).otherwise(F.col("amount")),
        "commission": F.when(hit, F.lit(0).cast("decimal(19,4)")).otherwise(F.col("commission")),
        "currency": F.when(hit, F.col("supplier_currency")).otherwise(F.col("currency")),
    }).select(*lines.columns)


def invoice_lines(annotated: DataFrame, agents: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """All lines of a load: priced ticket and reprice lines plus discount lines."""
    priced = ticket_lines(annotated, config).unionByName(reprice_lines(annotated, config))
    priced = cost_plus_pricing(net_agent_pricing(priced, agents), agents)
    return priced.unionByName(discount_lines(annotated, config))


def revise_lines(lines: DataFrame, fresh: DataFrame) -> DataFrame:
    """Refresh stored lines from the lines rebuilt for pending transactions.

    A line of the same (transaction code, invoice type) takes the new amount,
    marker, cost, version, currencies and order time and is queued again; a status
    change adds the line of the new type, so a revenue line and its refund stay as
    an offsetting pair.  The commission changes on trade lines only (category 4).
    """
    refreshed = ["marker", "amount", "commission", "cost", "currency", "order_time", "version_num",
                 "supplier_currency", "general_tax", "distributor_tax", "category", "is_pending"]
    key = ["transaction_code", "invoice_type"]
    src = fresh.select(*key, *refreshed)
    from ticketledger.operators.maintenance import insert_missing, update_from

    values = {c: F.col("src_" + c) for c in refreshed}
    values["commission"] = F.when(F.col("category") == 4, F.col("src_commission")).otherwise(F.col("commission"))
    updated = update_from(lines, src, key, values)
    return insert_missing(updated, fresh, key)


def reconcile(staged: DataFrame, annotated: DataFrame, lines: DataFrame) -> DataFrame:
    """Per line kind: staged transactions, those with a line and those rejected."""
    lined_ids = lines.select("transaction_id").distinct().withColumn("_lined", F.lit(True))
    rejected = line_rejects(annotated).select("transaction_id").distinct().withColumn("_rejected", F.lit(True))
    j = staged.withColumn("line_kind", line_kind()).join(lined_ids, "transaction_id", "left").join(rejected, "transaction_id", "left")
    return j.groupBy("line_kind").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("_lined").isNotNull()).alias("lined"),
        F.count_if(F.col("_rejected").isNotNull()).alias("rejected"),
    )
