"""Bookings: one entity per (order, product), summarised from its transactions
and enriched from the side feeds.

Status, package type and the candidate summary are recomputed over all staged
rows of each touched booking, so a late refund is judged against every ticket
of the booking, not only the rows of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.config import BOOKING_STATUS_IDS, DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.calendar import fiscal_year_label
from ticketledger.functions.parse import version_number
from ticketledger.functions.text import trim_spaces
from ticketledger.operators.maintenance import assign_keys, max_key, update_from

BOOKING_KEY = ["order_id", "product_id"]


def booking_rows(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("product_id").isNotNull())


def booking_status(staged: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Status from confirmed (C) and refunded (R) row counts: Cancelled when R > 0
    and C is 0 or equals R; Confirmed when C > R; otherwise NA.  A cancelled booking
    was cancelled when its last refund was made, where rows tell the time of their transaction."""
    at = F.col("transaction_at") if "transaction_at" in staged.columns else F.lit(None).cast("timestamp_ntz")
    c = F.col("confirmed_rows")
    r = F.col("refunded_rows")
    status = (
        F.when((r > 0) & ((c == 0) | (c == r)), F.lit("Cancelled"))
        .when(c > r, F.lit("Confirmed"))
        .otherwise(F.lit("NA"))
    )
    ids = F.create_map(*[x for k, v in BOOKING_STATUS_IDS.items() for x in (F.lit(k), F.lit(v))])
    return (
        booking_rows(staged)
        .groupBy(*BOOKING_KEY)
        .agg(
            F.count_if(F.col("invoice_status") == config.confirmed_status).alias("confirmed_rows"),
            F.count_if(F.col("invoice_status") == config.refund_status).alias("refunded_rows"),
            F.max(F.when(F.col("invoice_status") == config.refund_status, at)).alias("refunded_at"),
        )
        .withColumn("status", status)
        .withColumn("status_id", ids[F.col("status")].cast("int"))
        .withColumn("cancelled_at", F.when(F.col("status") == "Cancelled", F.col("refunded_at")))
        .drop("refunded_at")
    )


def package_type(staged: DataFrame, products: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG,
                 whole_orders: DataFrame | None = None) -> DataFrame:
    """PackageTicket for a booking with a package row; Package for a package
    product in an order that has any package row; otherwise Single Ticket.

    ``whole_orders``: all rows of the orders, where ``staged`` holds some bookings only."""
    rows = booking_rows(staged).withColumn("_cluster", F.col("combi_type") == config.package_combi_type)
    per_booking = rows.groupBy(*BOOKING_KEY).agg(F.bool_or(F.coalesce("_cluster", F.lit(False))).alias("_bk"))
    orders = (
        (staged if whole_orders is None else whole_orders).filter(F.col("combi_type") == config.package_combi_type)
        .select("order_id").distinct().withColumn("_order_has", F.lit(True))
    )
    pkg = products.filter(F.col("is_package")).select("product_id").distinct().withColumn("_pkg", F.lit(True))
    j = per_booking.join(orders, "order_id", "left").join(pkg, "product_id", "left")
    kind = (
        F.when(F.col("_bk"), F.lit("PackageTicket"))
        .when(F.col("_pkg").isNotNull() & F.col("_order_has").isNotNull(), F.lit("Package"))
        .otherwise(F.lit("Single Ticket"))
    )
    return j.select(*BOOKING_KEY, kind.alias("package_type"))


def booking_candidates(staged: DataFrame) -> DataFrame:
    """One candidate per booking from rows with departure and creation dates."""
    rows = booking_rows(staged).filter(F.col("departure_date").isNotNull() & F.col("created_at").isNotNull())
    start = F.when(F.col("created_at") < F.col("transaction_at"), F.col("created_at")).otherwise(F.col("transaction_at"))
    return rows.groupBy(*BOOKING_KEY).agg(
        F.min(start).alias("created_at"),
        F.min("departure_date").alias("departure_date"),
        F.max(version_number("version")).alias("version_num"),
        F.max(trim_spaces("client_reference")).alias("client_reference"),
        F.min("distributor_id").alias("distributor_id"),
    )


BOOKING_COLUMNS = (
    "booking_key", "order_id", "product_id", "distributor_id", "booking_type", "status", "status_id",
    "package_type", "created_at", "departure_date", "version_num", "client_reference", "fiscal_year",
    "is_current", "cancelled_at",
)


#: What side feeds add to a booking.  Later loads keep it, also if the feeds no longer name the order.
ENRICHED_COLUMNS = ("lead_name", "lead_email", "shop_created_at", "sales_source", "operator_name")


def merge_bookings(
    staged: DataFrame,
    agents: DataFrame,
    products: DataFrame,
    bookings: DataFrame | None = None,
    config: WarehouseConfig = DEFAULT_CONFIG,
    whole_orders: DataFrame | None = None,
    last_key: int | None = None,
) -> DataFrame:
    """Booking entity from candidates of known agents.

    ``staged`` holds the rows of the touched bookings, ``whole_orders`` those of their orders.  Existing bookings take
    the new type, status, dates, version, reference and fiscal year; new ones
    are inserted with keys after the current maximum in (order, product) order
    (``last_key``, where ``bookings`` holds some of the entity only).
    """
    cand = booking_candidates(staged)
    cand = cand.join(agents.select("distributor_id", "is_trade"), "distributor_id", "inner")
    cand = (
        cand.join(booking_status(staged, config).select(*BOOKING_KEY, "status", "status_id", "cancelled_at"), BOOKING_KEY, "left")
        .join(package_type(staged, products, config, whole_orders), BOOKING_KEY, "left")
        .withColumn("booking_type", F.when(F.col("is_trade"), F.lit("Trade")).otherwise(F.lit("Direct")))
        .withColumn("fiscal_year", fiscal_year_label("departure_date", config.fiscal_start_month))
        .withColumn("is_current", F.lit(True))
        .drop("is_trade")
    )
    if bookings is None:
        return assign_keys(cand, BOOKING_KEY, "booking_key").select(*BOOKING_COLUMNS)
    refreshed = ["booking_type", "status", "status_id", "created_at", "departure_date", "version_num",
                 "client_reference", "fiscal_year", "is_current", "cancelled_at"]
    updated = update_from(bookings, cand.select(*BOOKING_KEY, *refreshed), BOOKING_KEY,
                          {c: F.col("src_" + c) for c in refreshed})
    start = max_key(bookings, "booking_key") if last_key is None else last_key
    new = cand.join(bookings.select(*BOOKING_KEY), BOOKING_KEY, "left_anti")
    new = assign_keys(new, BOOKING_KEY, "booking_key", start_after=start)
    return updated.unionByName(new.select(*BOOKING_COLUMNS), allowMissingColumns=True)


def flag_stale_bookings(bookings: DataFrame, pending_rows: DataFrame) -> DataFrame:
    """Clear ``is_current`` where the batch's highest pending version exceeds the booking's."""
    latest = booking_rows(pending_rows).groupBy(*BOOKING_KEY).agg(
        F.max(version_number("version")).alias("_batch_version"))
    j = bookings.join(latest, BOOKING_KEY, "left")
    stale = F.coalesce(F.col("_batch_version") > F.col("version_num"), F.lit(False))
    return j.withColumn("is_current", F.col("is_current") & ~stale).drop("_batch_version")


def first_departure(bookings: DataFrame) -> DataFrame:
    """Earliest departure among the order's current bookings, on every booking of
    the order; the booking's own departure when none is current."""
    w = Window.partitionBy("order_id")
    first = F.min(F.when(F.col("is_current"), F.col("departure_date"))).over(w)
    return bookings.withColumn("first_departure", F.coalesce(first, F.col("departure_date")))


def first_departure_grouped(bookings: DataFrame) -> DataFrame:
    """As ``first_departure``, with a partial aggregate instead of a window so a
    very large order is reduced before the shuffle."""
    firsts = bookings.filter(F.col("is_current")).groupBy("order_id").agg(
        F.min("departure_date").alias("_first"))
    return bookings.join(firsts, "order_id", "left").withColumn(
        "first_departure", F.coalesce("_first", "departure_date")).drop("_first")


def lead_contacts(order_contacts: DataFrame) -> DataFrame:
    """One lead customer per order: the smallest (name, email) among contacts with a name."""
    c = order_contacts.select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("partner_name").alias("name"),
        trim_spaces("partner_email").alias("email"),
    ).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    return c.groupBy("order_id").agg(F.min(F.struct("name", "email")).alias("_c")).select(
        "order_id", F.col("_c.name").alias("lead_name"), F.col("_c.email").alias("lead_email"))


def enrich_lead_customer(bookings: DataFrame, order_contacts: DataFrame) -> DataFrame:
    """Fill lead name and email from the order details while the name is still missing."""
    if "lead_name" not in bookings.columns:
        bookings = bookings.withColumn("lead_name", F.lit(None).cast("string")).withColumn(
            "lead_email", F.lit(None).cast("string"))
    contacts = lead_contacts(order_contacts)
    return update_from(bookings, contacts, ["order_id"],
                       {"lead_name": F.col("src_lead_name"), "lead_email": F.col("src_lead_email")},
                       where=F.col("lead_name").isNull())


def dedupe_shop_feed(shop_orders: DataFrame) -> DataFrame:
    """Each distinct web-shop row once (exact comparison of all columns)."""
    return shop_orders.dropDuplicates()


def earliest_shop_creation(shop_orders: DataFrame) -> DataFrame:
    rows = shop_orders.select(trim_spaces("reservation_id").alias("order_id"), "date_created_gmt").filter(
        F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    return rows.groupBy("order_id").agg(F.min("date_created_gmt").alias("shop_created_at"))


def override_created_date(bookings: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Creation time becomes the earliest web-shop creation time of the order."""
    return update_from(bookings, earliest_shop_creation(shop_orders), ["order_id"],
                       {"created_at": F.col("src_shop_created_at")})


def keep_shop_creation(bookings: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """As ``override_created_date``, and remembers the shops' time in ``shop_created_at`` for later loads."""
    found = bookings.join(earliest_shop_creation(shop_orders).withColumnRenamed("shop_created_at", "_shop"), "order_id", "left")
    known = F.least("shop_created_at", "_shop") if "shop_created_at" in bookings.columns else F.col("_shop")
    found = found.withColumn("shop_created_at", known).drop("_shop")
    return found.withColumn("created_at", F.coalesce("shop_created_at", "created_at"))


def call_centre_operators(call_centre: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One operator per order: the preferred shop's log wins unless it names nobody."""
    per_shop = call_centre.groupBy(F.col("booking_ref"), trim_spaces("shop").alias("shop")).agg(
        F.max(trim_spaces("display_name")).alias("operator"))
    preferred = F.col("shop") == config.preferred_call_centre_shop
    ranked = per_shop.groupBy("booking_ref").agg(
        F.max(F.when(preferred, F.col("operator"))).alias("_pref"),
        F.max(F.when(~preferred, F.col("operator"))).alias("_other"),
    )
    return ranked.select("booking_ref", F.coalesce("_pref", "_other").alias("operator_name"))


def attribute_call_centre(bookings: DataFrame, call_centre: DataFrame,
                          config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bookings sold through a call centre get source ``Call Centre`` and the operator name."""
    ops = call_centre_operators(call_centre, config).withColumn("sales_source", F.lit("Call Centre"))
    keyed = bookings.withColumn("booking_ref", F.col("order_id").try_cast("bigint"))
    for c in ("sales_source", "operator_name"):
        if c not in keyed.columns:
            keyed = keyed.withColumn(c, F.lit(None).cast("string"))
    out = update_from(keyed, ops, ["booking_ref"],
                      {"sales_source": F.col("src_sales_source"), "operator_name": F.coalesce("src_operator_name", "operator_name")})
    return out.drop("booking_ref")


def booking_entity(
    staged: DataFrame,
    agents: DataFrame,
    products: DataFrame,
    order_contacts: DataFrame,
    shop_orders: DataFrame,
    call_centre: DataFrame,
    bookings: DataFrame | None = None,
    config: WarehouseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The whole booking job: merge, first departure, then the side-feed enrichment."""
    b = merge_bookings(staged, agents, products, bookings, config)
    b = first_departure_grouped(b)
    b = enrich_lead_customer(b, order_contacts)
    b = override_created_date(b, dedupe_shop_feed(shop_orders))
    b = attribute_call_centre(b, call_centre, config)
    return b
