"""Reports on those the company deals with: trade agents, web shops and customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.functions.literals import date_literal
from ticketledger.functions.text import blank_to_null, trim_spaces
from ticketledger.plans.fact import booking_revenue

MONEY = "decimal(38,4)"
CANCELLED = "Cancelled"


def agent_statements(rows: DataFrame, bookings: DataFrame, agents: DataFrame) -> DataFrame:
    """Per trade agent, departure month and currency: invoiced sales less tour and VAT commission.

    ``rows`` are fact rows with settled commissions.  Each counts for the agent of its booking.
    """
    trade = bookings.filter(F.col("booking_type") == "Trade").select("booking_key", "distributor_id")
    signed = F.when(F.col("marker") == "C", -F.col("amount")).otherwise(F.col("amount"))
    kind = F.col("invoice_type")
    invoice, tour, vat = F.col("line_kind") != "commission", kind == "Tour Commissions", kind == "VAT Commissions"

    def total(which, value):
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0)).cast(MONEY)

    month = F.date_format("departure_date", "yyyy-MM").alias("departure_month")
    sums = rows.drop("distributor_id").join(trade, "booking_key").groupBy("distributor_id", month, "currency").agg(
        F.count_distinct("order_id").alias("orders"), total(invoice, signed).alias("invoiced"),
        total(tour, -signed).alias("tour_commission"), total(vat, -signed).alias("vat_commission"))
    due = F.col("invoiced") - F.col("tour_commission") - F.col("vat_commission")
    return sums.join(agents.select("distributor_id", "agent_name"), "distributor_id", "left").select(
        "distributor_id", "departure_month", "currency", "agent_name", "orders", "invoiced", "tour_commission",
        "vat_commission", due.cast(MONEY).alias("amount_due"))


def web_shop_reconciliation(shop_orders: DataFrame, bookings: DataFrame, fact: DataFrame) -> DataFrame:
    """Shop orders without a reservation or booking, or whose bookings are in another state, with their revenue."""
    cancelled = F.col("status").eqNullSafe(CANCELLED)
    held = bookings.groupBy("order_id").agg(F.bool_and(cancelled).alias("all_cancelled"))
    held = held.join(booking_revenue(fact, "order_id"), "order_id", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))
    orders = shop_orders.select("shop_order_no", "shop", blank_to_null("reservation_id").alias("order_id"), "order_state")
    issue = (
        F.when(F.col("order_id").isNull(), "no_reservation")
        .when(F.col("all_cancelled").isNull(), "unknown_order")
        .when(F.col("order_state").isin("refunded", "cancelled") & ~F.col("all_cancelled"), "not_cancelled")
        .when((F.col("order_state") == "completed") & F.col("all_cancelled"), "wrongly_cancelled")
    )
    return orders.join(held, "order_id", "left").withColumn("issue", issue).filter("issue is not null").select(
        "shop_order_no", "shop", "order_id", "order_state", "issue", "revenue")


def marketing_contacts(contacts: DataFrame, bookings: DataFrame, fact: DataFrame, products: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """One row per email address, with what its orders hold; addresses without a booking stay."""
    known = contacts.select(
        F.lower(blank_to_null("partner_email")).alias("email"), trim_spaces("order_id").alias("order_id"),
        blank_to_null("partner_name").alias("name"), "fetched_at").filter("email is not null")
    names = known.groupBy("email").agg(F.max(F.when(F.col("name").isNotNull(), F.struct("fetched_at", "name")))["name"].alias("name"))
    owned = known.select("email", "order_id").distinct()

    upcoming = (F.col("departure_date") >= date_literal(as_of)) & ~F.col("status").eqNullSafe(CANCELLED)
    orders = bookings.groupBy("order_id").agg(
        F.min("created_at").alias("first_booked"), F.min(F.when(upcoming, F.col("departure_date"))).alias("next_departure"))
    orders = orders.join(booking_revenue(fact, "order_id"), "order_id", "left")
    totals = owned.join(orders, "order_id").groupBy("email").agg(
        F.count(F.lit(1)).alias("orders"), F.min("first_booked").alias("first_booked"),
        F.min("next_departure").alias("next_departure"), F.sum("revenue").alias("revenue"))

    lines = fact.filter(F.col("line_kind") != "commission").select("order_id", "product_key")
    cities = lines.join(products.select("product_key", "city"), "product_key").select("order_id", "city").distinct()
    cities = owned.join(cities, "order_id").groupBy("email").agg(F.sort_array(F.collect_set("city")).alias("cities"))
    return names.join(totals, "email", "left").join(cities, "email", "left").select(
        "email", "name", F.coalesce("orders", F.lit(0)).alias("orders"), "first_booked", "next_departure",
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("cities", F.array().cast("array<string>")).alias("cities"))
