"""Reports for those who plan, price and settle: demand, channels, suppliers and customers' open charges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.functions.literals import date_literal
from ticketledger.functions.text import trim_spaces
from ticketledger.plans.fact import booking_revenue
from ticketledger.plans.staging import soft_deleted

MONEY = "decimal(38,4)"
CANCELLED = "Cancelled"
WEEKS = 52
#: Days overdue up to which a charge belongs to each band.
AGE_BANDS = ((0, "not due"), (30, "1-30"), (60, "31-60"), (90, "61-90"))
OLDEST_BAND = "over 90"


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def _net_sales() -> Column:
    return F.col("turnover") - F.col("discounts") - F.col("cancelled")


def _sign() -> Column:
    return F.when(F.col("marker") == "C", F.lit(-1)).otherwise(F.lit(1))


def _month(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def booking_cancellations(bookings: DataFrame, fact: DataFrame) -> DataFrame:
    """When each cancelled booking was cancelled, how many days before departure, and what was paid back."""
    refunds = fact.filter(F.col("invoice_type") == "Refunds").groupBy("order_id", "product_id").agg(
        _total(-_sign() * F.col("revenue_bc")).alias("refunded"))
    cancelled = bookings.filter(F.col("status") == CANCELLED).select("order_id", "product_id", "cancelled_at", "departure_date")
    return cancelled.join(refunds, ["order_id", "product_id"], "left").select(
        "order_id", "product_id", "cancelled_at", F.datediff("departure_date", F.to_date("cancelled_at")).alias("notice_days"),
        F.coalesce("refunded", F.lit(0)).cast(MONEY).alias("refunded"))


def booking_pace(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Bookings held for each departure month, week by week before it, beside the year before, with a forecast.

    A booking counts in a run of weeks, from its creation to its cancellation.  Equal runs
    are counted together before they are spread over their weeks.
    """
    month = F.date_trunc("month", "departure_date").cast("date")

    def weeks_until(moment: str) -> Column:
        return F.ceil(F.datediff(month, F.to_date(moment)) / 7)

    cancelled = F.col("status").eqNullSafe(CANCELLED)
    dated = F.col("created_at").isNotNull() & (~cancelled | F.col("cancelled_at").isNotNull())
    runs = bookings.filter(dated).select(
        month.alias("month"), F.when(cancelled, F.greatest(weeks_until("cancelled_at"), F.lit(0))).otherwise(0).alias("first"),
        F.least(weeks_until("created_at") - 1, F.lit(WEEKS)).alias("last"))
    held = runs.filter("first <= last").groupBy("month", "first", "last").count()
    held = held.select("month", F.explode(F.sequence("first", "last")).alias("weeks_before"), "count").groupBy("month", "weeks_before").agg(
        F.sum("count").alias("bookings"))
    months = bookings.filter("departure_date is not null").select(month.alias("month")).distinct()
    grid = months.select("month", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("weeks_before"))
    grid = grid.join(held, ["month", "weeks_before"], "left").withColumn("bookings", F.coalesce("bookings", F.lit(0)))
    earlier = grid.select(F.add_months("month", 12).alias("month"), "weeks_before", F.col("bookings").alias("last_year"))
    final = earlier.filter("weeks_before = 0").select("month", F.col("last_year").alias("last_year_final"))
    snapshot = F.date_sub("month", 7 * F.col("weeks_before"))
    found = grid.withColumn("snapshot_date", snapshot).filter(F.col("snapshot_date") <= date_literal(as_of))
    found = found.join(earlier, ["month", "weeks_before"], "left").join(final, "month", "left").fillna(0, ["last_year", "last_year_final"])
    forecast = F.when(F.col("last_year") > 0, F.col("bookings") * F.col("last_year_final") / F.col("last_year"))
    return found.select(_month("month").alias("departure_month"), F.col("weeks_before").cast("int").alias("weeks_before"), "snapshot_date",
                        "bookings", "last_year", "last_year_final", forecast.cast("double").alias("forecast"))


def channel_sales(fact: DataFrame, channels: DataFrame, resellers: DataFrame) -> DataFrame:
    """What each sales channel sells through each reseller, per fiscal year."""
    lines = fact.filter(F.col("line_kind") != "commission")
    ids = {c: F.when(trim_spaces(c) != "", trim_spaces(c)).alias(c) for c in ("channel_id", "reseller_id")}
    sums = lines.groupBy("fiscal_year", *ids.values()).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net_quantity").cast("bigint").alias("tickets"),
        _total(F.col("cancelled")).alias("cancelled"), _total(_net_sales()).alias("revenue"), _total(F.col("product_costs")).alias("product_costs"))
    named = sums.join(channels.select("channel_id", "channel_type", "channel_name"), "channel_id", "left")
    return named.join(resellers.select("reseller_id", "reseller_name"), "reseller_id", "left").select(
        "fiscal_year", "channel_id", "reseller_id", "channel_type", "channel_name", "reseller_name", "orders", "tickets", "cancelled",
        "revenue", "product_costs")


def holidays(bank_holidays: DataFrame) -> DataFrame:
    """One row per holiday with all its names."""
    names = bank_holidays.select("holiday_date", trim_spaces("name").alias("name")).filter("holiday_date is not null")
    return names.groupBy("holiday_date").agg(F.sort_array(F.collect_set("name")).alias("names"))


def holiday_demand(bank_holidays: DataFrame, bookings: DataFrame, fact: DataFrame) -> DataFrame:
    """Visits and revenue on each bank holiday against the same weekday in the four weeks around it."""
    days = holidays(bank_holidays)
    lines = fact.filter(F.col("line_kind") != "commission").groupBy("departure_date").agg(
        F.sum("net_quantity").cast("bigint").alias("visits"), _total(_net_sales()).alias("revenue"))
    span = bookings.agg(F.min("departure_date").alias("first"), F.max("departure_date").alias("last")).first()
    inside = F.lit(False) if span["first"] is None else F.col("day").between(F.lit(span["first"]), F.lit(span["last"]))

    def sales_of(table: DataFrame) -> DataFrame:
        return table.filter(inside).join(lines, F.col("day") == F.col("departure_date"), "left").drop("departure_date").fillna(0, ["visits", "revenue"])

    weeks = F.array(*[F.lit(7 * week) for week in (-4, -3, -2, -1, 1, 2, 3, 4)])
    around = days.select("holiday_date", F.explode(F.transform(weeks, lambda n: F.date_add("holiday_date", n))).alias("day"))
    around = around.join(days.select(F.col("holiday_date").alias("day")), "day", "left_anti")
    usual = sales_of(around).groupBy("holiday_date").agg(
        F.avg("visits").alias("usual_visits"), F.avg(F.col("revenue").cast("double")).alias("usual_revenue"))
    found = sales_of(days.withColumn("day", F.col("holiday_date"))).join(usual, "holiday_date", "left")
    return found.select("holiday_date", "names", "visits", F.col("revenue").cast(MONEY).alias("revenue"), "usual_visits", "usual_revenue",
                        F.when(F.col("usual_visits") > 0, F.col("visits") / F.col("usual_visits") - 1).alias("uplift"))


def supplier_settlement(accrued: DataFrame, suppliers: DataFrame) -> DataFrame:
    """What each supplier is owed per departure month in its currency.  ``accrued`` is the fact with its accrual flag."""
    tickets, cost = accrued.filter(F.col("line_kind") == "ticket"), F.abs("cost")
    owed = _sign() * cost
    credit = F.col("marker") == "C"
    sums = tickets.groupBy("supplier_id", _month("departure_date").alias("departure_month"), F.col("supplier_currency").alias("currency")).agg(
        _total(_sign() * F.col("quantity")).cast("bigint").alias("tickets"),
        _total(F.when(~credit, cost)).alias("charged"), _total(F.when(credit, cost)).alias("credited"), _total(owed).alias("payable"),
        _total(F.when(F.col("is_accrued"), owed)).alias("accrued"), _total(_sign() * F.abs("cost_bc")).alias("payable_gbp"))
    return sums.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "departure_month", "currency", "supplier_name", "tickets", "charged", "credited", "payable", "accrued", "payable_gbp")


def open_items(accrued: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Charges that payments and credits do not cover yet, oldest settled first.  ``accrued`` has recognition dates.

    Running sums settle an order's charges; an order has few lines, so no task gets more than it can hold.
    """
    lines = accrued.filter(F.col("line_kind") != "commission").withColumn("signed", _sign() * F.col("amount"))
    order = ["order_id", "currency"]
    received = payments.dropDuplicates(["payment_id"]).select(*[trim_spaces(c).alias(c) for c in order], "amount")
    paid = received.filter("order_id is not null and currency is not null").groupBy(*order).agg(
        F.sum("amount").alias("paid"))
    credits = lines.filter("signed < 0").groupBy(*order).agg(F.sum(-F.col("signed")).alias("credits"))
    charges = lines.filter("signed > 0")
    for side in (paid, credits):
        side = side.withColumnsRenamed({c: f"_{c}" for c in order})
        charges = charges.join(side, F.col("order_id").eqNullSafe(F.col("_order_id")) & F.col("currency").eqNullSafe(F.col("_currency")), "left")
        charges = charges.drop("_order_id", "_currency")
    credit = F.greatest(F.coalesce("paid", F.lit(0)) + F.coalesce("credits", F.lit(0)), F.lit(0))
    in_turn = Window.partitionBy(*order).orderBy(F.asc_nulls_last("order_time"), "transaction_code", "invoice_type")
    owed = F.sum("signed").over(in_turn) - credit
    left = charges.withColumn("open_amount", F.least(owed, F.col("signed")).cast(MONEY)).filter("open_amount > 0")
    overdue, band = F.datediff(date_literal(as_of), "recognition_date"), F.lit(OLDEST_BAND)
    for days, name in reversed(AGE_BANDS):
        band = F.when(overdue <= days, name).otherwise(band)
    return left.select("transaction_code", "invoice_type", *order, F.col("signed").cast("decimal(19,4)").alias("amount"), "open_amount",
                       F.col("recognition_date").alias("due_date"), overdue.alias("days_overdue"), F.when(overdue.isNotNull(), band).alias("age_band"))


def restated_bookings(then: tuple[DataFrame, DataFrame], now: tuple[DataFrame, DataFrame], closed_before: dt.date) -> DataFrame:
    """Bookings of a closed period whose status or revenue differs between two states (bookings, fact) of the warehouse."""
    key = ["order_id", "product_id"]

    def period(bookings: DataFrame, fact: DataFrame, name: str) -> DataFrame:
        closed = bookings.filter(F.col("departure_date") < date_literal(closed_before)).select(*key, "status")
        found = closed.join(booking_revenue(fact, *key), key, "left")
        return found.select(*key, F.lit(True).alias(f"in_{name}"), F.col("status").alias(f"status_{name}"),
                            F.coalesce("revenue", F.lit(0)).cast(MONEY).alias(f"revenue_{name}"))

    both = period(*then, "then").join(period(*now, "now"), key, "full_outer")
    same = F.col("status_then").eqNullSafe(F.col("status_now")) & F.col("revenue_then").eqNullSafe(F.col("revenue_now"))
    reason = F.when(F.col("in_then").isNull(), "added").when(F.col("in_now").isNull(), "removed").when(~same, "changed")
    difference = F.coalesce("revenue_now", F.lit(0)) - F.coalesce("revenue_then", F.lit(0))
    return both.withColumn("reason", reason).filter("reason is not null").select(
        *key, "reason", "status_then", "status_now", "revenue_then", "revenue_now", difference.cast(MONEY).alias("difference"))


def company_accounts(facts: dict[str, DataFrame]) -> DataFrame:
    """Monthly profit and loss of several booking systems, each given by its fact with settled commissions."""
    parts = []
    for source, fact in facts.items():
        line = F.col("line_kind") != "commission"
        measures = ("turnover", "discounts", "tax", "cancelled", "product_costs")
        sums = fact.groupBy(_month("departure_date").alias("departure_month")).agg(
            F.count_distinct(F.when(line, F.struct("order_id", "product_id"))).alias("bookings"),
            F.sum(F.when(line, F.col("net_quantity"))).cast("bigint").alias("tickets"),
            *[_total(F.when(line, F.col(c))).alias(c) for c in measures],
            _total(F.when(~line, -_sign() * F.col("revenue_bc"))).alias("commissions"))
        parts.append(sums.filter("bookings > 0").withColumn("source", F.lit(source)))
    accounts = parts[0]
    for part in parts[1:]:
        accounts = accounts.unionByName(part)
    net = F.col("turnover") - F.col("discounts") - F.col("tax") - F.col("cancelled")
    return accounts.select(
        "source", "departure_month", "bookings", "tickets", "turnover", "discounts", "tax", "cancelled", net.cast(MONEY).alias("net_order_value"),
        "commissions", "product_costs", (net - F.col("commissions") - F.col("product_costs")).cast(MONEY).alias("net_margin"))


def import_log(raw: DataFrame, winners: DataFrame, annotated: DataFrame) -> DataFrame:
    """What became of the rows of each export file.

    ``winners`` names the file of the row that staging kept for each transaction, ``annotated`` why some of
    those gave no line.  Every delivered row is deleted, outdated or current, and every current one lined or rejected.
    """
    files = raw.groupBy("file_name").agg(
        F.min("insert_date").alias("arrived_at"), F.count(F.lit(1)).alias("delivered"), F.count_if(soft_deleted()).alias("deleted"))
    fates = annotated.select(F.col("transaction_id").alias("_id"), F.col("reject_reason").isNotNull().alias("rejected"))
    current = winners.join(fates, F.col("transaction_id").eqNullSafe(F.col("_id")), "left").groupBy(F.col("file_name").alias("_file")).agg(
        F.count(F.lit(1)).alias("current"), F.count_if(~F.col("rejected")).alias("lined"), F.count_if("rejected").alias("rejected"))
    found = files.join(current, F.col("file_name").eqNullSafe(F.col("_file")), "left").fillna(0, ["current", "lined", "rejected"])
    return found.select("file_name", "arrived_at", "delivered", "deleted", (F.col("delivered") - F.col("deleted") - F.col("current")).alias("outdated"),
                        "current", "lined", "rejected")
