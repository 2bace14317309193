"""Dimension keys of the fact, the flat view over them, and keys across booking systems."""

import datetime as dt
from ticketledger.plans import dimensions as dims
from ticketledger.plans.fact import with_dimension_keys

FACT = ("order_id string, product_id int, supplier_id int, distributor_id int, channel_id string, reseller_id string, "
        "transaction_code string, invoice_type string, currency string, marker string, booking_status string, "
        "created_date date, departure_date date, fact_key long")


def members(spark):
    """Members made up for the test: supplier 7 sells product 1, which has no curated place."""
    return (
        spark.createDataFrame([(11, 1, 7, "Tower", None, None, "Utopia", None, False)],
                              "product_key long, product_id int, supplier_id int, product_name string, city string, "
                              "region string, country string, category string, is_package boolean"),
        spark.createDataFrame([(21, 7, "Sights", "Group", "Ann", "Tours")],
                              "supplier_key long, supplier_id int, supplier_name string, supplier_group string, "
                              "account_manager string, category string"),
        spark.createDataFrame([(31, 5, "Agent", "B2B", "North", True, False, None)],
                              "agent_key long, distributor_id int, agent_name string, channel string, region string, "
                              "is_trade boolean, is_net boolean, agent_type string"),
    )


def fact_rows(spark):
    days = dt.date(2024, 10, 31), dt.date(2024, 11, 2)
    return spark.createDataFrame([
        ("A", 1, 7, 5, "web", None, "t1", "Revenue", "GBP", "D", "Confirmed", *days, 1),
        ("A", 1, None, 5, None, None, None, "Tour Commissions", "GBP", "C", "Confirmed", *days, 2),
        ("B", 2, 7, None, None, "r1", "t2", "Refunds", "GBP", "C", None, None, None, 3),
    ], FACT)


def test_dimension_keys_and_flat_view(spark):
    products, suppliers, agents = members(spark)
    fact = with_dimension_keys(fact_rows(spark), products, suppliers, agents)
    keys = {r["fact_key"]: (r["product_key"], r["supplier_key"], r["agent_key"]) for r in fact.collect()}
    assert keys == {1: (11, 21, 31), 2: (None, None, 31), 3: (None, 21, None)}

    view = dims.sales_view(fact, products, suppliers, agents, dims.fiscal_calendar(spark))
    rows = {r["fact_key"]: r for r in view.collect()}
    assert len(rows) == 3
    assert (rows[1]["product_name"], rows[1]["city"], rows[1]["country"]) == ("Tower", "Unknown", "Utopia")
    assert (rows[1]["created_fiscal_year"], rows[1]["departure_fiscal_month"]) == ("FY2023/2024", 1)
    assert (rows[2]["supplier_name"], rows[2]["agent_name"]) == ("Unknown Supplier", "Agent")
    assert (rows[3]["product_name"], rows[3]["agent_name"]) == ("Unknown Product", "Unknown Agent")
    flags = {k: (r["is_revenue_line"], r["is_commission_line"], r["is_debit"], r["is_cancelled"]) for k, r in rows.items()}
    assert flags == {1: (True, False, True, False), 2: (False, True, False, False), 3: (True, False, False, True)}
