"""Business constants of the sales warehouse, gathered in one place.

The defaults are the values the warehouse's pricing, booking and currency rules
are defined with; a deployment may pass its own ``WarehouseConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class HistoricalPin:
    """A fixed legacy rate for one currency and departure year."""

    currency: str = "USD"
    departure_year: int = 2022
    rate: str = "1.270000"
    rate_type: str = "Historical_Hardcode"


@dataclass(frozen=True)
class WarehouseConfig:
    # Currencies already in the base currency (rate 1, rate type "GBP").
    base_currencies: tuple[str, ...] = ("GBP", "GBP(T)")
    base_rate_type: str = "GBP"
    # Fiscal years start on 1 November (fiscal month 1).
    fiscal_start_month: int = 11
    # Distributors billed in USD whatever the sales currency.
    usd_billed_distributors: tuple[int, ...] = (49404, 4365, 48321, 54034)
    usd_currency: str = "USD"
    # Distributors whose commission adds the net reseller fee.
    reseller_fee_distributors: tuple[int, ...] = (49404, 4365)
    # Staff distributor: discount lines earn no commission.
    staff_distributor: int = 48749
    # Products never published as product members.
    excluded_products: tuple[int, ...] = (23321,)
    # Titles of price adjustments, never product names.
    excluded_titles: tuple[str, ...] = ("Reprice Discount", "Reprice Surcharge")
    # A product title must be longer than this many characters.
    min_title_length: int = 3
    # Longest product title a staged row may carry.
    max_title_length: int = 255
    # Invoice statuses: those that make revenue lines and the one that refunds.
    revenue_statuses: tuple[str, ...] = ("Confirmed", "Rebooked")
    refund_status: str = "Refunded"
    confirmed_status: str = "Confirmed"
    # Combination type marking rows of a package.
    package_combi_type: str = "Cluster"
    # Actual rates apply to departures after this year.
    actual_rate_after_year: int = 2022
    historical_pin: HistoricalPin = field(default_factory=HistoricalPin)
    # Days before departure that revenue is recognised when the agent list gives none.
    default_recognition_days: int = 56
    # Calendar range of the date dimension.
    calendar_start: dt.date = dt.date(2015, 1, 1)
    calendar_end: dt.date = dt.date(2035, 12, 31)
    # Call-centre log that wins when both shops attribute an order.
    preferred_call_centre_shop: str = "shop_west"
    # Whether the fact holds VAT commission rows and manual commission amounts.
    settle_commissions: bool = False
    # Cursor used when the staged table is empty.
    initial_watermark: dt.datetime = dt.datetime(1900, 1, 1)


DEFAULT_CONFIG = WarehouseConfig()

# Booking status labels and their status IDs.
BOOKING_STATUS_IDS = {"Confirmed": 2640, "Cancelled": 2660, "NA": 2661}

# Invoice status seed: (status_map_id, status, invoice_type, marker, type_id, status_id).
INVOICE_STATUS_SEED = [
    (2640, "Confirmed", "Revenue", "D", 1855, 2640),
    (2660, "Refunded", "Refunds", "C", 1855, 2660),
    (2661, "Rebooked", "Revenue", "D", 1855, 2661),
    (3810, "Confirmed", "Discounts", "D", 3810, 2640),
    (3811, "Refunded", "Discounts", "C", 3810, 2660),
    (3880, "Confirmed", "Tour Commissions", "C", 1855, 3880),
    (3881, "Confirmed", "VAT Commissions", "C", 1855, 3881),
]
