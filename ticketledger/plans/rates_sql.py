"""Expected-result SQL (DuckDB) for the rate table, rate resolution, the fact and its reports."""

from __future__ import annotations

from ticketledger.plans.lines_sql import LINES_CTE

AS_OF = "DATE '2025-06-15'"


def _ids(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE list_filter(list_transform(string_split({c}, ','), "
            f"lambda x: CASE WHEN regexp_full_match(trim(x, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(x, ' ') AS INTEGER) END),"
            f" lambda x: x IS NOT NULL) END")


RATES_CTE = f"""rates AS (
  SELECT trim(currency, ' ') AS currency, rate_type, valid_from, valid_to, CAST(rate AS DECIMAL(19,6)) AS rate,
         CAST(rate_ty AS DECIMAL(19,6)) AS rate_ty, CAST(rate_ny AS DECIMAL(19,6)) AS rate_ny,
         CAST(rate_fy AS DECIMAL(19,6)) AS rate_fy, {_ids('product_ids')} AS product_ids,
         {_ids('agent_ids')} AS agent_ids, travel_start, travel_end, booking_start, booking_end, is_active
  FROM fx_rate_list
  UNION ALL
  SELECT currency, 'BOE_Spot', rate_date, rate_date, rate, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true
  FROM (SELECT DISTINCT trim(currency, ' ') AS currency, rate_date, CAST(rate AS DECIMAL(19,6)) AS rate FROM spot_rates)
)"""


def _resolution(cur: str) -> str:
    """Rate components for a row set ``x`` with columns cur, created_date, departure_date, product_id, distributor_id."""
    nb = f"x.{cur} NOT IN ('GBP', 'GBP(T)')"
    within = "({lo} IS NULL OR {x} >= {lo}) AND ({hi} IS NULL OR {x} <= {hi})"
    ov = (f"(SELECT max(r.rate) FROM rates r WHERE r.is_active AND r.rate_type = 'Override' AND r.currency = x.{cur} "
          f"AND {within.format(x='x.departure_date', lo='r.travel_start', hi='r.travel_end')} "
          f"AND {within.format(x='x.created_date', lo='r.booking_start', hi='r.booking_end')} "
          f"AND (r.product_ids IS NULL OR coalesce(list_contains(r.product_ids, x.product_id), false)) "
          f"AND (r.agent_ids IS NULL OR coalesce(list_contains(r.agent_ids, x.distributor_id), false)))")
    gap = "(year(x.departure_date) - year(x.created_date))"
    bud = (f"(SELECT max(CASE WHEN {gap} = 0 THEN r.rate_ty WHEN {gap} = 1 THEN r.rate_ny ELSE r.rate_fy END) "
           f"FROM rates r WHERE r.is_active AND r.rate_type = 'Budget' AND r.currency = x.{cur} "
           f"AND {within.format(x='x.created_date', lo='r.valid_from', hi='r.valid_to')})")
    act = (f"(SELECT max(r.rate) FROM rates r WHERE r.is_active AND r.rate_type = 'Actual' AND r.currency = x.{cur} "
           f"AND {within.format(x='x.departure_date', lo='r.valid_from', hi='r.valid_to')})")
    spot = (f"(SELECT max(r.rate) FROM rates r WHERE r.is_active AND r.rate_type = 'BOE_Spot' "
            f"AND r.currency = x.{cur} AND r.valid_from = x.created_date)")
    return f"""CASE WHEN x.{cur} IN ('GBP', 'GBP(T)') THEN 1 END AS base_rate,
    CASE WHEN x.{cur} = 'USD' AND year(x.departure_date) = 2022 AND x.departure_date <= {AS_OF} THEN 1.27 END AS pin_rate,
    CASE WHEN {nb} THEN {ov} END AS override_rate,
    CASE WHEN {nb} AND x.departure_date >= {AS_OF} THEN {bud} END AS budget_rate,
    CASE WHEN {nb} AND x.departure_date < {AS_OF} AND year(x.departure_date) > 2022 THEN {act} END AS actual_rate,
    CASE WHEN {nb} THEN {spot} END AS spot_rate"""


_PICK = """CAST(coalesce(base_rate, pin_rate, override_rate, budget_rate, actual_rate, spot_rate) AS DECIMAL(19,6))
    AS {rate}, CASE WHEN base_rate IS NOT NULL THEN 'GBP' WHEN pin_rate IS NOT NULL THEN 'Historical_Hardcode'
    WHEN override_rate IS NOT NULL THEN 'Override' WHEN budget_rate IS NOT NULL THEN 'Budget'
    WHEN actual_rate IS NOT NULL THEN 'Actual' WHEN spot_rate IS NOT NULL THEN 'BOE_Spot' END AS {rtype}"""

FACT_CTE = f"""{LINES_CTE},
{RATES_CTE},
dated AS (
  SELECT l.*, CAST(b.created_at AS DATE) AS created_date, b.departure_date, b.booking_type, b.fiscal_year
  FROM all_lines l LEFT JOIN bookings b ON b.order_id = l.order_id AND b.product_id = l.product_id
),
comm_rows AS (
  SELECT c.*, b.distributor_id, CAST(b.created_at AS DATE) AS created_date, b.departure_date, b.booking_type,
         b.fiscal_year, CAST(NULL AS VARCHAR) AS supplier_currency, CAST(NULL AS DECIMAL(19,4)) AS general_tax,
         CAST(NULL AS INTEGER) AS quantity, CAST(NULL AS DECIMAL(19,4)) AS cost, 'commission' AS line_kind,
         CAST(NULL AS VARCHAR) AS transaction_code
  FROM commissions c LEFT JOIN bookings b ON b.order_id = c.order_id AND b.product_id = c.product_id
),
fact_in AS (
  SELECT transaction_code, invoice_type, marker, order_id, product_id, distributor_id, amount, quantity, cost,
         trim(currency, ' ') AS cur, trim(supplier_currency, ' ') AS scur, general_tax, line_kind, created_date,
         departure_date, booking_type, fiscal_year
  FROM dated
  UNION ALL
  SELECT transaction_code, invoice_type, marker, order_id, product_id, distributor_id, amount, quantity, cost,
         trim(currency, ' '), trim(supplier_currency, ' '), general_tax, line_kind, created_date, departure_date,
         booking_type, fiscal_year
  FROM comm_rows
),
sales_parts AS (SELECT x.*, {_resolution('cur')} FROM fact_in x),
sales_resolved AS (SELECT * EXCLUDE (base_rate, pin_rate, override_rate, budget_rate, actual_rate, spot_rate),
                   {_PICK.format(rate='rate', rtype='rate_type')} FROM sales_parts),
supplier_parts AS (SELECT x.*, {_resolution('scur')} FROM sales_resolved x),
converted AS (
  SELECT * EXCLUDE (base_rate, pin_rate, override_rate, budget_rate, actual_rate, spot_rate),
         {_PICK.format(rate='supplier_rate', rtype='supplier_rate_type')}
  FROM supplier_parts
),
fact AS (
  SELECT *, CAST(round(amount * coalesce(rate, 1), 4) AS DECIMAL(19,4)) AS revenue_bc,
         CAST(round(cost * coalesce(supplier_rate, rate, 1), 4) AS DECIMAL(19,4)) AS cost_bc,
         CASE WHEN marker = 'C' THEN -1 ELSE 1 END AS s,
         abs(round(coalesce(general_tax, 0) * coalesce(rate, 1), 4)) AS tax_bc
  FROM converted
),
pnl AS (
  SELECT *,
    CAST(CASE WHEN invoice_type = 'Revenue' THEN s * revenue_bc ELSE 0 END AS DECIMAL(19,4)) AS turnover,
    CAST(CASE WHEN invoice_type = 'Revenue' THEN s * tax_bc ELSE 0 END AS DECIMAL(19,4)) AS tax,
    CAST(CASE WHEN invoice_type = 'Discounts' THEN -s * revenue_bc ELSE 0 END AS DECIMAL(19,4)) AS discounts,
    CAST(CASE WHEN invoice_type = 'Refunds' THEN -s * (revenue_bc - tax_bc) ELSE 0 END AS DECIMAL(19,4)) AS cancelled,
    CAST(CASE WHEN invoice_type = 'Tour Commissions' THEN -s * revenue_bc ELSE 0 END AS DECIMAL(19,4)) AS commissions,
    CAST(CASE WHEN invoice_type IN ('Revenue', 'Refunds') THEN s * abs(coalesce(cost_bc, 0)) ELSE 0 END
         AS DECIMAL(19,4)) AS product_costs,
    CAST(CASE WHEN line_kind = 'ticket' THEN s * coalesce(quantity, 0) ELSE 0 END AS INTEGER) AS net_quantity
  FROM (SELECT * REPLACE (coalesce(revenue_bc, 0) AS revenue_bc) FROM fact)
)"""

CONSOLIDATE_RATES_SQL = f"""WITH {RATES_CTE}
SELECT * FROM rates"""

RESOLVE_RATES_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, rate, rate_type FROM converted WHERE line_kind <> 'commission'"""

FX_SUPPLIER_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, supplier_rate, supplier_rate_type FROM converted
WHERE line_kind <> 'commission'"""

BASE_AMOUNTS_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, revenue_bc, cost_bc FROM fact WHERE line_kind <> 'commission'"""

PROFIT_AND_LOSS_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, turnover, tax, discounts, cancelled, commissions, product_costs, net_quantity,
       CAST(turnover - discounts - tax AS DECIMAL(19,4)) AS gross_order_value,
       CAST(turnover - discounts - tax - cancelled AS DECIMAL(19,4)) AS net_order_value,
       CAST(turnover - discounts - tax - cancelled - commissions - product_costs AS DECIMAL(19,4)) AS gross_margin,
       CAST(turnover - discounts - tax - cancelled - commissions - product_costs AS DECIMAL(19,4)) AS net_margin
FROM pnl"""

SIGNED_REVENUE_BY_FISCAL_YEAR_SQL = f"""WITH {FACT_CTE}
SELECT fiscal_year, booking_type, CAST(sum(s * revenue_bc) AS DECIMAL(38,4)) AS revenue_gbp,
       CAST(count(*) AS BIGINT) AS line_count
FROM fact WHERE invoice_type IN ('Revenue', 'Refunds') GROUP BY fiscal_year, booking_type"""

SALES_SUMMARY_SQL = f"""WITH {FACT_CTE}
SELECT fiscal_year, booking_type, invoice_type,
       CAST(grouping(fiscal_year) + grouping(booking_type) + grouping(invoice_type) AS INTEGER) AS level,
       CAST(sum(s * revenue_bc) AS DECIMAL(38,4)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM fact GROUP BY ROLLUP (fiscal_year, booking_type, invoice_type)"""

BOOKINGS_BY_DEPARTURE_MONTH_SQL = f"""WITH {FACT_CTE}
SELECT strftime(departure_date, '%Y-%m') AS departure_month,
       CAST(count(DISTINCT (order_id, product_id)) AS BIGINT) AS bookings,
       CAST(sum(net_quantity) AS BIGINT) AS tickets,
       CAST(sum(turnover - discounts - cancelled) AS DECIMAL(38,4)) AS revenue
FROM pnl GROUP BY 1"""

SUPPLIER_ACCRUALS_SQL = f"""WITH {FACT_CTE}
SELECT p.transaction_code, p.invoice_type,
       CAST(p.departure_date - coalesce(a.recognition_days, 56) AS DATE) AS recognition_date,
       {AS_OF} < CAST(p.departure_date - coalesce(a.recognition_days, 56) AS DATE) AS is_accrued
FROM pnl p LEFT JOIN agents a ON a.distributor_id = p.distributor_id"""

DEBTOR_BALANCE_SQL = f"""WITH {LINES_CTE},
inv AS (SELECT order_id, currency, CAST(sum(CASE WHEN marker = 'C' THEN -amount ELSE amount END) AS DECIMAL(38,4))
               AS invoiced FROM all_lines GROUP BY 1, 2),
pay AS (SELECT trim(order_id, ' ') AS order_id, trim(currency, ' ') AS currency,
               CAST(sum(amount) AS DECIMAL(38,4)) AS paid
        FROM (SELECT DISTINCT ON (payment_id) * FROM booking_payments)
        WHERE order_id IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.currency, p.currency) AS currency, i.invoiced, p.paid,
       CAST(coalesce(i.invoiced, 0) - coalesce(p.paid, 0) AS DECIMAL(38,4)) AS balance
FROM inv i FULL OUTER JOIN pay p ON p.order_id = i.order_id AND p.currency = i.currency"""

_LINE_PARTS = "FROM sales_parts WHERE line_kind <> 'commission'"
_NON_BASE = "cur NOT IN ('GBP', 'GBP(T)')"

FX_BASE_CURRENCY_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, CAST(1 AS DECIMAL(19,6)) AS rate, 'GBP' AS rate_type
{_LINE_PARTS} AND base_rate IS NOT NULL"""

FX_HISTORICAL_PIN_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, CAST(1.27 AS DECIMAL(19,6)) AS rate, 'Historical_Hardcode' AS rate_type
{_LINE_PARTS} AND pin_rate IS NOT NULL"""

FX_OVERRIDE_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, CAST(override_rate AS DECIMAL(19,6)) AS rate, 'Override' AS rate_type
{_LINE_PARTS} AND override_rate IS NOT NULL"""

FX_BUDGET_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, CAST(budget_rate AS DECIMAL(19,6)) AS rate,
       CASE WHEN budget_rate IS NOT NULL THEN 'Budget' END AS rate_type
{_LINE_PARTS} AND {_NON_BASE} AND departure_date >= {AS_OF}"""

FX_ACTUAL_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, CAST(actual_rate AS DECIMAL(19,6)) AS rate,
       CASE WHEN actual_rate IS NOT NULL THEN 'Actual' END AS rate_type
{_LINE_PARTS} AND {_NON_BASE} AND departure_date < {AS_OF} AND year(departure_date) > 2022"""

FX_SPOT_SQL = f"""WITH {FACT_CTE}
SELECT transaction_code, invoice_type, CAST(spot_rate AS DECIMAL(19,6)) AS rate, 'BOE_Spot' AS rate_type
{_LINE_PARTS} AND {_NON_BASE} AND budget_rate IS NULL AND actual_rate IS NULL AND spot_rate IS NOT NULL"""

RATE_COVERAGE_SQL = f"""WITH {FACT_CTE}
SELECT cur AS currency, rate_type, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(s * revenue_bc) AS DECIMAL(38,4)) AS revenue_bc
FROM fact GROUP BY cur, rate_type"""

AGENT_REVENUE_BY_FISCAL_YEAR_SQL = f"""WITH {FACT_CTE}
SELECT p.distributor_id, a.agent_name, p.fiscal_year,
       CAST(sum(p.turnover - p.discounts - p.cancelled) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(p.commissions) AS DECIMAL(38,4)) AS commissions, CAST(count(*) AS BIGINT) AS lines
FROM pnl p LEFT JOIN agents a ON a.distributor_id = p.distributor_id
GROUP BY p.distributor_id, a.agent_name, p.fiscal_year"""
