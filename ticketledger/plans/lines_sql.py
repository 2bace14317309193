"""Expected-result SQL (DuckDB) for invoice lines, pricing and commission rows."""

from __future__ import annotations

from ticketledger.plans.bookings_sql import BOOKINGS_CTE
from ticketledger.plans.sql_text import vnum

_KIND = ("CASE WHEN st.product_id > 0 AND st.supplier_id > 0 THEN 'ticket' "
         "WHEN st.product_id > 0 AND (st.supplier_id IS NULL OR st.supplier_id = 0) THEN 'reprice' "
         "WHEN st.product_id = 0 THEN 'discount' END")

_SHARED = """replace(transaction_id, '-', '') AS transaction_code, invoice_type, marker, order_id, product_id,
    CAST(line_supplier AS INTEGER) AS supplier_id, distributor_id,
    CAST(abs(sale_price) AS DECIMAL(19,4)) AS amount, CAST(abs(pcs) AS INTEGER) AS quantity,
    CAST(CASE WHEN distributor_id IN (49404, 4365) THEN net_distributor_fee + coalesce(net_reseller_fee, 0)
              ELSE net_distributor_fee END AS DECIMAL(19,4)) AS commission,
    CAST(line_cost AS DECIMAL(19,4)) AS cost,
    CASE WHEN distributor_id IN (49404, 4365, 48321, 54034) THEN 'USD' ELSE sales_currency END AS currency,
    CASE WHEN b_type = 'Trade' THEN 4 ELSE 2 END AS category,
    CASE WHEN b_created > transaction_at THEN b_created ELSE transaction_at END AS order_time,
    transaction_id, line_kind, """ + vnum("version") + """ AS version_num, supplier_currency, general_tax,
    distributor_tax"""

_STATUS_TYPE = ("CASE WHEN invoice_status IN ('Confirmed', 'Rebooked') THEN 'Revenue' "
                "WHEN invoice_status = 'Refunded' THEN 'Refunds' END")

LINES_CTE = f"""{BOOKINGS_CTE},
annotated AS (
  SELECT st.*, {_KIND} AS line_kind, b.booking_type AS b_type, b.created_at AS b_created,
         b.order_id IS NOT NULL AS has_booking, pr.product_id IS NOT NULL AS has_pair, rs.rsup AS reprice_supplier
  FROM staged st
  LEFT JOIN bookings b ON b.order_id = st.order_id AND b.product_id = st.product_id
  LEFT JOIN (SELECT DISTINCT product_id, supplier_id FROM products) pr
         ON pr.product_id = st.product_id AND pr.supplier_id = st.supplier_id
  LEFT JOIN (SELECT product_id, arg_min(supplier_id, product_key) AS rsup FROM products GROUP BY product_id) rs
         ON rs.product_id = st.product_id
),
reasoned AS (
  SELECT *, CASE
    WHEN line_kind IS NULL THEN 'unroutable'
    WHEN distributor_id IS NULL THEN 'no_distributor'
    WHEN line_kind IN ('ticket', 'reprice') AND (version IS NULL OR trim(version, ' ') = '') THEN 'blank_version'
    WHEN line_kind IN ('ticket', 'reprice')
         AND NOT coalesce(invoice_status IN ('Confirmed', 'Refunded', 'Rebooked'), false) THEN 'unknown_status'
    WHEN NOT has_booking THEN 'no_booking'
    WHEN (line_kind = 'ticket' AND NOT has_pair) OR (line_kind = 'reprice' AND reprice_supplier IS NULL)
      THEN 'no_product'
  END AS reason FROM annotated
),
ticket AS (
  SELECT {_SHARED} FROM (
    SELECT *, {_STATUS_TYPE} AS invoice_type,
           CASE WHEN sale_price < 0 OR invoice_status = 'Refunded' THEN 'C' ELSE 'D' END AS marker,
           supplier_id AS line_supplier, local_currency_price AS line_cost
    FROM reasoned WHERE line_kind = 'ticket' AND reason IS NULL)
),
reprice AS (
  SELECT {_SHARED} FROM (
    SELECT *, {_STATUS_TYPE} AS invoice_type, CASE WHEN sale_price < 0 THEN 'C' ELSE 'D' END AS marker,
           reprice_supplier AS line_supplier, CAST(NULL AS DECIMAL(19,4)) AS line_cost
    FROM reasoned WHERE line_kind = 'reprice' AND reason IS NULL)
),
discount AS (
  SELECT * REPLACE (CASE WHEN distributor_id = 48749 THEN CAST(0 AS DECIMAL(19,4)) ELSE commission END AS commission)
  FROM (SELECT {_SHARED} FROM (
    SELECT *, 'Discounts' AS invoice_type, CASE WHEN sale_price >= 0 THEN 'D' ELSE 'C' END AS marker,
           CAST(NULL AS INTEGER) AS line_supplier, CAST(NULL AS DECIMAL(19,4)) AS line_cost
    FROM reasoned WHERE line_kind = 'discount' AND reason IS NULL))
),
net_priced AS (
  SELECT l.* REPLACE (
    CAST(CASE WHEN l.category = 4 AND coalesce(a.is_net, false) AND l.amount <> 0
              THEN l.amount - abs(coalesce(l.commission, 0)) ELSE l.amount END AS DECIMAL(19,4)) AS amount,
    CASE WHEN l.category = 4 AND coalesce(a.is_net, false) AND l.amount <> 0
         THEN CAST(0 AS DECIMAL(19,4)) ELSE l.commission END AS commission)
  FROM (SELECT * FROM ticket UNION ALL SELECT * FROM reprice) l
  LEFT JOIN agents a ON a.distributor_id = l.distributor_id
),
priced AS (
  SELECT l.* REPLACE (
    CASE WHEN cp THEN CAST(round(l.cost * CAST(1 + a.markup AS DECIMAL(10,4)), 4) AS DECIMAL(19,4))
         ELSE l.amount END AS amount,
    CASE WHEN cp THEN CAST(0 AS DECIMAL(19,4)) ELSE l.commission END AS commission,
    CASE WHEN cp THEN l.supplier_currency ELSE l.currency END AS currency)
  FROM (SELECT n.*, (n.category = 4 AND coalesce(ag.agent_type = 'CostPlus', false) AND n.amount <> 0
                     AND n.cost IS NOT NULL AND ag.markup IS NOT NULL) AS cp
        FROM net_priced n LEFT JOIN agents ag ON ag.distributor_id = n.distributor_id) l
  LEFT JOIN agents a ON a.distributor_id = l.distributor_id
),
all_lines AS (
  SELECT * EXCLUDE (cp) FROM priced UNION ALL SELECT * FROM discount
),
trade_lines AS (
  SELECT p.* FROM priced p
  JOIN bookings b ON b.order_id = p.order_id AND b.product_id = p.product_id
  LEFT JOIN agents a ON a.distributor_id = p.distributor_id
  WHERE b.booking_type = 'Trade' AND NOT coalesce(a.is_net, false)
    AND NOT coalesce(a.agent_type = 'CostPlus', false) AND p.product_id > 0
),
commissions AS (
  SELECT order_id, product_id, currency, 'Tour Commissions' AS invoice_type,
         CAST(abs(total) AS DECIMAL(19,4)) AS amount, CASE WHEN total > 0 THEN 'C' ELSE 'D' END AS marker,
         4 AS category, version_num
  FROM (SELECT order_id, product_id, currency, sum(commission) AS total, max(version_num) AS version_num
        FROM trade_lines GROUP BY order_id, product_id, currency)
  WHERE total IS NOT NULL AND total <> 0
)"""

_LINE_COLS = ("transaction_code, invoice_type, marker, order_id, product_id, supplier_id, distributor_id, amount, "
              "quantity, commission, cost, currency, category, order_time")

ROUTE_LINES_SQL = f"""WITH {LINES_CTE}
SELECT transaction_id, line_kind FROM annotated"""

TICKET_LINES_SQL = f"""WITH {LINES_CTE}
SELECT {_LINE_COLS} FROM ticket"""

REPRICE_LINES_SQL = f"""WITH {LINES_CTE}
SELECT {_LINE_COLS} FROM reprice"""

DISCOUNT_LINES_SQL = f"""WITH {LINES_CTE}
SELECT {_LINE_COLS} FROM discount"""

LINE_REJECTS_SQL = f"""WITH {LINES_CTE}
SELECT transaction_id, reason FROM reasoned WHERE reason IS NOT NULL"""

NET_AGENT_PRICING_SQL = f"""WITH {LINES_CTE}
SELECT transaction_code, invoice_type, amount, commission FROM net_priced"""

COST_PLUS_PRICING_SQL = f"""WITH {LINES_CTE}
SELECT transaction_code, invoice_type, amount, commission, currency FROM priced"""

COMMISSION_LINES_SQL = f"""WITH {LINES_CTE}
SELECT order_id, product_id, currency, invoice_type, amount, marker, category, version_num FROM commissions"""

VAT_COMMISSION_LINES_SQL = f"""WITH {LINES_CTE}
SELECT order_id, product_id, currency, 'VAT Commissions' AS invoice_type,
       CAST(abs(total) AS DECIMAL(19,4)) AS amount, CASE WHEN total > 0 THEN 'C' ELSE 'D' END AS marker,
       4 AS category, version_num
FROM (SELECT order_id, product_id, currency, sum(distributor_tax) AS total, max(version_num) AS version_num
      FROM (SELECT DISTINCT ON (transaction_id, currency) * FROM trade_lines)
      GROUP BY order_id, product_id, currency)
WHERE total IS NOT NULL AND total <> 0"""

OVERRIDE_COMMISSIONS_SQL = f"""WITH {LINES_CTE},
o AS (
  SELECT order_id, product_id, commission FROM (
    SELECT trim(order_id, ' ') AS order_id, CAST(product_id AS INTEGER) AS product_id,
           CAST(commission AS DECIMAL(19,4)) AS commission,
           row_number() OVER (PARTITION BY trim(order_id, ' '), product_id
                              ORDER BY entered_at DESC, commission DESC) AS rn
    FROM commission_overrides WHERE commission IS NOT NULL) WHERE rn = 1
)
SELECT c.order_id, c.product_id, c.currency, coalesce(o.commission, c.amount) AS amount, c.marker,
       o.order_id IS NOT NULL AS is_overridden
FROM commissions c LEFT JOIN o ON o.order_id = c.order_id AND o.product_id = c.product_id"""

FEED_RECONCILIATION_SQL = f"""WITH {LINES_CTE},
lined AS (SELECT DISTINCT transaction_id FROM all_lines)
SELECT r.line_kind, count(*) AS staged, count(l.transaction_id) AS lined,
       count(*) FILTER (WHERE r.reason IS NOT NULL) AS rejected
FROM reasoned r LEFT JOIN lined l ON l.transaction_id = r.transaction_id GROUP BY r.line_kind"""
