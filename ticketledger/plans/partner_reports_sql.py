"""Expected results of the partner and customer reports in DuckDB SQL over the raw tables."""

from ticketledger.plans.lines_sql import LINES_CTE, OVERRIDE_COMMISSIONS_SQL, VAT_COMMISSION_LINES_SQL
from ticketledger.plans.rates_sql import AS_OF, FACT_CTE
from ticketledger.plans.bookings_sql import OVERRIDE_CREATED_DATE_SQL
from ticketledger.plans.sql_text import nb, tr
from ticketledger.plans.staging_sql import CLEANSED_SELECT, KEPT_ROWS_CTE, staging_order

TRANSACTION_HISTORY_SQL = f"""WITH {KEPT_ROWS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY {tr('transaction_id')} ORDER BY {staging_order()}) AS newest FROM kept),
typed AS (SELECT {CLEANSED_SELECT}, newest FROM ranked),
compared AS (
  SELECT *, lag(newest) OVER w IS NULL OR invoice_status IS DISTINCT FROM lag(invoice_status) OVER w
    OR sale_price IS DISTINCT FROM lag(sale_price) OVER w OR sales_currency IS DISTINCT FROM lag(sales_currency) OVER w AS begins
  FROM typed WINDOW w AS (PARTITION BY transaction_id ORDER BY newest DESC)
)
SELECT transaction_id, row_number() OVER w, modified_at, lead(modified_at) OVER w, invoice_status, sale_price,
       sales_currency, CAST(sale_price - lag(sale_price) OVER w AS DECIMAL(19,4)), lead(newest) OVER w IS NULL
FROM compared WHERE begins WINDOW w AS (PARTITION BY transaction_id ORDER BY newest DESC)"""

AGENT_STATEMENTS_SQL = f"""WITH {LINES_CTE},
parts AS (
  SELECT order_id, product_id, currency, marker, amount, 'invoice' AS kind FROM all_lines
  UNION ALL SELECT order_id, product_id, currency, marker, amount, 'tour' FROM ({OVERRIDE_COMMISSIONS_SQL})
  UNION ALL SELECT order_id, product_id, currency, marker, amount, 'vat' FROM ({VAT_COMMISSION_LINES_SQL})
),
sums AS (
  SELECT b.distributor_id, strftime(b.departure_date, '%Y-%m') AS month, p.currency, count(DISTINCT p.order_id) AS orders,
         coalesce(sum(CASE WHEN marker = 'C' THEN -amount ELSE amount END) FILTER (WHERE kind = 'invoice'), 0) AS invoiced,
         coalesce(sum(CASE WHEN marker = 'C' THEN amount ELSE -amount END) FILTER (WHERE kind = 'tour'), 0) AS tour,
         coalesce(sum(CASE WHEN marker = 'C' THEN amount ELSE -amount END) FILTER (WHERE kind = 'vat'), 0) AS vat
  FROM parts p JOIN bookings b USING (order_id, product_id) WHERE b.booking_type = 'Trade' GROUP BY 1, 2, 3
)
SELECT s.distributor_id, month, currency, agent_name, orders, invoiced, tour, vat, invoiced - tour - vat
FROM sums s LEFT JOIN agents a ON a.distributor_id = s.distributor_id"""

_ORDER_REVENUE = """order_revenue AS (SELECT order_id, sum(turnover - discounts - cancelled) AS revenue FROM pnl
                  WHERE line_kind <> 'commission' GROUP BY 1)"""

WEB_SHOP_RECONCILIATION_SQL = f"""WITH {FACT_CTE},
{_ORDER_REVENUE},
shop AS (SELECT DISTINCT shop_order_no, shop, {nb('reservation_id')} AS order_id, order_state FROM web_shop_orders),
judged AS (
  SELECT shop.*, CASE
    WHEN order_id IS NULL THEN 'no_reservation'
    WHEN order_id NOT IN (SELECT order_id FROM bookings) THEN 'unknown_order'
    WHEN order_state IN ('refunded', 'cancelled')
      AND order_id IN (SELECT order_id FROM bookings WHERE status IS DISTINCT FROM 'Cancelled') THEN 'not_cancelled'
    WHEN order_state = 'completed'
      AND order_id NOT IN (SELECT order_id FROM bookings WHERE status IS DISTINCT FROM 'Cancelled') THEN 'wrongly_cancelled'
  END AS issue FROM shop
)
SELECT shop_order_no, shop, j.order_id, order_state, issue,
       CASE WHEN issue IN ('not_cancelled', 'wrongly_cancelled') THEN coalesce(revenue, 0) END
FROM judged j LEFT JOIN order_revenue r ON r.order_id = j.order_id WHERE issue IS NOT NULL"""

MARKETING_CONTACTS_SQL = f"""WITH {FACT_CTE},
{_ORDER_REVENUE},
known AS (SELECT lower({nb('partner_email')}) AS email, {tr('order_id')} AS order_id, {nb('partner_name')} AS name, fetched_at
          FROM order_contacts WHERE {nb('partner_email')} IS NOT NULL),
owned AS (SELECT DISTINCT email, order_id FROM known),
names AS (SELECT DISTINCT ON (email) email, name FROM known ORDER BY email, name IS NULL, fetched_at DESC, name DESC),
booked AS (SELECT email, count(DISTINCT order_id) AS orders, min(created_at) AS first_booked,
             min(departure_date) FILTER (WHERE departure_date >= {AS_OF} AND status IS DISTINCT FROM 'Cancelled') AS next_departure
           FROM owned JOIN bookings USING (order_id) GROUP BY 1),
spent AS (SELECT email, sum(revenue) AS revenue FROM owned JOIN order_revenue USING (order_id) GROUP BY 1),
places AS (SELECT product_id, supplier_id, min({nb('city')}) AS city FROM product_master GROUP BY 1, 2),
seen AS (SELECT email, list_sort(list(DISTINCT city)) AS cities
         FROM owned JOIN all_lines USING (order_id) JOIN products USING (product_id, supplier_id)
         JOIN places USING (product_id, supplier_id) WHERE city IS NOT NULL GROUP BY 1)
SELECT email, name, coalesce(orders, 0), first_booked, next_departure, coalesce(revenue, 0), coalesce(cities, [])
FROM names LEFT JOIN booked USING (email) LEFT JOIN spent USING (email) LEFT JOIN seen USING (email)"""

TRADING_CALENDAR_SQL = f"""WITH {FACT_CTE},
sales AS (SELECT order_id, product_id, sum(turnover - discounts - cancelled) AS revenue FROM pnl
          WHERE line_kind <> 'commission' GROUP BY 1, 2),
daily AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS bookings, sum(revenue) AS revenue
          FROM ({OVERRIDE_CREATED_DATE_SQL}) LEFT JOIN sales USING (order_id, product_id) GROUP BY 1),
days AS (
  SELECT d.day, coalesce(bookings, 0) AS bookings, coalesce(revenue, 0) AS revenue, year(d.day + INTERVAL 2 MONTH) - 1 AS fiscal,
         (month(d.day) + 1) % 12 + 1 AS fiscal_month
  FROM (SELECT CAST(unnest(range(DATE '2015-01-01', DATE '2036-01-01', INTERVAL 1 DAY)) AS DATE) AS day) d LEFT JOIN daily USING (day)
),
summed AS (SELECT *, sum(revenue) OVER (PARTITION BY fiscal ORDER BY day) AS to_date FROM days)
SELECT s.day, week(s.day), quarter(s.day), dayname(s.day), monthname(s.day), 'FY' || s.fiscal || '/' || (s.fiscal + 1),
       s.fiscal_month, 'FQ' || ((s.fiscal_month + 2) // 3), isodow(s.day) > 5, s.day = {AS_OF},
       date_trunc('week', s.day) = date_trunc('week', {AS_OF}), date_trunc('month', s.day) = date_trunc('month', {AS_OF}),
       year(s.day) = 2025, s.bookings, s.revenue, s.to_date, e.to_date
FROM summed s LEFT JOIN summed e ON e.day = s.day - INTERVAL 1 YEAR"""
