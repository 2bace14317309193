"""Expected results of the planning and settlement reports in DuckDB SQL over the raw tables."""

from ticketledger.plans.lines_sql import LINES_CTE, OVERRIDE_COMMISSIONS_SQL, VAT_COMMISSION_LINES_SQL
from ticketledger.plans.rates_sql import AS_OF, FACT_CTE
from ticketledger.plans.sql_text import flag_set, nb, tr

MONEY = "DECIMAL(38,4)"
NET_SALES = "turnover - discounts - cancelled"

CANCELLED_CTE = """cancelled AS (
  SELECT b.*, (SELECT max(transaction_at) FROM staged t WHERE t.order_id = b.order_id AND t.product_id = b.product_id
               AND t.invoice_status = 'Refunded') AS cancelled_at
  FROM bookings b WHERE b.status = 'Cancelled')"""

BOOKING_CANCELLATIONS_SQL = f"""WITH {FACT_CTE},
{CANCELLED_CTE}
SELECT order_id, product_id, cancelled_at, date_diff('day', CAST(cancelled_at AS DATE), departure_date) AS notice_days,
       CAST(coalesce((SELECT sum(-s * coalesce(revenue_bc, 0)) FROM fact f WHERE f.order_id = c.order_id AND f.product_id = c.product_id
                      AND f.invoice_type = 'Refunds'), 0) AS {MONEY}) AS refunded
FROM cancelled c"""

BOOKING_PACE_SQL = f"""WITH {LINES_CTE},
{CANCELLED_CTE},
spans AS (
  SELECT b.departure_date, b.created_at, CASE WHEN b.status = 'Cancelled' THEN coalesce(c.cancelled_at, TIMESTAMP '0001-01-01') END AS ends
  FROM bookings b LEFT JOIN cancelled c USING (order_id, product_id)
),
months AS (SELECT DISTINCT CAST(date_trunc('month', departure_date) AS DATE) AS month FROM bookings WHERE departure_date IS NOT NULL),
grid AS (SELECT month, CAST(w AS INTEGER) AS w, CAST(month - 7 * CAST(w AS INTEGER) AS DATE) AS day FROM months, range(53) r(w)),
held AS (
  SELECT month, w, day, (SELECT count(*) FROM spans WHERE date_trunc('month', departure_date) = month
                         AND created_at < day AND (ends IS NULL OR ends >= day)) AS n FROM grid
)
SELECT strftime(h.month, '%Y-%m'), h.w, h.day, h.n, coalesce(l.n, 0), coalesce(f.n, 0),
       CASE WHEN l.n > 0 THEN CAST(h.n * f.n AS DOUBLE) / l.n END
FROM held h LEFT JOIN held l ON l.month + INTERVAL 1 YEAR = h.month AND l.w = h.w
LEFT JOIN held f ON f.month + INTERVAL 1 YEAR = h.month AND f.w = 0
WHERE h.day <= {AS_OF}"""

CHANNEL_SALES_SQL = f"""WITH {FACT_CTE},
named AS (SELECT DISTINCT replace({tr('transaction_id')}, '-', '') AS transaction_code, {nb('channel_id')} AS channel_id,
                 {nb('reseller_id')} AS reseller_id FROM top_rows),
c AS (SELECT {nb('channel_id')} AS channel_id, max({nb('channel_type')}) AS channel_type, max({nb('channel_name')}) AS channel_name
      FROM top_rows GROUP BY 1),
r AS (SELECT {nb('reseller_id')} AS reseller_id, max({nb('reseller_name')}) AS reseller_name FROM top_rows GROUP BY 1),
sums AS (
  SELECT fiscal_year, channel_id, reseller_id, count(DISTINCT order_id) AS orders, sum(net_quantity) AS tickets, sum(cancelled) AS cancelled,
         sum({NET_SALES}) AS revenue, sum(product_costs) AS product_costs
  FROM pnl JOIN named USING (transaction_code) WHERE line_kind <> 'commission' GROUP BY 1, 2, 3
)
SELECT fiscal_year, channel_id, reseller_id, channel_type, channel_name, reseller_name, orders, tickets, cancelled, revenue, product_costs
FROM sums LEFT JOIN c USING (channel_id) LEFT JOIN r USING (reseller_id)"""

HOLIDAY_DEMAND_SQL = f"""WITH {FACT_CTE},
days AS (SELECT holiday_date AS day, list_sort(list(DISTINCT {tr('name')})) AS names FROM bank_holidays GROUP BY 1),
span AS (SELECT min(departure_date) AS first, max(departure_date) AS last FROM bookings),
sales AS (
  SELECT CAST(d AS DATE) AS day, coalesce(sum(net_quantity), 0) AS visits, coalesce(sum({NET_SALES}), 0) AS revenue
  FROM span, range(span.first, span.last + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
  LEFT JOIN pnl ON pnl.departure_date = CAST(d AS DATE) AND line_kind <> 'commission' GROUP BY 1
),
usual AS (
  SELECT h.day, avg(s.visits) AS visits, avg(CAST(s.revenue AS DOUBLE)) AS revenue
  FROM days h JOIN sales s ON abs(s.day - h.day) IN (7, 14, 21, 28) WHERE s.day NOT IN (SELECT day FROM days) GROUP BY 1
)
SELECT h.day, h.names, s.visits, s.revenue, u.visits, u.revenue, CASE WHEN u.visits > 0 THEN s.visits / u.visits - 1 END
FROM days h JOIN sales s USING (day) LEFT JOIN usual u USING (day)"""

SUPPLIER_SETTLEMENT_SQL = f"""WITH {FACT_CTE},
t AS (
  SELECT l.supplier_id, strftime(f.departure_date, '%Y-%m') AS month, l.supplier_currency AS currency, f.s, f.marker, coalesce(f.quantity, 0) AS quantity,
         abs(coalesce(f.cost, 0)) AS cost, abs(coalesce(f.cost_bc, 0)) AS cost_bc,
         {AS_OF} < CAST(f.departure_date - coalesce(a.recognition_days, 56) AS DATE) AS open
  FROM fact f JOIN all_lines l USING (transaction_code, invoice_type) LEFT JOIN agents a ON a.distributor_id = f.distributor_id
  WHERE f.line_kind = 'ticket'
)
SELECT supplier_id, month, currency, any_value(supplier_name), sum(s * quantity), coalesce(sum(cost) FILTER (WHERE marker = 'D'), 0),
       coalesce(sum(cost) FILTER (WHERE marker = 'C'), 0), sum(s * cost), coalesce(sum(s * cost) FILTER (WHERE open), 0), sum(s * cost_bc)
FROM t LEFT JOIN suppliers USING (supplier_id) GROUP BY 1, 2, 3"""

OPEN_ITEMS_SQL = f"""WITH {LINES_CTE},
signed AS (SELECT *, CASE WHEN marker = 'C' THEN -amount ELSE amount END AS value FROM all_lines),
paid AS (SELECT {tr('order_id')} AS order_id, {tr('currency')} AS currency, sum(amount) AS paid
         FROM (SELECT DISTINCT ON (payment_id) * FROM booking_payments) GROUP BY 1, 2),
charges AS (
  SELECT s.*, greatest(0, coalesce(p.paid, 0) - coalesce((SELECT sum(value) FROM signed o WHERE o.value < 0 AND o.order_id = s.order_id
           AND o.currency IS NOT DISTINCT FROM s.currency), 0)) AS credit,
         coalesce((SELECT sum(value) FROM signed o WHERE o.value > 0 AND o.order_id = s.order_id AND o.currency IS NOT DISTINCT FROM s.currency
           AND (coalesce(o.order_time, TIMESTAMP '9999-12-31'), o.transaction_code, o.invoice_type)
             < (coalesce(s.order_time, TIMESTAMP '9999-12-31'), s.transaction_code, s.invoice_type)), 0) AS earlier
  FROM signed s LEFT JOIN paid p ON p.order_id = s.order_id AND p.currency = s.currency WHERE s.value > 0
),
due AS (
  SELECT c.*, least(value, earlier + value - credit) AS left_over, CAST(b.departure_date - coalesce(a.recognition_days, 56) AS DATE) AS due_date
  FROM charges c LEFT JOIN bookings b USING (order_id, product_id) LEFT JOIN agents a ON a.distributor_id = c.distributor_id
)
SELECT transaction_code, invoice_type, order_id, currency, value, left_over, due_date, {AS_OF} - due_date AS days,
       CASE WHEN {AS_OF} - due_date <= 0 THEN 'not due' WHEN {AS_OF} - due_date <= 30 THEN '1-30' WHEN {AS_OF} - due_date <= 60 THEN '31-60'
            WHEN {AS_OF} - due_date <= 90 THEN '61-90' WHEN due_date IS NOT NULL THEN 'over 90' END
FROM due WHERE left_over > 0"""

SALE_DETAILS_SQL = f"""WITH {FACT_CTE},
c AS (SELECT channel_id, row_number() OVER (ORDER BY channel_id) AS channel_key FROM (SELECT DISTINCT {nb('channel_id')} AS channel_id FROM top_rows)
      WHERE channel_id IS NOT NULL),
t AS (SELECT replace({tr('transaction_id')}, '-', '') AS transaction_code, {tr('transaction_id')} AS transaction_id, {nb('channel_id')} AS channel_id, {nb('pass_no')} AS pass_no,
             {nb('market_merchant_name')} AS merchant, {nb('flag_value')} AS supplier, {nb('psp_reference')} AS reference,
             {nb('retail_payment_method')} AS method FROM top_rows)
SELECT f.transaction_code, f.invoice_type, s.list_price, CAST(round(s.list_price * coalesce(f.rate, 1), 4) AS DECIMAL(19,4)), s.product_type,
       CASE WHEN s.product_type IN ('Adult', 'Child') THEN s.product_type ELSE 'Other' END, c.channel_key,
       CASE WHEN line_kind = 'ticket' THEN pass_no END, CASE WHEN line_kind = 'ticket' THEN merchant END,
       CASE WHEN line_kind = 'ticket' THEN supplier END, CASE WHEN line_kind = 'ticket' THEN reference END,
       CASE WHEN line_kind = 'ticket' THEN coalesce(m.method, t.method) END
FROM fact f JOIN t USING (transaction_code) JOIN staged s ON s.transaction_id = t.transaction_id LEFT JOIN c ON c.channel_id = t.channel_id
LEFT JOIN payment_methods m ON m.raw_method = t.method
WHERE line_kind <> 'commission'"""

IMPORT_LOG_SQL = f"""WITH {LINES_CTE},
fates AS (SELECT t.file_name, r.reason FROM top_rows t JOIN reasoned r ON r.transaction_id IS NOT DISTINCT FROM t._tid),
files AS (SELECT file_name, min(insert_date) AS arrived_at, count(*) AS delivered,
                 count(*) FILTER (WHERE {flag_set('is_replaced')} OR {flag_set('manually_deleted')}) AS deleted FROM sales_feed GROUP BY 1),
counted AS (SELECT file_name, count(*) AS n, count(reason) AS rejected FROM fates GROUP BY 1)
SELECT f.file_name, arrived_at, delivered, deleted, delivered - deleted - coalesce(n, 0), coalesce(n, 0), coalesce(n - rejected, 0), coalesce(rejected, 0)
FROM files f LEFT JOIN counted k ON k.file_name IS NOT DISTINCT FROM f.file_name"""


def _accounts(feed: str, tour_commissions: str) -> str:
    """Monthly accounts of one export, whose commissions are the given tour commissions and those on VAT."""
    columns = "order_id, product_id, currency, amount, marker"
    settled = f"""(SELECT {columns}, 'Tour Commissions' AS invoice_type FROM ({tour_commissions})
                   UNION ALL SELECT {columns}, 'VAT Commissions' FROM ({VAT_COMMISSION_LINES_SQL}))"""
    fact = FACT_CTE.replace("FROM commissions c LEFT JOIN bookings", f"FROM {settled} c LEFT JOIN bookings")
    line = "FILTER (WHERE line_kind <> 'commission')"
    return f"""WITH {fact}
SELECT '{feed}' AS source, strftime(departure_date, '%Y-%m') AS month, count(DISTINCT (order_id, product_id)) {line} AS bookings,
       sum(net_quantity) {line} AS tickets, sum(turnover) AS turnover, sum(discounts) AS discounts, sum(tax) AS tax, sum(cancelled) AS cancelled,
       sum({NET_SALES} - tax) AS net_order_value, coalesce(sum(-s * revenue_bc) FILTER (WHERE line_kind = 'commission'), 0) AS settled,
       sum(product_costs) AS costs, net_order_value - settled - costs AS net_margin
FROM pnl GROUP BY 1, 2 HAVING count(*) {line} > 0""".replace("sales_feed", feed)


COMPANY_ACCOUNTS_SQL = f"""SELECT * FROM ({_accounts('sales_feed', OVERRIDE_COMMISSIONS_SQL)})
UNION ALL SELECT * FROM ({_accounts('second_feed', f"WITH {LINES_CTE} SELECT * FROM commissions")})"""
