"""Expected-result SQL (DuckDB) for the booking jobs."""

from __future__ import annotations

from ticketledger.plans.entities_sql import ENTITIES_BODY, ENTITIES_CTE
from ticketledger.plans.staging_sql import RESTAGED_CTE
from ticketledger.plans.sql_text import tr, vnum

_FY_START = ("(CASE WHEN month(departure_date) >= 11 THEN year(departure_date) "
             "ELSE year(departure_date) - 1 END)")

BOOKINGS_BODY = f"""status AS (
  SELECT order_id, product_id,
         CAST(count(*) FILTER (WHERE invoice_status = 'Confirmed') AS BIGINT) AS confirmed_rows,
         CAST(count(*) FILTER (WHERE invoice_status = 'Refunded') AS BIGINT) AS refunded_rows
  FROM staged WHERE product_id IS NOT NULL GROUP BY order_id, product_id
),
status2 AS (
  SELECT *, CASE WHEN refunded_rows > 0 AND (confirmed_rows = 0 OR confirmed_rows = refunded_rows) THEN 'Cancelled'
                 WHEN confirmed_rows > refunded_rows THEN 'Confirmed' ELSE 'NA' END AS status
  FROM status
),
package AS (
  SELECT b.order_id, b.product_id,
         CASE WHEN b.has_cluster THEN 'PackageTicket'
              WHEN b.product_id IN (SELECT product_id FROM products WHERE is_package)
                   AND b.order_id IN (SELECT order_id FROM staged WHERE combi_type = 'Cluster') THEN 'Package'
              ELSE 'Single Ticket' END AS package_type
  FROM (SELECT order_id, product_id, coalesce(bool_or(combi_type = 'Cluster'), false) AS has_cluster
        FROM staged WHERE product_id IS NOT NULL GROUP BY order_id, product_id) b
),
candidates AS (
  SELECT order_id, product_id,
         min(CASE WHEN created_at < transaction_at THEN created_at ELSE transaction_at END) AS created_at,
         min(departure_date) AS departure_date, max({vnum('version')}) AS version_num,
         max({tr('client_reference')}) AS client_reference, min(distributor_id) AS distributor_id
  FROM staged WHERE product_id IS NOT NULL AND departure_date IS NOT NULL AND created_at IS NOT NULL
  GROUP BY order_id, product_id
),
bookings AS (
  SELECT CAST(row_number() OVER (ORDER BY c.order_id, c.product_id) AS BIGINT) AS booking_key,
         c.order_id, c.product_id, c.distributor_id,
         CASE WHEN a.is_trade THEN 'Trade' ELSE 'Direct' END AS booking_type,
         s.status, p.package_type, c.created_at, c.departure_date, c.version_num, c.client_reference,
         'FY' || CAST({_FY_START.replace('departure_date', 'c.departure_date')} AS VARCHAR) || '/' ||
           CAST({_FY_START.replace('departure_date', 'c.departure_date')} + 1 AS VARCHAR) AS fiscal_year,
         true AS is_current
  FROM candidates c JOIN agents a ON a.distributor_id = c.distributor_id
  LEFT JOIN status2 s ON s.order_id = c.order_id AND s.product_id = c.product_id
  LEFT JOIN package p ON p.order_id = c.order_id AND p.product_id = c.product_id
)"""
BOOKINGS_CTE = f"""{ENTITIES_CTE},
{BOOKINGS_BODY}"""

BOOKING_STATUS_SQL = f"""WITH {BOOKINGS_CTE}
SELECT order_id, product_id, confirmed_rows, refunded_rows, status,
       CAST(CASE status WHEN 'Confirmed' THEN 2640 WHEN 'Cancelled' THEN 2660 ELSE 2661 END AS INTEGER) AS status_id
FROM status2"""

PACKAGE_TYPE_SQL = f"""WITH {BOOKINGS_CTE}
SELECT order_id, product_id, package_type FROM package"""

BOOKING_CANDIDATES_SQL = f"""WITH {BOOKINGS_CTE}
SELECT order_id, product_id, created_at, departure_date, version_num, client_reference, distributor_id FROM candidates"""

MERGE_BOOKINGS_SQL = f"""WITH {BOOKINGS_CTE}
SELECT booking_key, order_id, product_id, distributor_id, booking_type, status, package_type, created_at,
       departure_date, version_num, fiscal_year, is_current FROM bookings"""

FIRST_DEPARTURE_SQL = f"""WITH {BOOKINGS_CTE}
SELECT order_id, product_id,
       coalesce(min(departure_date) FILTER (WHERE is_current) OVER (PARTITION BY order_id), departure_date)
         AS first_departure
FROM bookings"""

ENRICH_LEAD_CUSTOMER_SQL = f"""WITH {BOOKINGS_CTE},
contacts AS (
  SELECT {tr('order_id')} AS order_id, {tr('partner_name')} AS name, {tr('partner_email')} AS email
  FROM order_contacts WHERE partner_name IS NOT NULL AND {tr('partner_name')} <> ''
),
chosen AS (
  SELECT order_id, name, email FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY name ASC, email ASC NULLS FIRST) AS rn FROM contacts
  ) WHERE rn = 1
)
SELECT b.order_id, b.product_id, c.name AS lead_name, c.email AS lead_email
FROM bookings b LEFT JOIN chosen c ON c.order_id = b.order_id"""

OVERRIDE_CREATED_DATE_SQL = f"""WITH {BOOKINGS_CTE},
shop AS (SELECT {tr('reservation_id')} AS order_id, min(date_created_gmt) AS created
         FROM web_shop_orders WHERE reservation_id IS NOT NULL AND {tr('reservation_id')} <> '' GROUP BY 1)
SELECT b.order_id, b.product_id, coalesce(s.created, b.created_at) AS created_at
FROM bookings b LEFT JOIN shop s ON s.order_id = b.order_id"""

ATTRIBUTE_CALL_CENTRE_SQL = f"""WITH {BOOKINGS_CTE},
per_shop AS (SELECT booking_ref, {tr('shop')} AS shop, max({tr('display_name')}) AS operator
             FROM call_centre_orders GROUP BY 1, 2),
ops AS (SELECT booking_ref,
               coalesce(max(operator) FILTER (WHERE shop = 'shop_west'),
                        max(operator) FILTER (WHERE shop <> 'shop_west')) AS operator_name
        FROM per_shop GROUP BY booking_ref)
SELECT b.order_id, b.product_id, 'Call Centre' AS sales_source, o.operator_name
FROM bookings b JOIN ops o ON o.booking_ref = TRY_CAST(b.order_id AS BIGINT)"""

DEDUPE_SHOP_FEED_SQL = "SELECT DISTINCT * FROM web_shop_orders"

FLAG_STALE_BOOKINGS_SQL = f"""WITH {RESTAGED_CTE},
staged AS (SELECT * FROM a_staged),
{ENTITIES_BODY},
{BOOKINGS_BODY},
latest AS (SELECT order_id, product_id, max({vnum('version')}) AS v FROM restaged
           WHERE is_pending AND product_id IS NOT NULL GROUP BY order_id, product_id)
SELECT b.order_id, b.product_id, b.is_current AND NOT coalesce(l.v > b.version_num, false) AS is_current
FROM bookings b LEFT JOIN latest l ON l.order_id = b.order_id AND l.product_id = b.product_id"""
