"""Expected-result SQL (DuckDB) for the entity jobs, built on the staged-transaction CTE."""

from __future__ import annotations

from ticketledger.plans.staging_sql import RESTAGED_CTE, STAGED_CTE
from ticketledger.plans.sql_text import tr

_VERSIONED = "version IS NOT NULL AND trim(version, ' ') <> ''"
_TITLE_OK = "product_title IS NOT NULL AND product_title NOT IN ('Reprice Discount', 'Reprice Surcharge')"

# Staged transactions, suppliers, product members (keys, greatest title) and agents.
ENTITIES_BODY = f"""suppliers AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_id) AS BIGINT) AS supplier_key, supplier_id, supplier_name
  FROM (SELECT supplier_id, min(supplier_name) AS supplier_name FROM staged
        WHERE supplier_id > 0 AND {_VERSIONED} GROUP BY supplier_id)
),
product_members AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id, supplier_id) AS BIGINT) AS product_key, *
  FROM (SELECT st.product_id, st.supplier_id, s.supplier_key, max(st.product_title) AS product_name
        FROM staged st JOIN suppliers s ON s.supplier_id = st.supplier_id
        WHERE st.product_id > 0 AND st.supplier_id > 0 AND st.product_id <> 23321
          AND length(trim(st.product_title, ' ')) > 3 AND {_TITLE_OK}
        GROUP BY st.product_id, st.supplier_id, s.supplier_key)
),
repaired AS (
  SELECT product_id, max(product_title) AS product_name FROM staged
  WHERE product_id > 0 AND supplier_id > 0 AND {_TITLE_OK} GROUP BY product_id
),
package_suppliers AS (SELECT DISTINCT CAST(supplier_id AS INTEGER) AS supplier_id FROM supplier_master WHERE is_package),
products AS (
  SELECT m.product_key, m.product_id, m.supplier_id, m.supplier_key,
         coalesce(r.product_name, m.product_name) AS product_name,
         ps.supplier_id IS NOT NULL AS is_package
  FROM product_members m LEFT JOIN repaired r ON r.product_id = m.product_id
  LEFT JOIN package_suppliers ps ON ps.supplier_id = m.supplier_id
),
agent_members AS (
  SELECT CAST(row_number() OVER (ORDER BY distributor_id) AS BIGINT) AS agent_key, distributor_id, agent_name,
         false AS is_trade
  FROM (SELECT distributor_id, max(distributor_name) AS agent_name FROM staged
        WHERE distributor_id IS NOT NULL AND {_VERSIONED} GROUP BY distributor_id)
),
curated_agents AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT CAST(distributor_id AS INTEGER) AS cid, *,
           row_number() OVER (PARTITION BY distributor_id ORDER BY agent_name DESC NULLS LAST,
             is_trade DESC NULLS LAST, is_net DESC NULLS LAST, agent_type DESC NULLS LAST, markup DESC NULLS LAST,
             channel DESC NULLS LAST, agent_group DESC NULLS LAST, account_manager DESC NULLS LAST,
             region DESC NULLS LAST, contact_email DESC NULLS LAST, recognition_days DESC NULLS LAST,
             use_feed_name DESC NULLS LAST, external_id DESC NULLS LAST, trade_body_no DESC NULLS LAST) AS _rn
    FROM agent_master) WHERE _rn = 1
),
agents AS (
  SELECT a.agent_key, a.distributor_id,
         CASE WHEN c.cid IS NOT NULL AND c.use_feed_name = false THEN {tr('c.agent_name')} ELSE a.agent_name END AS agent_name,
         CASE WHEN c.cid IS NOT NULL THEN coalesce(c.is_trade, false) ELSE false END AS is_trade,
         CASE WHEN c.cid IS NOT NULL THEN coalesce(c.is_net, false) ELSE false END AS is_net,
         c.agent_type, CAST(c.markup AS DECIMAL(19,4)) AS markup, c.agent_group,
         CAST(coalesce(c.recognition_days, 56) AS INTEGER) AS recognition_days
  FROM agent_members a LEFT JOIN curated_agents c ON c.cid = a.distributor_id
)"""
ENTITIES_CTE = f"""{STAGED_CTE},
{ENTITIES_BODY}"""

MERGE_SUPPLIERS_SQL = f"""WITH {ENTITIES_CTE}
SELECT supplier_key, supplier_id, supplier_name FROM suppliers"""

MERGE_PRODUCTS_SQL = f"""WITH {ENTITIES_CTE}
SELECT product_key, product_id, supplier_id, supplier_key, product_name FROM product_members"""

REPAIR_PRODUCT_NAMES_SQL = f"""WITH {ENTITIES_CTE}
SELECT product_id, supplier_id, product_name FROM products"""

FLAG_PACKAGES_SQL = f"""WITH {ENTITIES_CTE}
SELECT product_id, supplier_id, is_package FROM products"""

PRODUCT_ENTITY_LOAD_SQL = f"""WITH {ENTITIES_CTE}
SELECT product_key, product_id, supplier_id, supplier_key, product_name, is_package FROM products"""

MERGE_AGENTS_SQL = f"""WITH {ENTITIES_CTE}
SELECT agent_key, distributor_id, agent_name, is_trade FROM agent_members"""

MERGE_CHANNELS_SQL = f"""WITH {STAGED_CTE},
c AS (SELECT {tr('channel_id')} AS channel_id, max({tr('channel_type')}) AS channel_type,
             max({tr('channel_name')}) AS channel_name
      FROM staged WHERE channel_id IS NOT NULL AND {tr('channel_id')} <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY channel_id) AS BIGINT) AS channel_key, channel_id, channel_type, channel_name
FROM c"""

MERGE_RESELLERS_SQL = f"""WITH {STAGED_CTE},
r AS (SELECT {tr('reseller_id')} AS reseller_id, max({tr('reseller_name')}) AS reseller_name
      FROM staged WHERE reseller_id IS NOT NULL AND {tr('reseller_id')} <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY reseller_id) AS BIGINT) AS reseller_key, reseller_id, reseller_name FROM r"""

ASSIGN_ORDER_KEYS_SQL = f"""WITH o AS (
  SELECT {tr('order_id')} AS order_id, min(insert_date) AS first_at FROM sales_feed GROUP BY 1
),
early AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS k FROM o
          WHERE first_at <= TIMESTAMP '2025-01-01 00:00:00'),
late AS (SELECT order_id, (SELECT count(*) FROM early) + row_number() OVER (ORDER BY order_id) AS k FROM o
         WHERE first_at > TIMESTAMP '2025-01-01 00:00:00')
SELECT order_id, CAST(k AS BIGINT) AS order_key FROM early UNION ALL SELECT order_id, CAST(k AS BIGINT) FROM late"""

CHECK_CONSTRAINTS_SQL = f"""WITH {STAGED_CTE}
SELECT 'orphan_agent' AS rule, transaction_id FROM staged s
WHERE distributor_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM agent_master a WHERE CAST(a.distributor_id AS INTEGER) = s.distributor_id)
UNION ALL
SELECT 'orphan_product', transaction_id FROM staged s
WHERE product_id > 0 AND NOT EXISTS (
  SELECT 1 FROM product_master p WHERE CAST(p.product_id AS INTEGER) = s.product_id
    AND CAST(p.supplier_id AS INTEGER) = s.supplier_id)
UNION ALL
SELECT 'null_departure', transaction_id FROM staged WHERE departure_date IS NULL
UNION ALL
SELECT 'long_title', transaction_id FROM staged WHERE length(product_title) > 255"""

SYNC_MASTER_DATA_SQL = f"""WITH {ENTITIES_CTE}
SELECT distributor_id, agent_name, is_trade, is_net, agent_type, markup, agent_group, recognition_days FROM agents"""

MERGE_SUPPLIERS_INCREMENTAL_SQL = f"""WITH {RESTAGED_CTE},
staged AS (SELECT * FROM a_staged),
{ENTITIES_BODY},
cand AS (SELECT supplier_id, min(supplier_name) AS supplier_name FROM restaged
         WHERE is_pending AND supplier_id > 0 AND {_VERSIONED} GROUP BY supplier_id)
SELECT s.supplier_key, s.supplier_id, coalesce(c.supplier_name, s.supplier_name) AS supplier_name
FROM suppliers s LEFT JOIN cand c ON c.supplier_id = s.supplier_id
UNION ALL
SELECT CAST((SELECT count(*) FROM suppliers) + row_number() OVER (ORDER BY c.supplier_id) AS BIGINT),
       c.supplier_id, c.supplier_name
FROM cand c WHERE c.supplier_id NOT IN (SELECT supplier_id FROM suppliers)"""
