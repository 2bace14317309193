"""Expected-result SQL (DuckDB) for the staging jobs, over the raw ``sales_feed`` table."""

from __future__ import annotations

from ticketledger.plans.staging import STAGED_SOURCE_COLUMNS
from ticketledger.plans.sql_text import (
    FEED_COLUMNS, as_date, as_dec, as_int, as_ts, date_time, flag_set, nb, tr, vnum,
)

_SKIP = ("insert_date", "file_name", "is_replaced", "manually_deleted")


def _order(columns) -> str:
    """Version order, greatest first, then the remaining columns as tie-breakers."""
    return ", ".join(
        [f"coalesce({as_ts('last_modified_at')}, TIMESTAMP '0001-01-01 00:00:00') DESC",
         f"coalesce({vnum('transaction_version')}, '-inf'::DOUBLE) DESC",
         "insert_date DESC NULLS LAST", "file_name DESC NULLS LAST"]
        + [f"{c} DESC NULLS LAST" for c in columns if c not in _SKIP]
    )


def staging_order() -> str:
    """The order by which staging ranks versions, greatest first."""
    return _order(STAGED_SOURCE_COLUMNS)


def _kept(prefix: str = "", source: str = "sales_feed") -> str:
    return f"""{prefix}kept AS (
  SELECT * FROM {source} WHERE NOT ({flag_set('is_replaced')} OR {flag_set('manually_deleted')})
)"""


KEPT_ROWS_CTE = _kept()



def _top_rows(columns, prefix: str = "", source: str = "sales_feed") -> str:
    return f"""{_kept(prefix, source)},
{prefix}ranked AS (
  SELECT *, {tr('transaction_id')} AS _tid,
         row_number() OVER (PARTITION BY {tr('transaction_id')} ORDER BY {_order(columns)}) AS _rn,
         count(*) OVER (PARTITION BY {tr('transaction_id')}) AS _n
  FROM {prefix}kept
),
{prefix}top_rows AS (SELECT * FROM {prefix}ranked WHERE _rn = 1)"""


# Top version per transaction, ties broken by every feed column.
TOP_ROWS_CTE = _top_rows(FEED_COLUMNS)
# As staging ranks: ties broken by the columns staging reads.
STAGING_TOP_ROWS_CTE = _top_rows(STAGED_SOURCE_COLUMNS)

_AMOUNTS = ("list_price", "sale_price", "net_distributor_fee", "net_reseller_fee", "general_tax",
            "distributor_tax", "local_currency_price")

CLEANSED_SELECT = ",\n  ".join([
    f"{tr('transaction_id')} AS transaction_id",
    f"{tr('order_id')} AS order_id",
    f"{tr('transaction_version')} AS version",
    f"{as_ts('last_modified_at')} AS modified_at",
    f"{date_time('transaction_date', 'transaction_time')} AS transaction_at",
    f"{date_time('creation_date', 'creation_time')} AS created_at",
    f"{as_date('reservation_date')} AS departure_date",
    f"{as_int('supplier_id')} AS supplier_id",
    f"{as_int('distributor_id')} AS distributor_id",
    f"{as_int('product_id')} AS product_id",
    f"{as_int('pcs')} AS pcs",
    f"{nb('product_type_title')} AS product_title",
    f"{nb('product_type')} AS product_type",
    f"{nb('combi_type')} AS combi_type",
    f"{nb('sales_currency')} AS sales_currency",
    f"{nb('currency')} AS supplier_currency",
    f"{nb('invoice_status')} AS invoice_status",
    *[f"{as_dec(c)} AS {c}" for c in _AMOUNTS],
    f"{nb('supplier_name')} AS supplier_name",
    f"{nb('distributor_name')} AS distributor_name",
    f"{tr('channel_id')} AS channel_id",
    f"{nb('reseller_id')} AS reseller_id",
    "insert_date AS arrived_at",
    f"{nb('file_name')} AS file_name",
])

# Extra staged attributes the entity jobs read.
STAGED_EXTRA_SELECT = ",\n  ".join([
    f"{nb('client_reference_no')} AS client_reference",
    f"{nb('channel_type')} AS channel_type",
    f"{nb('channel_name')} AS channel_name",
    f"{nb('reseller_name')} AS reseller_name",
])

def staged_ctes(prefix: str = "", source: str = "sales_feed") -> str:
    """CTEs ending in ``<prefix>staged``: a load of ``source`` into an empty staged table."""
    return f"""{_top_rows(STAGED_SOURCE_COLUMNS, prefix, source)},
{prefix}staged AS (
  SELECT {CLEANSED_SELECT},
  true AS is_pending,
  {STAGED_EXTRA_SELECT}
  FROM {prefix}top_rows
)"""


# Staged transactions of a load from an empty state: one typed row per transaction.
STAGED_CTE = staged_ctes()

_STAGED_COLS = ("transaction_id, order_id, version, modified_at, transaction_at, created_at, departure_date, "
                "supplier_id, distributor_id, product_id, pcs, product_title, product_type, combi_type, "
                "sales_currency, supplier_currency, invoice_status, list_price, sale_price, net_distributor_fee, "
                "net_reseller_fee, general_tax, distributor_tax, local_currency_price, supplier_name, "
                "distributor_name, channel_id, reseller_id, arrived_at, file_name")

DROP_SOFT_DELETED_SQL = f"""WITH {KEPT_ROWS_CTE}
SELECT transaction_id, transaction_version, is_replaced, manually_deleted, insert_date FROM kept"""

LATEST_VERSION_SQL = f"""WITH {TOP_ROWS_CTE}
SELECT _tid AS transaction_id, transaction_version, last_modified_at, insert_date, CAST(_n AS BIGINT) AS n_versions
FROM top_rows"""

CLEANSE_FEED_SQL = f"""SELECT {CLEANSED_SELECT} FROM sales_feed"""

STAGE_TRANSACTIONS_SQL = f"""WITH {STAGED_CTE}
SELECT {_STAGED_COLS}, is_pending FROM staged"""

SINCE_WATERMARK_SQL = """WITH b AS (SELECT * FROM sales_feed WHERE insert_date > TIMESTAMP '2025-01-01 00:00:00')
SELECT transaction_id, order_id, file_name, insert_date, (SELECT max(insert_date) FROM b) AS next_watermark FROM b"""

READ_AS_OF_SQL = """SELECT transaction_id, order_id, transaction_version, file_name, insert_date
FROM sales_feed WHERE insert_date <= TIMESTAMP '2025-06-30 00:00:00'"""

_MUTABLE = ("version", "modified_at", "transaction_at", "sale_price", "net_distributor_fee", "local_currency_price",
            "sales_currency", "supplier_currency", "invoice_status")
_NEWER = ("(coalesce(b.modified_at, TIMESTAMP '0001-01-01') > coalesce(a.modified_at, TIMESTAMP '0001-01-01') OR "
          "(coalesce(b.modified_at, TIMESTAMP '0001-01-01') = coalesce(a.modified_at, TIMESTAMP '0001-01-01') AND "
          f"coalesce({vnum('b.version')}, '-inf'::DOUBLE) > coalesce({vnum('a.version')}, '-inf'::DOUBLE)))")
_SPLIT = "TIMESTAMP '2025-01-01 00:00:00'"

RESTAGED_CTE = f"""{staged_ctes("a_", f"(SELECT * FROM sales_feed WHERE insert_date <= {_SPLIT})")},
{staged_ctes("b_", f"(SELECT * FROM sales_feed WHERE insert_date > {_SPLIT})")},
restaged AS (
  SELECT coalesce(a.transaction_id, b.transaction_id) AS transaction_id,
  {", ".join(
      f"CASE WHEN a.transaction_id IS NULL THEN b.{c} WHEN b.transaction_id IS NOT NULL AND {_NEWER} "
      f"THEN b.{c} ELSE a.{c} END AS {c}" if c in _MUTABLE else
      f"CASE WHEN a.transaction_id IS NULL THEN b.{c} ELSE a.{c} END AS {c}"
      for c in _STAGED_COLS.split(", ") if c != "transaction_id")},
  a.transaction_id IS NULL OR (b.transaction_id IS NOT NULL AND {_NEWER}) AS is_pending
  FROM a_staged a FULL OUTER JOIN b_staged b ON a.transaction_id = b.transaction_id
)"""

RESTAGE_INCREMENTAL_SQL = f"""WITH {RESTAGED_CTE}
SELECT * FROM restaged"""

PENDING_ROWS_SQL = f"""WITH {RESTAGED_CTE}
SELECT transaction_id, is_pending AS was_pending, false AS is_pending FROM restaged"""
