"""DuckDB expressions mirroring the lenient parsers, used to write expected-result SQL."""

from __future__ import annotations

FEED_COLUMNS = (
    "transaction_id", "order_id", "transaction_date", "transaction_time", "creation_date", "creation_time",
    "reseller_id", "reseller_name", "supplier_id", "supplier_name", "distributor_id", "distributor_name",
    "channel_type", "channel_name", "product_id", "product_type_title", "product_type", "pcs", "pax",
    "sales_currency", "list_price", "sale_price", "net_sale_price", "distributor_discount", "general_tax",
    "supplier_price", "net_supplier_price", "supplier_tax", "market_merchant_name", "market_merchant_fee",
    "net_market_merchant_fee", "reseller_fee", "net_reseller_fee", "distributor_fee", "net_distributor_fee",
    "distributor_tax", "affiliate_fee", "net_affiliate_fee", "retail_payment_method", "status", "combi_type",
    "statement_type", "psp_reference", "reservation_date", "pass_no", "currency", "local_currency_price",
    "ticket_type_id", "channel_id", "client_reference_no", "guest_name", "invoice_status", "verification_date",
    "transaction_version", "flag_name", "flag_value", "last_modified_at", "parent_account_id",
    "parent_account_name", "client_type", "local_currency_net_price", "market_merchant_tax", "reseller_tax",
    "affiliate_tax", "vat_no", "saledesk_name", "file_name", "wdw_payment_options", "is_replaced",
    "manually_deleted", "insert_date",
)


def tr(x: str) -> str:
    return f"trim({x}, ' ')"


def nb(x: str) -> str:
    """Trimmed text with blanks as NULL."""
    return f"nullif({tr(x)}, '')"


def flag_set(x: str) -> str:
    return f"coalesce(lower({tr(x)}) = 'true' OR regexp_full_match({tr(x)}, '[+-]?0*[1-9][0-9]*'), false)"


def as_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({tr(x)}, '[+-]?[0-9]+') THEN TRY_CAST({tr(x)} AS INTEGER) END"


def as_dec(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({tr(x)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({tr(x)} AS DECIMAL(19,4)) END")


def as_double(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({tr(x)}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({tr(x)} AS DOUBLE) END")


def vnum(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {tr(x)} = '' THEN 1.0 ELSE {as_double(x)} END)"


def as_ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({tr(x)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({tr(x)}, '%Y-%m-%d %H:%M:%S') END")


def as_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({tr(x)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({tr(x)}, '%Y-%m-%d') AS DATE) END")


def date_time(d: str, t: str) -> str:
    joined = "(" + tr(d) + " || ' ' || " + tr(t) + ")"
    return f"CASE WHEN {tr(d)} <> '' AND {tr(t)} <> '' THEN {as_ts(joined)} END"
