"""Staging: soft deletes, latest version per transaction, typing and the versioned merge.

The export delivers every version of a transaction as an all-text row.  A load
takes the rows that arrived after the cursor, keeps the newest surviving
version of each transaction, types it and merges it into the staged table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.functions.parse import (
    flag_is_set,
    join_date_time,
    lenient_decimal,
    lenient_int,
    parse_date,
    parse_timestamp,
    version_number,
)
from ticketledger.functions.text import blank_to_null, trim_spaces
from ticketledger.operators.maintenance import upsert_versioned
from ticketledger.operators.ranking import top_per_key
from ticketledger.sources.tables import since_watermark

# Lowest possible values, used so that unparseable times and versions rank last.
def _min_ts():
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def _min_version():
    return F.lit(float("-inf"))

# Staged columns that a later version of a transaction may change.
MUTABLE_COLUMNS = (
    "version",
    "modified_at",
    "transaction_at",
    "sale_price",
    "net_sale_price",
    "net_distributor_fee",
    "local_currency_price",
    "net_supplier_price",
    "sales_currency",
    "supplier_currency",
    "invoice_status",
    "flag_name",
    "flag_value",
)

AMOUNT_COLUMNS = (
    "list_price",
    "sale_price",
    "net_sale_price",
    "net_distributor_fee",
    "net_reseller_fee",
    "net_supplier_price",
    "general_tax",
    "distributor_tax",
    "local_currency_price",
)

# Columns of the staged transaction table, in order.
STAGED_COLUMNS = (
    "transaction_id", "order_id", "version", "modified_at", "transaction_at", "created_at",
    "departure_date", "supplier_id", "distributor_id", "product_id", "pcs", "product_title",
    "product_type", "combi_type", "sales_currency", "supplier_currency", "invoice_status",
    "list_price", "sale_price", "net_distributor_fee", "net_reseller_fee", "general_tax",
    "distributor_tax", "local_currency_price", "supplier_name", "distributor_name", "channel_id",
    "reseller_id", "arrived_at", "file_name", "is_pending",
)
# Further staged attributes used by the entity jobs.
STAGED_EXTRA_COLUMNS = (
    "client_reference", "channel_type", "channel_name", "reseller_name", "net_sale_price",
    "net_supplier_price", "flag_name", "flag_value", "ticket_number", "merchant", "payment_reference", "payment_method",
)


def soft_deleted(is_replaced="is_replaced", manually_deleted="manually_deleted") -> Column:
    return flag_is_set(is_replaced) | flag_is_set(manually_deleted)


def drop_soft_deleted(raw: DataFrame) -> DataFrame:
    """Rows whose replaced and deleted flags are both clear; columns unchanged."""
    return raw.filter(~soft_deleted())


def version_order(raw: DataFrame) -> list[Column]:
    """Sort keys of raw versions, greatest first: modified time, numeric version,
    arrival time, file name; unparseable times and versions rank lowest."""
    return [
        F.coalesce(parse_timestamp("last_modified_at"), _min_ts()),
        F.coalesce(version_number("transaction_version"), _min_version()),
        F.col("insert_date"),
        F.col("file_name"),
    ]


def staging_order(raw: DataFrame) -> list[Column]:
    """``version_order``, with ties broken by the other columns: the order by which staging ranks versions."""
    other = [c for c in raw.columns if c not in ("insert_date", "file_name", "is_replaced", "manually_deleted")]
    return version_order(raw) + [F.col(c) for c in other]


def latest_versions_with_ties(raw: DataFrame) -> DataFrame:
    """All surviving rows ranked first for their trimmed transaction ID by
    (modified time, version number): ``RANK() = 1`` semantics, ties kept."""
    from ticketledger.operators.ranking import top_ties_per_key

    kept = drop_soft_deleted(raw).withColumn("_tid", trim_spaces("transaction_id"))
    return top_ties_per_key(kept, ["_tid"], version_order(kept)[:2]).drop("_tid")


def latest_version(raw: DataFrame, payload: list[str] | None = None, with_count: bool = True) -> DataFrame:
    """The newest surviving version of each trimmed transaction ID.

    Output: ``transaction_id`` (trimmed), the winning row's ``payload`` columns
    (by default every raw column) and ``n_versions``, the number of surviving
    rows for the ID.  Remaining ties break on the other columns, so identical
    top rows yield one row and the result never depends on partitioning.
    """
    kept = drop_soft_deleted(raw).withColumn("_tid", trim_spaces("transaction_id"))
    payload = payload or [c for c in raw.columns]
    top = top_per_key(kept, ["_tid"], staging_order(raw), payload, count_col="n_versions" if with_count else None)
    return top.drop("transaction_id").withColumnRenamed("_tid", "transaction_id").select(
        "transaction_id", *[c for c in payload if c != "transaction_id"], *(["n_versions"] if with_count else [])
    )


def cleanse_columns(raw: DataFrame, *further: Column) -> DataFrame:
    """Rename, trim and type export rows into the staged schema, one row per input row; ``further`` columns follow.

    Text is trimmed of spaces and blanks become NULL, except in the transaction,
    order, version and channel identifiers, which are only trimmed.
    """
    amounts = {c: lenient_decimal(c).alias(c) for c in AMOUNT_COLUMNS}
    return raw.select(
        trim_spaces("transaction_id").alias("transaction_id"),
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("transaction_version").alias("version"),
        parse_timestamp("last_modified_at").alias("modified_at"),
        join_date_time("transaction_date", "transaction_time").alias("transaction_at"),
        join_date_time("creation_date", "creation_time").alias("created_at"),
        parse_date("reservation_date").alias("departure_date"),
        lenient_int("supplier_id").alias("supplier_id"),
        lenient_int("distributor_id").alias("distributor_id"),
        lenient_int("product_id").alias("product_id"),
        lenient_int("pcs").alias("pcs"),
        blank_to_null("product_type_title").alias("product_title"),
        blank_to_null("product_type").alias("product_type"),
        blank_to_null("combi_type").alias("combi_type"),
        blank_to_null("sales_currency").alias("sales_currency"),
        blank_to_null("currency").alias("supplier_currency"),
        blank_to_null("invoice_status").alias("invoice_status"),
        amounts["list_price"],
        amounts["sale_price"],
        amounts["net_distributor_fee"],
        amounts["net_reseller_fee"],
        amounts["general_tax"],
        amounts["distributor_tax"],
        amounts["local_currency_price"],
        blank_to_null("supplier_name").alias("supplier_name"),
        blank_to_null("distributor_name").alias("distributor_name"),
        trim_spaces("channel_id").alias("channel_id"),
        blank_to_null("reseller_id").alias("reseller_id"),
        F.col("insert_date").alias("arrived_at"),
        blank_to_null("file_name").alias("file_name"),
        blank_to_null("client_reference_no").alias("client_reference"),
        blank_to_null("channel_type").alias("channel_type"),
        blank_to_null("channel_name").alias("channel_name"),
        blank_to_null("reseller_name").alias("reseller_name"),
        amounts["net_sale_price"],
        amounts["net_supplier_price"],
        blank_to_null("flag_name").alias("flag_name"),
        blank_to_null("flag_value").alias("flag_value"),
        blank_to_null("pass_no").alias("ticket_number"),
        blank_to_null("market_merchant_name").alias("merchant"),
        blank_to_null("psp_reference").alias("payment_reference"),
        blank_to_null("retail_payment_method").alias("payment_method"),
        *further,
    )


CLEANSED_COLUMNS = STAGED_COLUMNS[:-1]


def cleanse_feed(raw: DataFrame) -> DataFrame:
    """Every export row typed into the staged columns, duplicates kept."""
    return cleanse_columns(raw).select(*CLEANSED_COLUMNS)


# Raw columns that staging reads; other feed columns never reach the staged table.
STAGED_SOURCE_COLUMNS = (
    "transaction_id", "order_id", "transaction_version", "last_modified_at", "transaction_date",
    "transaction_time", "creation_date", "creation_time", "reservation_date", "supplier_id", "distributor_id",
    "product_id", "pcs", "product_type_title", "product_type", "combi_type", "sales_currency", "currency",
    "invoice_status", "list_price", "sale_price", "net_sale_price", "net_distributor_fee", "net_reseller_fee",
    "net_supplier_price", "general_tax", "distributor_tax", "local_currency_price", "supplier_name",
    "distributor_name", "channel_id", "reseller_id", "insert_date", "file_name", "client_reference_no",
    "channel_type", "channel_name", "reseller_name", "flag_name", "flag_value", "pass_no", "market_merchant_name",
    "psp_reference", "retail_payment_method",
)


def stage_batch(batch: DataFrame) -> DataFrame:
    """Latest surviving version of each transaction in ``batch``, typed and pending.

    Only the raw columns that staging reads take part, so rows that differ in
    other feed columns alone are equal for staging and ties among them resolve
    to the same staged row.
    """
    narrow = batch.select(*STAGED_SOURCE_COLUMNS, "is_replaced", "manually_deleted")
    top = latest_version(narrow, [c for c in STAGED_SOURCE_COLUMNS], with_count=False)
    return cleanse_columns(top).withColumn("is_pending", F.lit(True))


def kept_versions(raw: DataFrame) -> DataFrame:
    """For each transaction the file, as delivered, of the row that staging keeps."""
    narrow = raw.select(*STAGED_SOURCE_COLUMNS, "is_replaced", "manually_deleted")
    return latest_version(narrow, ["file_name"], with_count=False)


def transaction_history(raw: DataFrame) -> DataFrame:
    """Every state (status, price and currency) that a transaction went through, with its validity period.

    Versions follow each other in staging order; one that changes none of the three extends the state.
    """
    narrow = drop_soft_deleted(raw.select(*STAGED_SOURCE_COLUMNS, "is_replaced", "manually_deleted"))
    versions = cleanse_columns(narrow, F.struct(*staging_order(narrow)).alias("rank"))
    in_order = Window.partitionBy("transaction_id").orderBy("rank")
    state = F.struct("invoice_status", "sale_price", "sales_currency")
    states = (
        versions.select("transaction_id", "rank", "modified_at", "invoice_status", "sale_price", "sales_currency")
        .withColumn("begins", ~state.eqNullSafe(F.lag(state).over(in_order)))
        .filter("begins")
    )
    return states.select(
        "transaction_id", F.row_number().over(in_order).alias("state_no"), F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(in_order).alias("valid_to"), "invoice_status", "sale_price", "sales_currency",
        (F.col("sale_price") - F.lag("sale_price").over(in_order)).cast("decimal(19,4)").alias("price_change"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


def merge_staged(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Versioned merge: new transactions insert whole; an existing one changes
    its mutable columns only when (modified time, version number) is greater,
    and is then marked pending.  Later soft deletes never remove a staged row."""
    order_cols = ("_ord_modified", "_ord_version")

    def with_order(df: DataFrame) -> DataFrame:
        return df.withColumn("_ord_modified", F.coalesce(F.col("modified_at"), _min_ts())).withColumn(
            "_ord_version", F.coalesce(version_number("version"), _min_version())
        )

    # Only staged rows whose transaction arrives again take part in the merge: the
    # rest pass through an anti join on the batch's keys, which AQE broadcasts
    # when the batch is small, so the large staged table is never shuffled.
    keys = incoming.select("transaction_id").distinct()
    untouched = staged.join(keys, "transaction_id", "left_anti")
    touched = staged.join(keys, "transaction_id", "left_semi")
    merged = upsert_versioned(
        with_order(touched),
        with_order(incoming),
        key=["transaction_id"],
        order=order_cols,
        update_cols=MUTABLE_COLUMNS + order_cols,
    )
    return untouched.unionByName(merged.select(*staged.columns))


def mark_processed(staged: DataFrame) -> DataFrame:
    """Clear every pending flag once the downstream jobs have taken the batch."""
    return staged.withColumn("is_pending", F.lit(False))


def pending(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("is_pending"))


@dataclass
class StagingResult:
    staged: DataFrame
    batch: DataFrame


def stage_transactions(
    raw: DataFrame,
    staged: DataFrame | None = None,
    watermark=None,
    config: WarehouseConfig = DEFAULT_CONFIG,
) -> StagingResult:
    """One staging load: rows after ``watermark`` merged into ``staged``.

    With no staged table the load starts from the initial cursor and every
    staged row is pending.  The caller writes ``staged`` and keeps the batch's
    highest arrival time as the next cursor.
    """
    wm = config.initial_watermark if watermark is None else watermark
    batch = since_watermark(raw, wm)
    incoming = stage_batch(batch)
    if staged is None:
        return StagingResult(incoming.select(*STAGED_COLUMNS, *STAGED_EXTRA_COLUMNS), batch)
    return StagingResult(merge_staged(staged, incoming), batch)
