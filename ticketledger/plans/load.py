"""The warehouse load: raw export and side feeds to staged transactions,
entities, bookings, invoice lines, dimensions and the converted sales fact.

``run_load`` is one function from the previous state to the next.  Every
layer is written to its own new folder and read back, which cuts lineage
between layers and lets each run become visible only once complete.  A failing
step raises ``LoadError`` naming the step.

Staged transactions, bookings, invoice lines, rejects and fact rows are split by
a hash of their key (``plans.buckets``): a load rewrites the buckets that its
batch touches and leaves all other files in place.  Pending flags mark what the
latest load changed.  At the end, fingerprints prove that every transaction of
the batch became a line or a reject, and every line a fact row.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketledger.config import DEFAULT_CONFIG, WarehouseConfig
from ticketledger.operators.fingerprint import fingerprint
from ticketledger.operators.maintenance import max_key
from ticketledger.plans import bookings as bk
from ticketledger.plans import dimensions as dims
from ticketledger.plans import entities as ent
from ticketledger.plans import fact as fct
from ticketledger.plans import lines as ln
from ticketledger.plans import rates as fx
from ticketledger.plans import staging as stg
from ticketledger.plans.buckets import BucketedTable
from ticketledger.plans.store import TableStore, list_dirs, path_exists
from ticketledger.sources.tables import RawTables, since_watermark


class LoadError(RuntimeError):
    def __init__(self, step: str, cause: Exception):
        super().__init__(f"load step '{step}' failed: {cause}")
        self.step = step
        self.cause = cause


@dataclass
class WarehouseState:
    """Tables of one complete load.  ``cursor`` is the highest arrival time consumed;
    ``buckets`` holds the files of those tables that later loads rewrite in part."""

    cursor: dt.datetime | None = None
    staged: DataFrame | None = None
    suppliers: DataFrame | None = None
    products: DataFrame | None = None
    agents: DataFrame | None = None
    channels: DataFrame | None = None
    resellers: DataFrame | None = None
    bookings: DataFrame | None = None
    lines: DataFrame | None = None
    rejects: DataFrame | None = None
    rates: DataFrame | None = None
    dim_supplier: DataFrame | None = None
    dim_product: DataFrame | None = None
    dim_agent: DataFrame | None = None
    dim_channel: DataFrame | None = None
    dim_reseller: DataFrame | None = None
    fact: DataFrame | None = None
    fact_rows: DataFrame | None = None
    batch_pending: DataFrame | None = None
    buckets: dict[str, BucketedTable] = field(default_factory=dict)
    extras: dict = field(default_factory=dict)

    def with_buckets(self, table: BucketedTable) -> WarehouseState:
        return replace(self, **{table.name: table.rows()}, buckets=self.buckets | {table.name: table})


def _step(name: str, fn):
    try:
        return fn()
    except LoadError:
        raise
    except Exception as exc:  # the step is named in the error raised
        raise LoadError(name, exc) from exc


def stage(raw: DataFrame, state: WarehouseState, store: TableStore, config: WarehouseConfig,
          until=None, new_only: bool = False) -> WarehouseState:
    """Staging step: merge rows after the cursor (and up to ``until``, if given).

    ``new_only``: ``raw`` holds just what has not been loaded yet, in any order of arrival
    time, so no row is left out by the cursor.
    """
    feed = raw if until is None else raw.filter(F.col("insert_date") <= F.lit(str(until)).cast("timestamp_ntz"))
    batch = since_watermark(feed, config.initial_watermark if new_only or state.cursor is None else state.cursor)
    incoming = stg.stage_batch(batch).select(*stg.STAGED_COLUMNS, *stg.STAGED_EXTRA_COLUMNS)
    stored = state.buckets.get("staged")
    if stored is None:
        staged = BucketedTable.create(store, incoming, "staged", ["transaction_id"])
    else:
        incoming = store.save(incoming, "incoming")
        touched = stored.touched_by(incoming)
        staged = stored.rewrite(store, stg.merge_staged(stored.settled(touched), incoming), touched)
    row = batch.agg(F.max("insert_date").alias("m")).first()
    cursor = max((at for at in (row["m"], state.cursor) if at is not None), default=None)
    return replace(state.with_buckets(staged), cursor=cursor, batch_pending=staged.pending())


def build_entities(state: WarehouseState, raw: RawTables, store: TableStore, config: WarehouseConfig) -> WarehouseState:
    pend = state.batch_pending
    suppliers = store.save(ent.merge_suppliers(pend, state.suppliers), "suppliers")
    products = ent.merge_products(pend, suppliers, state.products, config)
    products = ent.repair_product_names(state.staged, products, config)
    products = store.save(ent.flag_packages(products, raw.supplier_master), "products")
    agents = ent.merge_agents(pend, state.agents)
    agents = store.save(ent.sync_master_data(agents, raw.agent_master, config), "agents")
    channels = store.save(ent.merge_channels(pend, state.channels), "channels")
    resellers = store.save(ent.merge_resellers(pend, state.resellers), "resellers")
    return replace(state, suppliers=suppliers, products=products, agents=agents, channels=channels,
                   resellers=resellers)


def enrich_bookings(bookings: DataFrame, raw: RawTables, config: WarehouseConfig) -> DataFrame:
    """Lead customer, web-shop creation time and call-centre operator, as far as the feeds name them."""
    enriched = bk.enrich_lead_customer(bookings, raw.order_contacts)
    enriched = bk.keep_shop_creation(enriched, bk.dedupe_shop_feed(raw.web_shop_orders))
    return bk.attribute_call_centre(enriched, raw.call_centre_orders, config)


def build_bookings(state: WarehouseState, raw: RawTables, store: TableStore, config: WarehouseConfig) -> WarehouseState:
    touched = state.batch_pending.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    rows = state.staged.join(touched, ["order_id", "product_id"], "left_semi")
    whole_orders = state.staged.join(touched.select("order_id").distinct(), "order_id", "left_semi")
    stored = state.buckets.get("bookings")
    prior, last_key = None, None
    if stored is not None:
        # Side feeds may name orders that the batch does not hold.
        known = F.struct(*bk.ENRICHED_COLUMNS)
        renamed = enrich_bookings(state.bookings.withColumn("_before", known), raw, config).filter(~known.eqNullSafe(F.col("_before")))
        buckets = stored.touched_by(touched, renamed)
        prior = stored.rows(buckets).withColumn("created_at", F.col("source_created_at"))
        prior = bk.flag_stale_bookings(prior, state.batch_pending).select(*bk.BOOKING_COLUMNS, *bk.ENRICHED_COLUMNS)
        last_key = max_key(state.bookings, "booking_key")
    b = bk.merge_bookings(rows, state.agents, state.products, prior, config, whole_orders, last_key)
    b = bk.first_departure_grouped(b.withColumn("source_created_at", F.col("created_at")))
    b = enrich_bookings(b, raw, config)
    if stored is None:
        return state.with_buckets(BucketedTable.create(store, b, "bookings", ["order_id"]))
    return state.with_buckets(stored.rewrite(store, b, buckets))


def merged_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with the creation time merged from transactions, before the
    web-shop override; invoice lines and rates are dated by it."""
    return bookings.withColumn("created_at", F.col("source_created_at"))


def build_lines(state: WarehouseState, store: TableStore, config: WarehouseConfig,
                merged_bookings: DataFrame) -> WarehouseState:
    annotated = store.save(ln.annotate_transactions(state.batch_pending, merged_bookings, state.products, config), "annotated")
    fresh, rejects = ln.invoice_lines(annotated, state.agents, config), ln.line_rejects(annotated)
    lines, rejected = state.buckets.get("lines"), state.buckets.get("rejects")
    if lines is None:
        lines = BucketedTable.create(store, fresh, "lines", ["order_id"])
        rejected = BucketedTable.create(store, rejects, "rejects", ["transaction_id"])
        return state.with_buckets(lines).with_buckets(rejected)
    touched = lines.touched_by(annotated)
    lines = lines.rewrite(store, ln.revise_lines(lines.settled(touched), fresh), touched)
    touched = rejected.touched_by(annotated)
    kept = rejected.rows(touched).join(annotated.select("transaction_id"), "transaction_id", "left_anti")
    return state.with_buckets(lines).with_buckets(rejected.rewrite(store, kept.unionByName(rejects), touched))


def build_fact(state: WarehouseState, raw: RawTables, store: TableStore, config: WarehouseConfig, as_of,
               merged_bookings: DataFrame) -> WarehouseState:
    """Fact rows of touched orders are rebuilt (lines, commission rows, booking
    attributes); rows of other orders are kept.  Rates are then resolved over
    the whole fact, since a departure passing ``as_of`` changes its rate."""
    rates = store.save(fx.consolidate_rates(raw.fx_rate_list, raw.spot_rates), "rates")
    stored, lines = state.buckets.get("fact_rows"), state.lines
    if stored is not None:
        orders = state.buckets["lines"].pending().select("order_id").unionByName(state.batch_pending.select("order_id")).distinct()
        lines = state.buckets["lines"].rows(state.buckets["lines"].touched_by(orders)).join(orders, "order_id", "left_semi")
    if config.settle_commissions:
        commissions = fct.settled_commissions(lines, merged_bookings, state.agents, raw.commission_overrides)
    else:
        commissions = fct.commission_lines(lines, merged_bookings, state.agents)
    rebuilt = fct.fact_rows(lines, commissions, merged_bookings, state.channels, state.resellers)
    rebuilt = fct.name_payment_methods(rebuilt, raw.payment_methods)
    rebuilt = fct.with_dimension_keys(rebuilt, state.products, state.suppliers, state.agents)
    if stored is None:
        keyed = BucketedTable.create(store, fct.key_fact(rebuilt, state.extras.get("keyed_rows")), "fact_rows", ["order_id"])
    else:
        touched = stored.touched_by(orders)
        before = stored.rows(touched)
        rebuilt = fct.key_fact(rebuilt, before, max_key(state.fact_rows, "fact_key"))
        kept = before.join(orders, "order_id", "left_anti")
        keyed = stored.rewrite(store, kept.unionByName(rebuilt, allowMissingColumns=True), touched)
    rows = keyed.rows()
    converted = fx.convert_lines(rows, merged_bookings, rates, as_of, config)
    fact = store.save(fct.profit_and_loss(converted), "fact", partition_by=None, sort_by=["order_id"])
    d_sup = store.save(dims.publish_supplier_dimension(state.suppliers, raw.supplier_master, state.dim_supplier),
                       "dim_supplier")
    d_prod = store.save(dims.publish_product_dimension(state.products, raw.product_master, state.dim_product),
                        "dim_product")
    d_agent = store.save(dims.publish_agent_dimension(state.agents, raw.agent_master, state.dim_agent), "dim_agent")
    d_chan = store.save(dims.publish_plain_dimension(state.channels, "channel_id", state.dim_channel), "dim_channel")
    d_res = store.save(dims.publish_plain_dimension(state.resellers, "reseller_id", state.dim_reseller), "dim_reseller")
    return replace(state.with_buckets(keyed), rates=rates, fact=fact, dim_supplier=d_sup, dim_product=d_prod, dim_agent=d_agent,
                   dim_channel=d_chan, dim_reseller=d_res)


def check_complete(state: WarehouseState) -> None:
    """Every transaction of the batch has become one line or one reject, and every line one fact row."""
    rejected = state.rejects.join(state.batch_pending.select("transaction_id"), "transaction_id", "left_semi")
    found = fingerprint(state.buckets["lines"].pending(), "transaction_id") + fingerprint(rejected, "transaction_id")
    expected = fingerprint(state.batch_pending, "transaction_id")
    if found != expected:
        raise ValueError(f"{expected.rows} transactions became {found.rows} lines and rejects, or others than these")
    key = ("transaction_code", "invoice_type")
    expected, found = fingerprint(state.lines, *key), fingerprint(state.fact.filter(F.col("line_kind") != "commission"), *key)
    if found != expected:
        raise ValueError(f"{expected.rows} lines became {found.rows} fact rows, or others than these")


def run_load(raw: RawTables, state: WarehouseState | None, store: TableStore, as_of: dt.date,
             config: WarehouseConfig = DEFAULT_CONFIG, until=None, new_only: bool = False) -> WarehouseState:
    """One load from the previous state (``None`` for an empty warehouse).

    ``as_of`` is the date of the load: it decides between budget and actual rates.
    """
    state = state or WarehouseState()
    state = _step("stage_transactions", lambda: stage(raw.sales_feed, state, store, config, until, new_only))
    state = _step("entities", lambda: build_entities(state, raw, store, config))
    state = _step("bookings", lambda: build_bookings(state, raw, store, config))
    merged = merged_bookings(state.bookings)
    state = _step("invoice_lines", lambda: build_lines(state, store, config, merged))
    state = _step("fact", lambda: build_fact(state, raw, store, config, as_of, merged))
    _step("reconcile", lambda: check_complete(state))
    return state


def reload(raw: RawTables, state: WarehouseState, store: TableStore, as_of: dt.date,
           config: WarehouseConfig = DEFAULT_CONFIG) -> WarehouseState:
    """Rebuild from the whole raw history: the cursor is reset and every staged
    row re-merged and pending again, while existing surrogate keys are kept."""
    reset = replace(state, cursor=None, staged=None, lines=None, rejects=None, fact=None, fact_rows=None,
                    buckets={name: table for name, table in state.buckets.items() if name == "bookings"},
                    extras=state.extras | {"keyed_rows": state.fact_rows})
    return replace(run_load(raw, reset, store, as_of, config), extras=state.extras)


STATE_TABLES = ("staged", "suppliers", "products", "agents", "channels", "resellers", "bookings", "lines", "rejects",
                "rates", "dim_supplier", "dim_product", "dim_agent", "dim_channel", "dim_reseller", "fact", "fact_rows")


def commit_state(state: WarehouseState, store: TableStore, tag: int) -> None:
    """Record which table versions form the complete state after a load, with its cursor.

    The manifest is written last, so a load that fails part-way leaves the
    previous manifest as the latest complete state.  Each attempt has a folder of its
    own: a half-written manifest is passed over and never in the way.
    """
    spark = store.spark
    rows = [(name, store.version_of(getattr(state, name))) for name in STATE_TABLES
            if name not in state.buckets and getattr(state, name) is not None]
    for name, table in state.buckets.items():
        layout = {"key": table.key, "count": table.count, "schema": table.schema.jsonValue()}
        rows.append((f"{name}/layout", json.dumps(layout)))
        rows += [(f"{name}/{bucket}", path.removeprefix(store.root).strip("/")) for bucket, path in table.paths.items()]
    rows.append(("_cursor", None if state.cursor is None else state.cursor.isoformat(sep=" ")))
    spark.createDataFrame(rows, "name string, ref string").coalesce(1).write.mode("errorifexists").parquet(
        store.path(f"_state/t{tag:08d}-{uuid.uuid4().hex[:8]}"))


def restore_state(store: TableStore, as_of: int | None = None) -> tuple[WarehouseState, int] | None:
    """The latest complete state recorded in ``store`` and its tag, or ``None``.

    ``as_of`` brings back the whole warehouse as the load with this tag left it: no load changes
    the files of an earlier one.
    """
    tags = [t for t in list_dirs(store.spark, store.path("_state"))
            if t.startswith("t") and path_exists(store.spark, store.path(f"_state/{t}/_SUCCESS"))]
    if as_of is not None:
        tags = [t for t in tags if int(t[1:9]) <= as_of]
    if not tags:
        return None
    tag = tags[-1]
    refs = {r["name"]: r["ref"] for r in store.spark.read.parquet(store.path(f"_state/{tag}")).collect()}
    state = WarehouseState()
    for name in STATE_TABLES:
        if refs.get(name):
            state = replace(state, **{name: store.read_version(refs[name])})
        elif f"{name}/layout" in refs:
            layout = json.loads(refs[f"{name}/layout"])
            paths = {at: store.path(refs[f"{name}/{at}"]) for at in range(layout["count"]) if f"{name}/{at}" in refs}
            state = state.with_buckets(
                BucketedTable(store, name, tuple(layout["key"]), layout["count"], StructType.fromJson(layout["schema"]), paths))
    cursor = refs.get("_cursor")
    if cursor:
        state = replace(state, cursor=dt.datetime.fromisoformat(cursor))
    return state, int(tag[1:9])
