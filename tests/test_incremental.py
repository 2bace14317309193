"""Incremental loads against a one-shot load, and replays, on the sf0.001 tables."""

import datetime as dt
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ticketledger.plans import staging as stg
from ticketledger.plans.load import check_complete, reload, run_load
from ticketledger.plans.store import TableStore
from ticketledger.sources.tables import ORDER_FEEDS, RawTables

SPLIT = dt.datetime(2025, 1, 1)
AS_OF = dt.date(2025, 6, 15)
COLS = ["transaction_code", "invoice_type", "order_id", "product_id", "currency", "marker", "amount", "rate",
        "rate_type", "revenue_bc", "booking_type", "fiscal_year"]


@pytest.fixture(scope="module")
def loads(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    first = run_load(raw, None, TableStore(spark, label="t-first"), AS_OF, until=SPLIT)
    second = run_load(raw, first, TableStore(spark, label="t-second"), AS_OF)
    replay = run_load(raw, second, TableStore(spark, label="t-replay"), AS_OF)
    one_shot = run_load(raw, None, TableStore(spark, label="t-one"), AS_OF)
    return raw, first, second, replay, one_shot


def _rows(fact, orders=None):
    df = fact
    if orders is not None:
        df = df.join(orders, "order_id", "left_semi")
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_new_orders_match_one_shot(loads):
    raw, first, second, _, one_shot = loads
    seen = raw.sales_feed.filter(F.col("insert_date") <= F.lit(str(SPLIT)).cast("timestamp_ntz")).select(
        F.trim("order_id").alias("order_id")).distinct()
    new_orders = raw.sales_feed.select(F.trim("order_id").alias("order_id")).distinct().join(seen, "order_id", "left_anti")
    assert new_orders.count() > 0
    assert _rows(second.fact, new_orders) == _rows(one_shot.fact, new_orders)


def test_replay_changes_nothing(loads):
    _, _, second, replay, _ = loads
    assert replay.cursor == second.cursor
    assert _rows(replay.fact) == _rows(second.fact)
    keys = ["booking_key", "order_id", "product_id"]
    assert Counter(tuple(r) for r in replay.bookings.select(*keys).collect()) == Counter(
        tuple(r) for r in second.bookings.select(*keys).collect())


def test_keys_stable_across_loads(loads):
    _, first, second, _, _ = loads
    before = {r["supplier_id"]: r["supplier_key"] for r in first.suppliers.collect()}
    after = {r["supplier_id"]: r["supplier_key"] for r in second.suppliers.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))


def test_pending_flags_mark_the_latest_load_only(loads):
    _, _, second, replay, _ = loads
    assert second.staged.filter("is_pending").count() > 0
    assert replay.staged.filter("is_pending").count() == 0
    assert replay.lines.filter("is_pending").count() == 0


def test_fact_keys_dense_unique_and_stable(loads):
    _, first, second, _, _ = loads
    first_keys = [r["fact_key"] for r in first.fact.select("fact_key").collect()]
    assert sorted(first_keys) == list(range(1, len(first_keys) + 1))
    keys = [r["fact_key"] for r in second.fact.select("fact_key").collect()]
    assert len(set(keys)) == len(keys)
    before = {r["_fact_bk"]: r["fact_key"] for r in first.fact.select("_fact_bk", "fact_key").collect()}
    after = {r["_fact_bk"]: r["fact_key"] for r in second.fact.select("_fact_bk", "fact_key").collect()}
    assert all(after[k] == v for k, v in before.items() if k in after)


def test_later_load_keeps_stored_lead_names(loads):
    _, first, second, *_ = loads
    stored = first.bookings.filter("lead_name is not null").select("order_id", "product_id", "lead_name")
    kept = second.bookings.select("order_id", "product_id", F.col("lead_name").alias("later"))
    assert stored.count() > 0
    assert stored.join(kept, ["order_id", "product_id"]).filter("later is null or later != lead_name").count() == 0


def test_reload_keeps_fact_keys(spark, loads):
    raw, *_, one_shot = loads
    again = reload(raw, one_shot, TableStore(spark, label="t-reload"), AS_OF)
    before = one_shot.fact_rows.select("_fact_bk", "fact_key")
    after = again.fact_rows.select("_fact_bk", F.col("fact_key").alias("later"))
    assert before.join(after, "_fact_bk").filter("fact_key != later").count() == 0


@pytest.fixture(scope="module")
def small_load(spark, loads, data_root):
    """A load of new versions of one direct and one trade transaction, without any side feed."""
    raw, _, second, *_ = loads
    tickets = second.lines.filter("line_kind = 'ticket' and marker = 'D' and amount > 0").join(
        second.agents.filter("not is_net and coalesce(agent_type, '') != 'CostPlus' and distributor_id not in (49404, 4365)"), "distributor_id", "left_semi")
    tickets = tickets.join(second.lines.filter("invoice_type = 'Refunds'"), "transaction_id", "left_anti")
    chosen = {category: tickets.filter(F.col("category") == category).orderBy("transaction_id").first() for category in (2, 4)}
    ids = [line["transaction_id"] for line in chosen.values()]
    versions = stg.latest_version(raw.sales_feed.filter(F.trim("transaction_id").isin(ids))).drop("n_versions")
    changed = {"last_modified_at": "2026-02-01 00:00:00", "transaction_version": "99", "sale_price": "77.00", "net_distributor_fee": "5.50"}
    feed = versions.withColumns({name: F.lit(value) for name, value in changed.items()}).withColumn("insert_date", F.lit("2026-02-01 01:00:00").cast("timestamp_ntz"))
    none = {name: getattr(raw, name).filter(F.lit(False)) for name in ORDER_FEEDS}
    tables = RawTables(spark, os.path.join(data_root, "sf0.001"), sales_feed=feed.select(*raw.sales_feed.columns), **none)
    return chosen, run_load(tables, second, TableStore(spark, label="t-small"), AS_OF)


def test_small_load_leaves_other_files_in_place(loads, small_load):
    (_, _, second, replay, _), (chosen, later) = loads, small_load
    for name, table in later.buckets.items():
        before = second.buckets[name]
        assert len(table.latest) <= len(chosen) < before.count
        assert all(before.paths[bucket] == path for bucket, path in table.paths.items() if bucket not in table.latest)
        assert not replay.buckets[name].latest and replay.buckets[name].paths == before.paths
    touched = later.batch_pending.select("order_id")
    for name in ("staged", "bookings", "lines", "fact_rows"):
        rows = [Counter(tuple(r) for r in getattr(state, name).drop("is_pending").join(touched, "order_id", "left_anti").collect()) for state in (second, later)]
        assert rows[0] == rows[1] and rows[0]


def test_revision_changes_the_commission_of_trade_lines_only(small_load):
    chosen, later = small_load
    for category, line in chosen.items():
        revised = later.lines.filter(F.col("transaction_code") == line["transaction_code"]).filter(F.col("invoice_type") == line["invoice_type"]).collect()
        assert [(str(r["amount"]), r["is_pending"]) for r in revised] == [("77.0000", True)]
        assert str(revised[0]["commission"]) == (str(line["commission"]) if category == 2 else "5.5000")
        posted = later.fact.filter(F.col("transaction_code") == line["transaction_code"]).filter(F.col("invoice_type") == line["invoice_type"]).collect()
        assert [(r["amount"], r["commission"]) for r in posted] == [(revised[0]["amount"], revised[0]["commission"])]


def test_bookings_keep_what_earlier_feeds_said(loads, small_load):
    (_, _, second, *_), (_, later) = loads, small_load
    columns = ["order_id", "product_id", "created_at", "lead_name", "lead_email", "shop_created_at", "sales_source", "operator_name"]
    before, after = (Counter(tuple(r) for r in state.bookings.select(*columns).collect()) for state in (second, later))
    assert before == after
    assert second.bookings.filter("operator_name is not null").count() > 0 and second.bookings.filter("shop_created_at = created_at").count() > 0


def test_load_fails_if_a_row_is_lost_or_doubled(small_load):
    _, later = small_load
    check_complete(later)
    with pytest.raises(ValueError, match="fact rows"):
        check_complete(replace(later, fact=later.fact.filter(F.col("fact_key") != later.fact.filter("line_kind = 'ticket'").first()["fact_key"])))
    lost = replace(later, batch_pending=later.batch_pending.unionByName(later.staged.limit(1)))
    with pytest.raises(ValueError, match="lines and rejects"):
        check_complete(lost)
