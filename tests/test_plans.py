"""Physical plans of the warehouse jobs: no Python evaluation, filters pushed into the scan."""

import os

import pytest
from pyspark.sql import functions as F
from ticketledger.plans import fact as fct
from ticketledger.plans import staging as stg
from ticketledger.sources.tables import RawTables, since_watermark

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_cursor_filter_reaches_the_scan(spark, tables):
    raw = RawTables(spark, tables).sales_feed
    text = plan(since_watermark(raw, "2025-01-01 00:00:00").select("transaction_id"))
    assert "PushedFilters: [IsNotNull(insert_date), GreaterThan(insert_date," in text
    assert "ReadSchema: struct<transaction_id:string,insert_date:timestamp_ntz>" in text


def test_staging_reads_only_the_columns_it_types(spark, tables):
    raw = RawTables(spark, tables).sales_feed
    text = plan(stg.stage_batch(raw))
    assert "guest_name" not in text and "vat_no" not in text


def test_measures_copy_the_fact_once(spark):
    row = spark.range(1).select(
        *[F.lit(1).cast("decimal(19,4)").alias(c) for c in ("rate", "revenue_bc", "cost_bc", "general_tax")],
        F.lit("D").alias("marker"), F.lit("Revenue").alias("invoice_type"), F.lit("ticket").alias("line_kind"), F.lit(1).alias("quantity"))
    measured = fct.profit_and_loss(row.localCheckpoint())
    assert plan(measured).count("Project") == 1


def test_look_ups_of_small_members_do_not_shuffle_the_fact(spark):
    """Also where Spark's own estimate would not broadcast the members."""
    rows = spark.range(3).selectExpr("int(id) AS product_id", "int(id) AS supplier_id", "int(id) AS distributor_id")
    members = rows.selectExpr("*", "product_id AS product_key", "product_id AS supplier_key", "product_id AS agent_key")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        keyed = fct.with_dimension_keys(rows, members, members, members)
        assert "SortMergeJoin" not in plan(keyed)
        assert [tuple(row)[-3:] for row in keyed.orderBy("product_id").collect()] == [(n, n, n) for n in range(3)]
    finally:
        spark.conf.set(limit, before)
