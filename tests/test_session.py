"""How the session deals work to tasks."""

import os

from ticketledger.session import INITIAL_PARTITIONS_CONF, METHOD_SIZE_CONF, SCAN_BYTES_CONF, SHUFFLE_BYTES_CONF, deal_finely
from ticketledger.sources.tables import RawTables


def test_shuffles_start_with_more_partitions_for_larger_tables(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(20_000).repartition(2).write.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))
    before = spark.conf.get(INITIAL_PARTITIONS_CONF, None)
    try:
        deal_finely(spark, path, partition_bytes=size // 50)
        dealt = int(spark.conf.get(INITIAL_PARTITIONS_CONF))
        assert 50 <= dealt <= 52
        grouped = spark.read.parquet(path).groupBy("id").count()
        assert f", {dealt})" in grouped._jdf.queryExecution().executedPlan().toString()
        deal_finely(spark, path, partition_bytes=size)
        deal_finely(spark, str(tmp_path / "missing"))
        assert int(spark.conf.get(INITIAL_PARTITIONS_CONF)) == dealt
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_CONF) if before is None else spark.conf.set(INITIAL_PARTITIONS_CONF, before)


def test_wide_rows_run_in_methods_that_the_jvm_compiles(spark, tmp_path):
    before = spark.conf.get(METHOD_SIZE_CONF, None)
    try:
        spark.conf.unset(METHOD_SIZE_CONF)
        RawTables(spark, str(tmp_path))
        assert spark.conf.get(METHOD_SIZE_CONF) == "8000"
        spark.conf.set(METHOD_SIZE_CONF, "4000")
        RawTables(spark, str(tmp_path))
        assert spark.conf.get(METHOD_SIZE_CONF) == "4000"
    finally:
        spark.conf.unset(METHOD_SIZE_CONF) if before is None else spark.conf.set(METHOD_SIZE_CONF, before)


def test_a_task_reads_a_bounded_part_of_a_table(spark, tmp_path):
    before = spark.conf.get(SCAN_BYTES_CONF, None)
    try:
        spark.conf.unset(SCAN_BYTES_CONF)
        RawTables(spark, str(tmp_path))
        assert spark.conf.get(SCAN_BYTES_CONF) == "32m"
        spark.conf.set(SCAN_BYTES_CONF, "1m")
        RawTables(spark, str(tmp_path))
        assert spark.conf.get(SCAN_BYTES_CONF) == "1m"
    finally:
        spark.conf.unset(SCAN_BYTES_CONF) if before is None else spark.conf.set(SCAN_BYTES_CONF, before)


def test_a_task_takes_a_bounded_part_of_a_shuffle(spark, tmp_path):
    before = spark.conf.get(SHUFFLE_BYTES_CONF, None)
    try:
        spark.conf.unset(SHUFFLE_BYTES_CONF)
        RawTables(spark, str(tmp_path))
        assert spark.conf.get(SHUFFLE_BYTES_CONF) == "8m"
        spark.conf.set(SHUFFLE_BYTES_CONF, "1m")
        RawTables(spark, str(tmp_path))
        assert spark.conf.get(SHUFFLE_BYTES_CONF) == "1m"
    finally:
        spark.conf.unset(SHUFFLE_BYTES_CONF) if before is None else spark.conf.set(SHUFFLE_BYTES_CONF, before)
