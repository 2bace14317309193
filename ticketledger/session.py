"""Session helpers: a configured SparkSession and the shared working folder.

Intermediate warehouse tables are written under the folder that the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
METHOD_SIZE_CONF = "spark.sql.codegen.hugeMethodLimit"
SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ticketledger") -> SparkSession:
    """A session tuned for the warehouse jobs: AQE on, UTC clock, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster needs a shared folder for warehouse tables"
            )
        root = tempfile.mkdtemp(prefix="ticketledger-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def deal_finely(spark: SparkSession, path: str, partition_bytes: int = 4 << 20) -> None:
    """Let shuffles start with a partition for each ``partition_bytes`` of the table at ``path``, if that is more than now.

    Adaptive execution joins small partitions but never splits those of a join or a window: with a fixed
    number, a task's share would grow with the table until sorts no longer fit into memory."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return
    wanted = math.ceil(files.getContentSummary(folder).getLength() / partition_bytes)
    now = spark.conf.get(INITIAL_PARTITIONS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if wanted > int(now):
        spark.conf.set(INITIAL_PARTITIONS_CONF, str(wanted))


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep the code that Spark generates within what the JVM compiles, 8,000 bytes a method, unless the session sets a limit.

    Staged transactions, lines and fact rows have so many columns that whole stages become one longer method,
    which the JVM would only ever interpret; with the limit Spark runs them operator by operator, compiled."""
    if spark.conf.get(METHOD_SIZE_CONF, None) is None:
        spark.conf.set(METHOD_SIZE_CONF, "8000")


def read_finely(spark: SparkSession) -> None:
    """Let a task read at most 32 MB of a table, unless the session sets a limit.

    Staging sorts what a task has read before it shuffles, and the compressed export takes some ten times its size in memory."""
    if spark.conf.get(SCAN_BYTES_CONF, None) is None:
        spark.conf.set(SCAN_BYTES_CONF, "32m")


def join_few_partitions(spark: SparkSession) -> None:
    """Let a task take at most some 8 MB of a shuffle, unless the session sets a size.

    Adaptive execution joins partitions by their compressed size.  Fact rows take over twenty times that in memory, so
    with Spark's usual 64 MB a task of a large load would sort more than fits and spill."""
    if spark.conf.get(SHUFFLE_BYTES_CONF, None) is None:
        spark.conf.set(SHUFFLE_BYTES_CONF, "8m")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    return path
