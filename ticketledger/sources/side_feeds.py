"""Landing of the side feeds.

Order details, spot rates, web shops and call-centre logs grow: each extract adds
the rows that are not landed yet.  Extracts may overlap or come late.  Rows timed
after everything landed so far are new by their time alone; only the others are
compared with what is landed, so an extract costs what it brings and what it
repeats.  The curated lists are replaced whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketledger.plans.store import path_exists
from ticketledger.sources.tables import RawTables

#: Growing feeds, with the column that times their rows.
INCREMENTAL_FEEDS = {
    "order_contacts": "fetched_at", "web_shop_orders": "date_created_gmt", "call_centre_orders": "logged_at", "spot_rates": "loaded_at",
}
FULL_REFRESH_FEEDS = ("fx_rate_list", "product_master", "agent_master", "supplier_master")
LOG = "feed string, load int, delivered long, added long, repeated long, cursor timestamp_ntz, whole boolean, path string"


class FeedLanding:
    """The landed tables below one folder, with a log of all loads.

    A load's rows count only once the log names their folder, so a load that failed
    leaves nothing behind and can be repeated.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def log(self) -> DataFrame:
        """One row per feed and load: rows delivered, added and repeated, and the greatest time landed so far."""
        path = os.path.join(self.root, "_log")
        return self.spark.read.schema(LOG).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], LOG)

    def landed(self, feed: str) -> DataFrame | None:
        """All landed rows of a feed: those of its last whole delivery and of all later loads."""
        loads = self.log().filter(F.col("feed") == feed).orderBy("load").collect()
        start = max((at for at, load in enumerate(loads) if load["whole"]), default=0)
        return self.spark.read.parquet(*[load["path"] for load in loads[start:]]) if loads else None

    def land(self, feed: str, extract: DataFrame, time: str) -> None:
        """Add the rows of ``extract`` that equal no landed row, nor each other, in every column."""
        fresh, landed, cursor = extract.distinct(), self.landed(feed), self._last(feed)[1]
        if landed is not None:
            later = F.lit(False) if cursor is None else F.coalesce(F.col(time) > F.lit(cursor), F.lit(False))
            fresh = fresh.filter(later).unionByName(_not_in(fresh.filter(~later), landed, time))
        self._write(feed, extract.count(), fresh, time, False)

    def replace(self, feed: str, extract: DataFrame) -> None:
        """Let ``extract`` take the place of all that was landed; earlier files stay."""
        self._write(feed, extract.count(), extract, None, True)

    def _last(self, feed: str):
        last = self.log().filter(F.col("feed") == feed).orderBy(F.desc("load")).first()
        return (last["load"], last["cursor"]) if last else (0, None)

    def _write(self, feed: str, delivered: int, rows: DataFrame, time: str | None, whole: bool) -> None:
        load, cursor = self._last(feed)
        path = os.path.join(self.root, feed, uuid.uuid4().hex)
        rows.write.parquet(path)
        newest = F.max(time) if time else F.lit(None)
        found = self.spark.read.schema(rows.schema).parquet(path).agg(F.count(F.lit(1)).alias("added"), newest.alias("newest")).first()
        cursor = max((at for at in (found["newest"], cursor) if at), default=None)
        entry = (feed, load + 1, delivered, found["added"], delivered - found["added"], cursor, whole, path)
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_log"))


def _not_in(rows: DataFrame, landed: DataFrame, time: str) -> DataFrame:
    """Rows that equal no landed one; hashes find the few that are compared in full."""
    first = rows.agg(F.min(time)).first()[0]
    if first is not None:
        landed = landed.filter((F.col(time) >= F.lit(first)) | F.col(time).isNull())
    names = {c: f"_landed_{c}" for c in landed.columns}
    landed = landed.select(F.xxhash64(*landed.columns).alias("_landed_hash"), *[F.col(c).alias(name) for c, name in names.items()])
    same = F.xxhash64(*names) == F.col("_landed_hash")
    for c, name in names.items():
        same &= F.col(c).eqNullSafe(F.col(name))
    return rows.join(landed, same, "left_anti")


def land_side_feeds(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Land all side feeds below ``root``; returns how many rows each landed table holds."""
    landing, modes = FeedLanding(spark, root), {}
    for name, time in INCREMENTAL_FEEDS.items():
        landing.land(name, getattr(raw, name), time)
        modes[name] = "append"
    for name in FULL_REFRESH_FEEDS:
        landing.replace(name, getattr(raw, name))
        modes[name] = "overwrite"
    return spark.createDataFrame([(name, mode, landing.landed(name).count()) for name, mode in modes.items()], "feed string, mode string, rows long")
