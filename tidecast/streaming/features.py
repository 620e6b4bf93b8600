"""Streams over the sales table: row delivery, stateful daily totals and feature refresh.

The sales table is an append table whose commits appear atomically, so a file
stream over it delivers every committed row once, tracked by its own checkpoint
(separate from the load's). Downstream of it:

* **daily totals** are a streaming ``groupBy(keys, date).sum`` with no watermark: a
  late row revises its date however old it is. State holds one running sum per
  group and survives restarts in the checkpoint;
* each micro-batch publishes a new version of a snapshot table named by the batch
  id, so a replayed batch rewrites nothing;
* with ``mode="complete"`` every batch rewrites all groups (fine for one total per
  date); with ``mode="update"`` only changed groups arrive. The tables are then split into
  buckets by a hash of the series keys, and a batch reads and writes only the buckets of the
  series it changed; the files of all others stay as they are;
* features (row windows, which a stream cannot run) are recomputed in the batch
  from the totals; per-series features are recomputed only for series whose totals
  changed, since a series' windows depend on its own days alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidecast.operators.joins import join_on_keys
from tidecast.operators.windows import features_of_totals
from tidecast.session import start_available
from tidecast.sinks import tables


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and checkpointed incrementally) unless the session chose a store.

    Per-series daily totals hold one entry per series and day; the default in-memory
    store keeps all of it on the executor heap, RocksDB does not. The choice is fixed
    per checkpoint when a query first starts.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def run_to_end(query: StreamingQuery, timeout: float | None) -> None:
    """Wait until the query has processed what was available; raises its error, or if it takes longer than ``timeout`` seconds."""
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout} s; the next run takes up the rest")


def deliver_rows(spark: SparkSession, table_path: str, sink_path: str, checkpoint: str, timeout: float | None = None) -> None:
    """Run the table stream once: append every newly committed row of the table to the table at ``sink_path``."""
    stream = tables.stream_append_table(spark, table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.append_commit(batch, sink_path, f"b{batch_id:012d}")

    run_to_end(start_available(spark, stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)), timeout)


def _merge(session: SparkSession, changed: DataFrame, totals_path: str, features_path: str | None, keys: Sequence[str], version: int) -> None:
    """Publish the next version of totals and features, rewriting only the buckets of the series in ``changed``."""
    for path in filter(None, (totals_path, features_path)):
        if version > 1 and not tables.has_version(session, path, version - 1):
            raise FileNotFoundError(f"version {version - 1} of {path} is missing, and the changed groups alone don't make up the next one")
    # at most as many numbers as there are buckets
    touched = {r[0] for r in changed.select(tables.bucket_of(keys)).distinct().collect()}

    def replaced(path: str, new: DataFrame, by: Sequence[str]) -> None:
        if version > 1:
            old = tables.read_buckets(session, path, version - 1, touched)
            new = join_on_keys(old, changed.select(*by).distinct(), by, "left_anti").unionByName(new)
        tables.write_buckets(new, path, version, keys, touched)

    replaced(totals_path, changed, [*keys, "date"])
    if features_path is not None:
        current = tables.read_buckets(session, totals_path, version, touched)
        series = join_on_keys(current, changed.select(*keys).distinct(), keys, "left_semi")
        replaced(features_path, features_of_totals(series, keys), keys)


def refresh_totals(spark: SparkSession, table_path: str, totals_path: str, checkpoint: str, keys: Sequence[str] = (),
                   mode: str = "complete", features_path: str | None = None, timeout: float | None = None) -> None:
    """Run the daily-totals stream once and publish the totals (and optionally features) as snapshot tables.

    ``mode="update"`` is for totals of many series and needs ``keys``.
    """
    keys = list(keys)
    if mode == "update" and not keys:
        raise ValueError("without series keys every batch changes the one series there is; use mode='complete'")
    use_rocksdb_state(spark)
    sales = tables.stream_append_table(spark, table_path)
    totals = sales.groupBy(*keys, "date").agg(F.sum("sales_qty").alias("grouped_sales"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        version = batch_id + 1
        done = tables.has_version(session, totals_path, version) and (
            features_path is None or tables.has_version(session, features_path, version)
        )
        if done:
            return
        if mode == "complete":
            tables.write_snapshot(batch, totals_path, version)
            if features_path is not None:
                tables.write_snapshot(features_of_totals(tables.read_snapshot(session, totals_path, version), keys), features_path, version)
            return
        changed = batch.persist()
        try:
            _merge(session, changed, totals_path, features_path, keys, version)
        finally:
            changed.unpersist()

    writer = totals.writeStream.outputMode(mode).foreachBatch(publish).option("checkpointLocation", checkpoint)
    run_to_end(start_available(spark, writer), timeout)
