"""The load: stream new landing files into the sales table, once each.

A file stream over the landing folder (``recursiveFileLookup``) discovers files it
has not seen, and records them in its checkpoint, so a restart loads only new
files; a file copied under another name is a new file. Each micro-batch is typed
in ``foreachBatch``:

* its lines are bound to their own file's header by name (:mod:`tidecast.sources.landing`).
  Names match in any case, and a file whose first line names no date and quantity has no
  header: its fields are bound by position, so an odd file never blocks the others;
* header names the table does not know yet become new nullable text columns,
  recorded in the table schema before any row carrying them is visible;
* the typed rows are appended as one commit named after the stream and the batch
  id. A batch replayed after a crash finds its commit present and writes nothing,
  and output of a batch killed before its commit sits in a hidden staging folder
  that no reader sees. Together with the checkpoint this gives exactly-once loads.

Each run processes everything available and stops (``availableNow``); at scale
``max_files_per_trigger`` splits a large backlog into bounded micro-batches.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidecast.session import start_available
from tidecast.sinks import tables
from tidecast.sources import landing as L

LOAD_RUN = "load_run"
BASE_COLUMNS = L.SALES_TABLE_COLUMNS + [LOAD_RUN]


def sales_table_schema(extra: list[str] = ()) -> T.StructType:
    """Columns of the sales table: typed sales row, lineage, load run, then text columns added by files."""
    fields = L.SALES_TABLE_SCHEMA.fields + [T.StructField(LOAD_RUN, T.LongType())]
    return T.StructType(fields + [T.StructField(c, T.StringType()) for c in extra])


def create_sales_table(rows: DataFrame, path: str) -> None:
    """Create the sales table at ``path`` holding ``rows`` (rows loaded before, with no load run)."""
    have = set(rows.columns)
    schema = sales_table_schema([c for c in rows.columns if c not in BASE_COLUMNS])
    shaped = rows.select(
        *[F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    tables.create_append_table(shaped, path, "initial")


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows of the sales table in its current schema."""
    return tables.read_append_table(spark, path)


def source_columns(schema: T.StructType) -> list[str]:
    """Header names the table already knows: the eight extract columns, then added ones in order."""
    return L.SALES_COLUMNS + [f.name for f in schema.fields if f.name not in BASE_COLUMNS]


def _stream_tag(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def start_ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, run_id: int | None = None,
                 evolve: bool = True, max_files_per_trigger: int | None = None,
                 receipt_time: dt.datetime | None = None) -> StreamingQuery:
    """Start one load run: every new file below ``landing_dir`` is typed and appended to the table at ``table_path``.

    ``run_id`` is stamped on the appended rows as ``load_run``. All rows of the run
    share one ``receipt_time`` (the run's clock unless given). With ``evolve`` new
    header names widen the table; otherwise only the eight extract columns are kept.
    """
    clock = receipt_time or dt.datetime.now(dt.timezone.utc)
    tag = _stream_tag(checkpoint)
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing_dir).select(
        "value", *L.scan_lineage(), F.col("_metadata.file_modification_time").alias("_modified")
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = L.lines_of_scan(batch, "_modified")
        headers = L.written(L.file_headers(lines, F.max("_modified").alias("_modified"), marks=L.HEADER_MARKS), "headers")
        known = source_columns(tables.table_schema(session, table_path))
        names = L.discover_columns(headers, known, order=("_modified", L.FILE)) if evolve else L.SALES_COLUMNS
        extra = names[len(L.SALES_COLUMNS):]
        typed = L.typed_rows(L.bind(lines.drop("_modified"), names, headers), F.lit(clock), extra)
        typed = typed.withColumn(LOAD_RUN, F.lit(run_id).cast("bigint"))
        out = typed.select(*L.SALES_TABLE_COLUMNS, LOAD_RUN, *extra)
        tables.append_commit(out, table_path, f"{tag}-{batch_id:012d}")

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return start_available(spark, writer)


def ingest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, run_id: int | None = None,
           evolve: bool = True, max_files_per_trigger: int | None = None, timeout: float | None = None) -> None:
    """Run one load to completion: process every file available now, then stop."""
    query = start_ingest(spark, landing_dir, table_path, checkpoint, run_id, evolve, max_files_per_trigger)
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the load did not finish within {timeout} s; the next run takes up the rest")
