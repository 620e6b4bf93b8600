"""SQL over streams: jobs and views whose transformation is given as SQL text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import start_available
from tidecast.sinks import tables
from tidecast.sources import landing as L
from tidecast.streaming.features import run_to_end

# Every column of the new lines as text, with the time and file of their ingestion
ARCHIVE_SQL = "SELECT * EXCEPT (source_file), current_timestamp() AS ingestion_date, source_file AS ingestion_file FROM new_lines"


def sql_over_stream(stream: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``stream`` as the temporary view ``view`` and return ``query`` over it, itself a stream.

    Spark plans the SQL like any DataFrame transformation; aggregations in it keep
    state across micro-batches once the result is written with ``writeStream``.
    """
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(query)


def archive_by_sql(spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, query: str = ARCHIVE_SQL, view: str = "new_lines",
                   columns: Sequence[str] = L.SALES_COLUMNS, timeout: float | None = None) -> None:
    """Run ``query`` over the lines of all new files below ``landing_dir`` and append its rows to the table at ``table_path``.

    The SQL text reads the view ``view``, which holds one row per data line: ``columns`` and
    every other column that a header names, as raw text, and ``source_file``. A column that first
    appears in a later file widens the table, and rows archived before have null there. Each
    call processes what is new and stops; calls that share ``checkpoint`` read a file once, and
    a batch repeated after a crash appends nothing.
    """
    stream = spark.readStream.format("text").option("recursiveFileLookup", "true").load(landing_dir).select("value", *L.scan_lineage())

    def archive(batch: DataFrame, batch_id: int) -> None:
        lines = L.lines_of_scan(batch)
        headers = L.written(L.file_headers(lines, marks=L.HEADER_MARKS), "headers")
        names = L.discover_columns(headers, list(columns))
        L.bind(lines, names, headers).select(*[F.col(L.raw(n)).alias(n) for n in names], L.FILE).createOrReplaceTempView(view)
        tables.append_commit(batch.sparkSession.sql(query), table_path, f"b{batch_id:012d}")

    run_to_end(start_available(spark, stream.writeStream.foreachBatch(archive).option("checkpointLocation", checkpoint)), timeout)
