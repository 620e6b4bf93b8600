"""Reading landing CSV extracts: header discovery, binding by name and the typed projection.

A landing folder collects comma-separated extract files. Their headers differ: some
list the columns in another order, some lack a column, later ones add a column.
Spark's CSV reader binds a declared schema by position, which would silently swap
values between reordered files, so the files are read as text and every data line
is bound to the header of its own file by name:

1. one scan of the text lines, with the file path and the line's place in the file,
   written to scratch storage: places depend on how Spark packs files into tasks, so
   the passes that follow must read the same ones;
2. the header of each file is its first line, found with a partial aggregate
   (``min_by`` per file), which shrinks to one row per file before any shuffle. Where
   each wanted column stands is worked out there, once a file. A load may meet files
   without a header; their fields are bound by position;
3. the header table (one short row per file) is written to scratch storage, so that its
   size is known: Spark broadcasts it to the lines while it is small, and sorts and
   merges beyond that, splitting skewed files;
4. each line is split once and its fields are typed with JVM expressions only.

The same binding works for a table of lines (file, line number, text) and for a
stream's micro-batch, so batch reads, the streaming load and the quality reports
share one definition of a typed row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions.casts import lenient_cast, lenient_date, lenient_double, lenient_int, rescued
from tidecast.functions.csvtext import header_names, split_fields
from tidecast.session import scratch_dir, ship_package

# The eight columns of a sales extract, in their standard order
SALES_COLUMNS = ["year", "date", "unit", "store", "direction", "product", "sales", "sales_qty"]
TEXT_COLUMNS = ["unit", "store", "direction", "product"]

SALES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("unit", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("sales_qty", T.IntegerType()),
        T.StructField("_rescued_data", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("receipt_time", T.TimestampType()),
    ]
)
SALES_TABLE_COLUMNS = SALES_TABLE_SCHEMA.fieldNames()

FILE = "source_file"
POS = "_pos"
LINE = "_line"
# Columns that a first line must name to be a header, where files without one may occur
HEADER_MARKS = ("date", "sales_qty")


def raw(name: str) -> str:
    """Name of the column holding a field's raw text after binding."""
    return f"_raw_{name}"


def text_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every line of every file below ``landing_dir``, with its file and its place in the file."""
    scan = spark.read.option("recursiveFileLookup", "true").text(landing_dir)
    return lines_of_scan(scan.select("value", *scan_lineage()))


def scan_lineage() -> list[Column]:
    """File path and block offset of a text scan, taken at the scan so views cannot hide them."""
    return [F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias("_block")]


def lines_of_scan(scan: DataFrame, *keep: str) -> DataFrame:
    """Turn ``(value, source_file, _block)`` rows of a text scan into ordered lines, keeping ``keep`` columns.

    The place of a line is (block offset, row id); the row id is taken right after the
    scan, where it grows with the read order inside each task. A second scan might pack
    the files otherwise and number them anew, so the numbered lines are written once.
    """
    lines = scan.select(
        F.col(FILE),
        F.struct(F.col("_block"), F.monotonically_increasing_id().alias("_row")).alias(POS),
        F.col("value").alias(LINE),
        *keep,
    )
    path = scratch_dir(scan.sparkSession, "landing_lines")
    lines.write.parquet(path)
    return scan.sparkSession.read.schema(lines.schema).parquet(path)


def lines_of_table(landing_lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Lines of a table ``(file_id, line_no, text)``, one row for each line, named by the file's path."""
    return landing_lines.join(landing_files.select("file_id", F.col("path").alias(FILE)), "file_id").select(
        "file_id", FILE, F.col("line_no").alias(POS), F.col("text").alias(LINE)
    )


def file_headers(lines: DataFrame, *extra: Column, sep: str = ",", marks: Sequence[str] = ()) -> DataFrame:
    """One row per file: ``header``, its first line, that line's place, its column ``_names`` and any ``extra`` aggregates.

    Names are in lower case, so their spelling doesn't matter. With ``marks``, a first line that
    doesn't name all of them is data: ``header`` and its place are null, and the names are the
    standard ones.
    """
    found = lines.groupBy(FILE).agg(F.min_by(F.col(LINE), F.col(POS)).alias("header"), F.min(POS).alias("_header_pos"), *extra)
    found = found.withColumn("_names", header_names(F.col("header"), sep))
    is_header = F.size(F.array_intersect("_names", F.array(*map(F.lit, marks)))) == len(marks) if marks else F.lit(True)
    return found.withColumns({
        "header": F.when(is_header, F.col("header")), "_header_pos": F.when(is_header, F.col("_header_pos")),
        "_names": F.when(is_header, F.col("_names")).otherwise(F.array(*map(F.lit, SALES_COLUMNS))),
    })


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared scratch folder and read back; later joins and counts reuse it and know its size."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialised_headers(lines: DataFrame, sep: str = ",") -> DataFrame:
    """:func:`file_headers`, written once."""
    return written(file_headers(lines, sep=sep), "headers")


def bind(lines: DataFrame, names: Sequence[str] = SALES_COLUMNS, headers: DataFrame | None = None, sep: str = ",") -> DataFrame:
    """Data lines bound to their file's header by name.

    Keeps every column of ``lines`` and adds ``header``, the raw text of each named
    field (null when the file lacks the column or the field is empty), and
    ``_overflow``, true when the line has more fields than its header. The header of each
    file and lines holding only blanks are not data lines.
    """
    headers = materialised_headers(lines, sep) if headers is None else headers
    places = F.array(*[F.array_position("_names", n).cast("int") for n in names])
    heads = headers.select(FILE, "header", "_header_pos", F.size("_names").alias("_width"), places.alias("_places"))
    data = lines.join(heads, FILE).where((F.col("_header_pos").isNull() | (F.col(POS) != F.col("_header_pos"))) & (F.trim(F.col(LINE)) != ""))
    # a column that later expressions refer to several times is computed once
    data = data.withColumn("_fields", split_fields(F.col(LINE), sep))
    return data.select(
        *[c for c in lines.columns],
        "header",
        *[F.nullif(F.get("_fields", F.get("_places", F.lit(i)) - 1), F.lit("")).alias(raw(n)) for i, n in enumerate(names)],
        (F.size("_fields") > F.col("_width")).alias("_overflow"),
    )


def typed_columns(receipt_time: Column, extra: Iterable[str] = ()) -> list[Column]:
    """The typed projection of bound lines with ``_year`` and ``_date``: the sales table's columns, then any ``extra`` text columns."""
    hinted = {name: (F.col(raw(name)), F.col(f"_{name}")) for name in ("year", "date")}
    return [
        F.col("_year").alias("year"),
        F.col("_date").alias("date"),
        *[F.col(raw(c)).alias(c) for c in TEXT_COLUMNS],
        lenient_double(F.col(raw("sales"))).alias("sales"),
        lenient_int(F.col(raw("sales_qty"))).alias("sales_qty"),
        rescued(hinted, F.col(LINE), F.col("_overflow")).alias("_rescued_data"),
        F.col(FILE),
        receipt_time.cast("timestamp").alias("receipt_time"),
        *[F.col(raw(c)).alias(c) for c in extra],
    ]


def typed_rows(bound: DataFrame, receipt_time: Column | None = None, extra: Iterable[str] = ()) -> DataFrame:
    """Typed sales rows with lineage; ``receipt_time`` defaults to the query's clock."""
    clock = F.current_timestamp() if receipt_time is None else receipt_time
    # both are needed twice, so they are columns first
    hinted = bound.withColumns({"_year": lenient_int(F.col(raw("year"))), "_date": lenient_date(F.col(raw("date")))})
    return hinted.select(*typed_columns(clock, extra))


def discover_columns(headers: DataFrame, known: Sequence[str] = SALES_COLUMNS, order: Sequence[str] = (FILE,)) -> list[str]:
    """Column names of ``known`` followed by every other header name, in the order first seen.

    ``order`` names the columns of ``headers`` that define "first seen" (for example the
    file's arrival time, then its path). Only distinct new names reach the driver.
    """
    names = headers.select(*order, F.posexplode("_names").alias("_i", "name"))
    new = names.where(~F.col("name").isin(list(known)) & (F.col("name") != ""))
    first = new.groupBy("name").agg(F.min(F.struct(*order, "_i")).alias("_first"))
    extra = [r["name"] for r in first.orderBy("_first").select("name").collect()]
    return list(known) + extra


def read_landing(spark: SparkSession, landing_dir: str, receipt_time: Column | None = None) -> DataFrame:
    """Typed sales rows of every data line below ``landing_dir`` (the load's typed projection)."""
    return typed_rows(bind(text_lines(spark, landing_dir)), receipt_time)


def read_landing_as_strings(spark: SparkSession, landing_dir: str, sep: str = ",") -> DataFrame:
    """Every data line with each header column as its raw text; columns are the union of header names.

    Fields are separated by ``sep``; a field holding the separator is enclosed in double quotes.
    """
    lines = text_lines(spark, landing_dir)
    headers = materialised_headers(lines, sep)
    names = discover_columns(headers)
    bound = bind(lines, names, headers, sep)
    return bound.select(*[F.col(raw(n)).alias(n) for n in names])


def read_with_hints(spark: SparkSession, landing_dir: str, hints: str = "year INT, date DATE") -> DataFrame:
    """Data lines with the hinted columns typed; other columns stay text.

    A hinted value is either converted or, where its text doesn't fit the type, kept under the
    column's name in ``_rescued_data``; so is a whole line that has more fields than its header.
    A hinted column that no file has is null.
    """
    hinted = {f.name.lower(): f.dataType.simpleString() for f in T.StructType.fromDDL(hints).fields}
    lines = text_lines(spark, landing_dir)
    headers = materialised_headers(lines)
    names = discover_columns(headers)
    names += [n for n in hinted if n not in names]
    typed = bind(lines, names, headers).withColumns({n: lenient_cast(F.col(raw(n)), t) for n, t in hinted.items()})
    failed = rescued({n: (F.col(raw(n)), F.col(n)) for n in hinted}, F.col(LINE), F.col("_overflow"))
    return typed.select(*[n if n in hinted else F.col(raw(n)).alias(n) for n in names], failed.alias("_rescued_data"))


def read_declared(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Data lines under the declared eight-column schema, quantity as a double, bound by header name."""
    bound = bind(text_lines(spark, landing_dir))
    return bound.select(
        lenient_int(F.col(raw("year"))).alias("year"),
        lenient_date(F.col(raw("date"))).alias("date"),
        *[F.col(raw(c)).alias(c) for c in TEXT_COLUMNS],
        lenient_double(F.col(raw("sales"))).alias("sales"),
        lenient_double(F.col(raw("sales_qty"))).alias("sales_qty"),
    )


def infer_types(strings: DataFrame) -> DataFrame:
    """Type each text column by the narrowest of int, double, date that fits all its values.

    One aggregate pass counts, per column, the values each cast accepts; a column whose
    present values all convert takes that type, otherwise it stays text. Codes written
    with leading zeros ("0000007") are never taken for numbers.
    """
    checks = {"int": lenient_int, "double": lenient_double, "date": lenient_date}
    aggs = []
    for c in strings.columns:
        aggs.append(F.count(c).alias(f"{c}__all"))
        aggs.append(F.count_if(F.trim(F.col(c)).rlike(r"^[+-]?0[0-9]")).alias(f"{c}__zeros"))
        for t, f in checks.items():
            aggs.append(F.count(f(F.col(c))).alias(f"{c}__{t}"))
    counts = strings.agg(*aggs).first().asDict()
    cols = []
    for c in strings.columns:
        total = counts[f"{c}__all"]
        numeric_ok = counts[f"{c}__zeros"] == 0
        chosen = next((t for t in checks if total > 0 and counts[f"{c}__{t}"] == total and (numeric_ok or t == "date")), None)
        cols.append((checks[chosen](F.col(c)) if chosen else F.col(c)).alias(c))
    return strings.select(*cols)


def read_inferred(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Data lines bound by header name, with column types guessed from the values."""
    return infer_types(read_landing_as_strings(spark, landing_dir))


MANIFEST_SCHEMA = "path string, length long, modified timestamp, is_folder boolean"


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of each folder; names that begin with ``_`` or ``.`` are skipped, as Spark's readers skip them."""
    for folder in (f for batch in batches for f in batch.column("path").to_pylist()):
        system, place = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
        found = [e for e in system.get_file_info(pafs.FileSelector(place)) if not e.base_name.startswith(("_", "."))]
        yield pa.record_batch({
            "path": pa.array([f"{folder}/{e.base_name}" for e in found], pa.string()),
            "length": pa.array([e.size for e in found], pa.int64()),
            "modified": pa.array([(e.mtime_ns or 0) // 1000 for e in found], pa.timestamp("us", "UTC")),
            "is_folder": pa.array([e.type == pafs.FileType.Directory for e in found], pa.bool_()),
        })


def file_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a table of files: path, size in bytes and modification time; no content is read.

    Folders are rows, and Spark tasks list one each, level by level, so the driver holds no list
    of files. Empty files are shown too, which file scans skip.
    """
    ship_package(spark)
    folders = spark.createDataFrame([(landing_dir.rstrip("/"),)], "path string")
    levels = []
    while not levels or not folders.isEmpty():
        tasks = spark.sparkContext.defaultParallelism if levels else 1
        levels.append(written(folders.repartition(tasks).mapInArrow(_listed, MANIFEST_SCHEMA), "manifest"))
        folders = levels[-1].where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels).where("not is_folder").drop("is_folder")
