"""Parquet tables with atomic commits: snapshot tables and append-only tables.

Plain Parquet has no transaction log, so a commit is a folder rename. Output is
first written to a hidden staging folder (names starting with ``_`` are skipped
by every Spark reader), then renamed to its final, visible name. A reader sees a
commit whole or not at all, and a commit name that already exists marks work
that was done before, which makes a replayed micro-batch a no-op. Renaming a
folder is atomic on HDFS and local disks; object stores without atomic rename
need a table format with a log instead.

* A **snapshot table** keeps numbered versions ``v000000000001``…; readers take the
  highest. Replacing the table writes the next version.
  A snapshot in **buckets** is split by a hash of its keys; a new version writes only the
  buckets that changed and lists where the others lie.
* An **append table** keeps one folder per commit as a ``commit=<name>`` partition,
  so batch readers and file streams pick up new commits on their own. Its schema
  lives in ``_schema/`` as numbered JSON versions and only ever gains columns.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.sinks import fs

COMMIT = "commit"


def _versions(spark: SparkSession, path: str, prefix: str) -> list[str]:
    return sorted(n for n in fs.list_names(spark, path) if n.startswith(prefix) and not n.startswith("_"))


def commit_folder(df: DataFrame, target: str, parent: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as Parquet and publish it at ``target`` in one rename; false if ``target`` already existed."""
    spark = df.sparkSession
    if fs.exists(spark, target):
        return False
    staging = f"{parent}/_staging/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging)
    if fs.rename(spark, staging, target):
        return True
    fs.delete(spark, staging)
    return False


# ---------------------------------------------------------------- snapshot tables


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest version of a snapshot table, 0 when it has none."""
    names = _versions(spark, path, "v")
    return int(names[-1][1:]) if names else 0


def has_version(spark: SparkSession, path: str, version: int) -> bool:
    """True when version ``version`` of the snapshot table at ``path`` is committed."""
    return fs.exists(spark, f"{path}/v{version:012d}")


def write_snapshot(df: DataFrame, path: str, version: int | None = None, partition_by: Sequence[str] = ()) -> int:
    """Publish ``df`` as a version of the snapshot table at ``path`` and return its number.

    Without ``version`` the next number is taken. Passing a version derived from the
    work being done (a micro-batch id) makes a replay leave the table unchanged.
    """
    spark = df.sparkSession
    if version is None:
        version = latest_version(spark, path) + 1
    commit_folder(df, f"{path}/v{version:012d}", path, partition_by)
    return version


def replace_table(df: DataFrame, path: str) -> int:
    """Replace the contents of the snapshot table at ``path`` with ``df``, also when another writer takes the next version first."""
    while True:
        version = latest_version(df.sparkSession, path) + 1
        if commit_folder(df, f"{path}/v{version:012d}", path):
            return version


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest (or the given) version of a snapshot table."""
    version = latest_version(spark, path) if version is None else version
    if version == 0:
        raise FileNotFoundError(f"no version of a snapshot table at {path}")
    if fs.exists(spark, _bucket_list(path, version)):
        return read_buckets(spark, path, version)
    return spark.read.parquet(f"{path}/v{version:012d}")


# ---------------------------------------------------------------- snapshot tables in buckets


BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    """The bucket of a row by a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int") if keys else F.lit(0)


def _bucket_list(path: str, version: int) -> str:
    return f"{path}/_buckets/v{version:012d}.json"


def _bucket_versions(spark: SparkSession, path: str, version: int) -> tuple[T.StructType, dict[int, int]]:
    """The schema of a bucketed version, and for each bucket the version whose files hold it."""
    stored = json.loads(fs.read_text(spark, _bucket_list(path, version)))
    return T.StructType.fromJson(stored["schema"]), {int(b): v for b, v in stored["buckets"].items()}


def read_buckets(spark: SparkSession, path: str, version: int, only: Collection[int] | None = None) -> DataFrame:
    """A version of a bucketed snapshot table, or just some of its buckets."""
    schema, versions = _bucket_versions(spark, path, version)
    folders = [f"{path}/v{v:012d}/bucket={b}" for b, v in versions.items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(df: DataFrame, path: str, version: int, keys: Sequence[str], changed: Collection[int]) -> None:
    """Publish ``version``: the buckets ``changed`` hold exactly ``df``, all others keep the files that they have.

    A bucketed version is a folder with its changed buckets and a short list that says where
    every bucket lies. The list is written first and counts only once the folder appears, so
    readers see the version whole or not at all.
    """
    spark = df.sparkSession
    versions = _bucket_versions(spark, path, version - 1)[1] if version > 1 else {}
    versions |= {b: version for b in changed}
    stored = json.dumps({"schema": json.loads(df.schema.json()), "buckets": versions})
    fs.write_text(spark, _bucket_list(path, version), stored)
    rows = df.withColumn("bucket", bucket_of(keys)).repartition("bucket")
    commit_folder(rows, f"{path}/v{version:012d}", path, ["bucket"])


# ---------------------------------------------------------------- append tables


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """The newest schema of an append table."""
    names = sorted(n for n in fs.list_names(spark, f"{path}/_schema") if n.endswith(".json"))
    if not names:
        raise FileNotFoundError(f"no append table at {path}")
    return T.StructType.fromJson(json.loads(fs.read_text(spark, f"{path}/_schema/{names[-1]}")))


def evolve_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """Record ``schema`` if it adds columns to the table's schema; columns are never dropped or retyped."""
    try:
        current = table_schema(spark, path)
    except FileNotFoundError:
        current = T.StructType([])
    known = set(current.fieldNames())
    added = [f for f in schema.fields if f.name not in known]
    if not added and current.fields:
        return current
    merged = T.StructType(current.fields + [T.StructField(f.name, f.dataType, True) for f in added])
    versions = sorted(n for n in fs.list_names(spark, f"{path}/_schema") if n.endswith(".json"))
    nxt = len(versions) + 1
    tmp = f"{path}/_schema/_tmp-{uuid.uuid4().hex}"
    fs.write_text(spark, tmp, merged.json())
    if not fs.rename(spark, tmp, f"{path}/_schema/{nxt:012d}.json"):
        fs.delete(spark, tmp)
        return table_schema(spark, path)
    return merged


def append_commit(df: DataFrame, path: str, name: str) -> bool:
    """Append ``df`` to the table at ``path`` as commit ``name``, once; false when ``name`` was committed before.

    New columns of ``df`` are added to the table's schema first, so no reader ever
    sees a column the schema does not list.
    """
    spark = df.sparkSession
    evolve_schema(spark, path, df.schema)
    return commit_folder(df, f"{path}/{COMMIT}={name}", path)


def create_append_table(df: DataFrame, path: str, name: str = "initial") -> None:
    """Create an append table holding ``df`` as its first commit."""
    append_commit(df, path, name)


def _read_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(COMMIT, T.StringType(), True)])


def read_append_table(spark: SparkSession, path: str, with_commit: bool = False) -> DataFrame:
    """All committed rows of an append table, in the table's newest schema; older rows read null in newer columns."""
    schema = table_schema(spark, path)
    df = spark.read.schema(_read_schema(schema)).parquet(path)
    return df if with_commit else df.select(*schema.fieldNames())


def stream_append_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of an append table as a stream: each committed file is delivered once."""
    schema = table_schema(spark, path)
    reader = spark.readStream.schema(_read_schema(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*schema.fieldNames())

