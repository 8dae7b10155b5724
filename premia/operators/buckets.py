"""Tables in buckets, of which an update writes only those that change.

A table has parts (say the lines and the panel made from them) that must fit together.
An update writes the changed buckets of every part under a version of its own, TABLE/VERSION/PART/bucket=N,
and last of all an index that says where each bucket's newest rows are.  A version without
its index does not count, so readers see an update whole or not at all, and a failed one
is simply repeated.  Earlier versions stay as they were; their owner can drop those that
the newest index no longer names.  A table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.sources.sinks import folder_names, path_exists

BUCKETS = 1024
INDEX = "index"


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Versions that count, oldest first."""
    return [v for v in sorted(folder_names(spark, table))
            if path_exists(spark, f"{table}/{v}/{INDEX}/_SUCCESS")]


def next_version(spark: SparkSession, table: str) -> str:
    """A version that no update has used, complete or not."""
    used = folder_names(spark, table)
    return f"{int(max(used, default='-1')) + 1:08d}"


def bucket_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Where each bucket's newest rows are: at most one entry for each bucket."""
    complete = complete_versions(spark, table)
    if not complete:
        return {}
    return {r.bucket: r.version for r in spark.read.parquet(f"{table}/{complete[-1]}/{INDEX}").collect()}


def read_part(spark: SparkSession, table: str, part: str, schema: T.StructType,
              buckets: Iterable[int] | None = None) -> DataFrame:
    """The newest rows of one part, of all buckets or of those given."""
    versions = bucket_versions(spark, table)
    wanted = versions.keys() if buckets is None else versions.keys() & set(buckets)
    written = {v: set(folder_names(spark, f"{table}/{v}/{part}")) for v in {versions[b] for b in wanted}}
    paths = [f"{table}/{versions[b]}/{part}/bucket={b}" for b in sorted(wanted)
             if f"bucket={b}" in written[versions[b]]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_part(rows: DataFrame, table: str, version: str, part: str) -> None:
    """Rows with their ``bucket``; a large bucket is written by several tasks."""
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table}/{version}/{part}")


def complete(spark: SparkSession, table: str, version: str, changed: Iterable[int]) -> None:
    """Make ``version`` the newest one of the ``changed`` buckets."""
    versions = bucket_versions(spark, table) | dict.fromkeys(changed, version)
    (spark.createDataFrame(list(versions.items()), "bucket int, version string").coalesce(1)
     .write.parquet(f"{table}/{version}/{INDEX}"))
