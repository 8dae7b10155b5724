"""Exact deduplication of documents as a stateful stream.

Two texts are equal when they are the same after deleting ASCII white space.
Arriving documents are filed in a store: a folder of contents, and a streaming
aggregation whose disk-backed state holds one entry per distinct text, never
expired: its digest, how many rows have it, and the best row so far with the
locator of its contents.  More documents can be added to the same store later;
only they are read then.

A digest alone does not decide.  Every row whose digest is shared is compared
in full with the contents that the entry's locator names; digests that turn out
to cover different texts are grouped again by the texts themselves.

Of equal texts the row with the most code points in its original text stays,
then the smallest doc_id, then the row filed first.  A null text counts as
empty, and a null doc_id comes after all others.  Everything runs as DataFrame
operations; a text that a third of all rows share is counted before the shuffle,
and the joins on it are inner or left joins whose skewed side can be split.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.session import new_work_dir
from premia.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One memory limit for all of an executor's stores, however many partitions it holds.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Else every partition's store reserves several MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
FILED_SCHEMA = "digest string, locator string, doc_id bigint, length int"


def normalised(text: Column) -> Column:
    """The text as it is compared: null as empty, without ASCII white space."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def add_documents(spark: SparkSession, documents: DataFrame, store: str,
                  digest: Callable[[Column], Column] = sha256_hex) -> None:
    """File ``documents`` (doc_id, text and any other columns) in ``store`` and
    bring its state up to date."""
    batch = uuid.uuid4().hex[:12]
    text = F.col("document.text")
    (documents.select(F.struct("*").alias("document"))
     .select(digest(normalised(text)).alias("digest"),
             F.concat(F.lit(batch + ":"), F.monotonically_increasing_id().cast("string"))
             .alias("locator"),
             F.col("document.doc_id").cast("long").alias("doc_id"),
             F.length(F.coalesce(text, F.lit(""))).alias("length"), "document")
     .write.mode("append").parquet(f"{store}/contents"))
    filed = spark.readStream.schema(FILED_SCHEMA).parquet(f"{store}/contents")
    # The largest struct is the row that stays; ~doc_id falls as doc_id rises.
    best = F.max(F.struct("length", F.bitwise_not("doc_id").alias("order"), "locator"))
    entries = filed.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("rows"))
    with _settings(spark, STATE_SETTINGS):
        query = (entries.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", f"{store}/state")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def _entries(spark: SparkSession, store: str) -> DataFrame:
    """The state: digest, keep_locator, keep_id, group_size."""
    with _settings(spark, STATE_SETTINGS):
        state = spark.read.format("statestore").load(f"{store}/state")
    best, rows = (F.col("value").getField(name) for name in state.schema["value"].dataType.names)
    return state.select(F.col("key.digest").alias("digest"),
                        best.getField("locator").alias("keep_locator"),
                        F.bitwise_not(best.getField("order")).alias("keep_id"),
                        rows.alias("group_size"))


def _ambiguous_digests(spark: SparkSession, contents: DataFrame, entries: DataFrame) -> DataFrame:
    """Digests of which some row's full text differs from the entry's contents.

    Texts move once, to find the rows with a shared digest; only these are
    written down and compared."""
    shared = entries.where("group_size > 1").select("digest", "keep_locator")
    path = new_work_dir(spark, "shared-digests")
    (contents.select("digest", "locator", F.col("document.text").alias("text")).join(shared, "digest")
     .select("digest", (F.col("locator") == F.col("keep_locator")).alias("stays"),
             normalised(F.col("text")).alias("text"))
     .write.parquet(path))
    hits = spark.read.parquet(path)
    kept = hits.where("stays").select("digest", F.col("text").alias("kept_text"))
    return (hits.where("not stays").join(kept, "digest").where("text != kept_text")
            .select("digest").distinct())


def decisions(spark: SparkSession, store: str) -> DataFrame:
    """Every filed row with digest, keep_id, group_size, kept, and ``document``,
    the row as it came."""
    contents = spark.read.parquet(f"{store}/contents")
    entries = _entries(spark, store)
    found = contents.join(entries, "digest")
    ambiguous = _ambiguous_digests(spark, contents, entries)
    if not ambiguous.isEmpty():
        again = (contents.join(ambiguous, "digest", "left_semi")
                 .withColumn("full_text", normalised(F.col("document.text"))))
        best = F.max(F.struct("length", F.bitwise_not("doc_id").alias("order"), "locator"))
        groups = (again.groupBy("digest", "full_text")
                  .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
                  .select("digest", "full_text", F.col("best.locator").alias("keep_locator"),
                          F.bitwise_not("best.order").alias("keep_id"), "group_size"))
        found = (found.join(ambiguous, "digest", "left_anti")
                 .unionByName(again.join(groups, ["digest", "full_text"]).drop("full_text")))
    return found.select("doc_id", "digest", "keep_id", "group_size",
                        (F.col("locator") == F.col("keep_locator")).alias("kept"), "document")


def deduplicated(spark: SparkSession, documents: DataFrame,
                 digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """``decisions`` on ``documents`` alone, in a store of their own."""
    store = new_work_dir(spark, "exact-dedup")
    add_documents(spark, documents, store, digest)
    return decisions(spark, store)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document: the row that stays for its text, and how many share it."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return (deduplicated(spark, documents)
            .select("doc_id", "keep_id", "group_size", "kept",
                    F.col("digest").alias("text_sha256")))
