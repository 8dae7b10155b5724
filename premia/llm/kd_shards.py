"""Shards of near equal size whose documents are alike, by a k-d tree over metadata.

A node of the tree is split where its bytes fall into the shares that its shards need,
along the metadata dimension in which it is widest, until every leaf has the target size.
A shard then holds, as far as sizes allow, one language, one source and texts of one
length, and a reader who wants only those skips the others.

Every dimension is a grid of places from 0 to 1: a category's place is its hash, so that no
list of all values is needed, a number's place follows its logarithm.  Documents of one place in every
dimension are told apart by a slice, a hash of the doc_id, which also orders the documents
that a split finds at one place: a source with a third of all rows is cut like any other.

1. Documents are summed up by cell, which is a place in every dimension and a slice.  The
   tree sees only cells, whose number is bounded by the grid, not the documents.
2. Each level takes one split for all nodes at once.  Weighted medians are found in two
   steps, the place first and then the slice within it, so that no task orders all cells.
3. Documents take their cell's shard.  Within a shard they are numbered by slice.

Shards differ in size by about one slice in 4096 of the data, or by one document if that is
larger.  Null texts have no bytes; null metadata is a category of its own.  Rows that are
equal in doc_id share a slice and differ in their slots.  An empty table gives no rows.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.session import new_work_dir
from premia.sources.tables import table_path

SLICES = 4096
PLACES = 1024
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
SHARDS = 40
TARGET_BYTES = 2**30


def category_place(value: Column) -> Column:
    """A category's place on its axis."""
    return F.pmod(F.xxhash64(value), F.lit(PLACES)).cast("int")


def number_place(value: Column) -> Column:
    """A count's place: 32 to each doubling, at most PLACES - 1."""
    steps = F.floor(32 * F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1))
    return F.least(steps, F.lit(PLACES - 1)).cast("int")


def _split(nodes: DataFrame, dimensions: list[str]) -> DataFrame:
    """Cells with the shards of their node's half.

    A node is named by its first shard and has ``shards`` of them; the lower half of
    these goes to one side with its share of the bytes."""
    node = ["shard", "shards"]
    ranges = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("axis"))
              for i, d in enumerate(dimensions)]
    widest = (nodes.where("shards > 1").groupBy(*node)
              .agg(F.greatest(*ranges).alias("widest"), F.sum("bytes").alias("whole"))
              .select(*node, (-F.col("widest.axis")).alias("axis"),
                      (F.col("whole") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("wanted")))
    along = F.element_at(F.array(*dimensions), F.col("axis") + 1)
    placed = nodes.join(widest, node, "left").withColumn("place", along)
    inner = placed.where("shards > 1").groupBy(*node, "wanted", "place", "slice").agg(F.sum("bytes").alias("bytes"))

    def reached(rows: DataFrame, keys: list[str], by: str) -> DataFrame:
        """Rows with the bytes of their node up to and including them, from ``before`` on."""
        up_to = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("upto", F.col("before") + F.sum("bytes").over(up_to))

    # The first place, then the first slice at it, whose middle lies beyond the wanted bytes.
    places = reached(inner.groupBy(*node, "wanted", "place").agg(F.sum("bytes").alias("bytes"))
                     .withColumn("before", F.lit(0)), node, "place")
    cut_place = (places.where("upto > wanted").groupBy(*node)
                 .agg(F.min_by(F.struct("place", (F.col("upto") - F.col("bytes")).alias("before")), "place").alias("cut"))
                 .select(*node, F.col("cut.place").alias("place"), F.col("cut.before").alias("before")))
    slices = reached(inner.join(cut_place, [*node, "place"]), node, "slice")
    cut = (slices.groupBy(*node, F.col("place").alias("cut_place"))
           .agg(F.min(F.when(F.col("upto") - F.col("bytes") / 2 > F.col("wanted"), F.col("slice")))
                .alias("cut_slice")))
    beyond = ((F.col("place") > F.col("cut_place"))
              | ((F.col("place") == F.col("cut_place")) & (F.col("slice") >= F.coalesce("cut_slice", F.lit(SLICES)))))
    lower = F.floor(F.col("shards") / 2).cast("int")
    split = F.col("cut_place").isNotNull()
    return placed.join(cut, node, "left").select(
        *dimensions, "slice", "bytes",
        F.when(split & beyond, F.col("shard") + lower).otherwise(F.col("shard")).alias("shard"),
        F.when(split & beyond, F.col("shards") - lower).when(split, lower).otherwise(F.col("shards")).alias("shards"))


def kd_shards(spark: SparkSession, rows: DataFrame, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """``rows`` (doc_id, size and others) with ``shard`` and ``slot``, gapless from 0 within it.

    ``dimensions`` are places by name, in the order in which equally wide ones are split.
    The names must not be among the columns of ``rows``."""
    work = new_work_dir(spark, "kd-shards")
    names = list(dimensions)
    rows.select("*", *[place.alias(name) for name, place in dimensions.items()],
                F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice")).write.parquet(f"{work}/rows")
    placed = spark.read.parquet(f"{work}/rows")
    cell = [*names, "slice"]
    cells = (placed.groupBy(*cell).agg(F.sum("size").alias("bytes"))
             .withColumns({"shard": F.lit(0), "shards": F.lit(shards)}))
    for level in range((shards - 1).bit_length()):
        cells.write.parquet(f"{work}/{level}")
        cells = _split(spark.read.parquet(f"{work}/{level}"), names)
    cells.select(*cell, "shard").write.parquet(f"{work}/leaves")
    placed.join(spark.read.parquet(f"{work}/leaves"), cell).drop(*names).write.parquet(f"{work}/dealt")
    dealt = spark.read.parquet(f"{work}/dealt")
    part = ["shard", "slice"]
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
               .select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy(*part).orderBy(*rows.columns))
    return (dealt.withColumn("within", within).join(offsets, part)
            .withColumn("slot", F.col("before") + F.col("within") - 1).drop("slice", "within", "before"))


def sharded(spark: SparkSession, documents: DataFrame, shards: int | None = None,
            target_bytes: int = TARGET_BYTES) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Without a number of ``shards`` there are as many as ``target_bytes`` asks for."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source")
    if shards is None:
        shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    return kd_shards(spark, rows, {
        "at_source": category_place(F.col("source")), "at_lang": category_place(F.col("lang")),
        "at_size": number_place(F.col("size"))}, shards).drop("lang", "source")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return sharded(spark, documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
