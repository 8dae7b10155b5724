"""Ranking operators: exact top-k per group and global row numbering, both skew-safe.

A plain ``row_number()`` window over a group sends the whole group to one
task.  Here a group may be large (every insurer of a big sector, or every line
of a statement), so both operators split the work first:

* ``top_k`` keeps the best k rows of each (group, salt bucket), which is exact
  because the overall best k are among the per-bucket best k, then ranks the
  at most ``k * buckets`` survivors per group.
* ``number_rows`` range-partitions the data by the total order, counts rows
  per partition and group, turns those counts (a small table) into offsets
  and adds each row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.session import new_work_dir

SALT_BUCKETS = 64


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_col: str = "rank", salt_on: list[str] | None = None,
          buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k (no gaps) within each group by ``order`` (which must be total)."""
    if k <= 0:
        raise ValueError("k must be positive")
    salt_cols = salt_on or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_local_rank", F.row_number().over(local))
                 .where(F.col("_local_rank") <= k).drop("_local_rank", "_salt"))
    overall = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(overall).cast("int"))
            .where(F.col(rank_col) <= k))


def number_rows(spark: SparkSession, df: DataFrame, group: list[str], order: list[str],
                out: str = "row_no") -> DataFrame:
    """Adds ``out``: position from 1 of each row within its group in ``order``.

    ``order`` must make the order total.  The sorted, id-tagged rows are
    written to the shared work folder so that the ids used for the offsets and
    for the rows are the same ones."""
    work = new_work_dir(spark, "numbered")
    keys = [*group, *order]
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id()))
    tagged.write.parquet(work)
    tagged = spark.read.schema(tagged.schema).parquet(work)
    per_part = (tagged.groupBy("_part", *group)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id")))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group): as the rows are range-sorted by group
    # first, there are fewer than partitions + groups of them.  So they are
    # broadcast, and the numbered rows stay where they are.
    numbered = tagged.join(F.broadcast(offsets.select("_part", *group, "_offset", "_first_id")),
                           ["_part", *group])
    return numbered.withColumn(out, (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1)
                               .cast("long")).drop("_part", "_id", "_offset", "_first_id")
