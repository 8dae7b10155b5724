"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.session import new_work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of ``links`` (a, b).

    Each round takes the least label among a node's neighbours and then that
    label's own label, so far ends come closer by leaps.  Rounds are written to
    the run's work folder and end when no label changes."""
    work = new_work_dir(spark, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{work}/links")
    both = spark.read.parquet(f"{work}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node"))
                                                        .alias("component"))
    labels.write.parquet(f"{work}/0")
    round_number = 0
    while True:
        labels = spark.read.parquet(f"{work}/{round_number}")
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        leap = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        round_number += 1
        (labels.join(near, "node").join(leap, "near")
         .select("node", F.least("component", "near", "far").alias("component"),
                 (F.least("near", "far") < F.col("component")).alias("changed"))
         .write.parquet(f"{work}/{round_number}"))
        done = spark.read.parquet(f"{work}/{round_number}")
        if done.where("changed").isEmpty():
            return done.select("node", "component")
