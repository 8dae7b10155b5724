"""Steps of a job whose results are written before the next one begins."""

from __future__ import annotations

from pyspark.sql import DataFrame

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a table at ``path``, where nothing is yet.

    What the step shuffled is deleted at its end, not when the driver happens to collect
    garbage, so a job needs disk for its largest step and not for all of them."""
    spark = rows.sparkSession
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.parquet(path)
