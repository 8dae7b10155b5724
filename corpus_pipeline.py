"""Documents to token ids in five stages, each over all that the one before kept.

Quality rules, exact deduplication, near-duplicate removal, source mixing and
encoding.  A stage takes (spark, docs, sf_dir) and returns a DataFrame; all but
the last return the columns of ``documents``.  ``run`` writes each result as
Parquet to the run's work folder and gives it to the next stage.

An empty table stays empty.  Rows that repeat, and those without a doc_id, are documents
of their own until a stage finds them alike.  Further columns of the table stay with
their rows up to the encoding.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm import bpe, exact_dedup, jaccard_join, mixing, quality
from premia.session import new_work_dir
from premia.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


#: Ids from here on are given to rows that have none of their own.
FIRST_GIVEN_ID = 2**62


def with_own_ids(stage: Stage) -> Stage:
    """``stage`` where documents without a doc_id, or with one that others have too, are
    given one for its duration, so that each goes by its own verdict."""
    @wraps(stage)
    def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        shared = (docs.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
                  .where("n > 1 or id is null"))
        if shared.isEmpty():
            return stage(spark, docs, sf_dir)
        path = new_work_dir(spark, "own-ids")
        rows = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
        own_id = F.when(F.col("n").isNull(), F.col("document.doc_id")).otherwise(F.col("row") + FIRST_GIVEN_ID)
        (rows.join(shared, F.col("document.doc_id").eqNullSafe(F.col("id")), "left")
         .select(own_id.cast("long").alias("doc_id"), "document.text", "document.lang", "document.source",
                 "document").write.parquet(path))
        return stage(spark, spark.read.parquet(path), sf_dir).select("document.*")
    return identified


@with_own_ids
def pass_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    kept = quality.quality_verdicts(spark, docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.deduplicated(spark, docs).where("kept").select("document.*")


@with_own_ids
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest doc_id of each group of documents linked by shared shingles."""
    groups = jaccard_join.similar_groups(spark, docs)
    kept = groups.where("component_id = doc_id or component_id is null").select("doc_id")
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi").select(*docs.columns)


@with_own_ids
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out to meet the sources' targets."""
    return mixing.training_order(docs, mixing.mix(spark, docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and the text they decode to, for every document in the mix."""
    return bpe.encoded(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("quality rules", pass_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents under ``sf_dir``."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
