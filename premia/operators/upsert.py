"""Current statement lines: each report keeps only its latest submission.

A report is (entity_id, statement, report_date).  An insurer may submit the
same report several times; the filing with the latest ``submitted_at`` wins,
and on equal times the larger ``filing_id``.  Every line of a losing filing is
dropped, even where the winner lacks that account.

The winner is chosen from one row per filing (map-side partial aggregation
keeps the shuffle to a few rows per report), then the lines are semi-joined to
the winning filing ids.  No step groups all lines of an insurer or a report
into one task, so an insurer that resubmits very often is not a hot spot.

A written current-lines table takes batches of landed lines (see
``premia.operators.batches``).  What it says depends only on the set of lines
added, not on batch split or order, and adding a batch again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.operators.batches import add_batch, fold, read_batches
from premia.operators.ingest import LINE_COLUMNS, clean_lines
from premia.sources.tables import STATEMENT_LINES_SCHEMA

REPORT_KEY = ["entity_id", "statement", "report_date"]
FILING_COLUMNS = ["filing_id", "entity_id", "sector", "statement", "report_date", "submitted_at"]


def winning_filings(lines: DataFrame) -> DataFrame:
    """One row per report: the filing id of its latest submission."""
    # One row per filing first: a plain maximum hash-aggregates, one of structs sorts.
    filings = lines.groupBy("filing_id", *REPORT_KEY).agg(F.max("submitted_at").alias("submitted_at"))
    latest = F.max(F.struct("submitted_at", "filing_id"))
    return (filings.groupBy(*REPORT_KEY)
            .agg(latest.getField("filing_id").alias("filing_id"))
            .select("filing_id"))


def latest_filings(lines: DataFrame) -> DataFrame:
    """One row per report: the insurer, and the filing id and sector of its latest submission.

    All lines of a filing have its insurer and sector."""
    filings = (lines.groupBy("filing_id", "sector", *REPORT_KEY)
               .agg(F.max("submitted_at").alias("submitted_at")))
    latest = F.max(F.struct("submitted_at", "filing_id", "sector")).alias("latest")
    return filings.groupBy(*REPORT_KEY).agg(latest).select("entity_id", "latest.filing_id", "latest.sector")


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of winning filings only, with the columns of the landed lines."""
    return lines.join(winning_filings(lines), "filing_id", "left_semi").select(*LINE_COLUMNS)


def current_filings(lines: DataFrame) -> DataFrame:
    """What the lines of each winning filing share, once per filing.

    The lines are read once and become filings before any shuffle; the winners are found
    among those.  A filing that wins one of its reports stays with all of them, as its lines do."""
    filings = lines.select(*FILING_COLUMNS).distinct()
    latest = F.max(F.struct("submitted_at", "filing_id")).over(Window.partitionBy(*REPORT_KEY))
    judged = filings.withColumn("wins", F.col("filing_id") == latest.getField("filing_id"))
    return (judged.withColumn("wins", F.max("wins").over(Window.partitionBy("filing_id")))
            .where("wins").select(*FILING_COLUMNS))


def landed_schema(spark: SparkSession) -> T.StructType:
    return clean_lines(spark.createDataFrame([], STATEMENT_LINES_SCHEMA)).select(*LINE_COLUMNS).schema


def _current_once(lines: DataFrame) -> DataFrame:
    """Current lines of rows that may repeat: a line seen twice is the same row both times."""
    return current_lines(lines).distinct()


def upsert_lines(spark: SparkSession, incoming: DataFrame, table: str,
                 batch: str | None = None) -> None:
    """Add landed lines to the current-lines table at ``table``.

    ``batch`` names them, so that a repeated call replaces what the first one
    wrote; without it they are a new batch."""
    add_batch(spark, incoming.select(*LINE_COLUMNS), table, batch or uuid.uuid4().hex)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The lines of each report's latest submission among all lines added so far."""
    return _current_once(read_batches(spark, table, landed_schema(spark)))


def fold_current_table(spark: SparkSession, table: str) -> None:
    """Leave superseded submissions behind, so that readers scan current lines only."""
    fold(spark, table, landed_schema(spark), _current_once)
