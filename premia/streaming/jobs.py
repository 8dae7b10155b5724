"""Streaming ingest of landed statement lines.

New line files are read as a stream with the declared raw schema.  Each
micro-batch is added to written tables as a batch of its own, and what the
tables say depends only on the set of rows added.  So after all input they equal
the batch results whatever the batch split, arrival order or restarts:

* the current-lines table (by report, latest submission wins);
* the quarantine of lines with unusable report dates (one row per line);
* the received line keys, from which daily submissions are counted, so that a
  replayed or late row never counts twice and still lands in its own day.

Progress is checkpointed by Structured Streaming; a batch that is replayed
after a stop replaces its own folder and touches nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from premia.functions.accounts import AccountChart
from premia.functions.dates import utc_date
from premia.operators.batches import add_batch, read_batches
from premia.operators.ingest import LINE_KEY, REJECTED_COLUMNS, clean_lines, rejected_lines, usable_lines
from premia.operators.upsert import read_current_table, upsert_lines
from premia.plans import inputs
from premia.plans.maintained import add_filings, newest_trends, read_panel
from premia.session import new_work_dir
from premia.sources.tables import STATEMENT_LINES, STATEMENT_LINES_SCHEMA, table_path

RECEIVED_KEYS = ["day", "sector", "statement", "filing_id", "line_no"]
COUNT_COLUMNS = ["day", "sector", "statement", "filings", "lines"]


def landed_line_files(source_dir: str) -> str:
    """File pattern of the landed line files: the statement_lines table, whether
    it is one Parquet file or a folder that new files are added to.

    A stream reads a single file only through a pattern; this one matches the
    table's own name and no other."""
    path = table_path(source_dir, STATEMENT_LINES)
    return f"{path[:-1]}[{path[-1]}]"


def read_line_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw statement lines landing under ``path`` (a folder or a file pattern), as a stream."""
    reader = spark.readStream.schema(STATEMENT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name that only this batch of this stream has: batch ids start again from
    zero with every new checkpoint, the id in the checkpoint is the stream's own."""
    return f"{spark.read.json(f'{checkpoint}/metadata').first()['id']}-{batch_id}"


def _quarantine_schema(spark: SparkSession) -> StructType:
    none = spark.createDataFrame([], STATEMENT_LINES_SCHEMA)
    return rejected_lines(none).select(*REJECTED_COLUMNS).schema


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines added so far, once per (filing_id, line_no)."""
    return read_batches(spark, table, _quarantine_schema(spark)).dropDuplicates(LINE_KEY)


def received_keys(lines: DataFrame) -> DataFrame:
    """The UTC day of submission and the key of every raw line."""
    return lines.select(utc_date(F.col("submitted_at")).alias("day"), "sector", "statement",
                        "filing_id", "line_no").distinct()


def read_submission_counts(spark: SparkSession, keys_table: str) -> DataFrame:
    """Filings and lines received per day, sector and statement."""
    schema = received_keys(spark.createDataFrame([], STATEMENT_LINES_SCHEMA)).schema
    per_filing = (read_batches(spark, keys_table, schema).distinct()
                  .groupBy("day", "sector", "statement", "filing_id")
                  .agg(F.count(F.lit(1)).alias("lines")))
    return (per_filing.groupBy("day", "sector", "statement")
            .agg(F.count("filing_id").alias("filings"), F.sum("lines").alias("lines"))
            .select(*COUNT_COLUMNS))


def _start(spark: SparkSession, source: str, checkpoint: str, max_files_per_trigger: int | None,
           apply: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Give ``apply`` each micro-batch of the line files available now, with its name."""
    return (read_line_stream(spark, source, max_files_per_trigger).writeStream
            .foreachBatch(lambda batch, batch_id: apply(
                batch, _batch_name(spark, checkpoint, batch_id)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_filing_stream(spark: SparkSession, source: str, current_table: str,
                        quarantine_table: str | None, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add every line file available under ``source`` to the current-lines table
    and, if one is named, the quarantine."""
    def apply(batch: DataFrame, name: str) -> None:
        upsert_lines(spark, clean_lines(batch), current_table, name)
        if quarantine_table:
            add_batch(spark, rejected_lines(batch).select(*REJECTED_COLUMNS), quarantine_table, name)

    return _start(spark, source, checkpoint, max_files_per_trigger, apply)


def start_quarantine_stream(spark: SparkSession, source: str, quarantine_table: str,
                            checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the rejected lines of every line file available under ``source`` to the quarantine."""
    return _start(spark, source, checkpoint, max_files_per_trigger, lambda batch, name: add_batch(
        spark, rejected_lines(batch).select(*REJECTED_COLUMNS), quarantine_table, name))


def start_count_stream(spark: SparkSession, source: str, keys_table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record the line keys of every line file available under ``source``."""
    return _start(spark, source, checkpoint, max_files_per_trigger, lambda batch, name: add_batch(
        spark, received_keys(batch), keys_table, name))


def start_panel_stream(spark: SparkSession, source: str, chart: AccountChart, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the maintained panel and trends at ``table`` current with the line files under ``source``.

    A batch that is applied again finds its lines there and changes nothing."""
    return _start(spark, source, checkpoint, max_files_per_trigger,
                  lambda batch, name: add_filings(spark, usable_lines(batch), chart, table))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_filing_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-lines table after streaming every landed line of ``source_dir``."""
    work = new_work_dir(spark, "filing-stream")
    current = os.path.join(work, "current")
    _run(start_filing_stream(spark, landed_line_files(source_dir), current,
                             os.path.join(work, "quarantine"), os.path.join(work, "checkpoint")))
    return read_current_table(spark, current)


def streaming_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table after streaming every landed line of ``source_dir``."""
    work = new_work_dir(spark, "quarantine-stream")
    table = os.path.join(work, "quarantine")
    _run(start_quarantine_stream(spark, landed_line_files(source_dir), table,
                                 os.path.join(work, "checkpoint")))
    return read_quarantine(spark, table)


def streaming_submission_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily received filings and lines per sector and statement, from the line stream."""
    work = new_work_dir(spark, "count-stream")
    keys = os.path.join(work, "keys")
    _run(start_count_stream(spark, landed_line_files(source_dir), keys,
                            os.path.join(work, "checkpoint")))
    return read_submission_counts(spark, keys)


def _followed(spark: SparkSession, source_dir: str) -> tuple[str, AccountChart]:
    """A maintained table that has followed every landed line of ``source_dir``."""
    work, chart = new_work_dir(spark, "panel-stream"), inputs.chart(spark, source_dir)
    table = os.path.join(work, "table")
    _run(start_panel_stream(spark, landed_line_files(source_dir), chart, table, os.path.join(work, "checkpoint")))
    return table, chart


def maintained_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-insurer panel, kept current bucket by bucket while filings stream in."""
    return read_panel(spark, *_followed(spark, source_dir))


def live_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every insurer's trends as last sent while filings stream in."""
    return newest_trends(spark, *_followed(spark, source_dir))
