"""Shared inputs of the jobs, each built from the source tables in ``source_dir``.

Every job starts from the raw tables and composes lazily; Catalyst sees the
whole plan, prunes columns down to the scan and plans the shuffles once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.accounts import AccountChart
from premia.operators.ingest import LINE_COLUMNS, clean_lines, usable_lines
from premia.operators.series import with_amounts_of
from premia.operators.upsert import (
    current_filings, current_lines, latest_filings, winning_filings)
from premia.sources.tables import read_account_chart, read_insurers, read_statement_lines


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_statement_lines(spark, source_dir)


def landed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines, superseded submissions included."""
    return clean_lines(read_statement_lines(spark, source_dir))


def raw_lines_in_years(spark: SparkSession, source_dir: str, start_year: int,
                       end_year: int) -> DataFrame:
    """Raw lines whose filed report date text lies in the year range.

    A usable filed date starts with its ``yyyy-MM-dd`` form, so a date in
    the range means text between ``start-01-01`` and ``end+1-01-01`` in
    string order.  The test is on the stored column, so Parquet skips row
    groups outside the range; the exact test on the parsed date stays
    downstream.  Every filing of a report has the same parsed date and so
    passes or fails together, which keeps the choice of each report's
    latest submission unchanged."""
    return read_statement_lines(spark, source_dir).where(
        (F.col("report_date") >= F.lit(f"{start_year:04d}-01-01"))
        & (F.col("report_date") < F.lit(f"{end_year + 1:04d}-01-01")))


def _usable(spark: SparkSession, source_dir: str, start_year: int | None, end_year: int | None,
            received_before: str | None) -> DataFrame:
    if start_year is None or end_year is None:
        raw = read_statement_lines(spark, source_dir)
    else:
        raw = raw_lines_in_years(spark, source_dir, start_year, end_year)
    if received_before is not None:
        raw = raw.where(F.col("submitted_at") < F.lit(f"{received_before}Z").cast("timestamp"))
    return usable_lines(raw)


def current(spark: SparkSession, source_dir: str, start_year: int | None = None,
            end_year: int | None = None, received_before: str | None = None,
            amounts_of: list[str] | None = None) -> DataFrame:
    """Cleaned lines of each report's latest submission, for reports dated in
    the year range when one is given (all reports otherwise).

    ``received_before``, a UTC time, gives them as they stood then.  With ``amounts_of``
    only lines of those canonical accounts have amounts."""
    usable = _usable(spark, source_dir, start_year, end_year, received_before)
    if amounts_of is not None:
        lines = with_amounts_of(usable, chart(spark, source_dir), amounts_of)
        return lines.join(winning_filings(usable), "filing_id", "left_semi").select(*LINE_COLUMNS).distinct()
    # Copies are dropped after the join, whose shuffle by filing already brings them together.
    return current_lines(usable).distinct()


def current_with_series(spark: SparkSession, source_dir: str, start_year: int, end_year: int,
                        received_before: str | None = None,
                        amounts_of: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The lines of ``current``, and the sector and entity_id of every report they are from.

    Both come from one list of latest submissions, so that no line is shuffled to find out
    which insurers filed."""
    usable = _usable(spark, source_dir, start_year, end_year, received_before)
    latest = latest_filings(usable)
    lines = usable if amounts_of is None else with_amounts_of(usable, chart(spark, source_dir), amounts_of)
    current = lines.join(latest.select("filing_id"), "filing_id", "left_semi").select(*LINE_COLUMNS)
    return current.distinct(), latest.select("sector", "entity_id")


def current_parts(spark: SparkSession, source_dir: str,
                  narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``narrow`` keeps of the current lines, repeated rows included.

    ``narrow`` drops rows and columns, all but ``filing_id``, before any line is shuffled.
    All lines count in finding each report's latest submission."""
    usable = usable_lines(read_statement_lines(spark, source_dir))
    return narrow(usable).join(winning_filings(usable), "filing_id", "left_semi")


def filings(spark: SparkSession, source_dir: str, start_year: int | None = None,
            end_year: int | None = None, received_before: str | None = None) -> DataFrame:
    """The filings that ``current`` has lines of, one row each."""
    return current_filings(_usable(spark, source_dir, start_year, end_year, received_before))


def chart(spark: SparkSession, source_dir: str) -> AccountChart:
    return read_account_chart(spark, source_dir)


def insurers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_insurers(spark, source_dir)
