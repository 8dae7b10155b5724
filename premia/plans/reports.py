"""Report-level views: year-end snapshots, account lists, long and wide series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.accounts import (
    BALANCE, INCOME, MONTH_COLUMNS, NON_LIFE, PANEL_SECTORS, snake_name)
from premia.functions.dates import period
from premia.operators import series as ops
from premia.operators.ingest import LINE_COLUMNS
from premia.operators.ranking import number_rows, top_k
from premia.operators.series import END_YEAR, SERIES_KEYS, START_YEAR
from premia.plans import inputs
from premia.plans.panels import statement_series_of, wide_from_years

DEFAULT_SUBSET = ["Premium Income", "Total Claims and Benefits", "Total Assets"]


def year_end_reports(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                     end_year: int = END_YEAR) -> DataFrame:
    """Current December report lines of life and non-life insurers in the year range."""
    return ops.year_end_reports(inputs.current(spark, source_dir, start_year, end_year),
                                start_year, end_year)


def statement_series(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                     end_year: int = END_YEAR) -> DataFrame:
    """Monthly series of every canonical account per insurer and statement, long form."""
    return statement_series_of(spark, source_dir, start_year, end_year)


def december_conflicts(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                       end_year: int = END_YEAR) -> DataFrame:
    """Series-years whose December reports give one account more than once."""
    year_end = ops.year_end_reports(inputs.current(spark, source_dir, start_year, end_year),
                                start_year, end_year)
    accounts = ops.year_end_accounts(year_end, inputs.chart(spark, source_dir))
    return (accounts.where(F.col("lines") > 1)
            .select(*SERIES_KEYS, "statement", F.col("year").cast("int").alias("year"),
                    "account", F.col("lines").cast("long").alias("lines"), "report_dates"))


def missing_income_accounts(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                            end_year: int = END_YEAR) -> DataFrame:
    """Canonical income accounts absent from a series' December income report.

    ``every_year`` marks accounts the series lacks in every year that has a
    December income report; such series keep NULL amounts in the panels.

    One pass: each series-year's matched accounts are collected (at most the
    chart's size), the expected accounts not among them are exploded, and
    both year counts are windows on the series key, which the rows are
    already partitioned by."""
    chart = inputs.chart(spark, source_dir)
    current = inputs.current(spark, source_dir, start_year, end_year)
    income = (ops.year_end_reports(current, start_year, end_year)
              .where(F.col("statement") == INCOME))
    per_year = (ops.match_accounts(income, chart, how="left")
                .groupBy(*SERIES_KEYS, F.year("report_date").alias("year"))
                .agg(F.collect_set("canonical").alias("present")))
    expected = F.array(*[F.lit(a) for a in chart.canonical(INCOME)])
    series = Window.partitionBy(*SERIES_KEYS)
    counted = per_year.withColumn("n_years", F.count(F.lit(1)).over(series))
    missing = counted.select(
        *SERIES_KEYS, "year", "n_years",
        F.explode(F.array_except(expected, F.col("present"))).alias("account"))
    n_missing = F.count(F.lit(1)).over(Window.partitionBy(*SERIES_KEYS, "account"))
    return missing.select(*SERIES_KEYS, F.col("year").cast("int").alias("year"), "account",
                          (n_missing == F.col("n_years")).alias("every_year"))


def missing_year_end_reports(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                             end_year: int = END_YEAR) -> DataFrame:
    """Series, statement and year without a December report (twelve NULL months in the panels).

    One pass over the current filings: reports are counted per series,
    statement and year, each series' at most 2 x years entries are gathered
    into one row, and the full statement-by-year spine is exploded from it."""
    filings = inputs.filings(spark, source_dir, start_year, end_year).where(
        ops.in_years(F.col("report_date"), start_year, end_year)
        & F.col("sector").isin(list(PANEL_SECTORS)))
    per_year = (filings.groupBy(*SERIES_KEYS, "statement", F.year("report_date").alias("year"))
                .agg(F.count_distinct("report_date").alias("reports"),
                     F.max(F.month("report_date") == 12).alias("has_december")))
    per_series = per_year.groupBy(*SERIES_KEYS).agg(
        F.collect_list(F.struct("statement", "year", "reports", "has_december")).alias("seen"))
    spine = (per_series
             .select("*", F.explode(F.array(F.lit(BALANCE), F.lit(INCOME))).alias("statement"))
             .select("*", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year")))
    entry = F.try_element_at(F.filter("seen", lambda e: (e["statement"] == F.col("statement"))
                                      & (e["year"] == F.col("year"))), F.lit(1))
    found = spine.select(*SERIES_KEYS, "statement", "year", entry.alias("entry"))
    return (found.where(~F.coalesce(F.col("entry.has_december"), F.lit(False)))
            .select(*SERIES_KEYS, "statement", F.col("year").cast("int").alias("year"),
                    F.coalesce(F.col("entry.reports"), F.lit(0)).cast("long").alias("reports")))


def year_end_account_list(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                          end_year: int = END_YEAR) -> DataFrame:
    """Distinct labels in each sector's December reports per year, with first line and users."""
    year_end = ops.year_end_reports(inputs.current(spark, source_dir, start_year, end_year),
                                start_year, end_year)
    return (year_end.groupBy("sector", "statement", F.year("report_date").cast("int").alias("year"),
                             "account")
            .agg(F.min("line_no").cast("int").alias("first_line"),
                 F.countDistinct("entity_id").alias("insurers")))


def first_n_accounts(spark: SparkSession, source_dir: str, n: int = 10,
                     start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """The first n labels of each sector's year-end reports in statement order (0 = all)."""
    labels = year_end_account_list(spark, source_dir, start_year, end_year)
    group = ["sector", "statement", "year"]
    order = [F.col("first_line").asc(), F.col("account").asc()]
    if n == 0:
        numbered = number_rows(spark, labels, group, ["first_line", "account"], out="rank")
        return numbered.withColumn("rank", F.col("rank").cast("int"))
    return top_k(labels, group, order, n, salt_on=["account"])


def harmonized_income_lines(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                            end_year: int = END_YEAR) -> DataFrame:
    """Non-life year-end income lines with the canonical name of their own label.

    Each label maps once, by exact match, to an income chart row for all
    sectors or for non-life; renames never chain.  ``account_name`` is NULL
    for a label the chart does not know."""
    chart = inputs.chart(spark, source_dir)
    current = inputs.current(spark, source_dir, start_year, end_year)
    lines = (ops.year_end_reports(current, start_year, end_year)
             .where((F.col("sector") == NON_LIFE) & (F.col("statement") == INCOME)))
    names = (chart.table
             .where((F.col("statement") == INCOME)
                    & (F.col("sector").isNull() | (F.col("sector") == NON_LIFE)))
             .select(F.col("label"), F.col("account").alias("account_name")))
    return (lines.join(names, lines["account"] == names["label"], "left")
            .select("filing_id", "line_no", "entity_id", "report_date", "account",
                    "account_name", *MONTH_COLUMNS))


def monthly_long_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines unpivoted to one row per line and calendar month, empty months kept."""
    ids = ["filing_id", "line_no", "entity_id", "sector", "statement", "report_date", "account"]
    long = ops.unpivot_months(inputs.current(spark, source_dir), ids)
    return long.select("filing_id", "line_no", F.col("month").cast("int").alias("month"),
                       "entity_id", "sector", "statement", "report_date", "account",
                       period(F.year("report_date"), F.col("month")).alias("Periode"), "value")


def ordered_statement_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines of each sector and statement numbered in report-date order."""
    current = inputs.current(spark, source_dir)
    numbered = number_rows(spark, current, ["sector", "statement"],
                           ["report_date", "entity_id", "filing_id", "line_no"])
    return numbered.select(*LINE_COLUMNS, "row_no")


def account_subset_series(spark: SparkSession, source_dir: str,
                          accounts: list[str] | None = None) -> DataFrame:
    """Monthly insurer series of the chosen canonical accounts only (exact names)."""
    names = DEFAULT_SUBSET if accounts is None else list(accounts)
    if not names:
        return statement_series_of(spark, source_dir).where(F.lit(False))
    return statement_series_of(spark, source_dir, accounts=names)


def balance_series_wide(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                        end_year: int = END_YEAR) -> DataFrame:
    """Balance-sheet series per insurer: one row per month, one column per balance account."""
    chart = inputs.chart(spark, source_dir)
    accounts = chart.canonical(BALANCE)
    current, series = inputs.current_with_series(spark, source_dir, start_year, end_year)
    years = (ops.series_years(current, chart, start_year, end_year, series=series)
             .where(F.col("statement") == BALANCE))
    wide = wide_from_years(years, SERIES_KEYS, accounts)
    return wide.select(*SERIES_KEYS, "Periode", *[snake_name(a) for a in accounts])


def other_balance_series(spark: SparkSession, source_dir: str, start_year: int = START_YEAR,
                         end_year: int = END_YEAR) -> DataFrame:
    """Monthly insurer series of the filed balance accounts that the chart does not know.

    An account has every month of the year range, NULL where it was not filed.  A
    year in which any balance label of the insurer has more than one line is NULL."""
    current = inputs.current(spark, source_dir, start_year, end_year)
    filed = (ops.year_end_reports(current, start_year, end_year)
             .where(F.col("statement") == BALANCE)
             .groupBy(*SERIES_KEYS, F.year("report_date").alias("year"), "account")
             .agg(F.count(F.lit(1)).alias("lines"), F.max(F.array(*MONTH_COLUMNS)).alias("months")))
    one_year = Window.partitionBy(*SERIES_KEYS, "year")
    usable = filed.withColumn("months", F.when(F.max("lines").over(one_year) == 1, F.col("months")))
    known = inputs.chart(spark, source_dir).table.where(F.col("statement") == BALANCE).select(
        "label", F.col("sector").alias("label_sector"))
    others = usable.join(known, (F.col("account") == F.col("label"))
                         & (F.col("label_sector").isNull()
                            | (F.col("label_sector") == F.col("sector"))), "left_anti")
    # At most one entry per year, so an account's years fit in one row.
    by_year = F.map_from_entries(F.collect_list(F.struct("year", "months")))
    years = (others.groupBy(*SERIES_KEYS, "account").agg(by_year.alias("by_year"))
             .select("*", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"))
             .withColumn("months", F.try_element_at("by_year", F.col("year"))))
    return ops.explode_months(years, [*SERIES_KEYS, "account"])
