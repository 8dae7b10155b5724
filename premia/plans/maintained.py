"""Panels and trends that follow the filings instead of being rebuilt.

A maintained table has three parts, bucketed by insurer: the current lines of year-end reports
with one row for each current filing of another month, the monthly panel made from them, and
the trend rows sent to subscribers.  New lines are
compared with the current ones of their own insurers.  Only where a line is new and counts
(it belongs to its report's latest submission) is the bucket's panel computed again; an
older submission, a repeated row or a repeated batch changes nothing and writes nothing.

A new panel bucket is compared with the one before it, and the months whose trends
differ are sent, later years included.  The newest row sent for a series and month holds.

What a table says depends only on the set of lines added, not on batch split or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premia.functions.accounts import AccountChart
from premia.functions.indicators import delta_column, growth_column, roll_column
from premia.operators import buckets
from premia.operators.ingest import LINE_COLUMNS
from premia.operators.series import SERIES_KEYS
from premia.operators.upsert import FILING_COLUMNS, landed_schema, winning_filings
from premia.plans.panels import insurer_panel
from premia.session import new_work_dir

LINES, PANEL, SENT = "lines", "panel", "sent"
MONTH_KEYS = [*SERIES_KEYS, "Periode"]


def trend_columns(chart: AccountChart) -> list[str]:
    return [c for a in chart.tracked() for c in (delta_column(a), roll_column(a), growth_column(a))]


def panel_lines(lines: DataFrame) -> DataFrame:
    """What a panel can show of ``lines``: year-end lines, and that other reports were filed.

    The amounts of a panel are those of December reports.  Of the others it matters only
    which series filed them, so their lines become one row for each filing."""
    year_end = F.month("report_date") == 12
    return lines.select(*[F.col(c) if c in FILING_COLUMNS else F.when(year_end, F.col(c)).alias(c)
                          for c in LINE_COLUMNS]).distinct()


def changed_lines(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Current lines of both together; ``is_new`` marks those that ``known`` lacks.

    Lines only go when newer ones take their report over, so without a new line
    nothing has changed."""
    both = known.withColumn("is_new", F.lit(False)).unionByName(incoming.withColumn("is_new", F.lit(True)))
    # The join's shuffle by filing also brings together the copies of a line.
    return (both.join(winning_filings(both), "filing_id", "left_semi")
            .groupBy(*LINE_COLUMNS).agg(F.min("is_new").alias("is_new")))


def differing_months(before: DataFrame, after: DataFrame, trends: list[str]) -> DataFrame:
    """Months whose trends are not what they were; ``gone`` where the series has ended."""
    old = before.select(*MONTH_KEYS, F.struct(*trends).alias("old"))
    new = after.select(*MONTH_KEYS, F.struct(*trends).alias("new"))
    return (old.join(new, MONTH_KEYS, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*MONTH_KEYS, "new.*", F.col("new").isNull().alias("gone")))


def add_filings(spark: SparkSession, incoming: DataFrame, chart: AccountChart, table: str,
                bucket_count: int = buckets.BUCKETS) -> list[int]:
    """Add landed lines, which may repeat, to the maintained ``table``; gives the buckets written anew.

    The number of buckets must be the same in every call for one table."""
    bucket = buckets.bucket_of(F.col("entity_id"), bucket_count)
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    known = buckets.read_part(spark, table, LINES, landed_schema(spark), touched)
    work = new_work_dir(spark, "maintained")
    changed_lines(known, panel_lines(incoming)).withColumn("bucket", bucket).write.parquet(work)
    after = spark.read.parquet(work)
    changed = [r[0] for r in after.where("is_new").select("bucket").distinct().collect()]
    if not changed:
        return []
    version = buckets.next_version(spark, table)
    lines = after.where(F.col("bucket").isin(changed)).drop("is_new")
    buckets.write_part(lines, table, version, LINES)
    panel = insurer_panel(lines.drop("bucket"), chart)
    buckets.write_part(panel.withColumn("bucket", bucket), table, version, PANEL)
    written = spark.read.schema(T.StructType([*panel.schema, T.StructField("bucket", T.IntegerType())])).parquet(
        f"{table}/{version}/{PANEL}")
    before = buckets.read_part(spark, table, PANEL, panel.schema, changed)
    (differing_months(before, written, trend_columns(chart)).withColumn("version", F.lit(version))
     .write.parquet(f"{table}/{version}/{SENT}"))
    buckets.complete(spark, table, version, changed)
    return sorted(changed)


def read_panel(spark: SparkSession, table: str, chart: AccountChart) -> DataFrame:
    """The panel of all lines added so far."""
    nothing = insurer_panel(spark.createDataFrame([], landed_schema(spark)), chart)
    return buckets.read_part(spark, table, PANEL, nothing.schema)


def sent_trends(spark: SparkSession, table: str, chart: AccountChart) -> DataFrame:
    """Every trend row sent so far, with its ``version``; a higher one replaces a lower."""
    fields = [("sector", "string"), ("entity_id", "bigint"), ("Periode", "date"),
              *[(name, "double") for name in trend_columns(chart)], ("gone", "boolean"), ("version", "string")]
    schema = ", ".join(f"{name} {kind}" for name, kind in fields)
    paths = [f"{table}/{version}/{SENT}" for version in buckets.complete_versions(spark, table)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest_trends(spark: SparkSession, table: str, chart: AccountChart) -> DataFrame:
    """What a subscriber knows who has kept the newest row of each series and month."""
    trends = trend_columns(chart)
    newest = F.max_by(F.struct("gone", *trends), "version").alias("newest")
    return (sent_trends(spark, table, chart).groupBy(*MONTH_KEYS).agg(newest).where("not newest.gone")
            .select(*MONTH_KEYS, *[f"newest.{name}" for name in trends]))
