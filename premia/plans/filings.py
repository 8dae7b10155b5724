"""Filing and registry views: inventory, delays, resubmissions, coverage and data quality.

Most of these reduce lines to one row per filing first (a hash aggregation
with map-side combine), so later grouping works on filings, not lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.accounts import BALANCE, INCOME, MONTH_COLUMNS
from premia.functions.dates import period, utc_date
from premia.functions.labels import is_filler, plain_form, trim_label
from premia.operators import series as ops
from premia.operators.ranking import SALT_BUCKETS
from premia.operators.upsert import FILING_COLUMNS, REPORT_KEY
from premia.plans import inputs
from premia.sources.tables import read_insurer_status, read_statement_lines


def filings_of(lines: DataFrame) -> DataFrame:
    """One row per filing (all its lines share these columns)."""
    return lines.select(*FILING_COLUMNS).distinct()


def source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per statement and sector: filings, lines, insurers, report period and last submission."""
    landed = inputs.landed_lines(spark, source_dir)
    lines = landed.groupBy("statement", "sector").agg(F.count(F.lit(1)).alias("lines"))
    filings = (filings_of(landed).groupBy("statement", "sector")
               .agg(F.count(F.lit(1)).alias("filings"),
                    F.countDistinct("entity_id").alias("insurers"),
                    F.min("report_date").alias("first_report"),
                    F.max("report_date").alias("last_report"),
                    F.max("submitted_at").alias("last_submitted")))
    return filings.join(lines, ["statement", "sector"]).select(
        "statement", "sector", "filings", "lines", "insurers", "first_report", "last_report",
        "last_submitted")


def filing_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report: number of submissions, first and last submission and days to the first."""
    filings = filings_of(inputs.landed_lines(spark, source_dir))
    per_report = (filings.groupBy(*REPORT_KEY)
                  .agg(F.count(F.lit(1)).alias("submissions"),
                       F.min("submitted_at").alias("first_submitted"),
                       F.max("submitted_at").alias("last_submitted")))
    return per_report.select(
        *REPORT_KEY, "submissions", "first_submitted", "last_submitted",
        F.datediff(utc_date(F.col("first_submitted")), F.col("report_date")).cast("int")
        .alias("delay_days"))


def resubmission_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells where a superseded submission differs from the one that replaced it.

    Each losing filing is compared with its report's winner only, account by
    account (a label repeated in a filing counts by its smallest line) and
    month by month; an account missing on one side has NULL cells there.

    The lines are reduced once to one row per filing and once to one row per
    filing and account.  Each (loser, winner) pair tags the loser's cells
    ``old`` and the winner's ``new``, and one aggregation on (pair, account)
    puts the two side by side, so the line table is read twice in all."""
    landed = inputs.landed_lines(spark, source_dir)
    filings = landed.select("filing_id", *REPORT_KEY, "submitted_at").distinct()
    latest = F.max(F.struct("submitted_at", "filing_id")).getField("filing_id")
    winners = filings.groupBy(*REPORT_KEY).agg(latest.alias("winning_filing_id"))
    pairs = (filings.join(winners, REPORT_KEY)
             .where(F.col("filing_id") != F.col("winning_filing_id"))
             .select(F.col("filing_id").alias("pair"), "winning_filing_id", *REPORT_KEY))
    sides = pairs.select("*", F.inline(F.array(
        F.struct(F.col("pair").alias("cell_filing"), F.lit(True).alias("is_old")),
        F.struct(F.col("winning_filing_id").alias("cell_filing"), F.lit(False).alias("is_old")))))
    cells = (landed.groupBy("filing_id", "account")
             .agg(F.min_by(F.array(*MONTH_COLUMNS), F.col("line_no")).alias("months")))
    tagged = cells.join(sides, cells["filing_id"] == sides["cell_filing"])
    compared = (tagged.groupBy("pair", "winning_filing_id", *REPORT_KEY, "account")
                .agg(F.max(F.when(F.col("is_old"), F.col("months"))).alias("old_months"),
                     F.max(F.when(~F.col("is_old"), F.col("months"))).alias("new_months")))
    by_month = compared.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (by_month.select(
        F.col("pair").alias("filing_id"), "winning_filing_id", "entity_id", "statement",
        "report_date", "account", F.col("month").cast("int").alias("month"),
        F.element_at("old_months", F.col("month")).alias("old_value"),
        F.element_at("new_months", F.col("month")).alias("new_value"))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def filing_coverage(spark: SparkSession, source_dir: str, start_year: int = 2018,
                    end_year: int = 2023) -> DataFrame:
    """Per insurer, sector, statement and year: reports, months covered, year-end report present."""
    current = inputs.filings(spark, source_dir, start_year, end_year).where(
        ops.in_years(F.col("report_date"), start_year, end_year))
    reports = current.select("entity_id", "sector", "statement", "report_date").distinct()
    return (reports.groupBy("entity_id", "sector", "statement",
                            F.year("report_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.countDistinct(F.month("report_date")).alias("months"),
                 F.max(F.month("report_date") == 12).alias("has_december")))


def unregistered_filers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurers that file statements but are missing from the registry."""
    filings = filings_of(inputs.landed_lines(spark, source_dir))
    registry = inputs.insurers(spark, source_dir).select("entity_id")
    return (filings.join(registry, "entity_id", "left_anti")
            .groupBy("entity_id")
            .agg(F.array_sort(F.collect_set("sector")).alias("sectors"),
                 F.count(F.lit(1)).alias("filings"),
                 F.min("report_date").alias("first_report"),
                 F.max("report_date").alias("last_report")))


def sector_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered insurers whose current filings use a sector other than the registered one."""
    filings = filings_of(inputs.filings(spark, source_dir))
    registry = inputs.insurers(spark, source_dir).select(
        "entity_id", F.col("sector").alias("registered_sector"))
    return (filings.join(registry, "entity_id")
            .where(F.col("sector") != F.col("registered_sector"))
            .groupBy("entity_id", "registered_sector", F.col("sector").alias("filed_sector"))
            .agg(F.count(F.lit(1)).alias("filings"))
            .select("entity_id", "registered_sector", "filed_sector", "filings"))


def unknown_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filed labels that match no chart label for their sector and statement, with their spread."""
    chart = inputs.chart(spark, source_dir)
    landed = inputs.landed_lines(spark, source_dir)
    # A left match keeps each unmatched line once, with no account: one pass.
    unknown = (ops.match_accounts(landed, chart, how="left")
               .where(F.col("canonical").isNull()))
    return (unknown.groupBy("sector", "statement", "account")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("filing_id").alias("filings"),
                 F.countDistinct("entity_id").alias("insurers")))


def label_suggestions(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """The nearest chart label for filed labels that miss the chart by little.

    Plain forms are compared by edit distance, with the labels of all sectors; of
    equally near ones the smaller label_id is suggested.  Each statement's chart
    labels come as one array, repeated for each salt, so filed labels never
    multiply and no statement's labels gather in one task."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    chart = (inputs.chart(spark, source_dir).table
             .groupBy("statement")
             .agg(F.collect_list(F.struct("label_id", "label", F.col("account").alias("suggested_account"),
                                          plain_form(F.col("label")).alias("plain"))).alias("labels"))
             .select("statement", "labels", salts.alias("salt")))
    filed = unknown_labels(spark, source_dir).select(
        "sector", "statement", "account", "lines", plain_form(F.col("account")).alias("plain"),
        F.pmod(F.xxhash64("sector", "account"), F.lit(SALT_BUCKETS)).cast("int").alias("salt"))
    # Beyond the threshold the distance is -1.
    near = F.filter(F.transform("labels", lambda c: F.struct(
        F.levenshtein(F.col("plain"), c.plain, max_distance).alias("distance"),
        c.label_id.alias("label_id"), c.label.alias("label"),
        c.suggested_account.alias("suggested_account"))), lambda c: c.distance >= 0)
    return (filed.join(chart, ["statement", "salt"])
            .select("sector", "statement", "account", "lines", F.array_min(near).alias("best"))
            .where(F.col("best").isNotNull())
            .select("sector", "statement", "account", "lines", "best.label", "best.suggested_account",
                    "best.distance"))


def repeated_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filings with rows loaded more than once: distinct rows, most copies, surplus rows."""
    raw = read_statement_lines(spark, source_dir)
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (counted.groupBy("filing_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("_copies").alias("copies"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("extra_rows"))
            .where(F.col("copies") > 1))


def insurer_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry with each insurer's current reporting history."""
    reports = (inputs.filings(spark, source_dir)
               .select("entity_id", "statement", "report_date").distinct()
               .groupBy("entity_id")
               .agg(F.count(F.lit(1)).alias("reports"), F.min("report_date").alias("first_report"),
                    F.max("report_date").alias("last_report")))
    registry = inputs.insurers(spark, source_dir)
    return (registry.join(reports, "entity_id", "left")
            .select("entity_id", trim_label(F.col("entity_name")).alias("entity_name"), "sector",
                    "group_id", "status",
                    F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"),
                    "first_report", "last_report"))


def silent_insurers(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Active insurers with no current report dated in ``year``."""
    per_insurer = (inputs.filings(spark, source_dir).groupBy("entity_id")
                   .agg(F.max("report_date").alias("last_report"),
                        F.max(ops.in_years(F.col("report_date"), year, year)).alias("in_year")))
    active = inputs.insurers(spark, source_dir).where(F.col("status") == "active")
    return (active.join(per_insurer, "entity_id", "left")
            .where(~F.coalesce(F.col("in_year"), F.lit(False)))
            .select("entity_id", trim_label(F.col("entity_name")).alias("entity_name"),
                    "sector", "last_report"))


def label_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw label spelling: its trimmed form, filler flag, chart match, rows and filings."""
    labels = inputs.chart(spark, source_dir).table.select("label").distinct()
    raw = read_statement_lines(spark, source_dir)
    per_label = (raw.groupBy("Account")
                 .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("filing_id").alias("filings")))
    trimmed = trim_label(F.col("Account"))
    return per_label.join(labels, trimmed == F.col("label"), "left").select(
        "Account", trimmed.alias("trimmed"), is_filler(trimmed).alias("filler"),
        F.col("label").isNotNull().alias("in_chart"), "rows", "filings")


def restated_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month amounts that different current reports of the same year give differently.

    A line becomes months only after the last shuffle, and only those months for which the
    year's reports give more than one amount."""
    chart = inputs.chart(spark, source_dir)
    lines = inputs.current_parts(spark, source_dir, lambda usable: ops.match_accounts(usable, chart).select(
        "filing_id", "entity_id", "statement", F.col("canonical").alias("account"),
        F.year("report_date").alias("year"), "report_date", *MONTH_COLUMNS))
    account_year = ["entity_id", "statement", "account", "year"]
    reports = Window.partitionBy(*account_year)
    differing = F.array(*[
        F.when(F.min(m).over(reports) != F.max(m).over(reports),
               F.struct(F.lit(i + 1).alias("month"), F.col(m).alias("value")))
        for i, m in enumerate(MONTH_COLUMNS)])
    long = (lines.withColumn("differing", differing)
            .select(*account_year, "report_date",
                    F.inline(F.filter("differing", lambda cell: cell["value"].isNotNull()))))
    group = [*account_year, "month"]
    per_report = (long.groupBy(*group, "report_date")
                  .agg(F.min("value").alias("value"), F.max("value").alias("_max")))
    return (per_report.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.max(F.col("value") != F.col("_max")).alias("_ambiguous"),
                 F.min_by("value", "report_date").alias("first_value"),
                 F.max_by("value", "report_date").alias("last_value"))
            .where(~F.col("_ambiguous") & (F.col("distinct_values") >= 2))
            .select("entity_id", "statement", "account",
                    period(F.col("year"), F.col("month")).alias("Periode"),
                    "reports", "distinct_values", "first_value", "last_value"))


#: Income statement results: rule, result account, and the accounts added (1) or taken off (-1).
INCOME_SUMS = [
    ("after_tax", "Income (Loss) After Tax", {"Income (Loss) Before Tax": 1, "Taxes": -1}),
    ("comprehensive", "Total Comprehensive Income (Loss)",
     {"Income (Loss) After Tax": 1, "Other Comprehensif Income": 1}),
]


def income_sum_breaks(spark: SparkSession, source_dir: str, slack: float = 1.0) -> DataFrame:
    """Months of current income statements whose result lines miss their sum by more than ``slack``.

    A rule is skipped where one of its accounts is missing, empty that month or
    given by more than one line of the filing."""
    accounts = sorted({a for _, result, terms in INCOME_SUMS for a in (result, *terms)})
    income = inputs.current(spark, source_dir).where(F.col("statement") == INCOME)
    lines = (ops.match_accounts(income, inputs.chart(spark, source_dir))
             .where(F.col("canonical").isin(accounts))
             .withColumn("months", F.array(*MONTH_COLUMNS)))

    def only_line(account: str) -> Column:
        months = F.when(F.col("canonical") == account, F.col("months"))
        return F.when(F.count(months) == 1, F.max(months)).alias(account)

    by_month = (lines.groupBy("filing_id", "entity_id", "report_date")
                .agg(*[only_line(a) for a in accounts])
                .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))

    def amount(account: str) -> Column:
        return F.element_at(F.col(f"`{account}`"), F.col("month"))

    rules = [F.struct(F.lit(rule).alias("rule"), amount(result).alias("reported"),
                      sum((sign * amount(a) for a, sign in terms.items()), F.lit(0.0))
                      .alias("expected"))
             for rule, result, terms in INCOME_SUMS]
    return (by_month.select("filing_id", period(F.year("report_date"), F.col("month")).alias("Periode"),
                            "entity_id", "report_date", F.inline(F.array(*rules)))
            .where(F.abs(F.col("reported") - F.col("expected")) > slack)
            .select("filing_id", "Periode", "rule", "entity_id", "report_date", "reported", "expected"))


def reporting_calendar(spark: SparkSession, source_dir: str, start_year: int = 2018,
                       end_year: int = 2023) -> DataFrame:
    """For every registered insurer and month, its status, whether reports were due and
    which were filed.

    The status in force is the latest one effective by the month's end.  Of the changes
    within a month only the last counts, so the window over an insurer's months never
    sees more rows than there are months."""
    first, last = F.lit(dt.date(start_year, 1, 1)), F.lit(dt.date(end_year, 12, 1))
    change = F.struct("effective_on", "recorded_at", "change_id", "status", "report_every")
    changes = (read_insurer_status(spark, source_dir).where(F.col("effective_on").isNotNull())
               .groupBy("entity_id", F.greatest(F.trunc("effective_on", "month"), first).alias("month"))
               .agg(F.max(change).alias("change")))
    filed = (inputs.filings(spark, source_dir, start_year, end_year)
             .groupBy("entity_id", F.trunc("report_date", "month").alias("month"))
             .agg(F.max(F.col("statement") == BALANCE).alias("balance"),
                  F.max(F.col("statement") == INCOME).alias("income")))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    so_far = Window.partitionBy("entity_id").orderBy("month")
    calendar = (inputs.insurers(spark, source_dir).select("entity_id", months)
                .join(changes, ["entity_id", "month"], "left").join(filed, ["entity_id", "month"], "left")
                .withColumn("in_force", F.last("change", ignorenulls=True).over(so_far)))
    every = F.greatest(F.coalesce(F.col("in_force.report_every"), F.lit(1)), F.lit(1))
    due = (F.col("in_force.status") == "active") & (F.month("month") % every == 0)
    return calendar.select("entity_id", "month", F.col("in_force.status").alias("status"),
                           F.coalesce(due, F.lit(False)).alias("due"),
                           F.coalesce("balance", F.lit(False)).alias("balance_filed"),
                           F.coalesce("income", F.lit(False)).alias("income_filed"))
