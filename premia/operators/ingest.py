"""Landing raw statement lines: parse, clean, de-duplicate and quarantine.

A raw line carries its report date and account label as filed text.  Lines
whose report date is missing or not an ISO calendar date go to a quarantine;
the others get a parsed date and a label stripped of surrounding spaces.
Filler lines (no label) are dropped and exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions.accounts import MONTH_COLUMNS
from premia.functions.dates import parse_report_date, report_date_problem
from premia.functions.labels import is_filler, trim_label

LINE_KEY = ["filing_id", "line_no"]

# Columns of a landed (cleaned) statement line, in order.
LINE_COLUMNS = ["filing_id", "line_no", "entity_id", "sector", "statement", "report_date",
                "account", *MONTH_COLUMNS, "submitted_at"]

REJECTED_COLUMNS = ["filing_id", "line_no", "entity_id", "statement", "report_date",
                    "Account", "reason"]


def usable_lines(raw: DataFrame) -> DataFrame:
    """Lines with a usable date and a label, repeated rows included."""
    parsed = raw.select(
        "filing_id", "line_no", "entity_id", "sector", "statement",
        parse_report_date(F.col("report_date")).alias("report_date"),
        trim_label(F.col("Account")).alias("account"),
        *MONTH_COLUMNS, "submitted_at",
    )
    kept = parsed.where(F.col("report_date").isNotNull() & ~is_filler(F.col("account")))
    return kept.select(*LINE_COLUMNS)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Landed lines: usable date, non-filler label, one row per (filing_id, line_no).

    Rows equal in (filing_id, line_no) are exact copies, so a plain
    ``distinct`` removes them: it is hash-aggregated with every column as the
    key, drops copies map-side before the shuffle (a filing loaded many times
    costs no more than once), and spreads rows by a line-level hash, so no
    insurer or filing can concentrate in one task.  Because no column can be
    pruned from below a distinct, every later branch over the landed lines
    shares this one exchange.
    """
    return usable_lines(raw).distinct()


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantine: lines whose report date is missing or malformed, once per (filing_id, line_no).

    The label is not looked at, so filler lines can be rejected too.
    """
    reason = report_date_problem(F.col("report_date"))
    return (raw.select("filing_id", "line_no", "entity_id", "statement", "report_date",
                       "Account", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(LINE_KEY))
