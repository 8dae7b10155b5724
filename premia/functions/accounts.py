"""Chart of accounts, month columns and column naming.

Statements are filed as *account x month* reports: one line per account
label, one amount column per calendar month.  The account chart maps every
filed label (canonical names and a sector's own aliases) to a canonical
account, gives the account's position in its statement and marks the eleven
accounts that get trend columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Month amount columns of a filed report, January to December, as filed
# (Indonesian month names).
MONTH_COLUMNS = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
]

BALANCE = "balance"
INCOME = "income"
STATEMENTS = (BALANCE, INCOME)

LIFE = "life_insurance"
NON_LIFE = "non_life_insurance"
REASSURANCE = "reassurance"
SOCIAL = "social_insurance"
SECTORS = (LIFE, NON_LIFE, REASSURANCE, SOCIAL)
# Sectors the default panels are built for.
PANEL_SECTORS = (LIFE, NON_LIFE)

# Accounts a sector never reports; their amounts are NULL in that sector's series.
ABSENT_ACCOUNTS = {NON_LIFE: ("Policy Loan",), REASSURANCE: ("Policy Loan",)}

# The canonical accounts of the standard chart, in statement order: the eight
# balance-sheet accounts, then the 22 income-statement accounts.  The chart
# table is authoritative; these lists serve plain-SQL checks and docs.
BALANCE_ACCOUNTS = [
    "Cash and Bank", "Time Deposit", "Policy Loan", "Total Investment", "Total Assets",
    "Total Payable", "Total Technical Reserve", "Total Equities",
]
INCOME_ACCOUNTS = [
    "Premium Income", "Reinsurance Income",
    "Decrease (increase) in Premium Reserve And Unearned Premium Reserve",
    "Total Net Premium Income", "Investment Yield", "Other Revenue", "Total Revenue",
    "Claim and Benefit Paid", "Reinsurance Recovery", "Total Claims and Benefits",
    "Total Insurance Expenses", "Marketing Expenses", "Employee and Management Expenses",
    "General And Administration Expenses", "Other General And Administration Expenses",
    "Management Expenses", "Total Operating Expenses", "Income (Loss) Before Tax", "Taxes",
    "Income (Loss) After Tax", "Other Comprehensif Income", "Total Comprehensive Income (Loss)",
]
# The eleven accounts that get trend columns, in their tracked order.
TRACKED_ACCOUNTS = [
    "Total Assets", "Total Investment", "Investment Yield", "Income (Loss) Before Tax",
    "Premium Income", "Total Claims and Benefits", "Total Operating Expenses",
    "Total Net Premium Income", "Reinsurance Income", "Income (Loss) After Tax",
    "General And Administration Expenses",
]

ACCOUNT_CHART_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType(), False),
    T.StructField("statement", T.StringType(), False),
    T.StructField("sector", T.StringType(), True),
    T.StructField("label", T.StringType(), False),
    T.StructField("account", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("tracked", T.IntegerType(), True),
])


def snake_name(name: str, shorten_admin: bool = False) -> str:
    """Column name for an account: lower case, each run of other characters
    one underscore, no leading or trailing underscore."""
    out = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
    if shorten_admin:
        out = out.replace("administration", "admin")
    return out


@dataclass(frozen=True)
class CanonicalAccount:
    statement: str
    account: str
    position: int
    tracked: int | None


class AccountChart:
    """The chart of accounts.

    ``table`` has every filed label, however many there are, and is only joined.
    The canonical accounts become columns of the panels, so they are kept here
    as well."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.rows = [CanonicalAccount(*row) for row in
                     table.where(F.col("kind") == "canonical")
                     .select("statement", "account", "position", "tracked").collect()]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AccountChart":
        return cls(spark.read.schema(ACCOUNT_CHART_SCHEMA).parquet(path))

    def canonical(self, statement: str | None = None) -> list[str]:
        """Canonical accounts in statement order (balance first, then income)."""
        rows = [r for r in self.rows if statement is None or r.statement == statement]
        order = {s: i for i, s in enumerate(STATEMENTS)}
        rows.sort(key=lambda r: (order.get(r.statement, 99), r.position, r.account))
        seen, out = set(), []
        for r in rows:
            if (r.statement, r.account) not in seen:
                seen.add((r.statement, r.account))
                out.append(r.account)
        return out

    def canonical_pairs(self) -> list[tuple[str, str, int]]:
        """(statement, account, position) of every canonical account."""
        out = []
        for st in STATEMENTS:
            for r in self.rows:
                if r.statement == st:
                    out.append((st, r.account, r.position))
        out.sort(key=lambda t: (STATEMENTS.index(t[0]), t[2], t[1]))
        return out

    def tracked(self) -> list[str]:
        """The accounts that get trend columns, in their tracked order."""
        rows = sorted((r for r in self.rows if r.tracked is not None),
                      key=lambda r: r.tracked)
        return [r.account for r in rows]
