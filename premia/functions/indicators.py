"""The thirteen financial indicators as column expressions.

``roll(a)`` is the 12-month mean column of account ``a`` and ``amount(a)`` the
month's reported amount.  Means average the reported year-to-date figures,
not monthly flows, and signs are used as filed.  A NULL operand or a zero
denominator gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from premia.functions.accounts import snake_name

# Output column names of the indicators, in output order.
INDICATORS = [
    "roa", "roe", "investment_yield_rate", "loss_rate", "expense_rate", "combined_rate",
    "cession_rate", "retention_rate", "net_income_rate", "liquid_cover",
    "investment_adequacy", "premium_to_claim", "premium_to_claim_and_ga",
]


def amount_column(account: str) -> str:
    return snake_name(account)


def roll_column(account: str) -> str:
    return "roll_" + snake_name(account, shorten_admin=True)


def delta_column(account: str) -> str:
    return "d_" + snake_name(account, shorten_admin=True)


def growth_column(account: str) -> str:
    return "growth_" + snake_name(account, shorten_admin=True)


def quotient(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is zero."""
    return F.try_divide(num, den)


def indicator_columns(roll: Callable[[str], Column] | None = None,
                      amount: Callable[[str], Column] | None = None) -> list[Column]:
    """The 13 indicator columns, aliased, over a wide panel."""
    roll = roll or (lambda a: F.col(roll_column(a)))
    amount = amount or (lambda a: F.col(amount_column(a)))
    net_premium = roll("Total Net Premium Income")
    claims = roll("Total Claims and Benefits")
    loss = quotient(claims, net_premium)
    expense = quotient(roll("Total Operating Expenses"), net_premium)
    cession = quotient(roll("Reinsurance Income"), roll("Premium Income"))
    cols = {
        "roa": quotient(roll("Income (Loss) Before Tax"), roll("Total Assets")),
        "roe": quotient(roll("Income (Loss) Before Tax"), amount("Total Equities")),
        "investment_yield_rate": quotient(roll("Investment Yield"), roll("Total Investment")),
        "loss_rate": loss,
        "expense_rate": expense,
        "combined_rate": loss + expense,
        "cession_rate": cession,
        "retention_rate": F.lit(1.0) - cession,
        "net_income_rate": quotient(roll("Income (Loss) After Tax"), net_premium),
        "liquid_cover": quotient(amount("Cash and Bank") + amount("Time Deposit"),
                              amount("Total Payable")),
        "investment_adequacy": quotient(amount("Cash and Bank") + amount("Total Investment"),
                                     amount("Total Technical Reserve")),
        "premium_to_claim": quotient(net_premium, claims),
        "premium_to_claim_and_ga": quotient(
            net_premium, claims + roll("General And Administration Expenses")),
    }
    return [cols[name].alias(name) for name in INDICATORS]


# Accounts the indicators read: 12-month means and plain monthly amounts.
ROLLED_INPUTS = [
    "Total Net Premium Income", "Total Claims and Benefits", "Total Operating Expenses",
    "Reinsurance Income", "Premium Income", "Income (Loss) Before Tax", "Total Assets",
    "Investment Yield", "Total Investment", "Income (Loss) After Tax",
    "General And Administration Expenses",
]
AMOUNT_INPUTS = ["Total Equities", "Cash and Bank", "Time Deposit", "Total Payable",
                 "Total Investment", "Total Technical Reserve"]
