"""Plain-SQL statements of what the queries return, over views named as the tables.

These are independent restatements (written for DuckDB) used by the tests to
check the Spark jobs: they compute the same results the simple way, with
CTEs, joins and window functions over ``statement_lines``, ``insurers`` and
``account_chart``.  They are checks, not the implementation.
"""

from __future__ import annotations

from premia.functions.accounts import (
    BALANCE_ACCOUNTS, INCOME_ACCOUNTS, MONTH_COLUMNS, TRACKED_ACCOUNTS, snake_name)
from premia.functions.indicators import delta_column, growth_column, roll_column

_MONTHS = ", ".join(MONTH_COLUMNS)
_MONTH_LIST = "[" + ", ".join(MONTH_COLUMNS) + "]"


def _q(name: str) -> str:
    return "'" + name.replace("'", "''") + "'"


# Cleaned lines: usable ISO report date, trimmed non-blank label, one row per line.
LANDED_CTE = f"""
parsed AS (
  SELECT filing_id, line_no, entity_id, sector, statement,
         CASE WHEN regexp_matches(substr(report_date, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') AS DATE) END AS report_date,
         trim(Account, ' ') AS account, {_MONTHS}, submitted_at
  FROM statement_lines
),
landed AS (
  SELECT DISTINCT * FROM parsed WHERE report_date IS NOT NULL AND account <> ''
)"""

# Current lines: each report keeps the lines of its latest submission.
CURRENT_CTE = LANDED_CTE + """,
filings AS (
  SELECT DISTINCT filing_id, entity_id, statement, report_date, submitted_at FROM landed
),
ranked_filings AS (
  SELECT filing_id, row_number() OVER (PARTITION BY entity_id, statement, report_date
                                       ORDER BY submitted_at DESC, filing_id DESC) AS rn
  FROM filings
),
current_lines AS (
  SELECT * FROM landed WHERE filing_id IN (SELECT filing_id FROM ranked_filings WHERE rn = 1)
)"""

YEAR_END_CTE = CURRENT_CTE + """,
year_end AS (
  SELECT * FROM current_lines
  WHERE report_date BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'
    AND month(report_date) = 12 AND sector IN ('life_insurance', 'non_life_insurance')
)"""

SERIES_CTE = YEAR_END_CTE + f""",
matched AS (
  SELECT y.*, c.account AS canonical
  FROM year_end y JOIN account_chart c
    ON c.statement = y.statement AND c.label = y.account
   AND (c.sector IS NULL OR c.sector = y.sector)
),
per_account AS (
  SELECT sector, entity_id, statement, CAST(year(report_date) AS INTEGER) AS year,
         canonical AS account, count(*) AS lines,
         arg_min({_MONTH_LIST}, report_date) AS months
  FROM matched GROUP BY ALL
),
conflicts AS (
  SELECT sector, entity_id, statement, year FROM per_account GROUP BY ALL HAVING max(lines) > 1
),
series AS (
  SELECT DISTINCT sector, entity_id FROM current_lines
  WHERE sector IN ('life_insurance', 'non_life_insurance')
    AND report_date BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'
),
canon AS (SELECT DISTINCT statement, account FROM account_chart WHERE kind = 'canonical'),
spine AS (
  SELECT s.sector, s.entity_id, c.statement, c.account, y.year, m.month
  FROM series s CROSS JOIN canon c
  CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS year FROM generate_series(2018, 2023)) y
  CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS month FROM generate_series(1, 12)) m
),
statement_series AS (
  SELECT sp.sector, sp.entity_id, sp.statement, sp.account,
         make_date(sp.year, sp.month, 1) AS Periode,
         CASE WHEN cf.year IS NOT NULL THEN NULL
              WHEN sp.sector = 'non_life_insurance' AND sp.account = 'Policy Loan' THEN NULL
              ELSE pa.months[sp.month] END AS value
  FROM spine sp
  LEFT JOIN per_account pa ON pa.sector = sp.sector AND pa.entity_id = sp.entity_id
       AND pa.statement = sp.statement AND pa.account = sp.account AND pa.year = sp.year
  LEFT JOIN conflicts cf ON cf.sector = sp.sector AND cf.entity_id = sp.entity_id
       AND cf.statement = sp.statement AND cf.year = sp.year
)"""

_WIDE_COLS = ",\n         ".join(
    f"max(CASE WHEN account = {_q(a)} THEN value END) AS {snake_name(a)}"
    for a in BALANCE_ACCOUNTS + INCOME_ACCOUNTS)


def _trend_cols() -> str:
    out = []
    for a in TRACKED_ACCOUNTS:
        x = snake_name(a)
        out.append(
            f"CASE WHEN month(Periode) > 1 AND lag({x}) OVER w IS NOT NULL AND {x} IS NOT NULL "
            f"THEN {x} - lag({x}) OVER w ELSE {x} END AS {delta_column(a)}")
        out.append(
            f"CASE WHEN count({x}) OVER w12 = 12 THEN avg({x}) OVER w12 END AS {roll_column(a)}")
        out.append(f"last_value({x} IGNORE NULLS) OVER wf AS _f_{x}")
    return ",\n         ".join(out)


def _growth_cols() -> str:
    return ",\n         ".join(
        f"100.0 * (_f_{snake_name(a)} / nullif(lag(_f_{snake_name(a)}, 12) OVER w, 0) - 1) "
        f"AS {growth_column(a)}" for a in TRACKED_ACCOUNTS)


def _r(a: str) -> str:
    return roll_column(a)


def _a(a: str) -> str:
    return snake_name(a)


_N = _r("Total Net Premium Income")
_C = _r("Total Claims and Benefits")
_INDICATOR_SQL = f"""
  {_r("Income (Loss) Before Tax")} / nullif({_r("Total Assets")}, 0) AS roa,
  {_r("Income (Loss) Before Tax")} / nullif({_a("Total Equities")}, 0) AS roe,
  {_r("Investment Yield")} / nullif({_r("Total Investment")}, 0) AS investment_yield_rate,
  {_C} / nullif({_N}, 0) AS loss_rate,
  {_r("Total Operating Expenses")} / nullif({_N}, 0) AS expense_rate,
  {_C} / nullif({_N}, 0) + {_r("Total Operating Expenses")} / nullif({_N}, 0) AS combined_rate,
  {_r("Reinsurance Income")} / nullif({_r("Premium Income")}, 0) AS cession_rate,
  1 - {_r("Reinsurance Income")} / nullif({_r("Premium Income")}, 0) AS retention_rate,
  {_r("Income (Loss) After Tax")} / nullif({_N}, 0) AS net_income_rate,
  ({_a("Cash and Bank")} + {_a("Time Deposit")}) / nullif({_a("Total Payable")}, 0) AS liquid_cover,
  ({_a("Cash and Bank")} + {_a("Total Investment")}) / nullif({_a("Total Technical Reserve")}, 0)
      AS investment_adequacy,
  {_N} / nullif({_C}, 0) AS premium_to_claim,
  {_N} / nullif({_C} + {_r("General And Administration Expenses")}, 0) AS premium_to_claim_and_ga"""

PANEL_CTE = SERIES_CTE + f""",
wide AS (
  SELECT sector, entity_id, Periode,
         {_WIDE_COLS}
  FROM statement_series GROUP BY sector, entity_id, Periode
),
trended AS (
  SELECT *,
         {_trend_cols()}
  FROM wide
  WINDOW w AS (PARTITION BY sector, entity_id ORDER BY Periode),
         w12 AS (PARTITION BY sector, entity_id ORDER BY Periode
                 ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY sector, entity_id ORDER BY Periode
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
grown AS (
  SELECT *,
         {_growth_cols()}
  FROM trended
  WINDOW w AS (PARTITION BY sector, entity_id ORDER BY Periode)
),
panel AS (
  SELECT *, CAST(year(Periode) AS INTEGER) AS year, {_INDICATOR_SQL}
  FROM grown
)"""

INDICATOR_NAMES = ("roa, roe, investment_yield_rate, loss_rate, expense_rate, combined_rate, "
                   "cession_rate, retention_rate, net_income_rate, liquid_cover, "
                   "investment_adequacy, premium_to_claim, premium_to_claim_and_ga")

_TREND_NAMES = ", ".join(c for a in TRACKED_ACCOUNTS
                         for c in (delta_column(a), roll_column(a), growth_column(a)))

LINE_COLS = ("filing_id, line_no, entity_id, sector, statement, report_date, account, "
             f"{_MONTHS}, submitted_at")

REJECTED_LINES_SQL = """
WITH checked AS (
  SELECT DISTINCT filing_id, line_no, entity_id, statement, report_date, Account,
         CASE WHEN report_date IS NULL THEN 'missing_date'
              WHEN NOT regexp_matches(substr(report_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   OR try_strptime(substr(report_date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
         END AS reason
  FROM statement_lines
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

STATEMENT_INGEST_SQL = f"WITH {LANDED_CTE}\nSELECT {LINE_COLS} FROM landed"
FILING_UPSERT_SQL = f"WITH {CURRENT_CTE}\nSELECT {LINE_COLS} FROM current_lines"
YEAR_END_REPORTS_SQL = f"WITH {YEAR_END_CTE}\nSELECT {LINE_COLS} FROM year_end"
STATEMENT_SERIES_SQL = f"WITH {SERIES_CTE}\nSELECT * FROM statement_series"

DECEMBER_CONFLICTS_SQL = f"""WITH {YEAR_END_CTE},
matched AS (
  SELECT y.*, c.account AS canonical
  FROM year_end y JOIN account_chart c
    ON c.statement = y.statement AND c.label = y.account AND (c.sector IS NULL OR c.sector = y.sector)
)
SELECT sector, entity_id, statement, CAST(year(report_date) AS INTEGER) AS year,
       canonical AS account, count(*) AS lines, list_sort(list_distinct(list(report_date))) AS report_dates
FROM matched GROUP BY ALL HAVING count(*) > 1"""

MISSING_YEAR_END_REPORTS_SQL = f"""WITH {SERIES_CTE},
spine2 AS (
  SELECT s.sector, s.entity_id, st.statement, y.year
  FROM series s CROSS JOIN (VALUES ('balance'), ('income')) st(statement)
  CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS year FROM generate_series(2018, 2023)) y
),
have AS (SELECT DISTINCT sector, entity_id, statement, CAST(year(report_date) AS INTEGER) AS year FROM year_end),
counts AS (
  SELECT sector, entity_id, statement, CAST(year(report_date) AS INTEGER) AS year,
         count(DISTINCT report_date) AS reports
  FROM current_lines GROUP BY ALL
)
SELECT sp.sector, sp.entity_id, sp.statement, sp.year, coalesce(c.reports, 0) AS reports
FROM spine2 sp
LEFT JOIN counts c ON c.sector = sp.sector AND c.entity_id = sp.entity_id
     AND c.statement = sp.statement AND c.year = sp.year
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.sector = sp.sector AND h.entity_id = sp.entity_id
                  AND h.statement = sp.statement AND h.year = sp.year)"""

YEAR_END_ACCOUNT_LIST_SQL = f"""WITH {YEAR_END_CTE}
SELECT sector, statement, CAST(year(report_date) AS INTEGER) AS year, account,
       CAST(min(line_no) AS INTEGER) AS first_line, count(DISTINCT entity_id) AS insurers
FROM year_end GROUP BY ALL"""

FIRST_N_ACCOUNTS_SQL = f"""WITH {YEAR_END_CTE},
labels AS (
  SELECT sector, statement, CAST(year(report_date) AS INTEGER) AS year, account,
         CAST(min(line_no) AS INTEGER) AS first_line, count(DISTINCT entity_id) AS insurers
  FROM year_end GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sector, statement, year
                                    ORDER BY first_line, account) AS INTEGER) AS rank
  FROM labels
)
SELECT * FROM ranked WHERE rank <= 10"""

HARMONIZED_INCOME_LINES_SQL = f"""WITH {YEAR_END_CTE}
SELECT y.filing_id, y.line_no, y.entity_id, y.report_date, y.account, c.account AS account_name,
       {", ".join("y." + m for m in MONTH_COLUMNS)}
FROM year_end y LEFT JOIN account_chart c
  ON c.statement = 'income' AND c.label = y.account
 AND (c.sector IS NULL OR c.sector = 'non_life_insurance')
WHERE y.sector = 'non_life_insurance' AND y.statement = 'income'"""

MONTHLY_LONG_VALUES_SQL = f"""WITH {CURRENT_CTE},
unpivoted AS (
  SELECT * FROM current_lines UNPIVOT INCLUDE NULLS (value FOR month_name IN ({_MONTHS}))
)
SELECT filing_id, line_no,
       CAST(list_position({[m for m in MONTH_COLUMNS]}, month_name) AS INTEGER) AS month,
       entity_id, sector, statement, report_date, account,
       make_date(CAST(year(report_date) AS INTEGER),
                 CAST(list_position({[m for m in MONTH_COLUMNS]}, month_name) AS INTEGER), 1) AS Periode,
       value
FROM unpivoted"""

ORDERED_STATEMENT_ROWS_SQL = f"""WITH {CURRENT_CTE}
SELECT {LINE_COLS},
       row_number() OVER (PARTITION BY sector, statement
                          ORDER BY report_date, entity_id, filing_id, line_no) AS row_no
FROM current_lines"""

ACCOUNT_SUBSET_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT * FROM statement_series
WHERE account IN ('Premium Income', 'Total Claims and Benefits', 'Total Assets')"""

BALANCE_SERIES_WIDE_SQL = f"""WITH {SERIES_CTE}
SELECT sector, entity_id, Periode,
       {", ".join(f"max(CASE WHEN account = {_q(a)} THEN value END) AS {snake_name(a)}" for a in BALANCE_ACCOUNTS)}
FROM statement_series WHERE statement = 'balance' GROUP BY sector, entity_id, Periode"""

COMBINED_PANEL_SQL = f"""WITH {PANEL_CTE}
SELECT sector, entity_id, Periode, year,
       {", ".join(snake_name(a) for a in BALANCE_ACCOUNTS + INCOME_ACCOUNTS)},
       {_TREND_NAMES}, {INDICATOR_NAMES}
FROM panel"""

TRACKED_TRENDS_SQL = f"WITH {PANEL_CTE}\nSELECT sector, entity_id, Periode, {_TREND_NAMES} FROM panel"
FINANCIAL_INDICATORS_SQL = (f"WITH {PANEL_CTE}\n"
                            f"SELECT sector, entity_id, Periode, {INDICATOR_NAMES} FROM panel")
YEAR_END_INDICATORS_SQL = (f"WITH {PANEL_CTE}\nSELECT sector, entity_id, year, {INDICATOR_NAMES} "
                           "FROM panel WHERE month(Periode) = 12")

UNDERWRITING_LOSS_INSURERS_SQL = f"""WITH {PANEL_CTE}
SELECT sector, entity_id, year, loss_rate, expense_rate, combined_rate
FROM panel WHERE month(Periode) = 12 AND combined_rate > 1"""

LIQUIDITY_SHORTFALL_SQL = f"""WITH {PANEL_CTE}
SELECT sector, entity_id, year, liquid_cover, investment_adequacy,
       coalesce(liquid_cover < 1, false) AS liquid_short,
       coalesce(investment_adequacy < 1, false) AS adequacy_short
FROM panel WHERE month(Periode) = 12 AND (liquid_cover < 1 OR investment_adequacy < 1)"""

TOP_ROA_INSURERS_SQL = f"""WITH {PANEL_CTE},
ranked AS (
  SELECT sector, year, entity_id, roa,
         CAST(row_number() OVER (PARTITION BY sector, year ORDER BY roa DESC, entity_id) AS INTEGER) AS rank
  FROM panel WHERE month(Periode) = 12 AND roa IS NOT NULL
)
SELECT r.sector, r.year, r.rank, r.entity_id, trim(i.entity_name, ' ') AS entity_name, r.roa AS ROA
FROM ranked r LEFT JOIN insurers i ON i.entity_id = r.entity_id WHERE r.rank <= 10"""

PREMIUM_GROWTH_LEADERS_SQL = f"""WITH {PANEL_CTE},
ranked AS (
  SELECT sector, year, entity_id, premium_income, growth_premium_income,
         CAST(row_number() OVER (PARTITION BY sector, year
                                 ORDER BY growth_premium_income DESC, entity_id) AS INTEGER) AS rank
  FROM panel WHERE month(Periode) = 12 AND year BETWEEN 2019 AND 2023
    AND growth_premium_income IS NOT NULL
)
SELECT sector, year, rank, entity_id, premium_income, growth_premium_income
FROM ranked WHERE rank <= 10"""

_UNPIVOT_YEAR_END = f"""year_end_long AS (
  SELECT sector, entity_id, year, indicator, value FROM (
    UNPIVOT (SELECT sector, entity_id, year, {INDICATOR_NAMES} FROM panel WHERE month(Periode) = 12)
    ON {INDICATOR_NAMES} INTO NAME indicator VALUE value)
  WHERE value IS NOT NULL
)"""

SECTOR_INDICATOR_QUANTILES_SQL = f"""WITH {PANEL_CTE},
{_UNPIVOT_YEAR_END}
SELECT sector, year, indicator, count(value) AS n, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM year_end_long GROUP BY ALL"""

PEER_INDICATOR_GAPS_SQL = f"""WITH {PANEL_CTE},
{_UNPIVOT_YEAR_END},
medians AS (
  SELECT sector, year, indicator, quantile_cont(value, 0.5) AS median FROM year_end_long GROUP BY ALL
)
SELECT l.sector, l.entity_id, l.year, l.indicator, l.value, m.median, l.value - m.median AS gap
FROM year_end_long l JOIN medians m USING (sector, year, indicator)"""

INDICATOR_PERCENTILE_RANKS_SQL = f"""WITH {PANEL_CTE},
monthly_long AS (
  SELECT sector, entity_id, Periode, indicator, value FROM (
    UNPIVOT (SELECT sector, entity_id, Periode, {INDICATOR_NAMES} FROM panel)
    ON {INDICATOR_NAMES} INTO NAME indicator VALUE value)
  WHERE value IS NOT NULL
)
SELECT sector, entity_id, Periode, indicator, value,
       percent_rank() OVER (PARTITION BY sector, Periode, indicator ORDER BY value) AS pct
FROM monthly_long"""

ROLLING_12M_MEANS_SQL = f"""WITH {SERIES_CTE}
SELECT sector, entity_id, statement, account, Periode,
       CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS roll
FROM statement_series
WINDOW w AS (PARTITION BY sector, entity_id, statement, account ORDER BY Periode
             ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""

YOY_GROWTH_ALL_ACCOUNTS_SQL = f"""WITH {SERIES_CTE},
filled AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (
      PARTITION BY sector, entity_id, statement, account ORDER BY Periode
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM statement_series
)
SELECT sector, entity_id, statement, account, Periode,
       100.0 * (f / nullif(lag(f, 12) OVER (PARTITION BY sector, entity_id, statement, account
                                              ORDER BY Periode), 0) - 1) AS growth
FROM filled"""

INCOME_MONTHLY_FLOWS_SQL = f"""WITH {SERIES_CTE}
SELECT sector, entity_id, account, Periode,
       CASE WHEN month(Periode) > 1 AND lag(value) OVER w IS NOT NULL AND value IS NOT NULL
            THEN value - lag(value) OVER w ELSE value END AS flow
FROM statement_series WHERE statement = 'income'
WINDOW w AS (PARTITION BY sector, entity_id, statement, account ORDER BY Periode)"""

INTERVAL_DIFFERENCE_SQL = f"""WITH {SERIES_CTE}
SELECT sector, entity_id, statement, account, Periode,
       CASE WHEN month(Periode) = 1 THEN value ELSE value - lag(value, 1) OVER (
           PARTITION BY sector, entity_id, statement, account ORDER BY Periode) END AS diff
FROM statement_series WHERE value IS NOT NULL"""

SECTOR_MONTHLY_TOTALS_SQL = f"""WITH {SERIES_CTE}
SELECT sector, statement, account, Periode, sum(value) AS total, count(value) AS reporting
FROM statement_series GROUP BY ALL"""

MARKET_SHARE_SQL = f"""WITH {SERIES_CTE},
premium AS (
  SELECT sector, entity_id, CAST(year(Periode) AS INTEGER) AS year, value AS premium
  FROM statement_series WHERE account = 'Premium Income' AND month(Periode) = 12
)
SELECT sector, entity_id, year, premium,
       premium / nullif(sum(premium) OVER (PARTITION BY sector, year), 0) AS share
FROM premium"""

MARKET_HHI_SQL = f"""WITH {SERIES_CTE},
premium AS (
  SELECT sector, entity_id, CAST(year(Periode) AS INTEGER) AS year, value AS premium
  FROM statement_series WHERE account = 'Premium Income' AND month(Periode) = 12
),
shares AS (
  SELECT sector, entity_id, year,
         premium / nullif(sum(premium) OVER (PARTITION BY sector, year), 0) AS share
  FROM premium
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sector, year ORDER BY share DESC, entity_id) AS rn
  FROM shares WHERE share IS NOT NULL
)
SELECT sector, year, count(share) AS insurers, sum(share * share) AS hhi,
       sum(CASE WHEN rn <= 5 THEN share END) AS five_largest_share
FROM ranked GROUP BY ALL"""

SOURCE_INVENTORY_SQL = f"""WITH {LANDED_CTE}
SELECT statement, sector, count(DISTINCT filing_id) AS filings, count(*) AS lines,
       count(DISTINCT entity_id) AS insurers, min(report_date) AS first_report,
       max(report_date) AS last_report, max(submitted_at) AS last_submitted
FROM landed GROUP BY ALL"""

FILING_DELAYS_SQL = f"""WITH {LANDED_CTE},
reports AS (
  SELECT entity_id, statement, report_date, count(DISTINCT filing_id) AS submissions,
         min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
  FROM landed GROUP BY entity_id, statement, report_date
)
SELECT *, CAST(CAST(timezone('UTC', first_submitted) AS DATE) - report_date AS INTEGER) AS delay_days
FROM reports"""

FILING_COVERAGE_SQL = f"""WITH {CURRENT_CTE}
SELECT entity_id, sector, statement, CAST(year(report_date) AS INTEGER) AS year,
       count(DISTINCT report_date) AS reports, count(DISTINCT month(report_date)) AS months,
       bool_or(month(report_date) = 12) AS has_december
FROM current_lines WHERE report_date BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'
GROUP BY ALL"""

UNREGISTERED_FILERS_SQL = f"""WITH {LANDED_CTE}
SELECT entity_id, list_sort(list_distinct(list(sector))) AS sectors,
       count(DISTINCT filing_id) AS filings, min(report_date) AS first_report,
       max(report_date) AS last_report
FROM landed WHERE entity_id NOT IN (SELECT entity_id FROM insurers) GROUP BY ALL"""

SECTOR_MISMATCH_SQL = f"""WITH {CURRENT_CTE}
SELECT c.entity_id, i.sector AS registered_sector, c.sector AS filed_sector,
       count(DISTINCT c.filing_id) AS filings
FROM current_lines c JOIN insurers i ON i.entity_id = c.entity_id
WHERE c.sector <> i.sector GROUP BY ALL"""

UNKNOWN_LABELS_SQL = f"""WITH {LANDED_CTE}
SELECT sector, statement, account, count(*) AS lines, count(DISTINCT filing_id) AS filings,
       count(DISTINCT entity_id) AS insurers
FROM landed l
WHERE NOT EXISTS (SELECT 1 FROM account_chart c WHERE c.label = l.account
                  AND c.statement = l.statement AND (c.sector IS NULL OR c.sector = l.sector))
GROUP BY ALL"""

REPEATED_LOADS_SQL = """
SELECT filing_id, count(*) AS lines, max(c) AS copies, sum(c) - count(*) AS extra_rows
FROM (SELECT *, count(*) AS c FROM statement_lines GROUP BY ALL) g
GROUP BY filing_id HAVING max(c) > 1"""

INSURER_DIRECTORY_SQL = f"""WITH {CURRENT_CTE},
reports AS (
  SELECT entity_id, count(DISTINCT (statement, report_date)) AS reports,
         min(report_date) AS first_report, max(report_date) AS last_report
  FROM current_lines GROUP BY ALL
)
SELECT i.entity_id, trim(i.entity_name, ' ') AS entity_name, i.sector, i.group_id, i.status,
       coalesce(r.reports, 0) AS reports, r.first_report, r.last_report
FROM insurers i LEFT JOIN reports r USING (entity_id)"""

SILENT_INSURERS_SQL = f"""WITH {CURRENT_CTE}
SELECT i.entity_id, trim(i.entity_name, ' ') AS entity_name, i.sector,
       (SELECT max(report_date) FROM current_lines c WHERE c.entity_id = i.entity_id) AS last_report
FROM insurers i
WHERE i.status = 'active' AND NOT EXISTS (
  SELECT 1 FROM current_lines c WHERE c.entity_id = i.entity_id AND year(c.report_date) = 2023)"""

LABEL_NORMALIZATION_SQL = """
SELECT Account, trim(Account, ' ') AS trimmed,
       trim(Account, ' ') IS NULL OR trim(Account, ' ') = '' AS filler,
       coalesce(trim(Account, ' ') IN (SELECT label FROM account_chart), false) AS in_chart,
       count(*) AS rows, count(DISTINCT filing_id) AS filings
FROM statement_lines GROUP BY Account"""

RESTATED_MONTHS_SQL = f"""WITH {CURRENT_CTE},
unpivoted AS (
  UNPIVOT current_lines ON {_MONTHS} INTO NAME month_name VALUE value
),
long AS (
  SELECT u.entity_id, u.statement, c.account,
         make_date(CAST(year(u.report_date) AS INTEGER),
                   CAST(list_position({[m for m in MONTH_COLUMNS]}, u.month_name) AS INTEGER), 1) AS Periode,
         u.report_date, u.value
  FROM unpivoted u JOIN account_chart c ON c.statement = u.statement AND c.label = u.account
       AND (c.sector IS NULL OR c.sector = u.sector)
  WHERE u.value IS NOT NULL
),
per_report AS (
  SELECT entity_id, statement, account, Periode, report_date, min(value) AS value,
         count(DISTINCT value) AS n_values
  FROM long GROUP BY ALL
)
SELECT entity_id, statement, account, Periode, count(*) AS reports,
       count(DISTINCT value) AS distinct_values, arg_min(value, report_date) AS first_value,
       arg_max(value, report_date) AS last_value
FROM per_report GROUP BY ALL
HAVING max(n_values) = 1 AND count(DISTINCT value) >= 2"""

SECTOR_LOSS_RATE_SERIES_SQL = f"""WITH {SERIES_CTE},
totals AS (
  SELECT sector, Periode,
         sum(CASE WHEN account = 'Total Claims and Benefits' THEN value END) AS claims,
         sum(CASE WHEN account = 'Total Net Premium Income' THEN value END) AS premium
  FROM statement_series GROUP BY sector, Periode
)
SELECT sector, Periode,
       CASE WHEN count(claims) OVER w = 12 AND count(premium) OVER w = 12
            THEN avg(claims) OVER w / nullif(avg(premium) OVER w, 0) END AS loss_rate
FROM totals
WINDOW w AS (PARTITION BY sector ORDER BY Periode ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""

RESUBMISSION_CHANGES_SQL = f"""WITH {CURRENT_CTE},
winners AS (
  SELECT f.filing_id AS winning_filing_id, f.entity_id, f.statement, f.report_date
  FROM filings f JOIN ranked_filings r USING (filing_id) WHERE r.rn = 1
),
pairs AS (
  SELECT f.filing_id, w.winning_filing_id, f.entity_id, f.statement, f.report_date
  FROM filings f JOIN winners w USING (entity_id, statement, report_date)
  WHERE f.filing_id <> w.winning_filing_id
),
cells AS (
  SELECT filing_id, account, arg_min({_MONTH_LIST}, line_no) AS months
  FROM landed GROUP BY ALL
),
keys AS (
  SELECT p.filing_id, c.account FROM pairs p JOIN cells c ON c.filing_id = p.filing_id
  UNION
  SELECT p.filing_id, c.account FROM pairs p JOIN cells c ON c.filing_id = p.winning_filing_id
),
compared AS (
  SELECT p.filing_id, p.winning_filing_id, p.entity_id, p.statement, p.report_date, k.account,
         o.months AS old_months, n.months AS new_months
  FROM keys k JOIN pairs p USING (filing_id)
  LEFT JOIN cells o ON o.filing_id = k.filing_id AND o.account = k.account
  LEFT JOIN cells n ON n.filing_id = p.winning_filing_id AND n.account = k.account
),
by_month AS (
  SELECT c.*, CAST(m.month AS INTEGER) AS month, c.old_months[m.month] AS old_value,
         c.new_months[m.month] AS new_value
  FROM compared c CROSS JOIN (SELECT generate_series AS month FROM generate_series(1, 12)) m
)
SELECT filing_id, winning_filing_id, entity_id, statement, report_date, account, month,
       old_value, new_value
FROM by_month WHERE old_value IS DISTINCT FROM new_value"""

MISSING_INCOME_ACCOUNTS_SQL = f"""WITH {YEAR_END_CTE},
income AS (SELECT * FROM year_end WHERE statement = 'income'),
years AS (SELECT DISTINCT sector, entity_id, CAST(year(report_date) AS INTEGER) AS year FROM income),
expected AS (
  SELECT y.*, c.account FROM years y
  CROSS JOIN (SELECT DISTINCT account FROM account_chart
              WHERE kind = 'canonical' AND statement = 'income') c
),
present AS (
  SELECT DISTINCT i.sector, i.entity_id, CAST(year(i.report_date) AS INTEGER) AS year, c.account
  FROM income i JOIN account_chart c ON c.statement = 'income' AND c.label = i.account
       AND (c.sector IS NULL OR c.sector = i.sector)
),
missing AS (SELECT * FROM expected EXCEPT SELECT * FROM present),
n_years AS (SELECT sector, entity_id, count(*) AS n FROM years GROUP BY ALL)
SELECT m.sector, m.entity_id, m.year, m.account,
       count(*) OVER (PARTITION BY m.sector, m.entity_id, m.account) = ny.n AS every_year
FROM missing m JOIN n_years ny USING (sector, entity_id)"""

OTHER_BALANCE_SERIES_SQL = f"""
WITH {YEAR_END_CTE},
balance AS (
  SELECT *, CAST(year(report_date) AS INTEGER) AS year FROM year_end WHERE statement = 'balance'
),
repeated AS (
  SELECT DISTINCT sector, entity_id, year, true AS unusable FROM (
    SELECT sector, entity_id, year, account, count(*) AS n FROM balance GROUP BY ALL) WHERE n > 1
),
other AS (
  SELECT * FROM balance b
  WHERE NOT EXISTS (SELECT 1 FROM account_chart c WHERE c.statement = 'balance'
                    AND c.label = b.account AND (c.sector IS NULL OR c.sector = b.sector))
),
amounts AS (
  SELECT sector, entity_id, account, year, any_value({_MONTH_LIST}) AS months FROM other GROUP BY ALL
),
spine AS (
  SELECT o.*, y.year, m.month
  FROM (SELECT DISTINCT sector, entity_id, account FROM other) o
  CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS year FROM generate_series(2018, 2023)) y
  CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS month FROM generate_series(1, 12)) m
)
SELECT sector, entity_id, account, make_date(year, month, 1) AS Periode,
       CASE WHEN unusable IS NULL THEN months[month] END AS value
FROM spine LEFT JOIN amounts USING (sector, entity_id, account, year)
LEFT JOIN repeated USING (sector, entity_id, year)"""

INCOME_SUM_BREAKS_SQL = f"""
WITH {CURRENT_CTE},
single AS (
  SELECT l.filing_id, l.entity_id, l.report_date, c.account, any_value({_MONTH_LIST}) AS months
  FROM current_lines l JOIN account_chart c
    ON c.statement = l.statement AND c.label = l.account AND (c.sector IS NULL OR c.sector = l.sector)
  WHERE l.statement = 'income' GROUP BY l.filing_id, l.entity_id, l.report_date, c.account
  HAVING count(*) = 1
),
cells AS (
  SELECT filing_id, entity_id, report_date, account, month, months[month] AS value
  FROM single CROSS JOIN (SELECT CAST(generate_series AS INTEGER) AS month FROM generate_series(1, 12))
),
rules AS (
  SELECT * FROM (VALUES
    ('after_tax', 'Income (Loss) After Tax', 'Income (Loss) Before Tax', 'Taxes', -1),
    ('comprehensive', 'Total Comprehensive Income (Loss)', 'Income (Loss) After Tax',
     'Other Comprehensif Income', 1)) r(rule, result, base, other, sign)
)
SELECT t.filing_id, make_date(year(t.report_date), t.month, 1) AS Periode, rule, t.entity_id,
       t.report_date, t.value AS reported, b.value + sign * o.value AS expected
FROM rules JOIN cells t ON t.account = result
JOIN cells b ON b.account = base AND b.filing_id = t.filing_id AND b.month = t.month
JOIN cells o ON o.account = other AND o.filing_id = t.filing_id AND o.month = t.month
WHERE abs(t.value - (b.value + sign * o.value)) > 1"""

REPORTING_CALENDAR_SQL = f"""
WITH {CURRENT_CTE},
months AS (
  SELECT make_date(y.generate_series::INTEGER, m.generate_series::INTEGER, 1) AS month
  FROM generate_series(2018, 2023) y CROSS JOIN generate_series(1, 12) m
),
entries AS (
  SELECT c.entity_id, m.month, c.status, c.report_every,
         row_number() OVER (PARTITION BY c.entity_id, m.month ORDER BY effective_on DESC,
                            recorded_at DESC NULLS LAST, change_id DESC NULLS LAST) AS place
  FROM insurer_status c JOIN months m ON c.effective_on <= last_day(m.month)
),
filed AS (
  SELECT entity_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
         bool_or(statement = 'balance') AS balance, bool_or(statement = 'income') AS income
  FROM current_lines GROUP BY ALL
)
SELECT i.entity_id, m.month, e.status,
       coalesce(e.status = 'active' AND month(m.month) % greatest(coalesce(e.report_every, 1), 1) = 0,
                false) AS due,
       coalesce(f.balance, false) AS balance_filed, coalesce(f.income, false) AS income_filed
FROM insurers i CROSS JOIN months m
LEFT JOIN entries e ON e.entity_id = i.entity_id AND e.month = m.month AND e.place = 1
LEFT JOIN filed f ON f.entity_id = i.entity_id AND f.month = m.month"""

LABEL_SUGGESTIONS_SQL = f"""
WITH unknown AS ({UNKNOWN_LABELS_SQL}),
compared AS (
  SELECT u.sector, u.statement, u.account, u.lines, c.label, c.account AS suggested_account, c.label_id,
         levenshtein(trim(regexp_replace(lower(u.account), '[ \\x{{00A0}}\\t\\r\\n]+', ' ', 'g')),
                     trim(regexp_replace(lower(c.label), '[ \\x{{00A0}}\\t\\r\\n]+', ' ', 'g'))) AS distance
  FROM unknown u JOIN account_chart c USING (statement)
  WHERE length(u.account) < 200
)
SELECT sector, statement, account, lines, label, suggested_account, CAST(distance AS INTEGER) AS distance
FROM compared WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY sector, statement, account ORDER BY distance, label_id) = 1"""

_RECEIVED_SQL = YEAR_END_INDICATORS_SQL.replace(
    "FROM statement_lines",
    "FROM (SELECT * FROM statement_lines WHERE submitted_at < TIMESTAMP '2022-07-01 00:00:00')")
_AS_ROWS = f"UNPIVOT INCLUDE NULLS (value FOR indicator IN ({INDICATOR_NAMES}))"
INDICATOR_REVISIONS_SQL = f"""
WITH old_wide AS ({_RECEIVED_SQL}), new_wide AS ({YEAR_END_INDICATORS_SQL}),
old_rows AS (SELECT * FROM old_wide {_AS_ROWS}),
new_rows AS (SELECT * FROM new_wide {_AS_ROWS})
SELECT sector, entity_id, year, indicator, o.value AS old_value, n.value AS new_value
FROM old_rows o FULL JOIN new_rows n USING (sector, entity_id, year, indicator)
WHERE year < 2022 AND ((o.value IS NULL) <> (n.value IS NULL)
                       OR abs(o.value - n.value) > 1e-9 * greatest(abs(o.value), abs(n.value)))"""

PREMIUM_COMPLETION_SQL = f"""
WITH {LANDED_CTE},
stated AS (
  SELECT l.filing_id, l.sector, l.entity_id, l.submitted_at,
         CAST(date_trunc('month', l.report_date) AS DATE) AS m,
         any_value({_MONTH_LIST}[month(l.report_date)]) AS premium
  FROM landed l JOIN account_chart c ON c.statement = l.statement AND c.label = l.account
   AND (c.sector IS NULL OR c.sector = l.sector)
  WHERE l.statement = 'income' AND c.account = 'Premium Income' AND year(l.report_date) BETWEEN 2018 AND 2023
    AND l.sector IN ('life_insurance', 'non_life_insurance')
  GROUP BY ALL HAVING count(*) = 1 AND premium IS NOT NULL
),
firsts AS (
  SELECT *, date_diff('month', m, CAST(date_trunc('month', submitted_at) AS DATE)) AS delay FROM stated
  QUALIFY row_number() OVER (PARTITION BY sector, entity_id, m ORDER BY submitted_at, filing_id) = 1
),
triangle AS (
  SELECT f.sector, f.m, date_diff('month', f.m, DATE '2022-06-01') AS age, d.generate_series AS d,
         coalesce(sum(f.premium) FILTER (f.delay <= d.generate_series), 0) AS c, min(f.delay) AS soonest
  FROM firsts f CROSS JOIN generate_series(0, 24) d GROUP BY ALL
),
factors AS (
  SELECT a.sector, a.d, CASE WHEN sum(a.c) = 0 THEN 1 ELSE sum(b.c) / sum(a.c) END AS f
  FROM triangle a JOIN triangle b ON b.sector = a.sector AND b.m = a.m AND b.d = a.d + 1
  WHERE a.age > a.d GROUP BY ALL
)
SELECT t.sector, t.m AS Periode, CAST(t.age AS INTEGER) AS age, t.c AS received,
       t.c * coalesce((SELECT product(f) FROM factors f WHERE f.sector = t.sector AND f.d >= t.age), 1) AS estimated,
       e.c AS final
FROM triangle t JOIN triangle e ON e.sector = t.sector AND e.m = t.m AND e.d = 24
WHERE t.age >= 0 AND t.d = least(t.age, 24) AND t.soonest <= t.age"""

UNIT_BREAKS_SQL = f"""
WITH {CURRENT_CTE},
amounts AS (
  SELECT *, abs({_MONTH_LIST}[month(report_date)]) AS amount FROM current_lines
  WHERE {_MONTH_LIST}[month(report_date)] <> 0
),
usual AS (SELECT entity_id, sector, statement, account, median(amount) AS usual FROM amounts GROUP BY ALL),
steps AS (
  SELECT a.filing_id, a.entity_id, a.sector, a.statement, a.report_date,
         CAST(round(log10(a.amount / u.usual) / 3) AS INTEGER) AS step
  FROM amounts a JOIN usual u USING (entity_id, sector, statement, account)
),
counted AS (
  SELECT filing_id, entity_id, sector, statement, report_date, step, count(*) AS matching FROM steps GROUP BY ALL
),
of_filing AS (SELECT filing_id, count(*) AS lines FROM steps GROUP BY filing_id)
SELECT filing_id, entity_id, sector, statement, report_date, step, matching, lines
FROM counted JOIN of_filing USING (filing_id) WHERE step <> 0 AND 2 * matching > lines"""

PORTFOLIO_TRANSFERS_SQL = f"""
WITH {SERIES_CTE},
reserves AS (
  SELECT sector, entity_id, Periode, value, lag(value) OVER (PARTITION BY sector, entity_id ORDER BY Periode) AS before
  FROM statement_series WHERE account = 'Total Technical Reserve'
)
SELECT g.sector, g.Periode, g.entity_id AS giver_id, r.entity_id AS receiver_id,
       g.before - g.value AS fall, r.value - r.before AS rise
FROM reserves g JOIN reserves r ON r.sector = g.sector AND r.Periode = g.Periode AND r.entity_id <> g.entity_id
WHERE g.before > 0 AND g.value - g.before <= -0.1 * g.before
  AND abs((r.value - r.before) - (g.before - g.value)) <= 0.01 * (g.before - g.value)"""

REPORTING_STREAKS_SQL = f"""
WITH calendar AS ({REPORTING_CALENDAR_SQL}),
due AS (
  SELECT entity_id, 'balance' AS statement, month, balance_filed AS filed FROM calendar WHERE due
  UNION ALL SELECT entity_id, 'income', month, income_filed FROM calendar WHERE due
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, statement ORDER BY month)
          - row_number() OVER (PARTITION BY entity_id, statement, filed ORDER BY month) AS run,
         max(month) OVER (PARTITION BY entity_id, statement) AS last_due
  FROM due
)
SELECT entity_id, statement, min(month) AS first_month, max(month) AS last_month, filed, count(*) AS reports,
       max(month) = any_value(last_due) AS latest
FROM placed GROUP BY entity_id, statement, filed, run"""

SOLVENCY_COVER_SQL = """
WITH newest AS (
  SELECT * FROM capital_returns WHERE as_of IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id, as_of ORDER BY submitted_at DESC, return_id DESC) = 1
),
needed AS (
  SELECT entity_id, as_of, available,
         CASE WHEN len(charges) > 0 AND len(list_filter(charges, lambda x: x.amount IS NULL)) = 0
              THEN greatest(coalesce(minimum, 0), list_sum(list_transform(charges, lambda x: x.amount))) END AS required
  FROM newest
),
covered AS (SELECT *, available / nullif(required, 0) AS cover FROM needed),
marked AS (
  SELECT *, cover < 1.2 AS short,
         max(CASE WHEN cover IS NULL OR cover >= 1.2 THEN as_of END)
           OVER (PARTITION BY entity_id ORDER BY as_of) AS last_well
  FROM covered
)
SELECT entity_id, as_of, available, required, cover, short,
       CASE WHEN short THEN min(as_of) OVER (PARTITION BY entity_id, last_well, short) END AS short_since
FROM marked"""

NEAREST_PEERS_SQL = f"""WITH {PANEL_CTE},
{_UNPIVOT_YEAR_END},
complete AS (
  SELECT *, rank() OVER (PARTITION BY sector, year, indicator ORDER BY value) AS place
  FROM (SELECT *, count(*) OVER (PARTITION BY sector, entity_id, year) AS known FROM year_end_long)
  WHERE known = 13
),
pairs AS (
  SELECT a.sector, a.entity_id, a.year, b.entity_id AS peer_id,
         CAST(sum((a.place - b.place) * (a.place - b.place)) AS BIGINT) AS distance
  FROM complete a JOIN complete b USING (sector, year, indicator) WHERE a.entity_id <> b.entity_id GROUP BY ALL
)
SELECT sector, entity_id, year, peer_id, distance,
       row_number() OVER (PARTITION BY sector, entity_id, year ORDER BY distance, peer_id) AS rank
FROM pairs QUALIFY rank <= 5"""


QUERIES = {
    "nearest_peers": NEAREST_PEERS_SQL,
    "label_suggestions": LABEL_SUGGESTIONS_SQL,
    "indicator_revisions": INDICATOR_REVISIONS_SQL,
    "other_balance_series": OTHER_BALANCE_SERIES_SQL,
    "income_sum_breaks": INCOME_SUM_BREAKS_SQL,
    "reporting_calendar": REPORTING_CALENDAR_SQL,
    "streaming_filing_ingest": FILING_UPSERT_SQL,
    "streaming_quarantine": REJECTED_LINES_SQL,
    "year_end_reports": YEAR_END_REPORTS_SQL,
    "statement_series": STATEMENT_SERIES_SQL,
    "december_conflicts": DECEMBER_CONFLICTS_SQL,
    "missing_income_accounts": MISSING_INCOME_ACCOUNTS_SQL,
    "missing_year_end_reports": MISSING_YEAR_END_REPORTS_SQL,
    "year_end_account_list": YEAR_END_ACCOUNT_LIST_SQL,
    "first_n_accounts": FIRST_N_ACCOUNTS_SQL,
    "harmonized_income_lines": HARMONIZED_INCOME_LINES_SQL,
    "monthly_long_values": MONTHLY_LONG_VALUES_SQL,
    "ordered_statement_rows": ORDERED_STATEMENT_ROWS_SQL,
    "account_subset_series": ACCOUNT_SUBSET_SERIES_SQL,
    "balance_series_wide": BALANCE_SERIES_WIDE_SQL,
    "combined_panel": COMBINED_PANEL_SQL,
    "tracked_trends": TRACKED_TRENDS_SQL,
    "financial_indicators": FINANCIAL_INDICATORS_SQL,
    "year_end_indicators": YEAR_END_INDICATORS_SQL,
    "underwriting_loss_insurers": UNDERWRITING_LOSS_INSURERS_SQL,
    "liquidity_shortfall": LIQUIDITY_SHORTFALL_SQL,
    "top_roa_insurers": TOP_ROA_INSURERS_SQL,
    "premium_growth_leaders": PREMIUM_GROWTH_LEADERS_SQL,
    "sector_indicator_quantiles": SECTOR_INDICATOR_QUANTILES_SQL,
    "peer_indicator_gaps": PEER_INDICATOR_GAPS_SQL,
    "indicator_percentile_ranks": INDICATOR_PERCENTILE_RANKS_SQL,
    "rolling_12m_means": ROLLING_12M_MEANS_SQL,
    "yoy_growth_all_accounts": YOY_GROWTH_ALL_ACCOUNTS_SQL,
    "income_monthly_flows": INCOME_MONTHLY_FLOWS_SQL,
    "interval_difference": INTERVAL_DIFFERENCE_SQL,
    "sector_monthly_totals": SECTOR_MONTHLY_TOTALS_SQL,
    "sector_loss_rate_series": SECTOR_LOSS_RATE_SERIES_SQL,
    "market_share": MARKET_SHARE_SQL,
    "market_hhi": MARKET_HHI_SQL,
    "source_inventory": SOURCE_INVENTORY_SQL,
    "filing_delays": FILING_DELAYS_SQL,
    "filing_coverage": FILING_COVERAGE_SQL,
    "unregistered_filers": UNREGISTERED_FILERS_SQL,
    "sector_mismatch": SECTOR_MISMATCH_SQL,
    "unknown_labels": UNKNOWN_LABELS_SQL,
    "repeated_loads": REPEATED_LOADS_SQL,
    "insurer_directory": INSURER_DIRECTORY_SQL,
    "silent_insurers": SILENT_INSURERS_SQL,
    "label_normalization": LABEL_NORMALIZATION_SQL,
    "restated_months": RESTATED_MONTHS_SQL,
    "resubmission_changes": RESUBMISSION_CHANGES_SQL,
    "premium_completion": PREMIUM_COMPLETION_SQL,
    "unit_breaks": UNIT_BREAKS_SQL,
    "portfolio_transfers": PORTFOLIO_TRANSFERS_SQL,
    "reporting_streaks": REPORTING_STREAKS_SQL,
    "solvency_cover": SOLVENCY_COVER_SQL,
    "live_trends": TRACKED_TRENDS_SQL,
    "maintained_panel": COMBINED_PANEL_SQL,
}
