"""Wrong units and moved portfolios, planted in made-up filings."""

import os
import random
from datetime import datetime

import pytest

from compare import data_dir
from premia.plans import supervision
from premia.sources.tables import STATEMENT_LINES_SCHEMA


@pytest.fixture
def source(spark, scratch):
    """A source folder with the given statement lines and the standard chart."""
    def make(lines):
        os.symlink(f"{data_dir('odd')}/account_chart.parquet", f"{scratch}/account_chart.parquet")
        spark.createDataFrame(lines, STATEMENT_LINES_SCHEMA).write.parquet(f"{scratch}/statement_lines.parquet")
        return scratch
    return make


def line(filing, no, entity, date, account, months):
    return (filing, no, entity, "life_insurance", "balance", date, account, *months, datetime(2024, 1, 1))


def test_filings_in_thousands_are_found_and_growth_is_not(spark, source):
    lines, accounts = [], ["Total Assets", "Total Equities", "Cash and Bank", "Own account"]
    for entity in (1, 2):
        for m in range(1, 13):
            scale = {(1, 5): 1000.0, (2, 9): 0.001, (2, 10): 0.001}.get((entity, m), 1.0)
            for i, account in enumerate(accounts):
                # Amounts double over the year; one line of the broken filings is right, one is empty.
                own = 1.0 if i == 3 else scale
                amount = 0.0 if (i, m) == (2, 5) else -(i + 2.0) * 1e6 * 2 ** (m / 12) * own
                lines.append(line(100 * entity + m, i, entity, f"2021-{m:02d}-28", account, [amount] * 12))
    found = {(r.filing_id, r.step, r.matching, r.lines) for r in supervision.unit_breaks(spark, source(lines)).collect()}
    assert found == {(105, 1, 2, 3), (209, -1, 3, 4), (210, -1, 3, 4)}


def test_transfers_equal_comparing_all_pairs(spark, source):
    rng, series = random.Random(6), {}
    for entity in range(40):
        values = [rng.choice([None, 1e4, 2e4])] + [None] * 11
        for m in range(1, 12):
            step = rng.choice([-1000, 1000, 1010, 990, 1011, 989, -5000, 5049, 5050, 5051, 0])
            values[m] = None if rng.random() < 0.1 else (values[m - 1] or 2e4) + step
        series[entity] = values
    expected = set()
    for m in range(1, 12):
        change = {e: (v[m - 1], v[m] - v[m - 1]) for e, v in series.items() if None not in (v[m], v[m - 1])}
        for giver, (before, lost) in change.items():
            if before > 0 and lost <= -0.1 * before:
                expected |= {(m + 1, giver, e, -lost, gained) for e, (_, gained) in change.items()
                             if e != giver and abs(gained + lost) <= 0.01 * -lost}
    lines = [line(e, 1, e, "2021-12-31", supervision.RESERVE, v) for e, v in series.items()]
    got = [(r.Periode.month, r.giver_id, r.receiver_id, r.fall, r.rise)
           for r in supervision.portfolio_transfers(spark, source(lines)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 50
