"""Shares of an indicator's change against all orders, nearest rows against all distances."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from compare import data_dir
from premia.functions.indicators import INDICATORS
from premia.operators.nearest import blocks_with_reach, nearest_rows, searched_blocks
from premia.plans import comparison
from premia.plans.indicators import year_end_indicators

# Each indicator written out, from its accounts' amounts in the order in which they are listed.
FORMULAS = {
    "combined_rate": lambda claims, costs, premium: (claims + costs) / premium,
    "retention_rate": lambda ceded, premium: 1 - ceded / premium,
    "liquid_cover": lambda cash, deposits, payable: (cash + deposits) / payable,
    "investment_adequacy": lambda cash, invested, reserve: (cash + invested) / reserve,
    "premium_to_claim_and_ga": lambda premium, claims, admin: premium / (claims + admin),
}


def averaged_over_orders(formula, old, new):
    """Mean change at each amount's switch, over all orders; None where a mix has no value."""
    total, orders = [0.0] * len(old), list(permutations(range(len(old))))
    try:
        for order in orders:
            mix = list(old)
            for i in order:
                before = formula(*mix)
                mix[i] = new[i]
                total[i] += formula(*mix) - before
    except ZeroDivisionError:
        return [None] * len(old)
    return [t / len(orders) for t in total]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_shares_equal_the_mean_over_all_orders(spark, dataset):
    source = data_dir(dataset)
    values = {(r.sector, r.entity_id, r.year, i): r[i]
              for r in year_end_indicators(spark, source).collect() for i in INDICATORS}
    rows = defaultdict(dict)
    for r in comparison.indicator_drivers(spark, source).collect():
        rows[r.sector, r.entity_id, r.year, r.indicator][r.account] = (r.old_value, r.new_value, r.contribution)
    assert set(rows) == {(s, e, y, i) for (s, e, y, i), v in values.items()
                         if None not in (v, values.get((s, e, y - 1, i)))} and rows
    for (sector, entity, year, indicator), of_account in rows.items():
        old, new, shares = zip(*(of_account[a] for a in comparison.operands(indicator)))
        formula = FORMULAS.get(indicator, lambda part, whole: part / whole)
        assert list(shares) == pytest.approx(averaged_over_orders(formula, old, new), rel=1e-9, abs=1e-9)
        before, after = values[sector, entity, year - 1, indicator], values[sector, entity, year, indicator]
        assert (formula(*old), formula(*new)) == pytest.approx((before, after))
        if None not in shares:
            assert sum(shares) == pytest.approx(after - before, rel=1e-9, abs=1e-9)


def test_nearest_rows_equal_comparing_all_pairs(spark):
    rng, rows, names = random.Random(4), [], ["x", "y", "z"]
    for group, size in (("big", 1500), ("small", 3), ("one", 1)):
        for i in range(size):
            # Most rows lie along a line; some are alone, some equal.
            place = rng.randint(1, size)
            near = [min(size, max(1, place + rng.randint(-5, 5))) for _ in names]
            rows.append((group, i, size, *(near if rng.random() < 0.98 else [rng.randint(1, size) for _ in names])))
    rows += [("big", 2000 + i, 1500, 7, 7, 7) for i in range(100)]
    points = spark.createDataFrame(rows, "kind string, id long, n long, x long, y long, z long")
    expected = set()
    for kind, i, _, *place in rows:
        others = sorted((sum((a - b) ** 2 for a, b in zip(place, r[3:])), r[1]) for r in rows
                        if r[0] == kind and r[1] != i)
        expected |= {(kind, i, rank, peer, distance) for rank, (distance, peer) in enumerate(others[:4], 1)}
    got = [tuple(r) for r in nearest_rows(spark, points, ["kind"], "id", names, "n", 4).collect()]
    assert len(got) == len(expected) and set(got) == expected
    blocks = blocks_with_reach(spark, points, ["kind"], "id", names, "n", 4)
    n = blocks.where("kind = 'big'").select("block").distinct().count()
    assert n == 25 and searched_blocks(blocks, ["kind"], names).where("kind = 'big'").count() < n * n / 2
