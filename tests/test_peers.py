"""Peer ranks, quartiles and concentration on values worked out by hand."""

import pytest

from premia.plans.indicators import concentration, percentile_ranks, quartiles, ranked_among_peers

GROUP = ["sector", "year", "indicator"]


def test_ranks_and_quartiles_with_ties_one_and_two_values(spark):
    values = {"ties": [1.0, 2.0, 2.0, 4.0, 9.0], "one": [7.0], "two": [1.0, 2.0]}
    rows = [("life_insurance", i, 2020, name, v) for name, vs in values.items() for i, v in enumerate(vs)]
    long = spark.createDataFrame(rows, "sector string, entity_id long, year int, indicator string, value double")
    ranked = ranked_among_peers(spark, long, GROUP)
    pct = {(r["indicator"], r["entity_id"]): r["pct"] for r in percentile_ranks(ranked, GROUP).collect()}
    assert [pct["ties", i] for i in range(5)] == [0.0, 0.25, 0.25, 0.75, 1.0]
    assert pct["one", 0] == 0.0 and [pct["two", i] for i in range(2)] == [0.0, 1.0]
    found = {r["indicator"]: tuple(r)[3:] for r in quartiles(ranked, GROUP).collect()}
    assert found["ties"] == (5, 1.0, 2.0, 2.0, 4.0, 9.0)
    assert found["one"] == (1, 7.0, 7.0, 7.0, 7.0, 7.0)
    assert found["two"] == pytest.approx((2, 1.0, 1.25, 1.5, 1.75, 2.0))


def test_concentration(spark):
    shares = [("life_insurance", i, 2020, s) for i, s in enumerate([0.4, 0.2, 0.1, 0.1, 0.1, 0.1, None])]
    shares += [("social_insurance", 1, 2020, 1.0), ("reassurance", 1, 2020, None)]
    frame = spark.createDataFrame(shares, "sector string, entity_id long, year int, share double")
    found = {r["sector"]: tuple(r)[2:] for r in concentration(frame).collect()}
    assert found == {"life_insurance": pytest.approx((6, 0.24, 0.9)), "social_insurance": (1, 1.0, 1.0)}
