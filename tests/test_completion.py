"""Late premiums: factors and estimates of a triangle worked out by hand."""

import datetime as dt

from premia.plans import completion


def test_a_small_triangle(spark):
    month = lambda m: dt.date(2022, m, 1)
    # March 100 at once, 20 after one month, 30 after two; April 200 and 100; May 50; June nothing yet.
    premiums = spark.createDataFrame(
        [("life", month(3), p, d) for p, d in ((60.0, 0), (40.0, 0), (20.0, 1), (30.0, 2))]
        + [("life", month(4), 200.0, 0), ("life", month(4), 100.0, 1), ("life", month(4), 7.0, 9),
           ("life", month(5), 50.0, 0), ("life", month(6), 80.0, 1)],
        "sector string, Periode date, premium double, delay int")
    months = completion.development(premiums, month(5)).cache()
    factors = {r.delay: r.factor for r in completion.growth_factors(months).collect()}
    assert factors == {0: (120 + 300) / (100 + 200), 1: 150 / 120}
    known = {r.Periode.month: (r.age, r.came, r.known[:3], r.known[24]) for r in months.collect()}
    assert known == {3: (2, True, [100, 120, 150], 150), 4: (1, True, [200, 300, 300], 307),
                     5: (0, True, [50, 50, 50], 50), 6: (-1, False, [0, 80, 80], 80)}
