"""Top-k and row numbering against brute force, with ties and one very large group."""

import random

from pyspark.sql import functions as F

from premia.operators.ranking import number_rows, top_k


def made_rows(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of all rows; scores repeat to force ties.
        group = "big" if i % 3 == 0 else f"g{i % 17}"
        rows.append((group, i, float(rnd.randint(0, 40))))
    return rows


def test_top_k_matches_brute_force(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "grp string, id long, score double")
    got = {(r["grp"], r["rank"]): r["id"] for r in
           top_k(df, ["grp"], [F.col("score").desc(), F.col("id").asc()], 5, salt_on=["id"]).collect()}
    want = {}
    for grp in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == grp), key=lambda r: (-r[2], r[1]))
        for rank, r in enumerate(ordered[:5], start=1):
            want[(grp, rank)] = r[1]
    assert got == want


def test_top_k_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0)], "grp string, id long, score double")
    got = [(r["rank"], r["id"]) for r in
           top_k(df, ["grp"], [F.col("score").desc(), F.col("id").asc()], 10).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 1)]


def test_number_rows_matches_brute_force(spark):
    rows = made_rows(2000, seed=2)
    df = spark.createDataFrame(rows, "grp string, id long, score double").repartition(7)
    got = {r["id"]: r["row_no"] for r in number_rows(spark, df, ["grp"], ["score", "id"]).collect()}
    want = {}
    for grp in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == grp), key=lambda r: (r[2], r[1]))
        for pos, r in enumerate(ordered, start=1):
            want[r[1]] = pos
    assert got == want


def test_numbered_rows_are_not_shuffled_again(spark, capsys):
    df = spark.createDataFrame(made_rows(100), "grp string, id long, score double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        number_rows(spark, df, ["grp"], ["score", "id"]).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
