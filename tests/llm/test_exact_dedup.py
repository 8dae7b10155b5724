"""Exact deduplication against a plain dictionary, with odd texts made up for the test."""

from collections import defaultdict

from pyspark.sql import functions as F

from premia.llm import exact_dedup
from premia.session import new_work_dir

ROWS = [(5, "one two"), (3, "one\ttwo\n"), (9, "onetwo"), (2, None), (8, ""), (7, " \x0b\x0c\r"),
        (1, "other"), (4, "a b"), (6, "ab"), (10, "é" * 70000), (11, "é" * 70000 + " "),
        (12, "OTHER")] + [(100 + i, "common  text" + " " * (i % 3)) for i in range(60)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        text = text or ""
        groups[text.translate({ord(c): None for c in " \t\n\x0b\x0c\r"})].append((-len(text), doc_id))
    keep = {doc_id: (min(g)[1], len(g), doc_id == min(g)[1]) for g in groups.values() for _, doc_id in g}
    return keep


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_matches_grouping_by_text(spark, make_documents):
    assert found(exact_dedup.deduplicated(spark, make_documents(ROWS))) == expected(ROWS)


def test_digests_that_cover_several_texts_are_told_apart(spark, make_documents):
    weak = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    assert found(exact_dedup.deduplicated(spark, make_documents(ROWS), weak)) == expected(ROWS)


def test_a_store_takes_more_documents_later(spark, make_documents):
    store = new_work_dir(spark, "test-store")
    exact_dedup.add_documents(spark, make_documents(ROWS[:20]), store)
    exact_dedup.add_documents(spark, make_documents(ROWS[20:]), store)
    assert found(exact_dedup.decisions(spark, store)) == expected(ROWS)


def test_repeated_rows_keep_one_and_clashing_columns_come_back(spark, make_documents):
    documents = make_documents([(1, "same"), (1, "same"), (None, "same")]).withColumns(
        {"digest": F.lit("own"), "kept": F.lit(7)})
    rows = exact_dedup.deduplicated(spark, documents).collect()
    assert sorted(r.kept for r in rows) == [False, False, True]
    assert {(r.document.digest, r.document.kept, r.group_size, r.keep_id) for r in rows} == {
        ("own", 7, 3, 1)}


def test_no_documents(spark, make_documents):
    assert exact_dedup.deduplicated(spark, make_documents([])).count() == 0
