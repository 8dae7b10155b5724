"""Removed bytes against a search of every passage, on made-up texts with shared parts."""

import random

from premia.llm import passage_dedup, spans


def direct(rows):
    first, out = {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = [True] * 50
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def check(spark, make_documents, rows):
    documents = make_documents(rows)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in spans.without_spans(
        documents, passage_dedup.repeated_passages(spark, documents)).collect()}
    assert got == direct(rows)


def test_matches_searching_every_passage(spark, make_documents):
    rng = random.Random(7)
    prose = lambda n: "".join(rng.choices("abcde é\n\0", k=n))
    parts = [prose(n) for n in (48, 49, 50, 51, 60, 120, 400)]
    texts = ["".join(rng.choice(parts)[rng.randint(0, 3):] + prose(rng.randint(0, 90))
                     for _ in range(rng.randint(1, 6))) for _ in range(120)]
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 3000, "ab" * 900, "ab" * 30, texts[3], texts[3],
              prose(50), "\0" * 70, "\0" * 60]
    check(spark, make_documents, list(enumerate(texts)))


def test_groups_that_span_slices(spark, make_documents, monkeypatch):
    monkeypatch.setattr(passage_dedup, "ORDERED", 40)
    batches = [r for r in passage_dedup._span_batches(iter([sorted_stretches(20), sorted_stretches(20, 20)]))]
    found = {(d, a, b) for r in batches for d, a, b in zip(*(r.column(i).to_pylist() for i in range(3)))}
    assert found == {(i, 0, 60) for i in range(1, 40)}


def sorted_stretches(n, first=0):
    import pyarrow as pa
    text = bytes(range(65, 125))
    return pa.RecordBatch.from_arrays(
        [pa.array([7] * n), pa.array(range(first, first + n)), pa.array([0] * n, pa.int32()),
         pa.array([text] * n, pa.binary()), pa.array([3] * n)],
        ["address", "doc_id", "start", "stretch", "text_key"])


def test_no_documents_and_null_ids(spark, make_documents):
    for rows, removed in (([], []), ([(None, "z" * 80), (1, "z" * 80)], [0, 80])):
        documents = make_documents(rows)
        got = spans.without_spans(documents, passage_dedup.repeated_passages(spark, documents)).collect()
        assert sorted(r.n_removed for r in got) == removed
        assert all(r.doc_id is None for r in got if r.n_removed)


def test_rows_that_share_an_id_or_have_none_lose_their_own_passages(spark, make_documents):
    rng = random.Random(9)
    whole, passage, other, more = ("".join(rng.choices("abcdefgh ", k=n)) for n in (200, 90, 150, 120))
    for shared_id in (None, 7):
        rows = [(1, whole), (2, passage), (shared_id, whole), (shared_id, "#" + passage + "#" + other),
                (shared_id, more), (shared_id, "short")]
        documents = make_documents(rows)
        got = spans.without_spans(documents, passage_dedup.repeated_passages(spark, documents)).collect()
        assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got) == sorted(
            [(1, whole), (2, passage), *((shared_id or 0, t) for t in ("", "##" + other, more, "short"))])
