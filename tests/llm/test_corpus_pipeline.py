"""Stages keep documents without an id, each by its own verdict; texts are made up."""

import random

import corpus_pipeline


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghi", k=rng.randint(2, 9))) for _ in range(n))


def test_documents_without_an_id_pass_by_their_own_verdict(spark, make_documents):
    clean, near = [prose(i) for i in range(4)], prose(0, 80) + " more"
    rows = [(1, clean[0]), (2, clean[1]), (None, clean[2]), (None, clean[3]), (None, near), (None, "short")]
    docs = make_documents([(*row, "en", "web") for row in rows])
    kept = corpus_pipeline.pass_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([*clean, near])
    kept = corpus_pipeline.drop_near_copies(spark, kept, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, clean[0]), (2, clean[1]), (0, clean[2]), (0, clean[3])])
    mixed = corpus_pipeline.mix_sources(spark, kept, "").collect()
    # One source, filled to one and a half times its size: every text once or twice.
    assert {r.text for r in mixed} == set(clean) and len(mixed) == 6
    assert {r.text for r in mixed if r.doc_id is None} == set(clean[2:])


def test_odd_rows_go_by_their_own_verdict(spark, make_documents):
    text = prose(1)
    rows = [(1, text), (1, "buy now"), (1, text), (2, text), (3, text + " more"), (4, None), (5, prose(2))]
    docs = make_documents([(*row, "en", "web") for row in rows]).selectExpr(
        "*", "doc_id as given_id", "'own' as document", "doc_id + 10 as row", "0 as component_id")
    for stage, count in [(corpus_pipeline.pass_quality, 5), (corpus_pipeline.drop_exact_copies, 5),
                         (corpus_pipeline.drop_near_copies, 4)]:
        kept = stage(spark, docs, "")
        found = kept.collect()
        assert kept.columns == docs.columns and len(found) == count, stage
        assert all(r.given_id == r.doc_id and r.row == r.doc_id + 10 and r.document == "own" for r in found)
    taken = corpus_pipeline.mix_sources(spark, docs.where("doc_id in (1, 5)"), "").collect()
    assert sum(len(r.text.split()) for r in taken) <= 1.5 * 242 + 80


def test_all_stages_on_a_table_and_on_an_empty_one(spark, make_documents, tmp_path):
    rows = [(i, prose(i // 2), "en", "web") for i in range(8)] + [(9, "short", "en", "web")]
    for name, given in (("some", rows), ("none", [])):
        make_documents(given).write.parquet(str(tmp_path / name / "documents.parquet"))
        encoded = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert len(encoded) == (6 if given else 0) and {r.doc_id for r in encoded} <= {0, 2, 4, 6}
        assert all(r.decoded.replace("</w>", "").split() for r in encoded)
