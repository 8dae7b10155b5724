"""Shards of near equal size: bounds on sizes, numbering, and alike documents together."""

import random
from zlib import crc32

from premia.llm import kd_shards


def check(rows, texts, shards, allowed):
    """Every document once, shards numbered without gaps and near equal in bytes."""
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted(
        (len((t or "").encode()) + 16, crc32((t or "").encode())) for t in texts)
    slots, sizes = {}, dict.fromkeys(range(shards), 0)
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    mean = sum(sizes.values()) / shards
    assert max(abs(size - mean) for size in sizes.values()) <= allowed
    return sizes


def test_sizes_with_a_hot_source(spark, make_documents):
    rng = random.Random(5)
    rows = [(i, "é" * rng.randint(0, 200), rng.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}")
            for i in range(3000)]
    rows += [(7, "same", "en", "hot")] * 30 + [(None, None, None, None), (None, "x", "en", "hot")]
    documents = make_documents(rows).selectExpr("*", "1 as shard", "2 as slot", "3 as size", "'a' as slice")
    got = kd_shards.sharded(spark, documents, 7).collect()
    check(got, [r[1] for r in rows], 7, 1500)
    again = kd_shards.sharded(spark, documents.repartition(5), 7).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_alike_documents_share_shards(spark, make_documents):
    rows = [(i, "w" * 50, "en", "a" if i % 2 else "b") for i in range(2000)]
    got = kd_shards.sharded(spark, make_documents(rows), 2).collect()
    mixed = sum(1 for r in got if (r.shard == got[0].shard) != (r.doc_id % 2 == got[0].doc_id % 2))
    assert mixed <= 10


def test_target_size_few_and_no_documents(spark, make_documents):
    texts = ["a" * 984] * 64
    got = kd_shards.sharded(spark, make_documents(list(enumerate(texts))), target_bytes=16_000).collect()
    assert {r.shard for r in got} == {0, 1, 2, 3}
    assert len(kd_shards.sharded(spark, make_documents([(1, "a"), (2, "b")]), 8).collect()) == 2
    assert kd_shards.sharded(spark, make_documents([]), 8).count() == 0
