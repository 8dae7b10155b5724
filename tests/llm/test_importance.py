"""Weights and draws against plain loops over the same texts."""

import math
import re
from collections import Counter
from hashlib import sha256
from random import Random
from zlib import crc32

import pytest

from premia.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       "".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 50
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest, percent, least):
    corpus = [(doc_id, *features(text, longest)) for doc_id, text in rows]
    s, t = Counter(b for *_, own in corpus for b in own), Counter(b for x in target for b in features(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
            for b in range(50)]
    result = []
    for doc_id, n_words, own in corpus:
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        result.append([doc_id, len(own), weight,
                       weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    ranked = sorted((r for r in result if r[5] >= least), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for place, row in enumerate(ranked[:len(ranked) * percent // 100], 1):
        row[4] = place
    return sorted((tuple(r[:5]) for r in result), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_against_loops(spark, make_documents, longest):
    rng = Random(1)
    words = ["Ab", "cd-x", "É1", "日本", "e\x00f", "GH", "i'j", "_", "K2"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "ab " * 30_000), (None, "cd " * 9), rows[3], rows[3]]
    target = ["cd x É1", None, "日本 GH"]
    documents = make_documents(rows).selectExpr("*", "1 as score", "2 as rank", "'a' as features")
    got = importance.resampled(spark, documents, spark.createDataFrame([(t,) for t in target], "text string"),
                               drawn_percent=30, min_words=5, run_words=longest, buckets=50)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(rows, target, longest, 30, 5)


def test_nothing_to_draw_from(spark, make_documents):
    target = make_documents([(1, "a")])
    assert importance.resampled(spark, make_documents([]), target).count() == 0
    assert importance.resampled(spark, target, make_documents([])).first()["rank"] is None
