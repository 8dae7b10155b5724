"""Aligned tokens against plain loops over what the tokenizer libraries return."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from premia.llm import token_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (token_links.BYTE_LEVEL, token_links.PIECES)]
# Texts made up for the test.
TEXTS = ["Hello, world's  best thing", "<|endoftext|> </s> <s>", "é 日本 𝔘 x\ty\n\n", " ", "a" * 3000, "▁odd",
         "the the the cat", "the cat sat", "", None, "12½ don't", "\x00\x7f", "the the the cat"]


def plain_groups(text, a, b):
    """Groups as lists of ids, walking both sides byte by byte."""
    if not text:
        return []
    byte_of = {s: i for i, s in enumerate(token_links.byte_symbols())}
    tokens_a = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    tokens_b = [(i, bytes([int(p[3:-1], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
                for i in b.encode(text) for p in [b.id_to_piece(i)]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (tokens_a, tokens_b)):
        return []
    groups, at_a, at_b, own = [], 0, 0, ([], [])
    while tokens_a or tokens_b:
        side = 0 if at_a <= at_b and tokens_a else 1
        token, data = (tokens_a, tokens_b)[side].pop(0)
        own[side].append(token)
        at_a, at_b = at_a + len(data) * (side == 0), at_b + len(data) * (side == 1)
        if at_a == at_b:
            groups.append(own)
            own = ([], [])
    return groups


def test_against_loops(spark, make_documents, monkeypatch):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    links = [Counter((x, y) for left, right in plain_groups(t, a, b) for x in left for y in right) for t in TEXTS]
    count, highest = Counter(pair for own in links for pair in own), defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    wanted = []
    for doc_id, (text, own) in enumerate(zip(TEXTS, links)):
        groups = plain_groups(text, a, b)
        wanted.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), own.total(),
                       sum(n for (x, y), n in own.items() if count[x, y] == highest[x]),
                       sum(n * count[pair] for pair, n in own.items()),
                       ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    documents = make_documents(list(enumerate(TEXTS))).selectExpr("*", "1 as block", "2 as pairs", "'a' as groups")
    got = token_links.alignment_counts(spark, documents.repartition(3), *FILES)
    assert sorted(tuple(r) for r in got.collect()) == wanted
    assert sum(1 for w in wanted if w[1]) == 10


def test_runs_merge_to_the_same_counts():
    rng = np.random.default_rng(2)
    documents = [np.unique(rng.integers(0, 40_000, 50) << 32 | rng.integers(0, 9, 50)) for _ in range(300)]
    runs = token_links.PairRuns(run_records=700)
    for pairs in documents:
        runs.add(pairs)
    assert list(runs.counts()) == sorted(Counter(p for own in documents for p in own.tolist()).items())


def test_large_groups_are_counted_in_the_same_way(monkeypatch):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 5, 400), rng.integers(0, 7, 300)
    group_a, group_b = np.sort(np.r_[0, 1, rng.integers(0, 2, 398)]), np.sort(np.r_[0, 1, rng.integers(0, 2, 298)])
    found = []
    for limit in (10, 10**9):
        monkeypatch.setattr(token_links, "LARGE_GROUP", limit)
        found.append([x.tolist() for x in token_links.linked_pairs(a, b, group_a, group_b)])
    assert found[0] == found[1]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "the cat"), (None, "the cat")]])
def test_odd_tables(spark, make_documents, rows):
    got = token_links.alignment_counts(spark, make_documents(rows), *FILES, digests=True).collect()
    assert len(got) == len(rows) and all((r.n_links > 0) == (len(r.groups) == 64) for r in got)
