"""Chunks that resist shifts, and removal of later copies, on made-up texts."""

import random
from itertools import groupby

import numpy as np

from premia.llm import chunk_dedup


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghié", k=rng.randint(2, 9))) for _ in range(n))


def chunks(text):
    data = text.encode()
    ends = chunk_dedup.chunk_ends(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def test_chunks_make_up_the_text_and_resist_insertions():
    for text in ("", "a", "é" * 5000, "x" * 9999, prose(1, 3000)):
        assert b"".join(chunks(text)) == text.encode()
        assert all(c.decode() is not None and len(c) <= chunk_dedup.MAX_CHUNK + 3 for c in chunks(text))
    text = prose(2, 3000)
    shifted = text[:500] + "inserted" + text[500:]
    assert len(set(chunks(text)) - set(chunks(shifted))) <= 4


def test_gear_hash_is_the_rolling_one():
    data = prose(3, 40).encode()
    hashes = chunk_dedup.gear_hashes(np.frombuffer(data, np.uint8))
    for place, byte in enumerate(data):
        rolled = sum(int(chunk_dedup.GEAR[data[place - k]]) << k for k in range(min(32, place + 1)))
        assert int(hashes[place]) == rolled % 2**64


def test_later_copies_go_and_others_stay(spark, make_documents):
    passage = prose(4, 120)
    rows = [(i, prose(100 + i, 80) + "\n" + passage + "\n" + prose(200 + i, 80)) for i in range(30)]
    rows += [(500, None), (501, ""), (502, "short"), (503, "short"), (None, rows[0][1])]
    documents = make_documents(rows)
    got = {r.doc_id: r for r in chunk_dedup.without_repeats(spark, documents).collect()}
    assert len(got) == len(rows)
    assert got[0].n_removed == 0 and got[0].kept.decode() == rows[0][1]
    for i in range(1, 30):
        assert 0.7 * len(passage.encode()) < got[i].n_removed <= len(passage.encode()) + 2
        assert prose(100 + i, 80)[:300].encode() in got[i].kept
    assert got[503].n_removed == 0 and got[500].n_bytes == 0
    assert got[None].n_removed >= got[None].n_bytes - chunk_dedup.MIN_CHUNK


def test_short_passages_of_two_documents_go_whole(spark, make_documents):
    passages = [prose(1000 + i, 51) for i in range(60)]
    rows = [(2 * i + j, f"{prose(3000 + 2 * i + j, 60)} {passage} {prose(5000 + 2 * i + j, 60)}")
            for i, passage in enumerate(passages) for j in (0, 1)]
    documents = make_documents(rows)
    removed = {r.doc_id: r.n_removed for r in chunk_dedup.without_repeats(spark, documents).collect()}
    assert not any(removed[2 * i] for i in range(60))
    whole = [removed[2 * i + 1] >= len(passage.encode()) for i, passage in enumerate(passages)]
    assert sum(whole) >= 0.9 * len(whole)


def test_runs_grow_by_whole_words():
    assert chunk_dedup.grown_after(b"low the same words", b"low the same worms") == len("low the same ")
    assert chunk_dedup.grown_after(b"low end", b"low end.") == len("low end")
    assert chunk_dedup.grown_before(b"one same hal", b"none same hal") == len(" same hal")
    assert chunk_dedup.grown_before(b"a, same", b"b, same") == len(", same")
    assert chunk_dedup.grown_before(b"", b"x") == chunk_dedup.grown_after(b"x", b"") == 0
    for text, other in (("同じ文章", "同じ文字"), ("same é", "same è")):
        grown = chunk_dedup.grown_after(text.encode(), other.encode())
        assert text.encode()[:grown].decode() in ("同じ文", "same ")


def test_no_documents(spark, make_documents):
    empty = make_documents([])
    assert chunk_dedup.without_repeats(spark, empty).count() == 0


def plain(rows):
    """What is left of each text, by loops over all chunks in order."""
    first, left = {}, {}
    for doc_id, text in sorted(rows):
        data, at = text.encode(), 0
        own = []
        for stop in chunk_dedup.chunk_ends(data):
            if stop - at >= chunk_dedup.MIN_CHUNK:
                if data[at:stop] in first:
                    own.append((at, stop, *first[data[at:stop]]))
                else:
                    first[data[at:stop]] = (data, at, stop)
            at = stop
        gone, reach = [False] * len(data), chunk_dedup.REACH
        for i, (start, stop, other, a, b) in enumerate(own):
            if not i or own[i - 1][1] != start:
                start -= chunk_dedup.grown_before(data[max(start - reach, 0):start], other[max(a - reach, 0):a])
            if i + 1 == len(own) or own[i + 1][0] != stop:
                stop += chunk_dedup.grown_after(data[stop:stop + reach], other[b:b + reach])
            gone[start:stop] = [True] * (stop - start)
        kept, at = b"", 0
        for whether, run in groupby(gone):
            size = len(list(run))
            if not whether or size < chunk_dedup.PASSAGE:
                kept += data[at:at + size]
            at += size
        left[doc_id] = kept
    return left


def test_equals_plain_loops_and_leaves_phrases_alone(spark, make_documents):
    rng = random.Random(12)
    parts = [prose(50 + i, n) for i, n in enumerate((6, 9, 14, 20, 40, 60, 150, 400))]
    rows = [(i, " ".join(rng.choice(parts) if rng.random() < 0.5 else prose(900 + 9 * i + j, rng.randint(5, 60))
                         for j in range(rng.randint(1, 7)))) for i in range(80)]
    rows += [(100, ""), (101, rows[5][1]), (102, prose(7, 300) + " " + parts[1]), (103, parts[1] + " " + prose(8, 300))]
    documents = make_documents(rows).selectExpr("*", "1 as start", "'a' as digest", "2 as text_key")
    got = {r.doc_id: bytes(r.kept) for r in chunk_dedup.without_repeats(spark, documents).collect()}
    assert got == plain(rows)
    assert all(got[i] == dict(rows)[i].encode() for i in (102, 103)) and len(got[101]) < 200


def test_repeated_rows_keep_their_text(spark, make_documents):
    text = prose(77, 200)
    documents = make_documents([(1, text), (1, text), (2, text)])
    got = chunk_dedup.without_repeats(spark, documents).collect()
    assert sorted((r.doc_id, r.n_removed > 1000) for r in got) == [(1, False), (1, False), (2, True)]
