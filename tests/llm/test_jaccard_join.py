"""Near-duplicate groups against comparing all pairs, on texts made up to be alike."""

import random
import re

from premia.llm import components, jaccard_join


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
            else {tuple(words)} if words else set())


def all_pairs(rows):
    sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in ids}


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        place = rng.randrange(len(words))
        words[place:place + 1] = rng.choice([[], [rng.choice(words)], ["new%d" % rng.randrange(99), words[place]]])
    return words


def test_matches_all_pairs(spark, make_documents):
    rng, rows = random.Random(11), []
    vocabulary = ["w%d" % i for i in range(300)]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 6, 40, 150, 400]))
        for _ in range(rng.choice([1, 3, 25])):
            rows.append(" ".join(changed(rng, words, rng.randint(0, max(1, len(words) // 30)))))
    chain = rng.choices(vocabulary, k=200)
    for _ in range(30):  # each is like the one before, the ends are not alike
        rows.append(" ".join(chain))
        chain = chain[6:] + rng.choices(vocabulary, k=6)
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows += [passage + " " + " ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    rows += [None, "", " \n", "One two", "one\tTWO", "É é", "é é", "x " * 3000, "x " * 6000, rows[0], rows[0]]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 5))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_groups(spark, make_documents(rows)).collect()}
    assert got == all_pairs(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (99, 100), (98, 100)],
                                  "a long, b long")
    got = {r.node: r.component for r in components.connected_components(spark, links).collect()}
    assert got == {i: 0 for i in range(61)} | {98: 98, 99: 98, 100: 98}


def test_no_documents_and_null_ids(spark, make_documents):
    assert jaccard_join.similar_groups(spark, make_documents([])).count() == 0
    rows = jaccard_join.similar_groups(spark, make_documents([(None, "a b"), (4, "a b"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(4, 4)] and len(rows) == 3


def test_documents_without_an_id_link_others(spark, make_documents):
    words = ["w%d" % i for i in range(130)]
    # The middle text is like both others, which are not alike.
    first, middle, last = (" ".join(words[a:a + 100]) for a in (0, 12, 24))
    rows = [(1, first), (None, middle), (None, middle), (2, last), (3, "another text of more than five words")]
    assert all_pairs([(1, first), (2, last)])[2][1] == 2
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark, make_documents(rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, None: None}


def test_repeated_rows_and_ids_count_once(spark, make_documents):
    half, rest = ([f"{kind}{i}" for i in range(n)] for kind, n in (("a", 104), ("b", 106)))
    rows = [(1, " ".join(half)), (2, " ".join(half + rest)), (3, " ".join(half[:100] + rest[:5]))]
    expected = all_pairs(rows)
    documents = make_documents([*rows, rows[0], (1, "A" + " ".join(half)[1:]), (1, "other words")])
    got = jaccard_join.similar_groups(spark, documents.selectExpr("*", "1 as set_id", "2 as size")).collect()
    assert len(got) == 6 and expected[2][1] == 2
    assert {r.doc_id: r.component_id for r in got} == {d: group for d, (_, group) in expected.items()}


def test_a_common_template_does_not_pair_its_texts(spark, make_documents, monkeypatch):
    compared = []
    whole = jaccard_join._compared

    def counted(pairs, lists):
        compared.append(pairs.count())
        return whole(pairs, lists)

    monkeypatch.setattr(jaccard_join, "_compared", counted)
    # 100 entries, each in three versions, all in a template that makes up 78 % of the text.
    template, rows = " ".join("t%d" % i for i in range(160)), []
    for entry in range(100):
        words = ["e%d_%d" % (entry, i) for i in range(40)]
        rows += [(3 * entry + v, " ".join([template, *words, "v%d" % v])) for v in range(3)]
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark, make_documents(rows)).collect()}
    assert got == {doc_id: doc_id // 3 * 3 for doc_id, _ in rows}
    assert sum(compared) < 5 * len(rows)
