"""Held-out accuracy on made-up texts with insults the model has not seen spelt that way."""

import random

import pytest

from premia.llm import toxicity

STEMS = ["grobnik", "velpast", "dorrach"]


def text(rng, toxic, endings):
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 300))]
    if toxic:
        for _ in range(max(1, len(words) // 40)):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(endings))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = [int(i % 4 == 0) for i in range(800)]
    return toxicity.train([text(rng, t, ["a", "er", "ut", "iso"]) for t in labels], labels, 0.25)


def test_unseen_forms_are_recognised(model):
    rng = random.Random(2)
    scores = {t: [model.score(text(rng, t, ["onde", "yx", "emm"])) for _ in range(200)] for t in (0, 1)}
    assert sum(s >= toxicity.TOXIC_FROM for s in scores[1]) >= 180
    assert sum(s >= toxicity.TOXIC_FROM for s in scores[0]) <= 10


def test_every_document_gets_a_score(spark, make_documents, model):
    documents = make_documents([(1, None), (2, ""), (3, "grobnika " * 20000), (None, "!"), (3, "x")])
    rows = toxicity.scored(spark, documents, model).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.scored(spark, make_documents([]), model).count() == 0


def test_too_few_labels_find_nothing(spark, make_documents):
    documents = make_documents([(1, "a"), (2, None)])
    labels = spark.createDataFrame([(1, 1), (2, None), (7, 0)], "doc_id long, toxic int")
    model = toxicity.train_on(documents, labels)
    assert model.score("a") < 0.01
    assert toxicity.train_on(documents, labels.limit(0)).score("a") < 0.01
