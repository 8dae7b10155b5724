"""The encoder against the tokenizers library, on odd texts and on generated ones."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from premia.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
# Texts made up for the test.
TEXTS = ["", " ", "Hello, World's  BEST thing\x0b\x85\x1c\x1d\x1f!", "<|endoftext|>a<|startoftext|>",
         "<|ENDOFTEXT|> é É ΑΣ ΌΣΟΣ İstanbul ǅ 12½ ٣ 你好 👩‍👩‍👧 ﻿​", "a" * 5000,
         "don't DON'T 'll''s \r\n\t|||$$$ x_y", "\x00\x7f 　'",
         # Letters of recent Unicode versions.
         ":\u209d a\U00010d50\U00010d71!\n\U000323b0."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return bpe.BytePairEncoder(file.read())


def same(own, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(own, library):
    for text in TEXTS:
        same(own, library, text)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", max_codepoint=0x2FFF), max_size=60)
       | st.text("abcdehinorst'<|>$ ", max_size=200))
def test_generated_texts(own, library, text):
    same(own, library, text)


def test_documents(spark, make_documents, own):
    documents = make_documents([*enumerate(TEXTS), (99, None)])
    rows = {r.doc_id: r for r in bpe.encoded(spark, documents, FILE).collect()}
    assert len(rows) == len(TEXTS) + 1 and rows[99].ids == [] and rows[99].decoded == ""
    assert all(rows[i].ids == own.encode(text) for i, text in enumerate(TEXTS))
    assert bpe.encoded_digests(spark, make_documents([]), FILE).count() == 0
