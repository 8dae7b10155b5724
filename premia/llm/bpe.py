"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

Reads a vocabulary file of the word-level kind: special tokens are taken out of
the raw text, the rest is normalised (NFC, white space, lower case) and split
into words, each word becomes byte symbols with an end-of-word mark, and pairs
merge lowest rank first, leftmost first.  A tree over the ranks of a word's
adjacent pairs has the next merge at its root; a merge changes three leaves, so a
word of n symbols takes O(n log n) however long it is.

A null text is encoded as an empty one and gives no ids.  Characters newer than
Python's Unicode tables are lower-cased and split as the tokenizers library does it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from premia.llm.texts import utf8_values
from premia.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
#: Words remembered by a task, and ids it gathers before it passes a batch on.
REMEMBERED_WORDS = 500_000
BATCH_IDS = 1_000_000
NO_PAIR = 1 << 200


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairEncoder:
    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + self.suffix] for s in symbols]
        # A pair of ids in one number, to its rank; and the id that each rank's pair becomes.
        self.ids = len(self.tokens)
        self.ranks = {vocabulary[a] * self.ids + vocabulary[b]: rank
                      for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocabulary[a + b] for a, b in model["merges"]]
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.newest_words = pre_tokenizers.Split(Regex(split), "removed", invert=True)
        self.newest_forms = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent ids until no pair of them is in the merge list."""
        n, size, rank_of = len(ids), self.ids, self.ranks.get
        if n < 2:
            return ids
        ids, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
        leaves = 1 << (n - 2).bit_length()
        # A leaf is the pair's rank * n + its left symbol's place: least is leftmost lowest.
        tree = [NO_PAIR] * (2 * leaves)
        for i in range(n - 1):
            if (rank := rank_of(ids[i] * size + ids[i + 1])) is not None:
                tree[leaves + i] = rank * n + i
        for node in range(leaves - 1, 0, -1):
            one, other = tree[2 * node], tree[2 * node + 1]
            tree[node] = one if one < other else other
        while (least := tree[1]) != NO_PAIR:
            left = least % n
            right = after[left]
            beyond, ahead = after[right], before[left]
            ids[left] = merged = self.merged[least // n]
            ids[right] = None
            after[left] = beyond
            first = last = leaves + left
            tree[first] = NO_PAIR
            if beyond < n:
                last = leaves + right
                tree[last] = NO_PAIR
                before[beyond] = left
                if (rank := rank_of(merged * size + ids[beyond])) is not None:
                    tree[first] = rank * n + left
            if ahead >= 0:
                first = leaves + ahead
                rank = rank_of(ids[ahead] * size + merged)
                tree[first] = NO_PAIR if rank is None else rank * n + ahead
            # The changed leaves lie within two tokens, so their ways up soon meet.
            while first > 1:
                first >>= 1
                last >>= 1
                for node in range(first, last + 1):
                    one, other = tree[2 * node], tree[2 * node + 1]
                    tree[node] = one if one < other else other
        return [i for i in ids if i is not None]

    def word(self, word: str) -> list[int]:
        data = word.encode()
        ids = self.merge([self.inner[b] for b in data[:-1]] + [self.last[data[-1]]])
        self.known[word] = tuple(ids)  # Tuples of numbers cost the garbage collector nothing.
        return ids

    def split(self, piece: str) -> list[str]:
        """The words of a normalised text."""
        # Python calls characters that it does not know unprintable.
        if piece.isascii() or piece.isprintable():
            return self.words.findall(piece)
        known_to_library = self.newest_forms.normalize_str(piece)
        return [word for word, _ in self.newest_words.pre_tokenize_str(known_to_library)]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for part in self.specials.split(text):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Lower case goes by single characters: a capital sigma has one form.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No word has a space in it, and most words stand between two.
            for piece in plain.split(" "):
                if found := known.get(piece):
                    ids += found
                else:
                    for word in self.split(piece):
                        ids += known.get(word) or self.word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, joined by spaces, as the vocabulary names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


def encoded(spark: SparkSession, documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded (the ids turned back into text).

    ``vocabulary_file`` is read where this is called and sent to the tasks."""
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition.value)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[2] for r in rows], pa.string())], ["doc_id", "ids", "decoded"])

        for batch in batches:
            rows, gathered = [], 0
            for doc_id, text in zip(batch.column("doc_id"), utf8_values(batch.column("text"))):
                ids = bpe.encode(text.decode("utf-8", "replace"))
                rows.append((doc_id.as_py(), ids, bpe.decode(ids)))
                gathered += len(ids)
                if gathered > BATCH_IDS:
                    yield batch_of(rows)
                    rows, gathered = [], 0
            yield batch_of(rows)

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode_batches, "doc_id bigint, ids array<int>, decoded string"))


def encoded_digests(spark: SparkSession, documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and its decoded text."""
    return encoded(spark, documents, vocabulary_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all documents, by the vocabulary in TOKENIZER_DIR."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return encoded_digests(spark, documents, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
