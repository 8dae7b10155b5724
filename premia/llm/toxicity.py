"""Toxicity scores from subword embeddings and a linear softmax.

A word is the bag of its character n-grams, with marks at both ends, hashed into
a table of vectors.  The vectors are averaged over a word, then over a block of
words, and a linear softmax on the average gives the block's odds; vectors and
softmax are trained together.  A misspelt or newly inflected word shares most of
its n-grams with known ones and lands near them.

A few words make a long text toxic, so a text scores as its worst block.
Training first lets every block of a toxic text count as toxic, then only the
ones the model itself finds worst.  The scores are calibrated on labelled texts
that the vectors were not trained on.

Nulls and texts without words score as a block without evidence.  Labels of null
or of documents that do not exist are not used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.texts import utf8_values
from premia.sources.tables import table_path

#: Most labelled texts of each class that the model is fitted on.
MAX_TRAINING_ROWS = 2000
BLOCK_WORDS = 2
SIZES = (3, 4, 5, 6)
BUCKETS, WIDTH = 1 << 17, 8
BATCH, RATE = 256, 0.3
#: Passes over the blocks: at least EPOCHS, and more for few blocks, up to MIN_STEPS batches.
EPOCHS, MIN_STEPS = 6, 600
#: An n-gram in fewer training texts says more about those texts than about toxicity.
MIN_TEXTS = 3
REMEMBERED_WORDS = 500_000
TOXIC_FROM = 0.3
WORDS = re.compile(r"\w+")


def subwords(word: str) -> list[int]:
    """Buckets of the word's n-grams; '<' and '>' mark its ends."""
    marked = f"<{word}>".encode()
    return [crc32(marked[i:i + n]) % BUCKETS for n in SIZES
            for i in range(max(1, len(marked) - n + 1))]


@dataclass
class Model:
    """What scoring needs: each bucket's part of the toxic odds, and the calibration."""
    evidence: np.ndarray
    slope: float
    offset: float

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def word(self, word: str) -> float:
        own = self.evidence[subwords(word)]
        self.known[word] = value = float(own.mean())
        return value

    def worst_block(self, text: str) -> float:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        values = [known[w] if w in known else self.word(w) for w in WORDS.findall(text.lower())]
        if not values:
            return 0.0
        starts = np.arange(0, len(values), BLOCK_WORDS)
        return float(np.add.reduceat(values, starts).max() / BLOCK_WORDS)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst_block(text) + self.offset,
                                              -50, 50))))


class _Blocks:
    """Training texts as blocks of words, with each distinct word's buckets stored once."""

    def __init__(self, texts: list[str]):
        codes: dict[str, int] = {}
        words, self.text = [], []
        for number, text in enumerate(texts):
            own = [codes.setdefault(w, len(codes)) for w in WORDS.findall(text.lower())]
            for start in range(0, len(own), BLOCK_WORDS):
                words.append(own[start:start + BLOCK_WORDS])
                self.text.append(number)
        self.text = np.array(self.text, int)
        self.words = np.array([w + [-1] * (BLOCK_WORDS - len(w)) for w in words], int) \
            .reshape(-1, BLOCK_WORDS)
        grams = [subwords(w) for w in codes]
        self.sizes = np.array([len(g) for g in grams], int)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.grams = np.array([g for own in grams for g in own], int)
        in_text = np.unique(np.repeat(self.text, BLOCK_WORDS)[self.words.ravel() >= 0] * len(codes)
                            + self.words.ravel()[self.words.ravel() >= 0]) % max(1, len(codes))
        times = np.bincount(in_text, minlength=len(codes))
        self.common = np.bincount(self.grams, np.repeat(times, self.sizes), BUCKETS) >= MIN_TEXTS

    def bags(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of the chosen blocks, the row each belongs to, and its share of the average."""
        words = self.words[chosen]
        rows = np.repeat(np.arange(len(chosen)), BLOCK_WORDS)[words.ravel() >= 0]
        words = words.ravel()[words.ravel() >= 0]
        sizes = self.sizes[words]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return (self.grams[np.repeat(self.starts[words], sizes) + within],
                np.repeat(rows, sizes), np.repeat(1 / (sizes * BLOCK_WORDS), sizes))

    def worst(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each block's evidence, and whether it is its text's highest."""
        word = np.add.reduceat(evidence[self.grams], self.starts) / self.sizes
        block = np.where(self.words >= 0, word[self.words], 0).sum(axis=1) / BLOCK_WORDS
        highest = np.full(self.text.max(initial=-1) + 1, -np.inf)
        np.maximum.at(highest, self.text, block)
        return block, block >= highest[self.text]


def _fit_vectors(blocks: _Blocks, toxic: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Train vectors and softmax by gradient descent with per-bucket step sizes;
    returns each bucket's evidence, the difference of its two class scores."""
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)) * blocks.common[:, None]
    softmax = rng.normal(0, 1, (WIDTH, 2))
    bias, steps = np.zeros(2), np.full(BUCKETS, 1e-6)
    of_block = toxic[blocks.text]
    epochs = max(EPOCHS, min(60, MIN_STEPS * BATCH // max(1, len(of_block))))
    for epoch in range(epochs):
        used = np.ones(len(of_block), bool)
        if epoch >= epochs // 3:
            _, highest = blocks.worst(vectors @ (softmax[:, 1] - softmax[:, 0]))
            used = highest | ~of_block
        positive, negative = np.flatnonzero(used & of_block), np.flatnonzero(used & ~of_block)
        # As many clean blocks as four times the toxic ones, drawn anew in each epoch.
        negative = rng.permutation(negative)[:4 * max(len(positive), 2000)]
        order = rng.permutation(np.r_[positive, negative])
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            grams, rows, parts = blocks.bags(chosen)
            if not len(grams):
                continue
            mean = np.stack([np.bincount(rows, vectors[grams, k] * parts, len(chosen))
                             for k in range(WIDTH)], axis=1) * BLOCK_WORDS
            scores = mean @ softmax + bias
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), of_block[chosen].astype(int)] -= 1
            back = error @ softmax.T
            touched, place = np.unique(grams, return_inverse=True)
            change = np.stack([np.bincount(place, back[rows, k] * parts, len(touched))
                               for k in range(WIDTH)], axis=1) * BLOCK_WORDS
            softmax -= RATE * (mean.T @ error / len(chosen))
            bias -= RATE * error.mean(axis=0)
            steps[touched] += (change ** 2).mean(axis=1)
            vectors[touched] -= (RATE * change / np.sqrt(steps[touched])[:, None]
                                 * blocks.common[touched][:, None])
    return vectors @ (softmax[:, 1] - softmax[:, 0])


def _calibrate(values: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the texts' worst blocks, by Newton steps."""
    scale = values.std() or 1.0
    design = np.column_stack([values / scale, np.ones(len(values))])
    curve = np.zeros(2)
    for _ in range(30):
        odds = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (weight * (toxic - odds)) - 0.05 * curve
        bend = (design * (weight * odds * (1 - odds))[:, None]).T @ design + 0.05 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(float(curve[0]), 0.0) / scale, float(curve[1])


def train(texts: list[str], toxic: list[int], toxic_share: float = 0.5, seed: int = 7) -> Model:
    """Fit a model; ``toxic_share`` is the share of toxic texts that scores assume.

    With fewer than two texts of a class it finds nothing toxic."""
    truth, rng = np.array(toxic, bool), np.random.default_rng(seed)
    if min(truth.sum(), (~truth).sum()) < 2:
        return Model(np.zeros(BUCKETS), 0.0, -50.0)
    held = np.zeros(len(truth), bool)
    for group in (truth, ~truth):
        own = rng.permutation(np.flatnonzero(group))
        held[own[:max(1, len(own) // 4)]] = True
    evidence = _fit_vectors(_Blocks([t for t, h in zip(texts, held) if not h]), truth[~held], rng)
    trial = Model(evidence, 1.0, 0.0)
    values = np.array([trial.worst_block(t) for t, h in zip(texts, held) if h])
    weight = np.where(truth[held], toxic_share / truth[held].mean(),
                      (1 - toxic_share) / (~truth[held]).mean())
    return Model(evidence, *_calibrate(values, truth[held], weight))


def train_on(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on up to MAX_TRAINING_ROWS labelled documents of each class, drawn by a
    hash of their id.  ``labels`` has doc_id and toxic, 1 or 0."""
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64(F.lit("training"), "doc_id")
    drawn = [usable.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(MAX_TRAINING_ROWS)
             for value in (0, 1)]
    # At most 2 * MAX_TRAINING_ROWS ids, whatever the number of labels.
    sample = F.broadcast(drawn[0].unionByName(drawn[1]).withColumnRenamed("doc_id", "labelled_id"))
    rows = (documents.join(sample, F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    share = usable.agg(F.avg("toxic")).first()[0]
    return train([r.text for r in rows], [r.toxic for r in rows], share or 0.0)


def scored(spark: SparkSession, documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, 0 to 1, of every document."""
    shared = spark.sparkContext.broadcast((model.evidence, model.slope, model.offset))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for batch in batches:
            scores = [own.score(text.decode("utf-8", "replace"))
                      for text in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score_batches, "doc_id bigint, score double"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by checksum of doc_id, whose labels were not used."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_on(documents, labels.where(~held_out))
    return scored(spark, documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
