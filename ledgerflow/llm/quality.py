"""Text quality by a factorisation machine over words, structure and length.

Features are hashed words, each weighted so that all words of a text weigh as much as
one statistic, and levels of structure statistics: how often a word follows itself,
how many words are distinct, shares of kinds of characters, word, line and text
length.  Every pair of features interacts through low-rank factors.  The sum of all
interactions is half the square of the sum less the sum of squares, so a text is scored
in time linear in its features.

A null or empty text is scored by its statistics alone.  Whole texts are read.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import text_arrays
from ledgerflow.llm.fitting import fit, labelled_texts, scored, sigmoid, split_remainder
from ledgerflow.llm.storage import read_corpus

WORDS, LEVELS, RANK = 1 << 16, 12, 8
RATE, L2, EPOCHS = 0.1, 1e-4, 6
#: Labelled documents to learn from, at the most.
MOST_LABELLED = 8_000

#: Kinds of bytes whose shares of the text are statistics.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!", b"|", b"#$%&*@^~",
              b"<>{}[]=/\\_+", b"\n", b" \t")
_KIND = np.full(256, len(BYTE_KINDS))
for _number, _bytes in enumerate(BYTE_KINDS):
    _KIND[list(_bytes)] = _number


def _statistics(text: np.ndarray, words: np.ndarray, distinct: int) -> np.ndarray:
    """Values from 0 to 1 that describe the text's form."""
    n, size = max(1, len(words)), max(1, len(text))
    kinds = np.bincount(_KIND[text], minlength=len(BYTE_KINDS) + 1)[:-1] / size
    repeats = np.count_nonzero(words[1:] == words[:-1]) / n
    return np.array([*kinds, repeats, 1 - distinct / n, min(1, size / n / 64),
                     min(1, size / (kinds[7] * size + 1) / 4096), np.log2(size) / 32])


STATISTICS = len(BYTE_KINDS) + 5
SIZE = WORDS + STATISTICS * LEVELS


def _features(texts: pa.Array):
    """For each text the positions of its features and their values."""
    data, offsets = text_arrays.utf8(texts)
    for first, last in text_arrays.slices(offsets):
        words = text_arrays.words(data, offsets[first:last + 1])
        for i in range(last - first):
            own = words.of(i)
            distinct = np.unique(own)
            shares = _statistics(data[offsets[first + i]:offsets[first + i + 1]], own, len(distinct))
            levels = np.minimum(np.log2(1 + 1023 * shares), LEVELS - 1).astype(np.int64)
            hashed = np.unique(distinct % np.uint64(WORDS)).astype(np.int64)
            yield (np.concatenate([hashed, WORDS + np.arange(STATISTICS) * LEVELS + levels]),
                   np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed)))), np.ones(STATISTICS)]))


def _margin(bias: float, weights: np.ndarray, factors: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
    """The machine's output for one text's weights and factors, and the sum of its factors."""
    total = x @ factors
    return bias + x @ weights + 0.5 * (total @ total - np.square(x) @ np.square(factors).sum(1)), total


def learn_machine(texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """Intercept, weights and factors, by gradient steps that shrink as slopes add up."""
    rows = list(_features(texts))
    bias, weights = np.zeros(1), np.zeros(SIZE)
    factors = np.random.default_rng(5).normal(0, 0.01, (SIZE, RANK))
    past_bias, past_weights, past_factors = np.ones(1), np.ones(SIZE), np.ones((SIZE, RANK))
    for _ in range(EPOCHS):
        for (at, x), label in zip(rows, labels):
            w, v = weights[at], factors[at]
            margin, total = _margin(bias[0], w, v, x)
            slope = sigmoid(margin) - label
            for values, past, step, where in (
                    (bias, past_bias, slope, slice(None)),
                    (weights, past_weights, slope * x + L2 * w, at),
                    (factors, past_factors, slope * (x[:, None] * total - v * np.square(x)[:, None]) + L2 * v, at)):
                past[where] += np.square(step)
                values[where] -= RATE * step / np.sqrt(past[where])
    return [bias, weights.astype(np.float32), factors.astype(np.float32)]


def _score(bias: np.ndarray, weights: np.ndarray, factors: np.ndarray, texts: pa.Array) -> dict[str, pa.Array]:
    return {"score": pa.array([float(sigmoid(_margin(bias[0], weights[at], factors[at], x)[0]))
                               for at, x in _features(texts)], pa.float64())}


def quality_scores(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of docs, learnt from labels (doc_id, quality)."""
    model = fit(labelled_texts(docs, labels, "quality", most), learn_machine)
    return scored(docs, partial(_score, *model), "score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of them is held out from learning."""
    docs, held_out = read_corpus(spark, data_dir, "documents"), split_remainder(3) == 1
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    return quality_scores(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
