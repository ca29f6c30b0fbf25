"""Toxic texts by FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its words, the first four and six bytes of each word, pairs of
neighbouring words, and pairs with one word between them, each present or not.  Each
coordinate has a learning rate of its own, and the L1 penalty leaves few weights above
zero, which go to all tasks.  Words are runs of letters and digits.

A null or empty text gets the score of a text without features.  Whole texts are
scored, however long.  Without labels of both kinds the score says little, but exists.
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

SIZE = 1 << 22
PREFIXES = (4, 6)
RATE, SMOOTHING, L1, L2 = 0.3, 1.0, 8.0, 0.1
EPOCHS, LEAST_TEXTS = 8, 4
#: Labelled documents to learn from, at the most.
MOST_LABELLED = 12_000
THRESHOLD = 0.3


def _features(texts: pa.Array):
    """For each text the distinct positions of its features; 0 is the intercept."""
    data, offsets = text_arrays.utf8(texts)
    for first, last in text_arrays.slices(offsets):
        words = text_arrays.words(data, offsets[first:last + 1], text_arrays.NOT_ALPHANUMERIC, PREFIXES)
        for i in range(last - first):
            h = words.of(i)
            own = slice(words.rows[i], words.rows[i + 1])
            grams = [h, *(p[own] for p in words.prefixes)]
            if len(h) > 1:
                grams.append(text_arrays.combined([h[:-1], h[1:]]))
            if len(h) > 2:
                grams.append(text_arrays.combined([h[:-2], h[2:], h[2:]]))
            found = np.concatenate(grams) % np.uint64(SIZE - 1) + np.uint64(1)
            yield np.concatenate([[0], np.unique(found).astype(np.int64)])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))


def learn_weights(texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """Positions and values of the weights that are not zero."""
    rows = list(_features(texts))
    seen = np.bincount(np.concatenate([*rows, [0]]), minlength=SIZE)
    rows = [r[seen[r] >= LEAST_TEXTS] for r in rows]
    z, n = np.zeros(SIZE), np.zeros(SIZE)
    for _ in range(EPOCHS):
        for at, label in zip(rows, labels):
            w = _weights(z[at], n[at])
            slope = sigmoid(w.sum()) - label
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / RATE * w
            n[at] += slope ** 2
    weights = _weights(z, n)
    return [np.flatnonzero(weights), weights[weights != 0]]


def _score(places: np.ndarray, values: np.ndarray, texts: pa.Array) -> dict[str, pa.Array]:
    weights = np.zeros(SIZE, np.float32)
    weights[places] = values
    return {"score": pa.array([float(sigmoid(weights[at].sum())) for at in _features(texts)], pa.float64())}


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of docs, learnt from labels (doc_id, toxic)."""
    model = fit(labelled_texts(docs, labels, "toxic", most), learn_weights)
    return scored(docs, partial(_score, *model), "score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs, held_out = read_corpus(spark, data_dir, "documents"), split_remainder(4) == 2
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    return toxicity_scores(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
