"""Language of a text by error-correcting output codes over character n-grams.

Every language gets a codeword, and one binary classifier for each bit predicts it from
the text's hashed n-grams of one to three bytes.  Decoding sums, for each language, the
classifiers' losses against its codeword, weighted by how reliable each one was in
learning, and takes the smallest.  A text is ambiguous if a second language comes close.

A text that is null or has no letter is 'und', with score 0.  Letters alone count: all
other ASCII characters are gaps.  Whole texts are read.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import text_arrays
from ledgerflow.llm.fitting import balanced_sample, fit, scored, sigmoid, split_remainder
from ledgerflow.llm.storage import read_corpus

SIZE = 1 << 13
RATE, EPOCHS = 0.5, 4
#: Documents to learn from, at the most, in equal parts for all languages that have enough.
MOST_LABELLED = 6_000
#: A second language whose share of the decision exceeds this makes a text ambiguous.
CLOSE = 0.4
UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 0


def codewords(languages: int) -> np.ndarray:
    """One row of bits for each language, any two of them far apart.

    Up to five languages get every way to divide them in two; more get the best of
    many random tables of 8 bits for each doubling.
    """
    if languages <= 5:
        ways = np.arange(1, max(2, 1 << max(0, languages - 1)))
        return (ways[None, :] >> np.arange(languages)[:, None] & 1).astype(np.int8)
    bits, random = 8 * int(np.ceil(np.log2(languages))), np.random.default_rng(3)
    tables = random.integers(0, 2, (200, languages, bits), dtype=np.int8)
    apart = lambda t: min((t[i] != t[i + 1:]).sum(1).min() for i in range(languages - 1))
    return max(tables, key=apart)


def _grams(texts: pa.Array):
    """Matrices of n-gram weights, a row for each text, of length one unless empty."""
    data, offsets = text_arrays.utf8(texts)
    for first, last in text_arrays.slices(offsets):
        for begin in range(first, last, 256):
            end = min(last, begin + 256)
            rows = np.zeros((end - begin, SIZE), np.float32)
            for i in range(begin, end):
                c = _LETTERS[data[offsets[i]:offsets[i + 1]]]
                c = np.concatenate([[0], c, [0, 0]]).astype(np.uint32)
                one, two, three = c[:-2], c[1:-1], c[2:]
                pair = one * np.uint32(0x9E3779B1) ^ two * np.uint32(0x85EBCA77)
                triple = pair ^ three * np.uint32(0xC2B2AE3D)
                spots = np.concatenate([one[one > 0], pair[(one | two) > 0] >> 19, triple[(one & two & three) > 0] >> 19])
                rows[i - begin] = np.sqrt(np.bincount(spots.astype(np.int64) % SIZE, minlength=SIZE))
            yield rows / np.maximum(np.sqrt(np.square(rows).sum(1, keepdims=True)), 1e-9)


def learn_codes(code: np.ndarray, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
    """Weights of all bits' classifiers and the reliability of each bit."""
    weights, past = np.zeros((SIZE, code.shape[1])), np.full((SIZE, code.shape[1]), 1e-3)
    wrong, seen = np.ones(code.shape[1]), 2.0
    for epoch in range(EPOCHS):
        done = 0
        for rows in _grams(texts):
            for x, label in zip(rows, labels[done:done + len(rows)]):
                at = np.flatnonzero(x)
                bits = code[int(label)]
                margin = x[at] @ weights[at]
                if epoch == EPOCHS - 1:
                    wrong, seen = wrong + ((margin > 0) != bits), seen + 1
                step = np.outer(x[at], sigmoid(margin) - bits)
                past[at] += np.square(step)
                weights[at] -= RATE * step / np.sqrt(past[at])
            done += len(rows)
    return [weights.astype(np.float32), np.log(seen / wrong)]


def _predict(code: np.ndarray, languages: list[str], weights: np.ndarray, reliability: np.ndarray,
             texts: pa.Array) -> dict[str, pa.Array]:
    names, scores, seconds = [], [], []
    for rows in _grams(texts):
        margins = (rows @ weights)[:, None, :] * (2.0 * code - 1)[None]
        losses = (np.logaddexp(0, -margins) * reliability).sum(2) / reliability.mean()
        shares = np.exp(losses.min(1, keepdims=True) - losses)
        shares /= shares.sum(1, keepdims=True)
        names += [languages[i] for i in shares.argmax(1)]
        ordered = np.sort(shares, 1)
        scores.append(ordered[:, -1])
        seconds.append(ordered[:, -2] if len(languages) > 1 else np.zeros(len(rows)))
    joined = lambda parts: pa.array(np.concatenate([*parts, np.zeros(0)]).astype(float))
    return {"lang_pred": pa.array(names, pa.string()), "score": joined(scores), "second": joined(seconds)}


def predict_languages(docs: DataFrame, known: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous of every row of docs.

    known: doc_id, text and lang of the documents to learn from; null languages are left
    out.  If none remains, every text is 'und'.
    """
    known = known.where(F.col("lang").isNotNull())
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    lettered = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("ambiguous"))
    code = codewords(len(languages))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    sample = balanced_sample(known.select("doc_id", "text", number.cast("double").alias("label")),
                             [counts[x] for x in languages], most)
    model = fit(sample, partial(learn_codes, code))

    def predict(texts: pa.Array) -> dict[str, pa.Array]:
        found = _predict(code, languages, *model, texts)
        return found | {"lettered": texts.is_valid()}
    found = scored(lettered, predict, "lang_pred string, score double, second double, lettered boolean")
    return found.select(
        "doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("lettered") | (F.col("second") > CLOSE)).alias("ambiguous"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from learning."""
    docs, held_out = read_corpus(spark, data_dir, "documents"), split_remainder(5) == 0
    return predict_languages(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
