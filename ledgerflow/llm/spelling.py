r"""Group spelling variants: words one letter apart, found in a trie of letter counts.

Letters fall into GROUPS groups.  The trie arranges words by length, then by how many letters of
each group they have, one group a level.  A word that differs by one replaced letter has at
most one letter too many in one group and one too few in another; an inserted or deleted letter
is only one of these.  A depth-first search takes all words that ask at a node down together and
drops those that have spent their surplus or deficit; pairs that reach a leaf are compared
letter by letter.

The top levels spread the trie over tasks: a word is a member of its own node and asks at the
nodes within the budget whose length or counts are larger, so that every pair meets
once.  As many levels are spread as it takes to keep nodes at MEMBERS words, up to DEEPEST.

Words are runs of Latin letters, with A-Z as a-z, of LEAST_LENGTH letters and LEAST_TIMES
occurrences in all texts.  A word's form is the most frequent word next to it (of equal ones
the first in the order of code points), if that is FORM_TIMES as frequent; following forms leads
to its root.

Null and empty texts have no words.  Every row counts, also one that repeats a doc_id.
Columns other than doc_id and text are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import read_corpus, stored

LEAST_LENGTH, LEAST_TIMES, FORM_TIMES = 6, 5, 5
LONG_RUN = rf"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}"
#: One in so many words of a document loses a letter, which stands for the misspellings of real texts.
SLIP = 199
GROUPS = 13
SHALLOWEST, DEEPEST, MEMBERS = 3, 6, 20_000
#: Bits of a count within a node's key, and the largest count they tell apart.
COUNT_BITS, MOST_COUNTED = 6, 63
#: Pairs of a node that are compared at once instead of going deeper.
LEAF_PAIRS = 4096


def misspelt(doc_id: Column, word: Column) -> Column:
    """The word, without one letter where its hash with the document's id says so."""
    hashed = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
    at = (hashed % F.length(word)).cast("int")
    return F.when(hashed % SLIP == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(
        word, at + 2, F.length(word)))).otherwise(word)


def word_counts(docs: DataFrame, spelt=misspelt) -> DataFrame:
    """word and n, its occurrences, of all words that are long and frequent enough.

    spelt gives the spelling to count from a document's id and a lower-cased run of letters.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(small, F.lit(LONG_RUN), 0)).alias("run"))
    return runs.select(spelt(F.col("doc_id"), F.col("run")).alias("word")).groupBy("word").agg(
        F.count("word").alias("n")).where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_TIMES))


def _letters(words: pd.Series) -> np.ndarray:
    """One row of Latin-1 codes for each word, padded with zeros."""
    packed = np.array([w.encode("latin-1") for w in words] or [b"\0"])
    return packed.view(np.uint8).reshape(len(packed), -1)[:len(words)]


def _counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    group = np.where(letters > 0, letters % GROUPS, GROUPS)
    return np.stack([(group == g).sum(1) for g in range(GROUPS)], 1)


def _key(length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    key = length.astype(np.int64)
    for count in counts.T:
        key = key << COUNT_BITS | np.minimum(count, MOST_COUNTED)
    return key


def _homes(batches: Iterator[pd.DataFrame], depth: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        letters = _letters(batch["word"])
        yield pd.DataFrame({"node": _key((letters > 0).sum(1), _counts(letters)[:, :depth])})


def _placed(batches: Iterator[pd.DataFrame], depth: int) -> Iterator[pd.DataFrame]:
    """Every word at its own node and at those where it asks."""
    one = np.eye(depth, dtype=np.int64)
    same_length = [*one, *(one[i] - one[j] for i in range(depth) for j in range(i + 1, depth))]
    steps = [(0, 0 * one[0]), *((0, step) for step in same_length), (1, 0 * one[0]), *((1, step) for step in one)]
    for batch in batches:
        letters = _letters(batch["word"])
        length, counts = (letters > 0).sum(1), np.minimum(_counts(letters)[:, :depth], MOST_COUNTED)
        for number, (longer, step) in enumerate(steps):
            there = counts + step
            fits = ((there >= 0) & (there <= MOST_COUNTED)).all(1)
            yield pd.DataFrame({"node": _key(length + longer, there), "member": number == 0, "word": batch["word"],
                                "n": batch["n"]})[fits]


def _one_apart(short: np.ndarray, long: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether words differ by one letter, long having one more where longer says so."""
    differ = short != long
    replaced = differ.sum(1) == 1
    shifted = short[:, :-1] != long[:, 1:]
    inserted = ~(shifted & (np.arange(shifted.shape[1]) >= differ.argmax(1)[:, None])).any(1)
    return np.where(longer, inserted, replaced)


def _near_pairs(node: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a member of one node and a word that asks there which are one letter apart."""
    node = node.sort_values("word", ignore_index=True)
    letters, member = _letters(node["word"]), node["member"].to_numpy()
    # A column of zeros, so that an inserted last letter has something to differ from.
    letters = np.pad(letters, ((0, 0), (0, 1)))
    counts, length, found = _counts(letters), (letters > 0).sum(1), []

    def compare(members: np.ndarray, asking: np.ndarray) -> None:
        at_once = max(1, (1 << 24) // (letters.shape[1] * len(members)))
        for begin in range(0, len(asking), at_once):
            a, b = (side.ravel() for side in np.meshgrid(asking[begin:begin + at_once], members, indexing="ij"))
            # Two members ask each other; the first one's question counts.
            once = ~member[a] | (a < b)
            a, b = a[once], b[once]
            near = _one_apart(letters[a], letters[b], length[a] < length[b])
            found.append((a[near], b[near]))

    def descend(members: np.ndarray, asking: np.ndarray, surplus: np.ndarray, deficit: np.ndarray, level: int) -> None:
        if level == GROUPS or len(members) * len(asking) <= LEAF_PAIRS:
            return compare(members, asking)
        for count in np.unique(counts[members, level]):
            more = counts[asking, level] - count
            left, right = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            within = (left <= 1) & (right <= 1)
            if within.any():
                descend(members[counts[members, level] == count], asking[within], left[within], right[within], level + 1)

    if member.any():
        nothing = np.zeros(len(node), np.int64)
        descend(np.flatnonzero(member), np.arange(len(node)), nothing, nothing, 0)
    a, b = (np.concatenate([pair[i] for pair in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    word, n = node["word"].to_numpy(), node["n"].to_numpy()
    return pd.DataFrame({"a": word[a], "n_a": n[a], "b": word[b], "n_b": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """a, n_a, b and n_b of every pair of words (word, n) that are one letter apart, each pair once."""
    depth = SHALLOWEST
    while depth < DEEPEST:
        nodes = words.select("word").mapInPandas(partial(_homes, depth=depth), "node long").groupBy("node").count()
        if (nodes.agg(F.max("count")).first()[0] or 0) <= MEMBERS:
            break
        depth += 1
    placed = words.select("word", "n").mapInPandas(
        partial(_placed, depth=depth), "node long, member boolean, word string, n long")
    return placed.groupBy("node").applyInPandas(_near_pairs, "a string, n_a long, b string, n_b long")


def roots(forms: DataFrame) -> DataFrame:
    """word and root, where following forms from word to word ends; each pass doubles the steps."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word_links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left"), "word_steps")
        if moved.where("next IS NOT NULL").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, spelt=misspelt) -> DataFrame:
    """word, form, root, n, n_near (words next to it) and form_n (the form's n) of every word."""
    words = stored(word_counts(docs, spelt), "word_counts")
    pairs = stored(near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("times")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("times")))
    best = both.groupBy("word").agg(
        F.count("other").alias("n_near"), F.min(F.struct((-F.col("times")).alias("less"), "other")).alias("best"))
    frequent = -F.col("best.less") >= FORM_TIMES * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")), "word_forms")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants of all words in a corpus folder."""
    return spelling_variants(read_corpus(spark, data_dir, "documents"))
