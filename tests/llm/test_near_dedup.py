import itertools
import random
import re

from ledgerflow.llm.components import connected_components
import numpy as np
import pytest

from ledgerflow.llm import near_dedup
from ledgerflow.llm.near_dedup import CHUNK, PART, most_errors, near_duplicates, signature_columns
from tests.llm.texts import frame, odd_texts, sentence


def expected(texts, percent=85):
    """Set sizes and smallest reachable ids by comparing all pairs."""
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        n = min(5, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for group in range(12):
        base = sentence(rng, 150)
        for _ in range(12):
            texts[len(texts) + 1] = edited(rng, base, rng.randint(0, 9))
    assert found(near_duplicates(frame(spark, texts))) == expected(texts)


def test_other_similarities(spark):
    assert [len(signature_columns(p)) for p in (80, 85, 100)] == [14, 8, 8]
    rng = random.Random(4)
    texts = {}
    for group in range(40):
        base = sentence(rng, 150)
        texts |= {2 * group: base, 2 * group + 1: edited(rng, base, rng.randint(2, 5))}
    docs = frame(spark, texts)
    assert found(near_duplicates(docs, 80)) == expected(texts, 80) != expected(texts)


def test_all_pairs_within_the_allowed_errors_share_a_chunk():
    rng = np.random.default_rng(1)
    for percent in (75, 80, 85, 90):
        chunks = len(signature_columns(percent))
        errors = most_errors(percent, chunks * CHUNK)
        for _ in range(2000):
            wrong = np.zeros(chunks * CHUNK, int)
            wrong[rng.permutation(len(wrong))[:errors]] = 1
            assert wrong.reshape(-1, CHUNK).sum(1).min() <= 1
        # As evenly spread as errors can be.
        assert errors // chunks <= 1
    with pytest.raises(ValueError):
        signature_columns(50)


def test_repeated_rows_are_one_document(spark):
    docs = frame(spark, {1: "a b", 2: "a b", 3: None})
    assert sorted(map(tuple, near_duplicates(docs.unionByName(docs)).collect())) == sorted(map(tuple, near_duplicates(docs).collect()))


def test_group_larger_than_a_part(spark):
    rng = random.Random(3)
    base = sentence(rng, 60)
    texts = {i: edited(rng, base, 2) for i in range(PART + 150)}
    assert found(near_duplicates(frame(spark, texts))) == expected(texts)


def test_buckets_of_several_groups_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "FEW", 3)
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 1 << 10)
    monkeypatch.setattr(near_dedup, "PART", 8)
    rng = random.Random(6)
    common, texts = sentence(rng, 120), {}
    for group in range(8):
        base = common + " " + sentence(rng, 25)
        for _ in range(4 + 10 * (group % 3)):
            texts[len(texts)] = edited(rng, base, rng.randint(0, 5))
    groups = expected(texts)
    assert 10 < len({component for _, component, _ in groups.values()}) < len(texts) - 10
    assert found(near_duplicates(frame(spark, texts))) == groups


def test_empty_table(spark):
    assert near_duplicates(frame(spark, {1: "a"}).limit(0)).count() == 0


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61), (61, 60), (70, 60), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {60: 60, 61: 60, 70: 60}
