import random
import re
from collections import defaultdict

import pytest

from ledgerflow.llm import source_mixing
from tests.llm.texts import frame, odd_texts, sentence


def expected_targets(sizes):
    """Share by weight; cap; share the excess again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in open_)
        for s in [s for s in open_ if target[s] >= 2 * sizes[s]]:
            target[s] = 2 * sizes[s]
            open_.discard(s)
    return target


def test_shares_and_repeats(spark):
    rng = random.Random(5)
    texts = odd_texts() | {i: sentence(rng, rng.randint(1, 900)) for i in range(20, 200)}
    docs = frame(spark, texts)
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = source_mixing.mix_shares(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size
    target = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 1
    assert sorted(rows) == sorted(source_mixing.mix_shares(docs.repartition(5)).collect())


def test_every_stretch_of_the_mix_holds_the_sources_in_proportion(spark):
    texts = {i: " ".join(["w"] * 2000) for i in range(300)}
    sizes = source_mixing.document_sizes(frame(spark, texts)).cache()
    targets = source_mixing.source_targets(sizes).cache()
    rows = source_mixing.mixed_sources(sizes, targets).collect()
    whole = sum(r.target for r in targets.collect())
    last = max(r.slot for r in rows)
    for quarter in range(4):
        part = [r for r in rows if quarter * last / 4 <= r.slot < (quarter + 1) * last / 4]
        for t in targets.collect():
            share = sum(r.words for r in part if r.source == t.source) / sum(r.words for r in part)
            assert share == pytest.approx(t.target / whole, abs=0.03)


def test_pieces_of_a_document_join_to_its_text(spark):
    rng = random.Random(8)
    texts = {i: f" \n{sentence(rng, 700)}\n\n{sentence(rng, 900)}\t " for i in range(1, 31)}
    length = defaultdict(int)
    for r in source_mixing.mixed_texts(frame(spark, texts)).where("source = 'a'").collect():
        assert len(r.text.split()) == r.words and r.text in texts[r.doc_id]
        length[r.doc_id] += len(r.text)
    assert length == {i: 2 * len(t) for i, t in texts.items() if i % 3 == 1}


def test_empty_and_wordless_tables(spark):
    assert source_mixing.mix_shares(frame(spark, {1: "a"}).limit(0)).count() == 0
    assert [r.taken for r in source_mixing.mix_shares(frame(spark, {1: None, 2: " "})).collect()] == [0, 0]


def test_repeated_rows_and_clashing_columns(spark):
    docs = frame(spark, {1: "one two three", 2: "a b c d e", 4: "f g"}).selectExpr("*", "'x' AS pieces", "'y' AS piece", "'z' AS others")
    twice = docs.unionByName(docs)
    assert sorted(source_mixing.mix_shares(twice).collect()) == sorted(source_mixing.mix_shares(docs).collect())
    rows = [sorted(map(str, source_mixing.mixed_texts(df).collect())) for df in (docs, twice)]
    assert rows[0] == rows[1] and "pieces='x'" in rows[0][0]
