import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.llm import lexical_search
from ledgerflow.llm.lexical_search import best_documents
from tests.llm.texts import frame, odd_texts, sentence

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(texts, items, k):
    """Score every document for every item."""
    held = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    rows = []
    for item, text in items.items():
        scores = []
        for i, c in held.items():
            norm = 75 + 25 * c.total() * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms(text) if t in c)
            scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(rows)


def queries(spark, items):
    return spark.createDataFrame(list(items.items()), "item_id long, text string")


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 70)
    rng = random.Random(11)
    texts = odd_texts() | {i: sentence(rng, rng.randint(1, 120)) for i in range(20, 900)}
    texts |= {i: texts[30] for i in range(900, 950)}
    items = {i: sentence(rng, rng.randint(1, 30)) for i in range(100)}
    items |= {200: None, 201: "", 202: "?!", 203: texts[30], 204: "zzzz", 205: "Été ÉTÉ zürich 4", 206: "lo Lo LO"}
    docs = frame(spark, texts).withColumn("score", F.lit("x")).repartition(5)
    want = expected(texts, items, 20)
    assert sorted(map(tuple, best_documents(docs, queries(spark, items)).collect())) == want
    monkeypatch.setattr(lexical_search, "MOST_WANTED", 1)
    assert sorted(map(tuple, best_documents(docs, queries(spark, items)).collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    docs, items = frame(spark, {1: "ka lo", 2: "mi", 3: "lo"}), queries(spark, {7: "lo"})
    twice = best_documents(docs.unionByName(docs), items.unionByName(items)).collect()
    assert [(r.rank, r.doc_id) for r in sorted(twice)] == [(1, 3), (2, 3), (3, 1), (4, 1)]
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
