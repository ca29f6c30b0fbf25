"""The reports over a corpus folder, and the classifiers' inner steps, against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import chat_examples, language, personal_data, quality, toxicity
from tests.llm.test_chat_examples import CHATS, chats
from tests.llm.test_personal_data import BASE, CASES, confirmed
from tests.llm.texts import frame, odd_texts, sentence


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(21)
    texts = odd_texts() | {i: t for i, t in CASES.items() if len(t) < 20_000}
    texts |= {i: sentence(rng, 40) + ("!!" if i % 2 else "") for i in range(40, 140)}
    frame(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(40, 140)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder, texts


@pytest.mark.parametrize("report,parts,remainder,threshold", [
    (quality.quality_report, 3, 1, 0.5), (toxicity.toxicity_report, 4, 2, 0.3), (language.language_report, 5, 0, None)])
def test_held_out_rows_and_predictions(spark, corpus, report, parts, remainder, threshold):
    folder, texts = corpus
    rows = report(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == remainder)
        assert 0 <= r.score <= 1 and (threshold is None or r.predicted == int(r.score >= threshold))


def test_personal_data_digests(spark, corpus):
    folder, texts = corpus
    for r in personal_data.personal_data_report(spark, folder).collect():
        found = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(BASE.items())
                       for m in re.finditer(pattern, texts[r.doc_id] or "") if confirmed(kind, m.group()))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in BASE] == [sum(f[3] == kind for f in found) for kind in BASE]


def test_chat_digests(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {r.conv_id: r for r in chat_examples.chat_digests(chats(spark)).collect()}
    for conv, turns in CHATS.items():
        turns = [(role or "", text or "") for role, text in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        r = rows[conv]
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), sha(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))


def test_interactions_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    x, weights, factors = rng.random(9), rng.normal(size=9), rng.normal(size=(9, 4))
    plain = 0.5 + sum(x * weights) + sum(
        x[i] * x[j] * sum(factors[i] * factors[j]) for i in range(9) for j in range(i))
    assert quality._margin(0.5, weights, factors, x)[0] == pytest.approx(plain)


def test_toxicity_weights_equal_a_plain_loop():
    rng = random.Random(3)
    texts = [sentence(rng, 6) + (" nitwit" if i % 3 == 0 else "") for i in range(90)]
    labels = [i % 3 == 0 for i in range(90)]
    rows = [list(r) for r in toxicity._features(pa.array(texts))]
    seen = defaultdict(int)
    for at in (a for r in rows for a in r):
        seen[at] += 1
    z, n = defaultdict(float), defaultdict(float)

    def weight(at):
        if abs(z[at]) <= toxicity.L1:
            return 0.0
        return (math.copysign(toxicity.L1, z[at]) - z[at]) / ((toxicity.SMOOTHING + math.sqrt(n[at])) / toxicity.RATE + toxicity.L2)
    for _ in range(toxicity.EPOCHS):
        for row, label in zip(rows, labels):
            kept = {at: weight(at) for at in row if seen[at] >= toxicity.LEAST_TEXTS}
            slope = 1 / (1 + math.exp(-sum(kept.values()))) - label
            for at, w in kept.items():
                z[at] += slope - (math.sqrt(n[at] + slope**2) - math.sqrt(n[at])) / toxicity.RATE * w
                n[at] += slope**2
    want = {at: weight(at) for at in list(z) if weight(at)}
    places, values = toxicity.learn_weights(pa.array(texts), np.array(labels, float))
    assert want and dict(zip(places.tolist(), values)) == pytest.approx(want)


def test_language_decoding_equals_a_plain_loop():
    rng = np.random.default_rng(4)
    names, texts = ["aa", "bb", "cc"], pa.array(["ka lo mi", "über", "que eau tion"])
    code = language.codewords(3)
    weights, reliability = rng.normal(size=(language.SIZE, code.shape[1])), rng.random(code.shape[1]) + 0.5
    got = language._predict(code, names, weights, reliability, texts)
    for i, row in enumerate(next(iter(language._grams(texts)))):
        losses = [sum(reliability[b] * math.log1p(math.exp(-(row @ weights[:, b]) * (1 if word[b] else -1)))
                      for b in range(len(word))) / np.mean(reliability) for word in code]
        shares = [math.exp(min(losses) - x) for x in losses]
        assert got["lang_pred"][i].as_py() == names[int(np.argmin(losses))]
        assert got["score"][i].as_py() == pytest.approx(max(shares) / sum(shares), rel=1e-4)
