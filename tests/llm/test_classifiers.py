import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import language, quality, toxicity
from ledgerflow.llm.fitting import balanced_sample
from tests.llm.texts import frame, odd_texts, sentence


def labelled(spark, texts, column):
    return spark.createDataFrame([(i, label) for i, (_, label) in texts.items()], f"doc_id long, {column} int")


def accuracy(scores, texts, held_out, threshold):
    rows = {r.doc_id: r.score for r in scores.collect()}
    return sum((rows[i] >= threshold) == (texts[i][1] == 1) for i in held_out) / len(held_out)


@pytest.mark.parametrize("module,score,column,threshold", [
    (toxicity, toxicity.toxicity_scores, "toxic", 0.3), (quality, quality.quality_scores, "quality", 0.5)])
def test_held_out_accuracy(spark, module, score, column, threshold):
    rng = random.Random(6)
    texts = {}
    for i in range(900):
        text, bad = sentence(rng, rng.randint(10, 200)), i % 3 == 0
        if bad and column == "toxic":
            # Made up: insults stand in for toxic text.
            words = text.split(" ")
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "nitwit", "dunceling"]))
            text = " ".join(words)
        elif bad:
            text = " | ".join(w + "!!" for w in text.upper().split(" "))
        texts[i] = (text, int(bad == (column == "toxic")))
    learn = {i: texts[i] for i in range(600)}
    scores = score(frame(spark, {i: t for i, (t, _) in texts.items()}), labelled(spark, learn, column))
    assert accuracy(scores, texts, range(600, 900), threshold) > 0.97


@pytest.mark.parametrize("score,column", [
    (toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_odd_rows_get_scores(spark, score, column):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([(4, 1), (6, 0), (7, None), (99, 1)], f"doc_id long, {column} int")
    for some in (labels, labels.limit(0)):
        rows = score(docs.unionByName(docs), some).collect()
        assert len(rows) == 2 * len(odd_texts()) and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), labels).count() == 0


SYLLABLES = {"aa": "ka lo mi ren tu".split(), "bb": "sch ung über keit ach".split(), "cc": "que eau tion ré oi".split()}


def test_languages_are_told_apart(spark):
    rng = random.Random(7)
    texts = {i: sentence(rng, rng.randint(5, 80), SYLLABLES[["aa", "bb", "cc"][i % 3]]) for i in range(600)}
    docs = frame(spark, texts).withColumn("lang", F.element_at(F.array(*map(F.lit, SYLLABLES)), (F.col("doc_id") % 3 + 1).cast("int")))
    found = language.predict_languages(docs, docs.where("doc_id < 300")).where("doc_id >= 300").collect()
    right = sum(r.lang_pred == ["aa", "bb", "cc"][r.doc_id % 3] for r in found)
    assert right / len(found) > 0.98


def test_rare_languages_are_learnt_from_all_their_documents(spark):
    rng = random.Random(8)
    names = {i: "cc" if i % 100 == 0 else ["aa", "bb"][i % 2] for i in range(2000)}
    docs = frame(spark, {i: sentence(rng, 30, SYLLABLES[name]) for i, name in names.items()}).drop("lang").join(
        spark.createDataFrame(list(names.items()), "doc_id long, lang string"), "doc_id")
    label = F.array_position(F.array(*map(F.lit, SYLLABLES)), F.col("lang")) - 1
    sample = balanced_sample(docs.withColumn("label", label), [980, 1000, 20], 120)
    sizes = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert sizes["cc"] == 20 and 25 < sizes["aa"] < 75 and 25 < sizes["bb"] < 75
    found = language.predict_languages(docs, docs, 120).where("doc_id % 100 = 0").collect()
    assert [r.lang_pred for r in found] == ["cc"] * 20


def test_language_of_odd_rows(spark):
    docs = frame(spark, odd_texts())
    known = frame(spark, {1: "ka lo", 2: None, 3: "über"}).withColumn("lang", F.when(F.col("doc_id") < 3, "a"))
    got = {r.doc_id: r for r in language.predict_languages(docs, known).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {1, 2, 3, 11, 12}
    assert all(0 <= r.score <= 1 and r.lang_pred in ("a", "und") for r in got.values())
    assert {r.lang_pred for r in language.predict_languages(docs, known.limit(0)).collect()} == {"und"}


def test_codewords_are_far_apart():
    for n in (1, 2, 4, 5, 6, 40):
        code = language.codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert len(code) == n and min(apart, default=1) >= min(4, max(1, n - 2))
