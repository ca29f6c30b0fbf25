import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import source_mixing
from tests.llm.texts import frame, odd_texts, sentence

QUESTION = "the quick clever fox of the north jumped over seven lazy dogs near a frozen river bank"


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(9)
    clean = {i: sentence(rng, 120) for i in range(20, 60)}
    texts = clean | {60: clean[20], 61: clean[21] + " more", 62: sentence(rng, 40) + " " + QUESTION, 63: None, 64: "12"}
    docs = frame(spark, texts)
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs.unionByName(docs.where("doc_id = 30"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(clean)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = {r.doc_id: r.taken for r in source_mixing.mix_shares(kept).collect()}
    words = Counter()
    for r in rows:
        assert r.text.split() == clean[r.doc_id].split()[r.begin:r.begin + r.words] and r.n_chars == len(r.text)
        words[r.doc_id] += r.words
    assert words == {i: n for i, n in taken.items() if n} and len(words) < len(clean)
    assert [(r.slot, r.place) for r in rows] == sorted((r.slot, r.place) for r in rows)


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, odd_texts()).drop("size", "component", "at")
    for some in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, some, str(tmp_path))
            assert result.columns == some.columns and result.count() <= some.count(), name
        taken = source_mixing.mix_shares(some).agg(F.sum("taken")).first()[0]
        assert corpus_pipeline.mixed(spark, some, str(tmp_path)).agg(F.sum("words")).first()[0] == taken
