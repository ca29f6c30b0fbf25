"""Made-up documents for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, component string, at string"


def sentence(rng, words, syllables="ka lo mi ren tu vas per ono sil da".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def frame(spark, texts):
    """Documents with sources that repeat, a null among them, and columns whose names operators use too."""
    rows = [(i, t, "xx", [None, "a", "b"][i % 3], len(t or ""), "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    """Null, empty, blank, one-word, very long, accented and repeated texts."""
    rng = random.Random(1)
    same = sentence(rng, 80)
    return {1: None, 2: "", 3: " \n\t ", 4: "word", 5: "x" * 300_000, 6: same, 7: same, 8: "Été à Zürich 🙂 " * 30,
            9: "\n".join(["again and again"] * 400), 10: sentence(rng, 30_000), 11: "4 5 6", 12: "!!!"}
