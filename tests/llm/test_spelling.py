import random
import re
import zlib
from collections import Counter

from ledgerflow.llm import spelling
from ledgerflow.llm.spelling import spelling_variants
from tests.llm.texts import frame, odd_texts


def counted(texts):
    words = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 199 == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}


def expected(texts):
    """Every word beside all words that one edit of it gives."""
    words = counted(texts)
    letters = sorted({c for w in words for c in w})
    rows, forms = {}, {}
    for w, n in words.items():
        near = {w[:i] + w[i + 1:] for i in range(len(w))}
        near |= {w[:i] + c + w[i + k:] for k in (0, 1) for i in range(len(w) + 1 - k) for c in letters}
        near = sorted((-words[x], x) for x in near - {w} if x in words)
        best = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        forms[w] = best[1]
        rows[w] = (best[1], n, len(near), best[0] and -best[0])
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {w: (form, root(w), n, near, form_n) for w, (form, n, near, form_n) in rows.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def vocabulary(rng):
    """Made-up words with rarer and rarer variants, letters beyond ASCII among them."""
    words = ["".join(rng.choices("etaoinshrüé", k=rng.randint(6, 12))) for _ in range(250)] + ["aaaaaaa", "aaaaaaaa", "z" * 90]
    for w in words[:200]:
        for _ in range(rng.randint(0, 4)):
            at, new = rng.randrange(len(w)), rng.choice("etaoins")
            w = rng.choice([w[:at] + w[at + 1:], w[:at] + new + w[at:], w[:at] + new + w[at + 1:]])
            words.append(w)
    return words


def test_equals_trying_every_edit(spark, monkeypatch):
    rng = random.Random(13)
    words = vocabulary(rng)
    times = [rng.choice([1, 5, 6, 30, 200, 1500]) for _ in words]
    texts = odd_texts() | {i: " ".join(rng.choices(words, times, k=400)) + ", ÀÉTAo5Naming" for i in range(20, 200)}
    docs, want = frame(spark, texts), expected(texts)
    assert sum(form is not None for form, *_ in want.values()) > 50
    assert any(root not in (word, form) for word, (form, root, *_) in want.items())
    assert found(spelling_variants(docs)) == want
    for name, value in {"MEMBERS": 2, "LEAF_PAIRS": 1}.items():
        monkeypatch.setattr(spelling, name, value)
    assert found(spelling_variants(docs.repartition(4))) == want


def test_repeated_rows_and_empty_tables(spark):
    docs = frame(spark, {1: "wordly " * 3, 2: None})
    assert found(spelling_variants(docs)) == {}
    assert found(spelling_variants(docs.unionByName(docs))) == {"wordly": (None, "wordly", 6, 0, None)}
    assert found(spelling_variants(docs.limit(0))) == {}
