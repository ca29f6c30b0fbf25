import random
import re

from ledgerflow.llm.line_dedup import without_repeated_runs
from tests.llm.texts import frame, odd_texts, sentence


def expected(texts, least=50):
    """Delete each position's longest earlier-seen run if it has enough words."""
    lines = []
    for i in sorted(texts):
        lines += [(i, at, line, len(re.findall(r"[^\x20\x09-\x0D]+", line)))
                  for at, line in enumerate((texts[i] or "").split("\n")) if re.search(r"[^\x20\x09-\x0D]", line)]
        lines.append((None, i, object(), 0))
    removed, seen = set(), {}
    for i, (doc, _, line, _) in enumerate(lines):
        longest = 0
        for j in seen.setdefault(line, []):
            n = 0
            while lines[i + n][2] == lines[j + n][2]:
                n += 1
                if lines[i + n][0] is None:
                    break
            longest = max(longest, n)
        seen[line].append(i)
        if sum(x[3] for x in lines[i:i + longest]) >= least:
            removed |= {x[:2] for x in lines[i:i + longest]}
    cut = lambda i, text: "\n".join(x for at, x in enumerate(text.split("\n")) if (i, at) not in removed)
    return {i: text if text is None else cut(i, text) for i, text in texts.items()}


def test_equals_direct_search(spark):
    rng = random.Random(4)
    pool = [sentence(rng, rng.choice([1, 3, 12, 30, 70])) for _ in range(40)] + [""]
    texts = odd_texts()
    for i in range(20, 80):
        texts[i] = "\n".join(rng.choices(pool, k=rng.randint(1, 25)))
        if i % 5 == 0:
            texts[i] += "\n" + texts[i - 5 if i > 20 else 9]
    docs = frame(spark, texts)
    result = without_repeated_runs(docs)
    assert result.columns == [*docs.columns, "lines_removed"]
    assert {r.doc_id: r.text for r in result.collect()} == expected(texts)


def test_short_repeats_and_first_copies_stay(spark):
    long = " ".join(["word"] * 51)
    texts = {1: f"title\n{long}", 2: f"title\nown text\n{long}", 3: "title\nown text"}
    got = {r.doc_id: r.text for r in without_repeated_runs(frame(spark, texts)).collect()}
    assert got == {1: texts[1], 2: "title\nown text", 3: texts[3]}


def test_empty_table(spark):
    assert without_repeated_runs(frame(spark, {1: "a"}).limit(0)).count() == 0
