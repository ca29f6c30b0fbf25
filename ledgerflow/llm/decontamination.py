"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: capitalised words within a sentence, numbers, and
units after a number become typed placeholders, other words are lower-cased.  Every
window of eight template words is hashed and joined with the windows of the benchmark.
A document that holds at least half of an item's windows is compared with it word by
word: where the templates have placeholders, the same value of the item must stand for
the same value in the document, as it does in a copy and in a question with new
parameters, but not in text that only happens to share a pattern.  A document may hold
an item several times with different values, so every occurrence is judged on its own.

Windows with fewer than four plain words are left out.  Items that have no other, or fewer
than eight words, cannot be told from ordinary phrases by their template; they match where
all their words follow each other as they stand, in any case.  Null texts and texts without
words match nothing.  An item that appears twice in a document is reported once; repeated
rows fall together by id.
Only doc_id, item_id and the texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import bound, read_corpus, stored

WINDOW, LEAST_PLAIN = 8, 4
#: Shares of an item's windows in the document, and of values with one counterpart.
LEAST_COVERED, LEAST_CONSISTENT = 0.5, 2 / 3
#: Up to so many benchmark windows, some 40 MB, are sent to all tasks; more are shuffled.
MOST_SENT = 1_000_000

# Placeholders start with a character for private use, which texts do not hold.
MARK = "\ue000"
NAME = r"(?<=[\p{Ll},;]\x20)\p{Lu}[\p{L}\p{M}]*"
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*+"
UNITS = ("mm|cm|m|km|mi|miles?|inch|inches|feet|ft|yards?|mg|g|kg|grams?|kilograms?|lbs?|pounds?|oz|ounces?|tons?|"
         "ml|l|liters?|litres?|gallons?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|"
         "dollars?|euros?|cents?|percent|degrees?|kmh|mph|watts?|volts?")
UNIT = rf"(?<={MARK}n )\s*(?:{UNITS})(?![\p{{L}}\p{{M}}])"
WORDS = rf"{MARK}[anu]|[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,:/][0-9]+)*+"


def _words(text: Column) -> Column:
    """Words and numbers as they stand."""
    return F.regexp_extract_all(text, F.lit(WORDS), 0)


def _template(text: Column) -> Column:
    """The same words, with placeholders for names, numbers and units."""
    named = F.regexp_replace(text, NAME, f"{MARK}a")
    numbered = F.regexp_replace(F.regexp_replace(named, NUMBER, f" {MARK}n "), UNIT, f"{MARK}u")
    return _words(F.lower(F.when(text.rlike("[0-9]"), numbered).otherwise(named)))


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """key, place and hash of every window of a text's template that has enough plain words."""
    def hashed(words):
        return F.when(F.size(words) >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))))
    return texts.select(key, F.posexplode(bound(_template(F.col("text")), hashed)).alias("place", "window"))


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, place, window and the item's number of windows, each item and place once."""
    plain = F.size(F.filter(F.slice("words", F.col("place") + 1, F.lit(WINDOW)), lambda w: ~w.startswith(MARK)))
    windows = _windows(benchmark, "item_id").join(
        benchmark.select("item_id", _template(F.col("text")).alias("words")), "item_id") \
        .where(plain >= LEAST_PLAIN).select("item_id", "place", "window").distinct()
    return windows.join(windows.groupBy("item_id").agg(F.count("place").alias("windows")), "item_id")


def _values(shared: Column) -> Column:
    """item_place and values of the shared windows: pairs of the item's and the document's value at placeholders."""
    def at_window(w):
        values = F.filter(F.transform(F.sequence(F.lit(1), F.lit(WINDOW)), lambda i: F.struct(
            F.get("item_template", w["item_place"] + i - 1).alias("kind"),
            F.lower(F.get("item_words", w["item_place"] + i - 1)).alias("item"),
            F.lower(F.get("doc_words", w["place"] + i - 1)).alias("doc"))), lambda v: v["kind"].startswith(MARK))
        return F.struct((w["place"] - w["item_place"]).alias("shift"), w["item_place"].alias("item_place"),
                        values.alias("values"))
    return F.transform(shared, at_window)


def _occurrences(shift: Column, length: Column) -> Column:
    """The occurrences that a shared window may belong to, by its shift from item to document.

    Windows of a plain copy have one shift.  Added or missing words change it on the way,
    so ranges as long as the item count too, in two grids half a range apart, and so does
    the whole document, over which an item can be scattered.
    """
    groups = (shift, F.floor(shift / length), F.floor(shift / length + 0.5), F.lit(0))
    return F.array(*[F.struct(F.lit(i).alias("grid"), g.cast("long").alias("at")) for i, g in enumerate(groups)])


def _verbatim_matches(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item in a row, or None if there are no items."""
    def runs(words, length):
        return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                      lambda i: F.xxhash64(F.slice(words, i, F.lit(length))))).otherwise(F.array().cast("array<bigint>"))
    words = _words(F.lower(F.col("text")))
    items = stored(items.select("item_id", words.alias("words")).where(F.size("words") > 0).select(
        "item_id", F.size("words").alias("length"), F.xxhash64("words").alias("run")), "short_items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    if not lengths:
        return None
    held = docs.select("doc_id", F.explode(bound(words, lambda w: F.array_distinct(
        F.concat(*[runs(w, n) for n in lengths])))).alias("run"))
    sent = F.broadcast(items) if items.count() <= MOST_SENT else items
    return held.join(sent, "run").select("doc_id", "item_id", F.lit(1.0).alias("covered"), F.lit(True).alias("same")) \
        .distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, covered (share of the item's windows) and same (whether all values are equal)."""
    benchmark = benchmark.where("text IS NOT NULL").dropDuplicates(["item_id"])
    items = stored(_benchmark_windows(benchmark), "benchmark_windows").withColumnRenamed("place", "item_place")
    verbatim = _verbatim_matches(docs, benchmark.join(items, "item_id", "left_anti"))
    sent = F.broadcast(items) if items.count() <= MOST_SENT else items
    shared = _windows(docs, "doc_id").join(sent, "window").groupBy("doc_id", "item_id").agg(
        (F.count_distinct("item_place") / F.first("windows")).alias("covered"), F.first("windows").alias("windows"),
        F.collect_set(F.struct("place", "item_place")).alias("shared")).where(F.col("covered") >= LEAST_COVERED)
    shared = stored(shared, "benchmark_candidates")
    text = F.col("text")
    # Only ids meet the documents, and words are stored before lambdas read them.
    holders = docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
    holders = stored(holders.select("doc_id", _words(text).alias("doc_words")), "candidate_words")
    items = stored(benchmark.select("item_id", _words(text).alias("item_words"), _template(text).alias(
        "item_template")), "benchmark_words")
    compared = shared.join(holders, "doc_id").join(items, "item_id").select(
        "doc_id", "item_id", "covered", "windows", F.explode(_values(F.col("shared"))).alias("w"))
    occurrences = compared.select("*", F.explode(_occurrences(
        F.col("w.shift"), F.col("windows") + WINDOW - 1)).alias("occurrence")) \
        .groupBy("doc_id", "item_id", "covered", "windows", "occurrence").agg(
        F.size(F.collect_set("w.item_place")).alias("found"),
        F.array_distinct(F.flatten(F.collect_set("w.values"))).alias("values")) \
        .where(F.col("found") >= LEAST_COVERED * F.col("windows"))
    values = F.size(F.array_distinct(F.transform("values", lambda v: F.struct(v["kind"], v["item"]))))
    matches = occurrences.where(values >= LEAST_CONSISTENT * F.size("values")).groupBy("doc_id", "item_id").agg(
        F.max("covered").alias("covered"),
        F.max(F.forall("values", lambda v: v["item"] == v["doc"])).alias("same"))
    return matches if verbatim is None else matches.unionByName(verbatim)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a corpus folder that holds a benchmark item, with the item."""
    return benchmark_matches(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
