"""Remove repeated runs of lines with a suffix array over line-ID sequences.

A document is the sequence of its lines, each known by its hash; blank lines do not
count.  Prefix doubling sorts all positions by the 2, 4, 8, ... lines that start there:
the rank of a block of lines is the place of its two halves' ranks in sorted order.
Positions whose first n lines are equal form one interval of the suffix array with a
common prefix of at least n lines; the first position in the corpus is the original,
the others are copies.

A repeated run is deleted where it has at least 50 words, whether that is one long line
or many short ones; its first copy stays.  Such a run is covered exactly by the
shortest blocks of 50 words that begin or end at each of its lines, so blocks of at
most 50 lines, and six doublings, decide runs of any length.  Only lines seen twice
take part.

The first copy is the one with the smallest doc_id, then the earliest line.  Null and
empty texts stay as they are, as does the order of the lines kept.  Rows that repeat a
doc_id count as one document.  A column of docs named lines_removed is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import read_corpus, stored

LEAST_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"
PLACE = ["doc_id", "seq"]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, seq (place among lines that are not blank), at (place in the text), words and rank.

    Only lines that occur at least twice are returned; rank orders them by hash.
    """
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("rank"), F.regexp_count(line, F.lit(WORD)).alias("words"))),
        lambda line: line["words"] > 0)
    lines = stored(docs.select("doc_id", F.posexplode(lines).alias("seq", "line")).select(
        "doc_id", "seq", "line.*"), "lines")
    twice = lines.groupBy("rank").agg(F.count("at").alias("n")).where("n > 1").select("rank")
    return lines.join(twice, "rank").groupBy(PLACE).agg(
        F.min(F.struct("at", "rank", "words")).alias("line")).select(*PLACE, "line.*")


def _after(column: str, lines: int) -> Column:
    """The value so many lines further on in the same document, null if that line is missing."""
    return F.first(column).over(Window.partitionBy("doc_id").orderBy("seq").rangeBetween(lines, lines))


def block_ranks(lines: DataFrame, most: int) -> DataFrame:
    """doc_id, seq, level and rank: the sorted place of the 2^level lines that start at seq.

    Ranks are equal where the blocks are.  Blocks that occur once have none.
    """
    ranks = [lines.select(*PLACE, F.lit(0).alias("level"), "rank")]
    while 2 ** len(ranks) <= most:
        level = len(ranks)
        halves = stored(ranks[-1].select(*PLACE, "rank", _after("rank", 2 ** (level - 1)).alias("second"))
                        .where("second IS NOT NULL"), "block_halves")
        twice = halves.groupBy("rank", "second").agg(F.count("seq").alias("n")).where("n > 1")
        # Ids that rise along a sorted table are ranks.
        places = stored(twice.select("rank", "second").orderBy("rank", "second").withColumn(
            "place", F.monotonically_increasing_id()), "block_places")
        ranks.append(stored(halves.join(places, ["rank", "second"]).select(
            *PLACE, F.lit(level).alias("level"), F.col("place").alias("rank")), "block_ranks"))
    every = ranks[0]
    for level in ranks[1:]:
        every = every.unionByName(level)
    return every


def shortest_blocks(lines: DataFrame, least_words: int) -> DataFrame:
    """doc_id, seq and size of the shortest blocks with enough words, by first and by last line.

    Words are summed over repeated lines only; a block that spans any other line has no rank.
    """
    order = Window.partitionBy("doc_id").orderBy("seq")
    sums = lines.select(*PLACE, F.sum("words").over(order).alias("upto"), "words") \
        .withColumn("before", F.col("upto") - F.col("words")) \
        .withColumn("previous", F.lag("seq").over(order)).withColumn("next", F.lead("seq").over(order))
    document = Window.partitionBy("doc_id")
    first, last = F.min("seq").over(document), F.max("seq").over(document)
    beyond = F.first("previous").over(document.orderBy("before").rangeBetween(least_words, Window.unboundedFollowing))
    within = F.last("next").over(document.orderBy("upto").rangeBetween(Window.unboundedPreceding, -least_words))
    ends = sums.select(
        *PLACE, F.coalesce(beyond + 1, F.when(F.max("upto").over(document) - F.col("before") >= least_words, last + 1))
        .alias("stop"), F.coalesce(within, F.when(F.col("upto") >= least_words, first)).alias("start"))
    blocks = F.array(F.struct("seq", (F.col("stop") - F.col("seq")).alias("size")),
                     F.struct(F.col("start").alias("seq"), (F.col("seq") - F.col("start") + 1).alias("size")))
    return ends.select("doc_id", F.inline(F.filter(blocks, lambda b: b["size"] <= least_words))).distinct()


def later_copies(lines: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id and at of every line within a repeated run that has an earlier copy."""
    ranks = block_ranks(lines, least_words)
    level = F.floor(F.log2("size") + 1e-9).cast("int")
    blocks = shortest_blocks(lines, least_words).withColumn("level", level).withColumn(
        "other", F.expr("seq + size - shiftleft(1, level)"))
    # Two overlapping blocks of a power of two cover a block of any size.
    named = blocks.join(ranks, [*PLACE, "level"]).join(ranks.select(
        "doc_id", F.col("seq").alias("other"), "level", F.col("rank").alias("other_rank")),
        ["doc_id", "other", "level"]).select(*PLACE, "size", "rank", "other_rank")
    named = stored(named, "named_blocks")
    name = ["size", "rank", "other_rank"]
    originals = named.groupBy(name).agg(F.min(F.struct(*PLACE)).alias("first"), F.count("seq").alias("n")) \
        .where("n > 1").drop("n")
    copies = named.join(originals, name).where(F.struct(*PLACE) > F.col("first"))
    covered = copies.select("doc_id", F.explode(F.expr("sequence(seq, seq + size - 1)")).alias("seq")).distinct()
    return covered.join(lines, PLACE).select("doc_id", "at")


def without_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All columns of docs, text without later copies of repeated runs, and lines_removed, their number."""
    lines = stored(repeated_lines(docs), "repeated_lines")
    removed = later_copies(lines, least_words).groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    gone, parts = removed["at"], F.split(docs["text"], "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
    text = F.when(gone.isNull(), docs["text"]).otherwise(F.array_join(F.transform(
        F.array_sort(kept), lambda i: F.get(parts, i)), "\n"))
    return docs.join(removed, docs["doc_id"] == removed["doc_id"], "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of a corpus folder without the repeated runs that an earlier one has."""
    return without_repeated_runs(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_removed")
