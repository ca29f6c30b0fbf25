"""Mix sources to target weights by a low-discrepancy schedule of equal-sized blocks.

Each source's documents are shuffled and laid end to end, up to twice over, and the
stream is cut into blocks of equally many words.  Golden-ratio points, mapped through
the cumulative targets, name the source of each slot of the mix; the n-th slot of a
source takes its n-th block.  Any stretch of the mix therefore holds the sources in
close to their target shares.  A source that ends short of its target by a few blocks
gets them at the end, and its last block is cut, so that it gives exactly its target.

A document's size is its number of words; a null text has none.  Documents without a
source form one source of their own, ordered last.  Rows that repeat a doc_id are one
document, which has one of their texts.  Columns other than doc_id, text and source are
ignored, except that texts of the mix keep them; there slot, place, begin and words replace
columns of these names.  A table without words gives an empty mix.  Running the mix again
gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import bound, one_row_each, read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space behind it, and for the first word also that before it.
SPACED_WORD = r"(?:\A[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and the most that a source is repeated.
SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 1024
#: The golden ratio's fraction in 64 bits.
GOLDEN = 0x9E3779B97F4A7C15
CELLS = 1024


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of every document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    return docs.select("doc_id", F.struct("source", size).alias("document")).groupBy("doc_id").agg(
        F.min("document").alias("document")).select("doc_id", "document.*")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target and the source's interval (low, high) of the unit line.

    Targets share the mix by weight.  None exceeds MOST_REPEATS times its source; the
    excess goes to the others by weight.  Filling sources in order of size over weight
    finds the level at which that settles.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS) + 1)
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (SHARE * F.sum("source_size").over(everything) - filled) / F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("target").over(everything)
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_REPEATS) \
        .withColumn("ratio", F.col("most") / F.col("weight")).withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)) \
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))) \
        .withColumn("high", F.try_divide(F.sum("target").over(by_name), total)) \
        .select("source", "source_size", "target", F.coalesce(
            F.lag("high").over(by_name), F.lit(0.0)).alias("low"), "high")


def _golden_point(slot: Column) -> Column:
    """The fraction of slot times the golden ratio, exact enough for 2^40 slots."""
    unit = 2.0 ** 64
    return ((slot / 2**20).cast("long") * ((GOLDEN << 20) % 2**64 / unit)
            + slot % 2**20 * (GOLDEN / unit)) % 1.0


def _before(amount: Column, window) -> Column:
    return F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def slot_schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """source, block and slot: which block of which source fills each slot of the mix."""
    cells = targets.where("low < high").select("source", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), _golden_point(F.col("id")).alias("x"))
    drawn = points.withColumn("cell", F.floor(F.col("x") * CELLS)).join(cells, "cell") \
        .where("x >= low AND x < high").select("source", "slot", (F.col("slot") / 65536).cast("long").alias("run"))
    runs = drawn.groupBy("source", "run").agg(F.count("slot").alias("n")).select(
        "source", "run", _before(F.col("n"), Window.partitionBy("source").orderBy("run")).alias("before"))
    in_run = F.row_number().over(Window.partitionBy("source", "run").orderBy("slot")) - 1
    ranked = drawn.withColumn("in_run", in_run).alias("d").join(runs.alias("r"), F.expr(
        "d.source <=> r.source AND d.run = r.run")).select(
        "d.source", (F.col("before") + F.col("in_run")).alias("block"), "slot")
    given = drawn.groupBy("source").agg(F.count("slot").alias("n"))
    wanted = F.ceil(F.round("target") / BLOCK_WORDS)
    closing = targets.alias("t").join(given.alias("g"), F.expr("t.source <=> g.source"), "left").select(
        "t.source", F.coalesce("n", F.lit(0)).alias("n"), wanted.alias("wanted")).where("n < wanted").select(
        "source", "n", F.explode(F.sequence("n", F.col("wanted") - 1)).alias("block"))
    return ranked.unionByName(closing.select("source", "block", (F.col("block") - F.col("n") + slots).alias("slot")))


def shuffled_pieces(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """source, block, place, doc_id, begin and words: the part of a document within a block.

    begin counts from the document's first word, place from the block's.  Places in a source's stream are
    running sums in hash order, taken within 4,096 ranges of the hash and over their
    totals, so that a source with most of the documents still spreads over many tasks.
    """
    hashed = sizes.where("size > 0").withColumn("shuffle", F.xxhash64("doc_id", F.lit("mix"))) \
        .withColumn("range", F.shiftrightunsigned("shuffle", 52))
    ranges = hashed.groupBy("source", "range").agg(F.sum("size").alias("n")).select(
        "source", "range", _before(F.col("n"), Window.partitionBy("source").orderBy("range")).alias("before"))
    ranges = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select(
        "r.source", "range", "before", "source_size", F.round("target").cast("long").alias("target"))
    inner = _before(F.col("size"), Window.partitionBy("source", "range").orderBy("shuffle", "doc_id", "size"))
    placed = hashed.withColumn("inner", inner).alias("h").join(ranges.alias("r"), F.expr(
        "h.source <=> r.source AND h.range = r.range")).select(
        "h.source", "doc_id", "size", "target", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda again: F.col("before") + F.col(
                "inner") + again * F.col("source_size"))).alias("start"))
    stop = F.least(F.col("start") + F.col("size"), F.col("target"))
    cut = placed.withColumn("stop", stop).where("start < stop").select("*", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (stop - 1) div {BLOCK_WORDS})")).alias("block"))
    first = F.greatest("start", F.col("block") * BLOCK_WORDS)
    return cut.select("source", "block", (first - F.col("block") * BLOCK_WORDS).alias("place"), "doc_id", (first - F.col("start")).alias("begin"), (
        F.least(F.col("stop"), (F.col("block") + 1) * BLOCK_WORDS) - first).alias("words"))


def mixed_sources(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix: slot, place, source, doc_id, begin and words of every piece; slot and place order them."""
    wanted = sizes.agg(F.sum("size")).first()[0] or 0
    slots = -(-int(SHARE * wanted) // BLOCK_WORDS)
    schedule = slot_schedule(sizes.sparkSession, targets, slots)
    return shuffled_pieces(sizes, targets).alias("p").join(schedule.alias("s"), F.expr(
        "p.source <=> s.source AND p.block = s.block")).select(
        "slot", "place", "p.source", "doc_id", "begin", "words")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as text: slot, place, begin, words and the columns of docs, in order of slot and place.

    text is the piece's part of the document, with its white space.  A document that
    the mix takes twice appears twice, one that it does not take is absent.
    """
    sizes = stored(document_sizes(docs), "document_sizes")
    targets = stored(source_targets(sizes), "source_targets")
    place = ["slot", "place", "begin", "words"]
    pieces = mixed_sources(sizes, targets).groupBy("doc_id").agg(F.collect_list(F.struct(*place)).alias("pieces"))

    def cut(words):
        return F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in place], F.array_join(F.slice(
            words, (p["begin"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))
    others = F.struct(*[c for c in docs.columns if c not in (*place, "text")]).alias("others")
    return one_row_each(docs, sizes).select("doc_id", "text", others).join(pieces, "doc_id").select("others", F.explode(
        bound(F.regexp_extract_all("text", F.lit(SPACED_WORD), 0), cut)).alias("piece")).select(
        "piece.slot", "piece.place", "others.*", "piece.begin", "piece.words", "piece.text").orderBy("slot", "place")


def mix_shares(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken, the words that the mix takes, of every document."""
    sizes = stored(document_sizes(docs), "document_sizes")
    targets = stored(source_targets(sizes), "source_targets")
    taken = mixed_sources(sizes, targets).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")) \
        .join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents of a corpus folder takes from each of them."""
    return mix_shares(read_corpus(spark, data_dir, "documents"))
