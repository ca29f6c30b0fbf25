"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set holds its distinct five-word shingles.  Its signature keeps eight
bits of each of 40 or more minimum hashes, so two signatures differ in about the share of
places by which the sets differ.  The places are split into chunks of five.  The errors
allowed follow from the least similarity: a pair exactly there stays within them in about
9,999 of 10,000 cases, a closer one almost always.  There are so many chunks that with
this many errors some chunk has at most one: 8 for a similarity of 0.85, 14 for 0.8.
Leaving out each place of a chunk in turn enumerates that error, and both documents meet
under the key of the remaining four places.  So every pair within the allowed errors
meets.  Pairs that meet are confirmed on their full sets.

Documents with equal sets are joined beforehand and take part once.  A bucket with
many members is cut into parts, in another way under every key.  At first members
are compared within their part only, which already connects large groups of copies.
Then the members outside a bucket's largest group meet all others, so a bucket that is
one group costs nothing more.  Tasks return only the links that connect something new,
never all pairs.

Documents without words have an empty set and no links.  Null texts are empty.
Columns other than doc_id and text are ignored.  Rows that repeat a doc_id are one document,
which has one of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import text_arrays
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import read_corpus, stored

CHUNK = 5
#: Chunks of a signature at the least and at the most, which allows for similarities from about 0.7 on.
FEWEST_CHUNKS, MOST_CHUNKS = 8, 64
#: The least similarity of near duplicates where none is given, and the share of pairs there that may be missed.
LEAST_PERCENT, MOST_MISSED = 85, 1.5e-4
#: Buckets of more than FEW members are compared within tasks, in parts of about PART members
#: or, if they are long, PART_SHINGLES shingles.
FEW, PART, PART_SHINGLES = 128, 512, 1 << 23

_MINIMA = np.random.default_rng(7).integers(1, 1 << 63, MOST_CHUNKS * CHUNK, dtype=np.uint64) | np.uint64(1)


def most_errors(percent: int, places: int) -> int:
    """Places at which signatures of sets with this similarity differ at the most, but for MOST_MISSED of them."""
    differ = 1 - percent / 100
    beyond, errors = 0.0, places
    while errors:
        beyond += comb(places, errors) * differ**errors * (1 - differ)**(places - errors)
        if beyond > MOST_MISSED:
            break
        errors -= 1
    return errors


def signature_columns(percent: int) -> list[str]:
    """One 64-bit integer for each chunk, with a byte for each of its places.

    With fewer than two errors a chunk allowed, one chunk has at most one error.
    """
    for chunks in range(FEWEST_CHUNKS, MOST_CHUNKS + 1):
        if most_errors(percent, chunks * CHUNK) < 2 * chunks:
            return [f"s{i}" for i in range(chunks)]
    raise ValueError(f"documents that are only {percent} % similar cannot be found this way")


def _signature(shingles: np.ndarray, chunks: int) -> np.ndarray:
    """Eight bits of each minimum, packed by chunk."""
    minima = _MINIMA[:chunks * CHUNK]
    least = np.full(len(minima), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, text_arrays.mixed(shingles[i:i + 4096, None] * minima).min(0))
    packed = np.zeros((chunks, 8), np.uint8)
    packed[:, :CHUNK] = (least >> np.uint64(8)).reshape(-1, CHUNK)
    return packed.view(np.int64).ravel()


def _places(packed: np.ndarray) -> np.ndarray:
    """Signatures as rows of chunks of places."""
    return np.ascontiguousarray(packed).view(np.uint8).reshape(len(packed), -1, 8)[:, :, :CHUNK]


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The shingle set of every row of a batch with a text column."""
    data, offsets = text_arrays.utf8(batch.column("text"))
    for first, last in text_arrays.slices(offsets):
        words = text_arrays.words(data, offsets[first:last + 1])
        for row in range(last - first):
            yield text_arrays.shingles(words.of(row))


def _profile(batches: Iterator[pa.RecordBatch], signature: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signatures = [], [], []
        for shingles in _sets(batch):
            sizes.append(len(shingles))
            prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            signatures.append(_signature(shingles, len(signature)))
        signatures = np.array(signatures, np.int64).reshape(-1, len(signature))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             *(pa.array(signatures[:, i]) for i in range(len(signature)))],
            ["doc_id", "n_shingles", "print", *signature])


def profiles(docs: DataFrame, signature: list[str]) -> DataFrame:
    """Set size, fingerprint and signature of every document."""
    columns = ["n_shingles", "print", *signature]
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _profile(batches, signature), "doc_id long, n_shingles long, print binary, "
        + ", ".join(f"{s} long" for s in signature)).groupBy("doc_id").agg(
        F.min(F.struct(*columns)).alias("profile")).select("doc_id", *[f"profile.{c}" for c in columns])


def _chunk_keys(batches: Iterator[pa.RecordBatch], signature: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = _places(np.stack([batch.column(s).to_numpy() for s in signature], 1))
        for chunk in range(len(signature)):
            for left_out in range(CHUNK):
                key = np.full(len(places), chunk * CHUNK + left_out, np.int64)
                for i in range(CHUNK):
                    if i != left_out:
                        key = key << 8 | places[:, chunk, i]
                yield pa.RecordBatch.from_arrays([batch.column("rep"), pa.array(key)], ["rep", "key"])


def _errors(chunk: str) -> Column:
    """Places of a chunk at which the signatures x and y differ."""
    different = F.col(f"x.{chunk}").bitwiseXOR(F.col(f"y.{chunk}"))
    for shift in (4, 2, 1):
        different = different.bitwiseOR(F.shiftrightunsigned(different, shift))
    return F.bit_count(different.bitwiseAND(F.lit(0x0101010101010101)))


def _meet_first(percent: int) -> Column:
    """Whether x and y are close enough and this is the lowest key under which they meet."""
    signature = signature_columns(percent)
    number = F.shiftright("x.key", 32)
    chunk, left_out = F.floor(number / CHUNK), number % CHUNK
    first = F.coalesce(*[F.when(_errors(s) < 2, 2 * i + _errors(s)) for i, s in enumerate(signature)])
    return (sum(map(_errors, signature), F.lit(0)) <= most_errors(percent, len(signature) * CHUNK)) & (
        ((first == 2 * chunk) & (left_out == 0)) | (first == 2 * chunk + 1))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("rep"), pa.array([s.tobytes() for s in _sets(batch)], pa.binary())],
            ["rep", "shingles"])


def _confirmed(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        good = [_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent)
                for a, b in zip(pairs["set_a"], pairs["set_b"])]
        yield pairs.loc[np.array(good, bool), ["a", "b"]]


def _first_meeting(one: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
    """The lowest key number under which a signature meets each of others, or -1."""
    wrong = others != one
    errors = wrong.sum(2)
    chunk = (errors < 2).argmax(1)
    rows = np.arange(len(others))
    place = wrong[rows, chunk].argmax(1)
    return np.where((errors[rows, chunk] < 2) & (errors.sum(1) <= most), chunk * CHUNK + place, -1)


def _part_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between members of a bucket that belong to different components so far.

    If some members ask, they are compared with those that do not, otherwise all with
    each other.  Where all pairs of a bucket meet, those that share several keys are
    compared under the lowest one only.
    """
    ids, component, asks, sizes = (group[c].to_numpy(copy=True) for c in ("rep", "component", "asks", "n_shingles"))
    places = _places(group[signature_columns(percent)].to_numpy(np.int64))
    number, all_meet = group["key"].iloc[0] >> 32, group["all_meet"].iloc[0]
    codes = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in group["shingles"]]),
                      return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    mark = np.zeros(max(c.max() for c in codes) + 1, bool)
    links, most, asked = [], most_errors(percent, places[0].size), np.flatnonzero(~asks)
    for i in np.flatnonzero(asks) if asks.any() else range(len(ids)):
        others = asked if asks[i] else asked[i + 1:]
        others = others[(component[others] != component[i]) & (
            100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
        if not len(others):
            continue
        meeting = _first_meeting(places[i], places[others], most)
        mark[codes[i]] = True
        for j in others[meeting == number if all_meet else meeting >= 0]:
            if component[j] != component[i]:
                common = np.count_nonzero(mark[codes[j]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        mark[codes[i]] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _parts(weight: Column) -> Column:
    """The number of parts for members of this total weight."""
    return F.ceil(weight / PART_SHINGLES).cast("int")


def _part(parts: str) -> Column:
    """The part of a member, from 0, which differs from key to key."""
    return F.pmod(F.xxhash64("rep", "key"), F.col(parts)).cast("int")


def _outsiders_and_others(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets in tasks (key, i, j) where those outside the largest component meet all others.

    Buckets whose members are all connected are left out.
    """
    members = members.join(components.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    largest = members.groupBy("key", "component").agg(F.sum("weight").alias("weight")).groupBy("key").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        _parts(F.sum("weight") - F.max("weight")).alias("asking_parts")).where("asking_parts > 0")
    members = members.join(largest, "key")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    asking = members.where("component <> largest").withColumns({"i": _part("asking_parts"), "asks": F.lit(True)})
    asked = members.withColumns({"j": _part("parts"), "asks": F.lit(False)})
    return asking.withColumn("j", each("parts")).unionByName(asked.withColumn("i", each("asking_parts")))


def similar_links(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all classes of similar sets.

    classes: rep (a doc_id that stands for all documents with its set), n_shingles and
    the signature.
    """
    signature = signature_columns(percent)
    keys = classes.select("rep", *signature).mapInArrow(
        lambda batches: _chunk_keys(batches, signature), "rep long, key long")
    shared = keys.groupBy("key").agg(F.count("rep").alias("members")).where("members > 1")
    met = stored(keys.join(shared, "key"), "bucket_members")

    few = met.where(F.col("members") <= FEW).join(classes, "rep")
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.rep") < F.col("y.rep"))
    alike = 100 * F.least("x.n_shingles", "y.n_shingles") >= \
        percent * F.greatest("x.n_shingles", "y.n_shingles")
    pairs = stored(few.alias("x").join(few.alias("y"), meet & alike & _meet_first(percent)).select(
        F.col("x.rep").alias("a"), F.col("y.rep").alias("b")), "candidate_pairs")

    many = met.where(F.col("members") > FEW).join(classes, "rep").withColumn(
        "weight", F.col("n_shingles") + PART_SHINGLES // PART)
    many = stored(many.join(many.groupBy("key").agg(_parts(F.sum("weight")).alias("parts")), "key"), "large_buckets")
    # A table of its own, so that texts are shuffled only if these ids are too many to be sent to them.
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("rep")).unionByName(
        many.select("rep")).distinct(), "documents_to_compare")
    sets = stored(docs.select(F.col("doc_id").alias("rep"), "text").join(
        needed, "rep").mapInArrow(_shingled, "rep long, shingles binary"), "shingle_sets")

    confirmed = pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a") \
        .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b") \
        .mapInPandas(lambda batches: _confirmed(batches, percent), "a long, b long")

    def compared(members: DataFrame, all_meet: Column, *task: str) -> DataFrame:
        return members.withColumn("all_meet", all_meet).join(sets, "rep").groupBy("key", *task).applyInPandas(
            lambda group: _part_links(group, percent), "a long, b long")
    within = many.withColumns({"i": _part("parts"), "component": F.col("rep"), "asks": F.lit(False)})
    links = confirmed.unionByName(compared(within, F.col("parts") == 1, "i"))
    cut = many.where("parts > 1")
    if cut.isEmpty():
        return links
    components = connected_components(links)
    return components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        compared(_outsiders_and_others(cut, components), F.lit(True), "i", "j"))


def near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    component_id is the smallest doc_id that links lead to, and kept marks it.  Links
    join documents whose sets are similar by percent or more.
    """
    signature = signature_columns(percent)
    profile = stored(profiles(docs, signature), "profiles")
    classes = stored(profile.where("n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("rep"), *[F.min(c).alias(c) for c in ("n_shingles", *signature)]),
        "shingle_classes")
    components = connected_components(similar_links(docs, classes.drop("print"), percent))
    labels = classes.join(components, F.col("rep") == F.col("node"), "left").select(
        "print", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return profile.join(labels, "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents of a corpus folder."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), LEAST_PERCENT)
