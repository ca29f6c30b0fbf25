"""Ranked lexical search: the best documents of every query text, by a dual-tree walk.

A term is a run of letters and digits, where everything beyond ASCII counts as a letter
and A-Z as a-z.  A document scores the sum over the query's terms, repeats included, of

    weight * (10^9 * times div (1000 * times + 12 * length))

weight is floor(1000 * ln((2N + 2) / (2 df + 1))) for a term that df of N documents hold;
length is 75 plus 25 times the document's share of an average document's terms.  Division
rounds down and scores are exact below 2^53.

Documents and queries are vectors over terms, and both form trees of neighbours with the
same heavy terms.  A node holds the largest value of every coordinate below it, so the
product of two nodes bounds the score of each pair below them.  A pair of nodes whose
bound is under the k-th best score of each of its queries is dropped as a whole; no other
pair is skipped, so the result is exact.  Every task walks its own documents and hands on
at most k of them a query.

Queries are taken in batches of QUERIES, which is all that the Spark driver and a task
hold of them; the documents are read as texts once, for all batches.

Every row of docs is a document of its own, also where rows repeat a doc_id; rows without
doc_id take no part.  Null, empty and wordless texts hold no terms: they are not counted
among the documents, and such queries find nothing.  Of queries that repeat an item_id the
smallest text counts.  Equal scores go to the smaller doc_id.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import text_arrays
from ledgerflow.llm.storage import read_corpus, stored

BEST = 20
QUERIES = 512
#: Sizes of the nodes of both trees, from the roots down.
DOCUMENT_NODES, QUERY_NODES = (256, 32), (64, 8)
#: Up to so many different terms of all queries, documents keep only those; beyond, they keep all.
MOST_WANTED = 1 << 20
FOUND = "item_id long, doc_id long, score long"


def _counted(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_arrays.utf8(batch.column("text"))
        lengths, terms, times = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, last in text_arrays.slices(offsets):
            words = text_arrays.words(data, offsets[first:last + 1], text_arrays.NOT_ALPHANUMERIC)
            for row in range(last - first):
                all_terms = words.of(row).view(np.int64)
                found, often = np.unique(all_terms, return_counts=True)
                if wanted is not None:
                    known = np.isin(found, wanted, assume_unique=True)
                    found, often = found[known], often[known]
                lengths.append(len(all_terms))
                terms.append(found)
                times.append(often)
        ends = pa.array(np.cumsum([len(t) for t in terms]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(lengths, pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms))),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times)))], ["id", "length", "terms", "times"])


def term_counts(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """id, length, terms (hashes) and times of every text that has terms; wanted limits the terms kept."""
    return texts.select("id", "text").mapInArrow(
        lambda batches: _counted(batches, wanted), "id long, length long, terms array<long>, times array<long>") \
        .where("length > 0")


@dataclass(frozen=True)
class Queries:
    """Some queries as a sparse matrix: ids, the terms in order, and the entries (row, column, weight)."""

    ids: np.ndarray
    terms: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(cls, rows: list, documents: int) -> Queries:
        weigh = lambda df: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        weighed = [{t.term: (weigh(t.df), t.times) for t in row.terms} for row in rows]
        # Queries with the same heaviest term become neighbours.
        heaviest = [max((weight, term) for term, (weight, _) in query.items()) for query in weighed]
        order = sorted(range(len(rows)), key=lambda i: heaviest[i])
        terms = np.unique([term for query in weighed for term in query]).astype(np.int64)
        cells = [(place, term, weight * times) for place, i in enumerate(order)
                 for term, (weight, times) in weighed[i].items()]
        at, term, weight = (np.array(column) for column in zip(*cells))
        return cls(np.array([rows[i].id for i in order]), terms,
                   (at, np.searchsorted(terms, term), weight.astype(float)))

    def matrix(self) -> np.ndarray:
        whole = np.zeros((len(self.ids), len(self.terms)))
        whole[self.entries[:2]] = self.entries[2]
        return whole


def _maxima(rows: np.ndarray, size: int) -> np.ndarray:
    """The largest value of each coordinate in every node of so many rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size))


class _Walk:
    """The k best documents of some queries so far, and the walk over further ones."""

    def __init__(self, queries: Queries, k: int):
        self.matrix, self.k = queries.matrix(), k
        self.nodes = [_maxima(self.matrix, size) for size in QUERY_NODES]
        self.scores = np.zeros((len(queries.ids), k))
        self.docs = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def _open(self, documents: np.ndarray, columns: np.ndarray, level: int) -> np.ndarray:
        """The query nodes of a level that some document below a node could still serve."""
        bounds = self.nodes[level][:, columns] @ documents.max(0)
        weakest = np.minimum.reduceat(self.scores[:, -1], np.arange(0, len(self.scores), QUERY_NODES[level]))
        return (bounds > 0) & (bounds >= weakest)

    def visit(self, ids: np.ndarray, documents: np.ndarray, columns: np.ndarray) -> None:
        """Compare a root of the document tree; documents holds its values in these columns."""
        above = np.repeat(self._open(documents, columns, 0), QUERY_NODES[0] // QUERY_NODES[1])
        for begin in range(0, len(ids) if above.any() else 0, DOCUMENT_NODES[1]):
            node = slice(begin, begin + DOCUMENT_NODES[1])
            held = documents[node].any(0)
            below = documents[node][:, held]
            open_ = self._open(below, columns[held], 1)
            open_ &= above[:len(open_)]
            asking = np.flatnonzero(np.repeat(open_, QUERY_NODES[1])[:len(self.scores)])
            if len(asking):
                self._compare(ids[node], self.matrix[np.ix_(asking, columns[held])] @ below.T, asking)

    def _compare(self, ids: np.ndarray, scores: np.ndarray, asking: np.ndarray) -> None:
        better = ((scores > 0) & (scores >= self.scores[asking, -1:])).any(1)
        asking, scores = asking[better], scores[better]
        scores = np.hstack([self.scores[asking], scores])
        docs = np.hstack([self.docs[asking], np.broadcast_to(ids, (len(asking), len(ids)))])
        first = np.lexsort((docs, -scores), axis=1)[:, :self.k]
        self.scores[asking] = np.take_along_axis(scores, first, 1)
        self.docs[asking] = np.take_along_axis(docs, first, 1)


def _best(batches: Iterator[pa.RecordBatch], queries: Queries, k: int, documents: int,
          total: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of a task for every query."""
    walk, weights = _Walk(queries, k), np.zeros(len(queries.terms))
    np.maximum.at(weights, queries.entries[1], queries.entries[2])
    for batch in batches:
        terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
        sizes = batch.column("terms").value_lengths().to_numpy()
        ids, length = (batch.column(c).to_numpy() for c in ("id", "length"))
        at = np.minimum(np.searchsorted(queries.terms, terms), len(queries.terms) - 1)
        asked = queries.terms[at] == terms
        row, column, times = np.repeat(np.arange(len(ids)), sizes)[asked], at[asked], times[asked]
        norm = 75 + 25 * length * documents // total
        value = 10**9 * times // (1000 * times + 12 * norm[row])
        # Documents with the same heaviest term become neighbours.
        by_weight = np.lexsort((column, -weights[column], row))
        heads = by_weight[np.unique(row[by_weight], return_index=True)[1]]
        order = row[heads][np.lexsort((column[heads], -weights[column[heads]]))]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(order))
        by_place = np.argsort(place[row], kind="stable")
        place, column, value = place[row][by_place], column[by_place], value[by_place]
        for begin in range(0, len(order), DOCUMENT_NODES[0]):
            root = slice(*np.searchsorted(place, (begin, begin + DOCUMENT_NODES[0])))
            columns, narrow = np.unique(column[root], return_inverse=True)
            some = order[begin:begin + DOCUMENT_NODES[0]]
            whole = np.zeros((len(some), len(columns)))
            whole[place[root] - begin, narrow] = value[root]
            walk.visit(ids[some], whole, columns)
    at, rank = np.nonzero(walk.scores)
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries.ids[at]), pa.array(walk.docs[at, rank]), pa.array(walk.scores[at, rank].astype(np.int64))],
        ["item_id", "doc_id", "score"])


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k highest-scoring documents of every item.

    docs: doc_id and text; items: item_id and text.  Only scores above 0 count.
    """
    spark = docs.sparkSession
    asked = stored(term_counts(items.where("item_id IS NOT NULL").groupBy(F.col("item_id").alias("id")).agg(
        F.min("text").alias("text"))), "query_terms")
    terms = asked.select(F.explode("terms").alias("term")).distinct()
    wanted = None
    if terms.count() <= MOST_WANTED:
        wanted = np.array([row.term for row in terms.collect()], np.int64)
    held = stored(term_counts(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "text"), wanted),
                  "document_terms")
    documents, total = held.agg(F.count("id"), F.sum("length")).first()
    frequency = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("df"))
    # Terms that no document holds cannot score.
    queries = stored(asked.select("id", F.inline(F.arrays_zip("terms", "times"))).toDF("id", "term", "times").join(
        frequency, "term").groupBy("id").agg(F.collect_list(F.struct("term", "times", "df")).alias("terms")), "queries")
    rows, found = queries.toLocalIterator(), spark.createDataFrame([], FOUND)
    while some := list(islice(rows, QUERIES)):
        best = partial(_best, queries=Queries.of(some, documents), k=k, documents=documents, total=total)
        found = found.unionByName(stored(held.mapInArrow(best, FOUND), "best_of_tasks"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def lexical_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents of a corpus folder for every benchmark item."""
    return best_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
