"""Fit small text classifiers on a bounded sample and score every document with them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_remainder(parts: int) -> Column:
    """crc32 of doc_id as text, modulo parts: how documents are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About most rows at the most, chosen by a hash of doc_id; all rows if there are fewer."""
    return rows.where(_chosen(F.lit(_limit(most, rows.count()))))


def balanced_sample(rows: DataFrame, counts: list[int], most: int) -> DataFrame:
    """About most rows at the most, shared equally among the labels 0, 1, ... with these counts.

    A label with fewer rows than its part gives all of them and leaves the rest to the others.
    """
    limits, left = [0] * len(counts), most
    for done, label in enumerate(sorted(range(len(counts)), key=counts.__getitem__)):
        part = min(counts[label], left / (len(counts) - done))
        limits[label], left = _limit(part, counts[label]), left - part
    return rows.where(_chosen(F.array(*map(F.lit, limits))[F.col("label").cast("int")]))


def _limit(most: float, count: int) -> int:
    """The hash below which about most of count rows lie."""
    return int(min(1.0, most / max(1, count)) * (1 << 30))


def _chosen(limit: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < limit


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """text and label (0 or 1) of a sample of labelled documents.

    The labels are sampled first, so the side that is broadcast has about most rows.
    """
    chosen = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("double").alias("label")), most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(sample: DataFrame, learn: Callable[[pa.Array, np.ndarray], list[np.ndarray]]) -> list[np.ndarray]:
    """The arrays that learn(texts, labels) makes of the whole sample, in one task.

    sample: doc_id, text and label.  Rows come in an order fixed by their ids.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        texts = pa.chunked_array([b.column("text").cast(pa.large_string()) for b in batches], pa.large_string())
        labels = np.concatenate([b.column("label").to_numpy(False) for b in batches] or [np.zeros(0)])
        arrays = learn(texts.combine_chunks(), labels)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(arrays)), pa.int32()), pa.array([str(a.dtype) for a in arrays]),
             pa.array([a.tobytes() for a in arrays], pa.binary()),
             pa.array([list(a.shape) for a in arrays], pa.list_(pa.int32()))],
            ["part", "type", "data", "shape"])
    rows = sample.select("doc_id", "text", "label").repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "text").mapInArrow(
        task, "part int, type string, data binary, shape array<int>").collect()
    if not rows:  # Spark runs no task for an empty table.
        return learn(pa.array([], pa.large_string()), np.zeros(0))
    return [np.frombuffer(r.data, r.type).reshape(r.shape) for r in sorted(rows, key=lambda r: r.part)]


def scored(docs: DataFrame, score: Callable[[pa.Array], dict[str, pa.Array]], columns: str) -> DataFrame:
    """doc_id and the columns that score(texts) gives for every row of docs."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.values()], ["doc_id", *found])
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id long, {columns}")


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
