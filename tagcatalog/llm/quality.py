"""Document quality: histogram gradient-boosted trees over text statistics.

The trees are grown on binned features of a bounded labelled sample and stored as flat arrays (a complete binary tree
each), so that a task scores all texts of a batch at once: one array lookup per level and tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcatalog.llm import words as W
from tagcatalog.llm.labelled import remainder, training_texts
from tagcatalog.llm.shared import table, texts_of

FOLDS, HELD_OUT = 3, 1
#: Most labelled documents that a model learns from.
SAMPLE = 30_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, SMOOTHING = 80, 4, 64, 0.2, 2.0, 1.0

#: Kinds of bytes whose shares of a text are features.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"|", b"#$%&*",
         b"@/\\_=+-~^", b"\"'`()[]{}<>"]
FEATURES = len(KINDS) + 10


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of features for each text; of an empty text all are zero."""
    n = len(texts)
    data, at = W.text_bytes(texts)
    kind = np.full(256, len(KINDS))
    for i, members in enumerate(KINDS):
        kind[list(members)] = i
    row = np.repeat(np.arange(n), np.diff(at))
    shares = np.bincount(row * (len(KINDS) + 1) + kind[data], minlength=n * (len(KINDS) + 1)).reshape(n, -1)
    w = W.words(texts)
    length, words = w.end - w.start, np.diff(w.first)
    count = lambda rows: np.bincount(rows, minlength=n)
    distinct = lambda values, rows: count(np.unique(np.stack([rows.astype(np.uint64), values]), axis=1)[0].astype(int)) if len(rows) else np.zeros(n)
    follows = (w.row[1:] == w.row[:-1]) & (w.hash[1:] == w.hash[:-1])
    pairs = w.row[1:] == w.row[:-1]
    pair_hash = (w.hash[1:] * np.uint64(3) + w.hash[:-1])[pairs]
    ends = data[w.end - 1] if len(w.end) else data[:0]
    mean = np.bincount(w.row, length, minlength=n) / np.maximum(words, 1)
    return np.column_stack([
        shares / np.maximum(np.diff(at), 1)[:, None], np.log1p(np.diff(at)), np.log1p(words), mean,
        np.sqrt(np.maximum(np.bincount(w.row, length**2, minlength=n) / np.maximum(words, 1) - mean**2, 0)),
        distinct(w.hash, w.row) / np.maximum(words, 1), count(w.row[1:][follows]) / np.maximum(words, 1),
        distinct(pair_hash, w.row[1:][pairs]) / np.maximum(words - 1, 1),
        count(w.row[W.SIGNS[ends]]) / np.maximum(words, 1), count(w.row[length > 20]) / np.maximum(words, 1)])


class Trees(NamedTuple):
    """``feature`` and ``threshold`` by tree and inner node (children of node i: 2i + 1, 2i + 2); ``leaf`` by tree."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for the log-odds of ``y``; without rows of both labels, the smoothed share of label 1 for all."""
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    inner, none = 2**DEPTH - 1, np.zeros((0, 2**DEPTH))
    if len(np.unique(y)) < 2:
        return Trees(start, none[:, 1:].astype(int), none[:, 1:], none)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
    total, features, thresholds, leaves = np.full(len(y), start), [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for depth in range(DEPTH):
            first, many = 2**depth - 1, 2**depth
            best = np.zeros(many)
            for f, cut in enumerate(cuts):
                cell = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(cell, v, many * BINS).reshape(many, BINS).cumsum(1) for v in (gradient, weight))
                left, right = (g**2 / (h + SMOOTHING), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SMOOTHING))
                gain = (left + right - left[:, -1:])[:, : len(cut)]
                gain[(h < LEAST_WEIGHT)[:, : len(cut)] | (h[:, -1:] - h < LEAST_WEIGHT)[:, : len(cut)]] = 0
                if len(cut):
                    at = gain.argmax(1)
                    better = gain[np.arange(many), at] > best + 1e-9
                    best[better] = gain[np.arange(many), at][better]
                    feature[first: first + many][better] = f
                    threshold[first: first + many][better] = cut[at][better]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        node -= inner
        leaf = RATE * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + SMOOTHING)
        total += leaf[node]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(start, np.array(features), np.array(thresholds), np.array(leaves))


def _sample_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch):
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(statistics(part.column("text"))), pa.list_(pa.float64()))], ["label", "x"])


def _score(trees: Trees) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                score = trees.scores(statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(score), pa.array(score >= 0.5).cast(pa.int32())],
                                                 ["doc_id", "held_out", "score", "predicted"])

    return run


def train_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Trees:
    """A model learned from at most ``most`` labelled documents outside the held-out fold."""
    sample = training_texts(docs, labels, "quality", FOLDS, HELD_OUT, most).mapInArrow(_sample_statistics, "label int, x array<double>").toArrow()
    x = np.array(sample["x"].combine_chunks().flatten()).reshape(-1, FEATURES)
    return grow_trees(x, sample["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted``. A missing text is empty and gets
    a score like any other; only the text counts."""
    rows = texts_of(docs).withColumn("held_out", remainder(F.col("doc_id"), FOLDS) == HELD_OUT)
    return rows.mapInArrow(_score(trees), "doc_id long, held_out boolean, score double, predicted int")


def documents_by_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, by a model trained on the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    return score_quality(docs, train_quality(docs, table(spark, sf_dir, "labels")))
