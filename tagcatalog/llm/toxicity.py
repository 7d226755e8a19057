"""Toxic spans in documents: a linear-chain conditional random field over words.

Evidence is whole words and word beginnings that toxic documents hold far more often than others; families of near
copies count once. The tokens of toxic documents that carry evidence are labelled toxic, and windows around them, with
windows of other documents, train the field's weights. Scoring is exact over whole texts: words without evidence all
have the same potentials, so a run of them is one power of a two-by-two matrix, and only words with evidence are
visited by the forward and backward pass.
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
from tagcatalog.llm.shared import saved, table, texts_of

FOLDS, HELD_OUT = 5, 0
#: Most labelled documents that a model learns from, and most different windows of words.
SAMPLE, WINDOWS = 15_000, 6_000
#: Bytes of a word's beginnings that can be evidence; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
#: Evidence is in so many toxic documents at least, and so many times as often there as in others.
LEAST_DOCS, LIFT = 6, 10
#: Words to each side of a labelled token in training, and steps of training.
REACH, STEPS = 8, 150

SCORED = "doc_id long, held_out boolean, score double, predicted int, spans string"


class Field(NamedTuple):
    """``evidence``: sorted hashes; ``weight``: their log-odds for "toxic"; ``plain``: that of any word; ``step``:
    log-potentials from label to label."""

    evidence: np.ndarray
    weight: np.ndarray
    plain: float
    step: np.ndarray


def _evidence_hashes(w: W.Words) -> np.ndarray:
    """The hash of each word and of its beginnings, as columns; a beginning longer than the word is the word."""
    h = W.running_hash(w.data)
    return np.column_stack([w.hash if not k else W.span_hash(h, w.start, np.minimum(w.start + k, w.end)) + np.uint64(k) for k in BEGINNINGS])


def _families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least shingle hash, which near copies share."""
    for batch in batches:
        for part in W.slices(batch):
            hashes, at = W.shingle_hashes(W.words(part.column("text")), 5)
            family = [int(hashes[a:b].min() >> np.uint64(1)) if a < b else 0 for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([part.column("text"), part.column("label"), pa.array(family, pa.int64())], ["text", "label", "family"])


def _in_toxic(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a slice each hash is."""
    for batch in batches:
        for part in W.slices(batch):
            w = W.words(part.column("text"), W.SIGNS)
            found = _evidence_hashes(w)
            hashes, count = np.unique(np.concatenate([np.unique(found[a:b]) for a, b in zip(w.first[:-1], w.first[1:])]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(count)], ["hash", "toxic"])


def _in_others(candidates: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many texts of a task each candidate is."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(candidates) + 1, np.int64)
        for batch in batches:
            for part in W.slices(batch):
                w = W.words(part.column("text"), W.SIGNS)
                at = _look_up(candidates, _evidence_hashes(w))
                for a, b in zip(w.first[:-1], w.first[1:]):
                    count[np.unique(at[a:b])] += 1  # words that are no candidate count in the last place
        some = np.flatnonzero(count[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some])], ["at", "other"])

    return run


def _evidence(sample: DataFrame) -> np.ndarray:
    """Hashes that toxic texts hold so much more often than others that they mark toxic language."""
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    candidates = (sample.where("label = 1").mapInArrow(_in_toxic, "hash long, toxic long").groupBy("hash").agg(F.sum("toxic").alias("toxic"))
                  .where(F.col("toxic") >= LEAST_DOCS).toArrow())
    hashes = candidates["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, toxic, other = hashes[order], candidates["toxic"].to_numpy()[order], np.zeros(len(hashes))
    for r in sample.where("label = 0").mapInArrow(_in_others(hashes), "at long, other long").groupBy("at").agg(F.sum("other").alias("n")).collect():
        other[r["at"]] = r["n"]
    lift = toxic / max(size.get(1, 0), 1) / ((other + 0.5) / (size.get(0, 0) + 1))
    return hashes[lift >= LIFT]


def _windows(evidence: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of words: for each, the evidence (position in the list, -1 for none) and the label of every word.

    Where a window reaches beyond its text, there is no evidence and the label is -1.
    """
    width = 2 * REACH + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                w = W.words(part.column("text"), W.SIGNS)
                hit = _look_up(evidence, _evidence_hashes(w))
                toxic = part.column("label").to_numpy()[w.row] == 1
                label = toxic & (hit >= 0).any(1)
                centre = np.flatnonzero(label | ~toxic & (w.hash % np.uint64(50) == 0) | ~toxic & (hit >= 0).any(1))
                span, row = centre[:, None] + np.arange(-REACH, REACH + 1), w.row[centre][:, None]
                inside = (span >= w.first[row]) & (span < w.first[row + 1])
                span = np.where(inside, span, centre[:, None])
                hits, labels = np.where(inside[..., None], hit[span], -1), np.where(inside, label[span], -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(hits.reshape(-1, width * len(BEGINNINGS))), pa.list_(pa.int64())), pa.array(list(labels), pa.list_(pa.int64()))], ["hit", "label"])

    return run


def _look_up(evidence: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(evidence):
        return np.full(hashes.shape, -1)
    known = np.zeros(1 << 16, bool)  # most words are none: their first bits already tell
    known[(evidence >> np.uint64(48)).astype(np.int64)] = True
    out = np.full(hashes.shape, -1)
    maybe = known[(hashes >> np.uint64(48)).astype(np.int64)]
    at = np.minimum(np.searchsorted(evidence, hashes[maybe]), len(evidence) - 1)
    out[maybe] = np.where(evidence[at] == hashes[maybe], at, -1)
    return out


def _marginals(emission: np.ndarray, step: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sequences of equal length: the probability of "toxic" by word, and of each pair of labels by step.

    Places where no word is ``there`` have no potentials, nor have the steps from and to them; both give 0.
    """
    n, length = emission.shape
    local = np.exp(np.stack([np.zeros_like(emission), np.where(there, emission, 0)], 2))
    joined = (there[:, :-1] & there[:, 1:]).T
    move = np.where(joined[..., None, None], np.exp(step), 1.0)
    forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
    forward[0] = local[:, 0]
    for t in range(1, length):
        now = np.einsum("ni,nij->nj", forward[t - 1], move[t - 1]) * local[:, t]
        forward[t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = np.einsum("nj,nij->ni", backward[t + 1] * local[:, t + 1], move[t])
        backward[t] = now / now.sum(1, keepdims=True)
    both = forward * backward
    pairs = forward[:-1, :, :, None] * move * (backward[1:] * local.transpose(1, 0, 2)[1:])[:, :, None, :]
    return (both[..., 1] / both.sum(2)).T * there, pairs / pairs.sum((2, 3), keepdims=True) * joined[..., None, None]


def _fit(evidence: np.ndarray, hit: np.ndarray, label: np.ndarray, times: np.ndarray) -> Field:
    """Maximum likelihood, with a little weight decay, by Adam. Each window counts ``times`` over."""
    size = len(evidence)
    at, known = np.maximum(hit, 0), hit >= 0
    there = label >= 0
    seen = np.stack([label == 0, label == 1], 2).astype(float)
    share = times / times.sum()
    true_pairs = np.einsum("n,nti,ntj->ij", share, seen[:, :-1], seen[:, 1:])
    theta, m, v = np.zeros(size + 5), np.zeros(size + 5), np.zeros(size + 5)
    theta[size] = -3.0
    for i in range(1, STEPS + 1):
        emission = theta[size] + (theta[at] * known).sum(2)
        p, pairs = _marginals(emission, theta[size + 1:].reshape(2, 2), there)
        error = (seen[..., 1] - p) * share[:, None]
        gradient = np.concatenate([np.bincount(at[known], np.broadcast_to(error[..., None], at.shape)[known], minlength=size), [error.sum()],
                                   (true_pairs - np.einsum("n,tnij->ij", share, pairs)).ravel()]) - 1e-5 * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta = theta + 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return Field(evidence, theta[:size], float(theta[size]), theta[size + 1:].reshape(2, 2))


def _different_windows(windows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hit``, ``label`` and how often it occurs, of each different window.

    Of more than ``most``, those without evidence stay, which are few, and a sample of the others stands for all others.
    """
    counted = saved(windows.groupBy("hit", "label").agg(F.count(F.lit(1)).alias("times"), (F.array_max("hit") < 0).alias("plain")), "windows")
    rows = counted.orderBy(F.desc("plain"), F.xxhash64("hit", "label")).limit(most).toArrow()
    times, plain = rows["times"].to_numpy().astype(float), rows["plain"].to_numpy()
    if len(times) == most and not plain.all():
        times[~plain] *= counted.where(~F.col("plain")).agg(F.sum("times")).first()[0] / times[~plain].sum()
    label = np.array(rows["label"].combine_chunks().flatten()).reshape(-1, 2 * REACH + 1)
    return np.array(rows["hit"].combine_chunks().flatten()).reshape(*label.shape, len(BEGINNINGS)), label, times


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Field:
    """A field learned from at most ``most`` labelled documents outside the held-out fold. Without evidence of toxic
    language, every document is clean."""
    sample = saved(training_texts(docs, labels, "toxic", FOLDS, HELD_OUT, most)
                   .mapInArrow(_families, "text string, label int, family long").dropDuplicates(["family", "label"]), "labelled")
    evidence = _evidence(sample)
    if not len(evidence):
        return Field(evidence, np.zeros(0), -20.0, np.zeros((2, 2)))
    return _fit(evidence, *_different_windows(sample.mapInArrow(_windows(evidence), "hit array<bigint>, label array<bigint>"), WINDOWS))


def _runs_of_plain(field: Field, lengths: np.ndarray) -> np.ndarray:
    """Normalised products of so many steps over words without evidence, by repeated squaring."""
    square = np.exp(field.step) * np.exp([0, field.plain])
    out = np.tile(np.eye(2), (len(lengths), 1, 1))
    while lengths.any():
        square = square / square.max()
        odd = lengths % 2 == 1
        now = out[odd] @ square
        out[odd] = now / now.max((1, 2), keepdims=True)
        square, lengths = square @ square, lengths // 2
    return out


def toxic_words(field: Field, w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with evidence and their probabilities of being toxic, given the whole text around them."""
    hit = _look_up(field.evidence, _evidence_hashes(w)) if len(w.row) else np.zeros((0, 1), int)
    word = np.flatnonzero((hit >= 0).any(1))
    if not len(word):
        return word, np.zeros(0)
    weight = np.append(field.weight, 0.0)
    local = np.exp(np.column_stack([np.zeros(len(word)), np.clip(field.plain + weight[hit[word]].sum(1), -30, 30)]))
    move, row = np.exp(field.step), w.row[word]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    nth = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
    before = np.where(nth == 0, word - w.first[row], np.diff(word, prepend=0) - 1)
    last = np.append(nth[1:] == 0, True)
    after = np.where(last, w.first[row + 1] - word, np.diff(word, append=0)) - 1
    # Before the first word there is no step.
    plain_before, plain_after = _runs_of_plain(field, np.where(nth == 0, np.maximum(before - 1, 0), before)), _runs_of_plain(field, after)
    forward, backward = np.ones((2, len(word), 2))
    order = np.argsort(nth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(nth))[:-1])
    for k, now in enumerate(levels):
        if k:
            into = np.einsum("ni,nij->nj", forward[now - 1], plain_before[now]) @ move
        else:  # a first word has no step before it
            start = np.einsum("i,nij->nj", np.array([1.0, np.exp(field.plain)]), plain_before[now]) @ move
            into = np.where(before[now][:, None] > 0, start, 1.0)
        forward[now] = into * local[now]
        forward[now] /= forward[now].sum(1, keepdims=True)
    for now in reversed(levels):
        end = last[now]
        beyond = np.where(end, now, now + 1) % len(word)
        out = np.where(end[:, None], 1.0, (backward[beyond] * local[beyond]) @ move.T)
        backward[now] = np.einsum("nij,nj->ni", plain_after[now], out)
        backward[now] /= backward[now].sum(1, keepdims=True)
    both = forward * backward
    return word, both[:, 1] / both.sum(1)


def _score(field: Field) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                w = W.words(part.column("text"), W.SIGNS)
                word, p = toxic_words(field, w)
                row = w.row[word]
                clean = np.zeros(part.num_rows)
                np.add.at(clean, row[p >= 0.5], np.log1p(-np.minimum(p[p >= 0.5], 1 - 1e-9)))
                score = 1 - np.exp(clean)
                np.maximum.at(score, row, p)
                character = np.cumsum((w.data & 0xC0) != 0x80)  # characters up to and with each byte
                text_start = np.searchsorted(word, w.first)
                spans = [""] * part.num_rows
                begin = W.text_bytes(part.column("text"))[1]
                for i in np.unique(row[p >= 0.5]):
                    own = word[text_start[i]: text_start[i + 1]][p[text_start[i]: text_start[i + 1]] >= 0.5]
                    base = character[begin[i]] - 1
                    spans[i] = ",".join(f"{a - 1}:{b}" for a, b in zip(character[w.start[own]] - base, character[w.end[own] - 1] - base))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(score), pa.array(score >= 0.5).cast(pa.int32()), pa.array(spans, pa.string())],
                    ["doc_id", "held_out", "score", "predicted", "spans"])

    return run


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``spans``.

    The score is the probability that any of the toxic spans is one, or of the likeliest word if none is likely; it is
    at least 0.5 exactly if a word is. ``spans`` lists ``start:end`` of the offending words in characters. Missing and
    empty texts score 0.
    """
    rows = texts_of(docs).withColumn("held_out", remainder(F.col("doc_id"), FOLDS) == HELD_OUT)
    return rows.mapInArrow(_score(field), SCORED)


def _clean_only(field: Field) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                w = W.words(part.column("text"), W.SIGNS)
                word, p = toxic_words(field, w)
                clean = np.ones(part.num_rows, bool)
                clean[w.row[word[p >= 0.5]]] = False
                yield part.filter(pa.array(clean))

    return run


def without_toxic(docs: DataFrame, field: Field) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has no toxic word (those that score below 0.5).

    Missing and empty texts have none and stay. Each row is judged by its text alone, so repeated rows stay or go together.
    """
    return docs.mapInArrow(_clean_only(field), docs.schema)


def documents_by_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model trained on the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, table(spark, sf_dir, "labels")))
