"""Ranked lexical search: the documents that answer a text best, by rare terms, their frequency and the document's length.

Documents are cut into segments. A segment keeps, for every term that a query asks for, a list of its documents by
falling impact. A query reads its lists from the top, a few entries at a time, and looks every new document up in all of
them. Each list remembers how far it has been seen without a gap, through reading or look-ups alike; what a document not
yet seen could still score follows from the entries behind those places. The search ends when that is strictly less than
the last of the best scores, so that equal scores are never cut off. The best of all segments are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved, table, texts_of
from tagcatalog.llm.words import SIGNS, slices, words

BEST = 10
#: Entries of a segment's lists, about, and characters of query text that are searched for at once.
SEGMENT, QUERY_TEXT = 2_000_000, 4_000_000
#: Entries read from each list at first; each further reading is twice as long.
READ = 32

SEGMENT_ROW = "documents long, terms long, doc_ids binary, lengths binary, term binary, doc binary, times binary, found array<int>, df array<int>"
_NAMES = [field.split()[0] for field in SEGMENT_ROW.split(", ")]

Batches = Iterable[pa.RecordBatch]
Step = Callable[[Batches], Iterator[pa.RecordBatch]]


class Queries(NamedTuple):
    """Some queries: their ids, and the terms of each as places in ``hashes`` (sorted), repeats included."""

    ids: list[int | None]
    hashes: np.ndarray
    terms: list[np.ndarray]


def _read_queries(texts: pa.Table) -> Queries:
    found = words(texts["text"].combine_chunks(), SIGNS)
    hashes, at = np.unique(found.hash, return_inverse=True)
    return Queries(texts["item_id"].to_pylist(), hashes, [at[a:b] for a, b in zip(found.first, found.first[1:])])


def _segment(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row: document ids and lengths, and the entries (term, document, times) in order of term and document."""
    first = np.cumsum([0] + [len(p[0]) for p in parts])
    ids, lengths, term, times = (np.concatenate([p[i] for p in parts]) for i in (0, 1, 2, 4))
    doc = np.concatenate([p[3] + at for p, at in zip(parts, first)]).astype(np.int32)
    order = np.lexsort([doc, term])
    found, df = np.unique(term, return_counts=True)
    row = [int((lengths > 0).sum()), int(lengths.sum()), ids.tobytes(), lengths.tobytes(), term[order].astype(np.int32).tobytes(), doc[order].tobytes(),
           times[order].tobytes(), found.astype(np.int32).tolist(), df.astype(np.int32).tolist()]
    types = [pa.int64()] * 2 + [pa.binary()] * 5 + [pa.list_(pa.int32())] * 2
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], _NAMES)


def _segments(asked: np.ndarray) -> Step:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            for part in slices(batch):
                w = words(part.column("text"), SIGNS)
                at = np.minimum(np.searchsorted(asked, w.hash), max(len(asked) - 1, 0))
                hit = asked[at] == w.hash if len(asked) else np.zeros(len(at), bool)
                pairs, times = np.unique(w.row[hit] * max(len(asked), 1) + at[hit], return_counts=True)
                doc, term = np.divmod(pairs, max(len(asked), 1))
                held.append((part.column("doc_id").to_numpy(), np.diff(w.first).astype(np.int64), term, doc, times.astype(np.int64)))
                entries += len(pairs) + part.num_rows
                if entries > SEGMENT:
                    yield _segment(held)
                    held, entries = [], 0
        if held:
            yield _segment(held)

    return run


class Lists(NamedTuple):
    """The impact lists of a segment: list ``t`` lies from ``first[t]`` to ``first[t + 1]`` in all arrays.

    ``ranked`` and ``impact`` are in order of falling impact; ``doc`` is in order of document, with each one's ``place`` in
    the former.
    """

    first: np.ndarray
    ranked: np.ndarray
    impact: np.ndarray
    doc: np.ndarray
    place: np.ndarray


def _impact_lists(term: np.ndarray, doc: np.ndarray, times: np.ndarray, length: np.ndarray, n_terms: int, documents: int, terms: int) -> Lists:
    big = 75 * documents * int(length.max(initial=0)) >= 2**63
    relative = 25 + ((75 * documents * length.astype(object)) // terms if big else (75 * documents * length) // max(terms, 1)).astype(np.int64)
    impact = (1_000_000_000 * times) // (1000 * times + 8 * relative[doc])
    order = np.lexsort([doc, -impact, term])
    first = np.searchsorted(term, np.arange(n_terms + 1))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Lists(first, doc[order], impact[order], doc, place - first[term])


def best_positions(lists: Lists, terms: np.ndarray, weights: np.ndarray, n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and their scores: all that may be among the ``k`` best of a segment for a query."""
    spans = [(slice(lists.first[t], lists.first[t + 1]), w) for t, w in zip(terms, weights) if w > 0 and lists.first[t] < lists.first[t + 1]]
    seen = [np.zeros(s.stop - s.start + 1, bool) for s, _ in spans]
    best = [0] * len(spans)
    score, known = np.zeros(n_docs, np.int64), np.zeros(n_docs, bool)
    at, step = 0, READ
    while spans:
        read = np.unique(np.concatenate([lists.ranked[s][at: at + step] for s, _ in spans]))
        fresh = read[~known[read]]
        known[fresh] = True
        limit = 0
        for i, (s, weight) in enumerate(spans):
            docs = lists.doc[s]
            where = np.minimum(np.searchsorted(docs, fresh), len(docs) - 1)
            hit = docs[where] == fresh
            place = lists.place[s][where[hit]]
            score[fresh[hit]] += weight * lists.impact[s][place]
            seen[i][place] = True
            best[i] += int(np.argmin(seen[i][best[i]:]))
            if best[i] < len(docs):
                limit += int(weight * lists.impact[s][best[i]])
        at, step = at + step, 2 * step
        if not limit:
            break
        reached = score[known]
        if len(reached) >= k and np.partition(reached, len(reached) - k)[-k] > limit:
            break
    found = np.flatnonzero(known & (score > 0))
    return found, score[found]


def _search(queries: Queries, weight: np.ndarray, documents: int, terms: int, k: int) -> Step:
    asked = [np.unique(t, return_counts=True) for t in queries.terms]

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, length, times = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "lengths", "times"))
                term, doc = (np.frombuffer(row[c], np.int32) for c in ("term", "doc"))
                lists = _impact_lists(term, doc, times, length, len(weight), documents, terms)
                item, found, scores = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for i, (own, repeats) in enumerate(asked):
                    docs, score = best_positions(lists, own, weight[own] * repeats, len(ids), k)
                    top = np.lexsort([ids[docs], -score])[:k]
                    item.append(np.full(len(top), i, np.int32))
                    found.append(ids[docs[top]])
                    scores.append(score[top])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (item, found, scores)], ["item", "doc_id", "score"])

    return run


def _answers(texts: DataFrame, queries: Queries, k: int) -> DataFrame:
    segments = saved(texts.mapInArrow(_segments(queries.hashes), SEGMENT_ROW), "segments")
    totals = segments.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    df = np.zeros(len(queries.hashes))
    held = segments.select(F.inline(F.arrays_zip("found", "df"))).groupBy("found").agg(F.sum("df").alias("df")).toArrow()
    df[held["found"].to_numpy()] = held["df"].to_numpy()
    weight = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * df + 1))).astype(np.int64)
    found = segments.mapInArrow(_search(queries, weight, *totals, k), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ids = texts.sparkSession.createDataFrame(list(enumerate(queries.ids)), "item int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``item_id``, ``text``): ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Equal scores are ordered by
    ``doc_id``; documents that share no term with a query are not among its answers. Missing texts hold no terms. Rows
    without a ``doc_id`` take no part, rows that repeat one are ranked one by one. Rows that repeat both ``item_id`` and
    text are one query. Queries are searched for in blocks of about QUERY_TEXT characters.
    """
    texts = texts_of(docs).where("doc_id is not null")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.length("text") + 100), F.lit(0))).first()[0]
    blocks = -(-size // QUERY_TEXT) or 1
    out = None
    for block in range(blocks):
        some = _read_queries(asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        answers = _answers(texts, some, k)
        out = answers if out is None else out.unionByName(answers)
    return out


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents nearest to every benchmark item."""
    return best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
