"""Packing of tokenised documents into as few sequences of fixed length as possible, by linear grouping.

Lengths, not documents, are planned: there are at most as many as a sequence has tokens, so their counts fit the
driver whatever the corpus. The long ones are dealt into groups of equal cardinality and rounded up to the longest of
their group; with so few sizes, full configurations are found by dynamic programming and each is used as often as it
can be. Actual lengths then take the place of the rounded ones, and short documents fill the gaps by best fit. The plan
is a short list of runs (alike sequences), from which every task looks up the places of its documents.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagcatalog.llm.shared import saved, table, texts_of
from tagcatalog.llm.words import slices

CAPACITY = 4096
#: The id after the last of each document.
END_ID = 1
#: Lengths over this part of a sequence are grouped and rounded; at most so many fit one sequence.
LARGE_PART = 6
GROUPS = 24
VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose ids a worker remembers.
REMEMBERED = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordIds(dict):
    """Ids, as little-endian bytes, of each run of characters between ASCII white space.

    The vocabulary merges only within a word, so a text's ids are those of its runs. Runs of plain Latin letters,
    digits and signs are merged piece by piece by tiktoken; anything else is left to the tokenizer itself.
    """

    _split = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[^\s\w]+|_+")
    _plain = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    #: Stands for the end of a word; no UTF-8 text has this byte.
    _end = b"\xff"

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        shown = _shown_bytes()
        ids = {token: i for token, i in json.loads(vocabulary)["model"]["vocab"].items() if not token.startswith("<|")}
        ranks = {}
        for token, i in ids.items():
            ends = token.endswith("</w>") and token != "</w>"
            ranks[bytes(shown[c] for c in (token[:-4] if ends else token)) + self._end * ends] = i
        self.merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def __missing__(self, run: bytes) -> bytes:
        text = run.decode()
        if self._plain.fullmatch(text) and "_" not in text and "<|" not in text:
            ids = [i for word in self._split.findall(text.lower()) for i in self.merge(word.encode() + self._end)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        out = np.array(ids, "<u4").tobytes()
        if len(self) < REMEMBERED:
            self[run] = out
        return out


def _shown_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else the next from 256 on."""
    own = [b for b in range(256) if unicodedata.category(chr(b))[0] not in "CZ"]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def _pieces(vocabulary: str, capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's ids cut into pieces. ``task`` and ``nth`` number the pieces of one length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, task, seen, end = _word_ids(vocabulary), TaskContext.get().partitionId(), [0] * (capacity + 1), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids = b"".join([of[run] for run in text.as_py().encode().split()]) + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at: at + 4 * capacity]
                        n = len(piece) // 4
                        out.append((doc_id, k, at // 4, n, zlib.crc32(piece), task, seen[n]))
                        seen[n] += 1
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return run


def _configurations(sizes: list[int], left: list[int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """How often to use which configuration (a count for each size) until nothing is left. Each is the fullest one
    that holds the largest size left."""
    while any(left):
        largest = next(i for i, n in enumerate(left) if n)
        room = capacity - sizes[largest]
        best: list[tuple[int, ...] | None] = [()] + [None] * room
        for i, size in enumerate(sizes):
            for _ in range(min(left[i] - (i == largest), room // size)):
                for at in range(room, size - 1, -1):
                    if best[at] is None and (before := best[at - size]) is not None:
                        best[at] = (*before, i)
        used = [0] * len(sizes)
        for i in (largest, *next(x for x in reversed(best) if x is not None)):
            used[i] += 1
        times = min(n // k for n, k in zip(left, used) if k)
        left = [n - times * k for n, k in zip(left, used)]
        yield times, used


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows (length, nth, copies, sequence, offset).

    A row covers the pieces of its length from number ``nth`` to the next row of that length; ``copies`` of them go
    into each sequence, from ``sequence`` and ``offset`` on.
    """
    taken, places, sequences = dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences with that room (first, how many)
    rooms: list[int] = []

    def put(length: int, copies: int, first: int, many: int, room: int) -> int:
        places.append((length, taken[length], copies, first, capacity - room))
        taken[length] += copies * many
        return room - copies * length

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in gaps:
                insort(rooms, room)
            gaps.setdefault(room, []).append((first, many))

    large = [(length, counts[length]) for length in sorted(counts, reverse=True) if length > capacity // LARGE_PART]
    total, passed, groups = sum(n for _, n in large), 0, []
    for length, n in large:  # a length stays whole, so a group may hold more than its share
        if not groups or passed * GROUPS >= total * len(groups):
            groups.append([])
        groups[-1].append([length, n])
        passed += n
    for times, used in _configurations([g[0][0] for g in groups], [sum(n for _, n in g) for g in groups], capacity):
        slots = [g for g, k in enumerate(used) for _ in range(k)]
        while times:  # runs within which every slot has one length
            heads, need = [], dict.fromkeys(slots, 0)
            for g in slots:
                heads.append(groups[g][0])
                need[g] += 1
            many = min(times, *(groups[g][0][1] // k for g, k in need.items()))
            if not many:  # a length runs out within one sequence
                many, heads = 1, []
                rest = {g: [list(x) for x in groups[g][: need[g] + 1]] for g in need}
                for g in slots:
                    heads.append(next(x for x in rest[g] if x[1]))
                    heads[-1][1] -= 1
            room = capacity
            for g, (length, _) in zip(slots, heads):
                room = put(length, 1, sequences, many, room)
                next(x for x in groups[g] if x[0] == length)[1] -= many
            for g in need:
                groups[g] = [x for x in groups[g] if x[1]]
            leave(room, sequences, many)
            sequences, times = sequences + many, times - many

    for length in sorted((x for x in counts if x <= capacity // LARGE_PART), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, first = capacity, sequences
                many = -(-left // (capacity // length))
                sequences += many
            else:
                room = rooms[at]
                first, many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            copies = min(room // length, left)
            full = min(many, left // copies)
            leave(put(length, copies, first, full, room), first, full)
            left -= copies * full
            leave(room, first + full, many - full)
    return np.array(places, np.int64).reshape(-1, 5)


def _place(places: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = places[:, 0] << 48 | places[:, 1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            _, from_nth, copies, sequence, offset = places[np.searchsorted(keys, length << 48 | nth, "right") - 1].T
            on, within = np.divmod(nth - from_nth, copies)
            columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence + on), pa.array(offset + within * length)],
                                             [*columns, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a row of ``docs``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. ``vocabulary`` is the content of a tokenizers file.

    Only documents longer than a sequence are cut. A missing or empty text is its end id alone. Rows that repeat a
    ``doc_id`` are packed each by itself.
    """
    pieces = saved(texts_of(docs).mapInArrow(_pieces(vocabulary, capacity), PIECES), "pieces")
    by_task = saved(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(base, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("base")).drop("base", "task")
    return numbered.mapInArrow(_place(plan_sequences(counts, capacity)), PACKED)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), vocabulary(tokenizer_dir))


def vocabulary(tokenizer_dir: str | None = None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()
