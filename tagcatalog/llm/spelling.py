"""Spelling variants: words that differ by one letter, each with the much more frequent word it probably stands for.

The vocabulary is sharded by word length, and every shard has a Bloom filter of one-word blocks that all tasks hold. A
word's possible edits are generated and probed there as hashes; only those that a filter knows are spelled out and sent
to a join with the vocabulary, which removes the filters' false positives. A filter that outgrows its share of
``MOST_BLOCKS`` lets more false positives through, but never changes the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved, texts_of
from tagcatalog.llm.words import mix

SHORTEST, LEAST, RATIO = 6, 5, 5
#: All letters that a word can hold, once A-Z are written as a-z.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
#: Words of this length or more share a filter.
LONGEST = 64
#: Words for each 64-bit block of a filter, and most blocks of all filters together (16 MB).
WORDS_A_BLOCK, MOST_BLOCKS = 4, 1 << 21
#: Distinct words that a task counts before it passes them on, and letters that are probed at once.
HELD, CELLS = 200_000, 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))

Batches = Iterable[pa.RecordBatch]
Step = Callable[[Batches], Iterator[pa.RecordBatch]]


def _count_words(shortest: int) -> Step:
    word = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(word.findall(text.encode().lower().decode()))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    return run


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``word``, ``n``: runs of Latin letters of at least ``shortest`` letters that occur ``least`` times; A-Z count as a-z."""
    counted = texts_of(docs).select("text").mapInArrow(_count_words(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Filters(NamedTuple):
    """The Bloom filters of all lengths, one after the other: that of length ``l`` has ``size[l]`` blocks from ``first[l]``."""

    first: np.ndarray
    size: np.ndarray
    blocks: np.ndarray

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of this length, and the four bits it has there."""
        h, shard = mix(hashes), min(length, LONGEST)
        bits = np.uint64(0)
        for shift in (0, 6, 12, 18):
            bits = bits | (np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63)))
        return self.first[shard] + ((h >> np.uint64(24)) % self.size[shard]).astype(np.int64), bits

    def know(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length < 0 or not self.size[min(length, LONGEST)]:
            return np.zeros(hashes.shape, bool)
        at, bits = self.places(hashes, length)
        return self.blocks[at] & bits == bits


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of one length at a time, at most CELLS letters: the length, their places in ``words`` and their letters."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for some in np.array_split(at, -(-len(at) * int(length) // CELLS)):
            if len(some):
                letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32)
                yield int(length), some, letters.reshape(len(some), length).astype(np.uint64)


def _marks(filters: Filters) -> Step:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch.column("word").to_pylist()):
                at, bits = filters.places((letters * _powers(length)).sum(1, dtype=np.uint64), length)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.view(np.int64))], ["block", "bits"])

    return run


def build_filters(words: DataFrame) -> Filters:
    """The filters of a vocabulary. Blocks are put together by Spark; the driver only receives the finished ones."""
    counts = dict(map(tuple, words.groupBy(F.least(F.length("word"), F.lit(LONGEST))).count().collect()))
    share = min(1 / WORDS_A_BLOCK, (MOST_BLOCKS - LONGEST) / max(1, sum(counts.values())))
    size = np.array([int(counts.get(n, 0) * share) + 1 if n in counts else 0 for n in range(LONGEST + 1)], np.uint64)
    first = np.concatenate([[0], np.cumsum(size.astype(np.int64))])
    empty = Filters(first, size, np.zeros(first[-1], np.uint64))
    marks = words.select("word").mapInArrow(_marks(empty._replace(blocks=empty.blocks[:0])), "block long, bits long")
    whole = marks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.blocks[whole["block"].to_numpy()] = whole["bits"].to_numpy().view(np.uint64)
    return empty


def _edits(filters: Filters) -> Step:
    """For each word the edits that a filter knows: one letter left out, or replaced by a later one of the alphabet.

    Each pair of near words is met once: from its longer word, or from the one with the earlier letter.
    """

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            at, near = [], []
            for length, which, letters in _by_length(words):
                powers = _powers(length)
                terms = letters * powers
                upto = np.cumsum(terms, axis=1, dtype=np.uint64)
                whole = upto[:, -1:]
                # Leaving out any letter of a run of equal ones gives the same word: only the first one counts.
                first = np.ones(letters.shape, bool)
                first[:, 1:] = letters[:, 1:] != letters[:, :-1]
                shorter = (upto - terms) + (whole - upto) * _INVERSE
                for row, i in zip(*np.nonzero(first & filters.know(shorter, length - 1))):
                    word = words[which[row]]
                    at.append(which[row])
                    near.append(word[:i] + word[i + 1:])
                for letter in LETTERS:
                    known = (letters < letter) & filters.know(whole + (letter - letters) * powers, length)
                    for row, i in zip(*np.nonzero(known)):
                        word = words[which[row]]
                        at.append(which[row])
                        near.append(word[:i] + chr(int(letter)) + word[i + 1:])
            picked = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([picked.column("word"), picked.column("n"), pa.array(near, pa.string())], ["word", "n", "near"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that differ by one inserted, deleted or replaced letter, in both directions:
    ``word``, ``n``, ``near``, ``near_n``."""
    edits = words.select("word", "n").mapInArrow(_edits(build_filters(words)), "word string, n long, near string")
    pairs = saved(edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the chain of forms from each word ends. Every round doubles the length followed."""
    roots, left = saved(forms.select("word", F.col("form").alias("root")), "roots"), True
    while left:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        left = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """One row for each word of the vocabulary of ``docs`` (see ``vocabulary``).

    ``form`` is the near word with the largest ``n`` (of equal ones the first by code points) if it occurs at least
    ``ratio`` times as often, else null; ``form_n`` is its count, ``n_near`` the number of near words. ``root`` is where
    the chain of forms ends, the word itself if it has none. Missing and empty texts hold no words; every row counts,
    repeated ones too. ``ratio`` must be above 1, so that chains end.
    """
    words = saved(vocabulary(docs, shortest, least), "vocabulary")
    best = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    much = -F.col("best.less") >= ratio * F.col("n")
    judged = saved(best.select("word", "n_near", F.when(much, F.col("best.near")).alias("form"), F.when(much, -F.col("best.less")).alias("form_n")), "forms")
    return (words.join(judged, "word", "left").join(_last_forms(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
