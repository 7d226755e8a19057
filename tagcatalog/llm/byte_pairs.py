"""Byte-level BPE encoding of whole texts and back, with long texts encoded in pieces by many tasks.

A text longer than a chunk is cut into chunks that overlap. Each chunk is split into pre-tokens by itself; in the
overlap, the first pre-token boundary that both neighbours see is where one piece ends and the next begins, because
from a common boundary on both go on alike. Chunks without such a boundary (one endless word) stay joined. So the
ids of the pieces, one after another, are exactly those of the whole text. Decoding joins the bytes of all ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagcatalog.llm.shared import saved, table, texts_of

#: Contractions, words, numbers, other characters and white space, each with the space before it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 1 << 9
#: Boundaries so near to the end of a chunk depend on what follows it (the longest contraction has three characters).
UNSURE = 4

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

_boundaries = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
                            .replace(r"(?!\S)", r"(?!\P{White_Space})"))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, list[str]]:
    by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=by_token, special_tokens={})
    return encoding, [str(i) for i in range(max(by_token.values()) + 1)]


def _encode(ranks: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, names = _encoding(ranks)
        for batch in batches:
            n, ids_hash, text_hash = [], [], []
            for text in batch.column("text"):
                ids = encoding.encode_ordinary(text.as_py())
                n.append(len(ids))
                ids_hash.append(hashlib.sha256(" ".join([names[i] for i in ids]).encode()).hexdigest())
                text_hash.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _encode_pieces(ranks: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, names = _encoding(ranks)
        for batch in batches:
            all_ids = [encoding.encode_ordinary(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "piece")), pa.array(map(len, all_ids), pa.int64()),
                 pa.array([" ".join([names[i] for i in ids]) for ids in all_ids], pa.string()),
                 pa.array([encoding.decode_bytes(ids).decode() for ids in all_ids], pa.string())],
                ["row", "doc_id", "piece", "n", "ids", "decoded"])

    return run


def _cut(chunk: int, overlap: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each chunk, with the overlap after it; ``row`` tells texts apart even if their ``doc_id`` repeats."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text, row = text.as_py(), row + 1
                for first in range(0, len(text), 64 * chunk):
                    part = [(row, doc_id, at // chunk, text[at: at + chunk + overlap]) for at in range(first, min(len(text), first + 64 * chunk), chunk)]
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                                                     ["row", "doc_id", "chunk", "text"])

    return run


def _seams(chunk: int, overlap: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pre-token boundaries of each chunk in the overlap at its head and in the one at its tail.

    A piece must not end in white space, whose split depends on the character after it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text"):
                text = text.as_py()
                sure = range(chunk, len(text) - UNSURE)
                starts = [m.start() for m in _boundaries.finditer(text)]
                heads.append([x for x in starts if x < overlap])
                tails.append([x - chunk for x in starts if x in sure and not text[x - 1].isspace()])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"), *(pa.array(x, pa.list_(pa.int32())) for x in (heads, tails))],
                                             ["row", "chunk", "head", "tail"])

    return run


def encode_documents(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and
    ``decoded_sha256`` (of the bytes the ids decode to). ``ranks`` is the content of a tiktoken rank file.

    A missing text is empty and has no tokens; rows that repeat a ``doc_id``, or lack one, are encoded each by itself.
    """
    texts = texts_of(docs)
    whole = texts.where(F.length("text") <= chunk).mapInArrow(_encode(ranks), ENCODED)

    chunks = saved(texts.where(F.length("text") > chunk).mapInArrow(_cut(chunk, overlap), "row long, doc_id long, chunk long, text string"), "chunks")
    dealt = chunks.repartition("row", "chunk")
    in_order = Window.partitionBy("row").orderBy("chunk")
    seams = (dealt.mapInArrow(_seams(chunk, overlap), "row long, chunk long, head array<int>, tail array<int>")
             .withColumn("cut", F.array_min(F.array_intersect("head", F.lag("tail").over(in_order))))
             .withColumn("next_cut", F.coalesce(F.lead("cut").over(in_order), F.lit(0)))
             .withColumn("piece", F.count("cut").over(in_order))
             .select("row", "chunk", "cut", "next_cut", "piece"))
    start = F.coalesce("cut", F.lit(0))
    own = chunks.join(seams, ["row", "chunk"]).select("row", "doc_id", "piece", "chunk", F.substring("text", start + 1, F.lit(chunk) + F.col("next_cut") - start).alias("text"))
    joined = lambda by, column, gap: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, column))), lambda x: x[column]), gap)
    pieces = own.groupBy("row", "doc_id", "piece").agg(joined("chunk", "text", "").alias("text"))
    encoded = pieces.mapInArrow(_encode_pieces(ranks), "row long, doc_id long, piece long, n long, ids string, decoded string")
    stitched = encoded.groupBy("row", "doc_id").agg(
        F.sum("n").alias("n_tokens"),
        F.sha2(joined("piece", "ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(joined("piece", "decoded", "").cast("binary"), 256).alias("decoded_sha256")).drop("row")
    return whole.unionByName(stitched)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as ranks:
        return encode_documents(table(spark, sf_dir, "documents"), ranks.read())
