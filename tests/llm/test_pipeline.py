"""The whole pipeline over small tables made up here: what each stage decides takes effect in the packed sequences."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Texts 0-99 hold the made-up insult "zorgle"; 500-501 are exact copies, 502-503 near ones, 504 holds a made-up
    secret, 505 has no text."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    words = [a + b for a in ("lamp", "rive", "ston", "clou", "bird", "gard") for b in ("a", "en", "or", "ish", "um", "y", "ing")]
    texts = [" ".join(rng.sample([*rng.sample(words, 5), "zorgle" if i < 100 else rng.choice(words)], 6)) for i in range(500)]
    long = " ".join(rng.choice(words) for _ in range(200))
    texts += ["the same  text", "the same text", long, long + " end", "password = abcdefabcdef1234", None]
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(folder / "documents.parquet"))
    labels = [(i, 1, int(i < 100)) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_every_stage_takes_effect(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    kept = {r["doc_id"] for r in packed}
    assert not kept & set(range(100))
    assert len(kept & set(range(100, 500))) > 390  # all clean texts, but for copies that chance made
    assert (500 in kept, 501 in kept) == (True, False) and len(kept & {502, 503}) == 1
    assert {504, 505} <= kept
    used = {}
    for r in packed:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 4096


def test_stages_keep_the_columns_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
    masked = dict(corpus_pipeline.STAGES)["secrets"](spark, docs.where("doc_id = 504"), tables).first()
    assert "abcdefabcdef1234" not in masked["text"] and masked["n_chars"] == len(masked["text"])
