"""Spelling variants, repeated lines and ranked search against brute-force versions, on small texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tagcatalog.llm import line_dedup, ranked_search, spelling

DOCS = "doc_id long, text string, word string, n long"  # with extra columns whose names the operators use
SPACES = " \t\n\x0b\x0c\r"


def docs_of(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids or range(len(texts)), texts)], DOCS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if differ_by_one(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out, key=str)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    base = ["correct", "corect", "correkt", "aaaaaaa", "aaaaaaaa", "éclairs", "eclairs", "Éclairs", "short", "separate", "seperate", "seperat", "ab" * 50]
    texts = [None, "", " .,", "ß" * 7 + "÷× ÷"]
    texts += [" ".join(["marvelll"] * 5 + ["marvell"] * 30 + ["marvel"] * 160)]  # a chain of two forms
    for i, word in enumerate(base):
        texts += [" ".join([word] * rng.choice([5, 6, 30, 150])) + ", " + "".join(rng.choice("abcxyzé") for _ in range(7))] * (1 + i % 3)
    for _ in range(60):
        word = list(rng.choice(base))
        word[rng.randrange(len(word))] = rng.choice("aeiz")
        texts.append("-".join(["".join(word)] * rng.choice([5, 25])))
    expected = brute_variants(texts)
    got = spelling.spelling_variants(docs_of(spark, texts))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert rows(got) == expected
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_filters_too_small_for_the_vocabulary_change_nothing(spark, monkeypatch):
    words = [f"{a}{b}{c}word" for a in "abcdef" for b in "abcdef" for c in "abc"]
    texts = [" ".join(words)] * 5 + [" ".join(words[:40])] * 40
    monkeypatch.setattr(spelling, "MOST_BLOCKS", spelling.LONGEST + 2)
    assert rows(spelling.spelling_variants(docs_of(spark, texts))) == brute_variants(texts)


def test_no_documents_no_words(spark):
    assert rows(spelling.spelling_variants(docs_of(spark, []))) == rows(spelling.spelling_variants(docs_of(spark, [None, "a b"]))) == []


def brute_lines(texts, ids, least=5):
    key = lambda line: lower(line.strip(SPACES))
    holders = {}
    for i, t in zip(ids, texts):
        for k in {key(line) for line in (t or "").split("\n")} if i is not None else ():
            holders.setdefault(k, []).append(i)
    out = []
    for i, t in zip(ids, texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 40 or len(holders[key(x)]) < least or max(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def made_up_pages(rng, n):
    menu = ["Home | News | Contact | Imprint | Search and more", "é" * 39, "é" * 40, "x" * 40, "  Terms of use apply to ALL of these pages \t", "short"]
    texts = [None, "", "\n", "\n\n" + "x" * 40]
    for i in range(n):
        lines = rng.choices(menu, k=rng.choice([0, 1, 3, 9])) + [f"line {i} of its own, long enough to be looked at", "y" * 45 if i < 4 else "z"]
        lines = [rng.choice([line, line.upper(), " " + line]) if line.isascii() else line for line in lines]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return texts


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = made_up_pages(random.Random(4), 40)
    ids = [None, *range(2, len(texts))] + [7]  # a missing and a repeated id
    got = line_dedup.without_repeated_lines(docs_of(spark, texts, ids))
    assert rows(got) == brute_lines(texts, ids)
    assert sum(r[3] for r in rows(got)) > 40


def test_shards_probed_in_several_tasks_decide_alike(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 30)
    monkeypatch.setattr(line_dedup, "PROBES", 7)
    texts = made_up_pages(random.Random(5), 80)
    ids = list(range(len(texts)))
    assert rows(line_dedup.without_repeated_lines(docs_of(spark, texts, ids))) == brute_lines(texts, ids)


def test_documents_without_lines_to_compare(spark):
    assert rows(line_dedup.without_repeated_lines(docs_of(spark, []))) == []
    assert rows(line_dedup.without_repeated_lines(docs_of(spark, [None, "a\nb"]))) == [(0, "", 1, 0), (1, "a\nb", 2, 0)]


def test_every_digest_gets_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (5000, 2))
    levels = line_dedup._perfect_hash(keys[:, 0], keys[:, 1])
    assert sorted(line_dedup._look_up(levels, keys[:, 0], keys[:, 1])) == list(range(5000))


TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def brute_search(texts, ids, items, k=10):
    docs = [(i, Counter(re.findall(TERM, lower(t)))) for i, t in zip(ids, texts) if i is not None]
    n_docs, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        query = Counter(re.findall(TERM, lower(text)))
        scored = []
        for i, c in docs:
            m = 25 + 75 * c.total() * n_docs // total if total else 0
            s = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in query.items() if c[t])
            if s > 0:
                scored.append((-s, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_best_documents_equal_scoring_all(spark, monkeypatch):
    rng = random.Random(6)
    terms = [f"t{int(rng.paretovariate(0.7)) % 300}" for _ in range(3000)] + ["É1", "é1", "ÉCLAIR"]
    texts = [None, "", "...", "T1 t1 only"] + [" ".join(rng.choices(terms, k=rng.choice([1, 5, 40, 300]))) for _ in range(500)]
    texts += texts[-30:] + [texts[20]] * 25  # ties
    ids = [None, *range(1000, 999 + len(texts))]
    items = [(i, " ".join(rng.choices(terms, k=rng.choice([1, 3, 30])))) for i in range(25)] + [(90, None), (91, "nowhere"), (92, ""), (None, "t1, T1-t2")]
    queries = spark.createDataFrame(items + items[:2], "item_id long, text string")
    expected = brute_search(texts, ids, items)
    monkeypatch.setattr(ranked_search, "READ", 2)
    monkeypatch.setattr(ranked_search, "QUERY_TEXT", 2000)
    got = ranked_search.best_documents(docs_of(spark, texts, ids), queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == expected


def test_the_search_stops_before_the_lists_end():
    n = 5000
    term, doc = np.repeat([0, 1], n).astype(np.int32), np.tile(np.arange(n), 2).astype(np.int32)
    times = np.ones(2 * n, np.int64)
    times[[5, n + 5]] = 1000
    lists = ranked_search._impact_lists(term, doc, times, np.full(n, 50), 2, n, 50 * n)
    found, score = ranked_search.best_positions(lists, np.array([0, 1]), np.array([10, 20]), n, 1)
    assert len(found) < 100 and found[score.argmax()] == 5


def test_search_over_nothing(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rows(ranked_search.best_documents(docs_of(spark, ["a"]), none)) == []
    assert rows(ranked_search.best_documents(docs_of(spark, []), one)) == []
    assert [r[:3] for r in rows(ranked_search.best_documents(docs_of(spark, ["a", "b"]), one))] == [(1, 1, 0)]
