"""Ranked search among small made-up texts against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tabsight.llm import lexical_search
from tabsight.llm.lexical_search import search


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _by_hand(docs, items, top=10):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    total, words = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held_by = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            if doc is None or not bag:
                continue
            m = 25 + 75 * sum(bag.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held_by[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                        for w in _terms(text))
            scores.append((-score, doc))
        out += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:top]) if s < 0]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(60)] + ["Élan", "über", "x9"]
    share = 1 / np.arange(1, len(words) + 1)
    draw = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, draw(rng.integers(1, 60))) for i in range(400)]
    docs += [(1_000 + i, docs[7][1]) for i in range(150)]  # copies
    docs += [(2_000 + i, "same same words w3 " * (i % 3 + 1)) for i in range(120)]
    docs += [(3_000, None), (3_001, ""), (3_002, "--- ..."), (None, "w1 w2 unique"), (5, docs[5][1]), (3_003, "w5 W5,w5-" * 3_000)]
    items = [(i, draw(rng.integers(1, 25))) for i in range(40)] + [(50, None), (51, "?!"), (52, "absent"), (53, "same same w3"), (None, "w1 unique")]
    return docs, items


@pytest.mark.parametrize("counts", [2_000_000, 300])
def test_best_documents_equal_scoring_all(spark, texts, monkeypatch, counts):
    monkeypatch.setattr(lexical_search, "TREE_COUNTS", counts)
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(texts, ("doc_id", "item_id"), strict=True))
    assert sorted(map(tuple, search(docs, items).collect()), key=str) == _by_hand(*texts)


def test_items_in_several_scans_and_empty_tables(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1_000)
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(texts, ("doc_id", "item_id"), strict=True))
    assert sorted(map(tuple, search(docs, items, 3).collect()), key=str) == _by_hand(*texts, top=3)
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_branches_are_left_out(texts):
    rng = np.random.default_rng(9)
    held = ([], [], [], [])
    for i in range(3_000):
        path = np.flatnonzero(rng.random(200) < 1 / np.arange(1, 201) ** 0.7).astype(np.int32)
        for column, value in zip(held, (i, int(rng.integers(50, 200)), path, rng.integers(1, 4, len(path))), strict=True):
            column.append(value)
    keep = [i for i in range(3_000) if len(held[2][i])]
    tree = lexical_search.Tree(*([c[i] for i in keep] for c in held), 10)
    weights = np.zeros(200, dtype=np.int64)
    weights[[3, 40, 90, 150, 180]] = 3_000
    assert tree.search(weights, [], 10) < 1_500
