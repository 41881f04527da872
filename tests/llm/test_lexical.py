import math
import random
import re
from collections import Counter

import numpy as np

from airshed.llm import lexical
from airshed.llm.lexical import cuts, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def _expected(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(word for _, c in counts for word in c)
    rows = set()
    for item, text in items:
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 50 + 50 * size * n_docs // n_terms
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(_terms(text)) if w in c)
            if score > 0:
                scored.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


def _frame(spark, rows, key):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], f"{key} long, text string, item string, score int")


def test_equal_to_brute_force(spark, monkeypatch):
    for name, size in {"DOCUMENT_TILE": 7, "ITEM_TILE": 3, "TERM_TILE": 5, "GATHERED": 50, "TEXT_BYTES": 60}.items():
        monkeypatch.setattr(lexical, name, size)  # so that small tables cross every edge
    pick = random.Random(3)
    words = ["the", "The", "café", "CAFÉ", "x1", "a_b", "42", "中文", "end.", "—", *(f"w{i}" for i in range(30))]
    text = lambda most: " ".join(pick.choices(words, k=pick.randint(0, most)))
    docs = [(i, text(40)) for i in range(90)] + [(200 + i, "the same text w1 w2") for i in range(20)] + [(300, None), (301, ""), (302, "w3 " * 500)]
    items = [(i, text(12)) for i in range(10)] + [(50, None), (51, "unseen"), (52, "w1 w1 W1")]
    got = rank_documents(_frame(spark, docs, "doc_id").repartition(3), _frame(spark, items, "item_id"), k=8)
    assert {tuple(r) for r in got.collect()} == _expected(docs, items, 8)


def test_odd_rows(spark):
    docs = _frame(spark, [(1, "red"), (1, "red"), (None, "red"), (2, "blue"), (3, "green"), (4, "grey")], "doc_id")
    items = _frame(spark, [(None, "red"), (7, "red"), (7, "blue")], "item_id")
    rows = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).orderBy("rank").collect()]
    assert rows == [(7, 1, 2), (7, 2, 1), (7, 3, 1)]
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0


def test_long_texts_are_cut_between_words():
    data = np.frombuffer(b"ab cdefghij kl" + b"m" * 30 + b" n", np.uint8)
    assert cuts(data, 4) == [0, 11, 44, 46]
