"""Spelling variants against all pairs of words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from seatrace.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, least, lead, shortest):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
                if len(w) >= shortest)
    n = {w: k for w, k in n.items() if k >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= lead * n[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["".join(pick.choice("abé") for _ in range(pick.randrange(4, 10))) for _ in range(250)]
    words += ["harbour", "harbor", "Harbour", "harbours", "arbour", "ÉCLUSE", "écluse", "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [" ".join(pick.choices(words, weights=[1 / (k % 90 + 1) for k in range(len(words))], k=40)) for _ in range(150)]
    return texts + [None, "", "...", "aaaaa×aaaaa÷ harbour's", "b" * 3000 + " " + "b" * 3001, "b" * 3000]


@pytest.mark.parametrize("least, lead, shortest", [(3, 2, 5), (1, 1.5, 6)])
def test_variants_equal_all_pairs(spark, texts, least, lead, shortest):
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
             for r in spelling.group_variants(docs, least, lead, shortest).collect()}
    assert found == plain_variants(texts, least, lead, shortest)


def test_large_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "QUERIES", 7)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(docs).collect()}
    assert found == plain_variants(texts, 3, 2, 5)


def test_no_texts_have_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).collect() == []
