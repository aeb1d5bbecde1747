"""Collocations against a plain count of all phrases, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from seatrace.llm import phrases

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def plain_phrases(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    whole = {(lang, p[i:j]) for (lang, p), n in counts.items() if n >= least for i in range(len(p))
             for j in range(i + 1, len(p) + 1) if j - i < len(p) and counts[lang, p[i:j]] == n}
    found = []
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least and (lang, p) not in whole:
            score, _, left, right = min((1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                         counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            found.append((lang, -score, -a, " ".join(p).encode(), left, right))
    return [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, group in groupby(sorted(found), lambda f: f[0])
            for rank, (_, score, a, p, left, right) in enumerate(group, 1) if rank <= top]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["of", "THE", "sea", "é", "port", "ship", "x"]
    def prose(n):
        return "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", " ", ", ", ".\n"]) for _ in range(n))
    shared = prose(80)
    rows = [(prose(pick.randrange(60)), pick.choice(["en", "fr", None])) for _ in range(60)]
    rows += [(prose(3) + shared, "en") for _ in range(9)] + [(shared, "fr")] * 7
    rows += [(None, "en"), ("", None), (" .,\n", "en"), ("is " * 500, "en"), (prose(9000), "fr"), ("alone", "de")]
    return rows


@pytest.mark.parametrize("longest, least, top", [(5, 6, 2000), (3, 4, 12), (5, 1, 2000)])
def test_phrases_equal_a_plain_count(spark, texts, monkeypatch, longest, least, top):
    monkeypatch.setattr(phrases, "PART_BYTES", 20_000)
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in texts], "text string, lang string, n int").repartition(3)
    found = phrases.mine_phrases(docs, longest, least, top).orderBy("lang", "rank").collect()
    assert [tuple(r[c] for c in COLUMNS) for r in found] == plain_phrases(texts, longest, least, top)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.mine_phrases(docs).collect() == []


def test_scores_of_large_counts_are_exact(spark):
    a, n, left, right = 123_456_789_012, 10**16 + 3, 987_654_321_987, 123_456_789_013
    row = spark.range(1).select(phrases.cut_score(*(F.lit(v) for v in (a, n, left, right))).alias("s")).first()
    assert row.s == 1000 * a * n // (left * right)
