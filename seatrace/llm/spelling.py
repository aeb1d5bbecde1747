"""Spelling variants: words that differ by one edit, and the common form of each.

Two words of which the shorter has ``m`` letters are one edit apart only if they share
their first half or their last half of those letters.  So each word is sent to the groups
of its two halves (reversed for the last one), and a task compares words within groups.

There the words are sorted.  Neighbours in the list share prefixes, so the rows of the
edit matrix for a prefix are computed once for all words that begin with it.  Only the
three cells around the diagonal matter for one edit.  Once all three exceed one edit, the
whole range of words with that prefix is passed over.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased.
A null or empty text has none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.session import stored

#: Letters and occurrences that a word needs to take part.
SHORTEST, LEAST = 5, 3
#: How many times as common as a word its form must be.
LEAD = 2
#: Distinct words that a task counts before it sends them on.
HELD = 1 << 20
#: Words that a task compares at once.
QUERIES = 1 << 15

_FAR = 9


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n`` of all words in ``text`` with at least ``shortest`` letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile("[a-z\u00c0-\u00ff]{%d,}" % shortest)
        found: Counter[str] = Counter()

        def take() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > HELD:
                    yield take()
        yield take()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _SortedWords:
    """A sorted list of words as code points, with the prefix that each shares with the one before."""

    def __init__(self, group: np.ndarray, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.size = len(words)
        # Compare neighbours letter by letter; a new group shares nothing.
        self.shared = np.zeros(self.size, np.int64)
        open_at, depth = np.flatnonzero(np.append(False, group[1:] == group[:-1])), 0
        while len(open_at):
            same = self.code(open_at, depth) == self.code(open_at - 1, depth)
            open_at = open_at[same & (depth < self.length[open_at]) & (depth < self.length[open_at - 1])]
            self.shared[open_at] += 1
            depth += 1

    def code(self, word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """The letter of each word at a place, or -1 outside the word."""
        inside = (at >= 0) & (at < self.length[word])
        return np.where(inside, self.codes[np.where(inside, self.begin[word] + at, 0)], -1)

    def near(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``query, word`` one edit apart, with the word in the query's range ``low`` to ``high``.

        All words of a range begin with the same ``depth`` letters as the query.
        """
        found = []
        before, here, after = (np.full(len(queries), cost, np.int64) for cost in (1, 0, 1))
        while len(queries):
            # Ranges of words that share one more letter; those that end at this depth drop out.
            breaks = np.append(np.flatnonzero(self.shared <= depth), self.size)
            heads = breaks[:-1][self.length[breaks[:-1]] > depth]
            first, last = np.searchsorted(heads, low), np.searchsorted(heads, high)
            times = last - first
            parent = np.repeat(np.arange(len(queries)), times)
            low = heads[np.arange(len(parent)) - np.repeat(np.cumsum(times) - times, times) + first[parent]]
            high = np.minimum(breaks[np.searchsorted(breaks, low, "right")], high[parent])
            queries, before, here, after = queries[parent], before[parent], here[parent], after[parent]

            # The next row of the edit matrix, for one more letter of the words.
            letter, left = self.code(low, depth), self.length[queries] - depth
            row_before = np.minimum(before + (letter != self.code(queries, depth - 1)), here + 1)
            row_here = np.minimum(np.minimum(here + (letter != self.code(queries, depth)), after + 1), row_before + 1)
            row_after = np.minimum(after + (letter != self.code(queries, depth + 1)), row_here + 1)
            before = np.where(left >= 0, row_before, _FAR)
            here, after = np.where(left >= 1, row_here, _FAR), np.where(left >= 2, row_after, _FAR)
            depth += 1

            ends = np.select([left == 0, left == 1, left == 2], [before, here, after], _FAR)
            hit = (self.length[low] == depth) & (ends == 1)
            found.append((queries[hit], low[hit]))
            alive = np.minimum(np.minimum(before, here), after) <= 1
            queries, low, high, before, here, after = (a[alive] for a in (queries, low, high, before, here, after))
        if not found:
            return queries, queries
        return tuple(np.concatenate(side) for side in zip(*found))


def _compare(shorter: int, is_end: bool, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs one edit apart, the shorter word with ``shorter`` letters, among sorted words that share a half."""
    half = shorter // 2 if is_end else (shorter + 1) // 2
    group = np.cumsum([False, *(a[:half] != b[:half] for a, b in pairwise(words))])
    table = _SortedWords(group, words)
    low, high = np.searchsorted(group, group), np.searchsorted(group, group, "right")
    for start in range(0, len(words), QUERIES):
        own = np.arange(start, min(start + QUERIES, len(words)))
        query, word = table.near(own, low[own], high[own], half)
        keep = np.minimum(table.length[query], table.length[word]) == shorter
        if is_end:
            # Pairs that also share the first half are found there.
            same = np.ones(len(query), bool)
            for at in range((shorter + 1) // 2):
                same &= (table.code(query, table.length[query] - 1 - at) == table.code(word, table.length[word] - 1 - at))
            keep &= ~same
        yield query[keep], word[keep]


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (``word, n``, distinct) with each word one edit away."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            text, n = table.column(2).combine_chunks(), table.column(3).combine_chunks()
            for query, word in _compare(*kind, text.to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), kind[1])), text.take(pa.array(query)), text.take(pa.array(word)),
                     n.take(pa.array(word))], ["is_end", "word", "near", "near_n"])

        # Rows come sorted by length, end and text, so groups follow each other.
        kind, half, held, size = None, None, [], 0
        for batch in batches:
            shorter, is_end = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            text = batch.column(2).to_pylist()
            begin = 0
            for at in range(batch.num_rows):
                now = int(shorter[at]), bool(is_end[at])
                own = text[at][:now[0] // 2 if now[1] else (now[0] + 1) // 2]
                if now == kind and (own == half or size + at - begin < QUERIES):
                    half = own
                    continue
                if at > begin:
                    held.append(batch.slice(begin, at - begin))
                if held:
                    yield from finish()
                kind, half, held, size, begin = now, own, [], 0, at
            held.append(batch.slice(begin))
            size += batch.num_rows - begin
        if held:
            yield from finish()

    length = F.length("word")
    shorter = F.explode(F.filter(F.array(length, length - 1), lambda m: m >= shortest)).alias("shorter")
    sides = words.select("word", "n", shorter).withColumn("is_end", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = sides.select("shorter", "is_end", F.when(F.col("is_end"), F.reverse("word")).otherwise(F.col("word")).alias("text"), "n")
    half = F.floor((F.col("shorter") + F.when(F.col("is_end"), 0).otherwise(1)) / 2).cast("int")
    pairs = (rows.repartition("shorter", "is_end", F.substring("text", F.lit(1), half))
             .sortWithinPartitions("shorter", "is_end", "text")
             .mapInArrow(run, "is_end boolean, word string, near string, near_n long"))
    return pairs.select(*(F.when(F.col("is_end"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")), "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where the chain of forms ends.

    Each round doubles the steps taken, so a chain of 60 forms takes six rounds.
    """
    state = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(state.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        state = moved.select("word", "root")
        if moved.filter("next is not null").isEmpty():
            return state


def group_variants(docs: DataFrame, least: int = LEAST, lead: int = LEAD, shortest: int = SHORTEST) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word in ``text`` that occurs ``least`` times.

    A word's ``form`` is the most common word one edit away (of equal ones the first in
    code-point order), if it is ``lead`` times as common; ``root`` ends the chain of forms.
    """
    words = stored(count_words(docs, shortest).filter(F.col("n") >= least))
    best = (near_words(words, shortest).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    led = -F.col("best.order") >= lead * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("best.near")).alias("form"),
        F.when(led, -F.col("best.order")).alias("form_n")))
    roots = follow_forms(found.filter("form is not null"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
