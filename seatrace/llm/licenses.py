"""License notices in texts, found in spite of small changes to their wording.

A text becomes its lower-cased words with one space between them, so punctuation and
line breaks make no difference.  Short phrases must occur word for word.  Longer notices
may have a few wrong letters: a notice that may have ``k`` errors is cut into ``k + 1``
seeds, and at least one of them must then stand in the text unchanged.  All seeds are
searched for in one pass, and only the surroundings of a seed are compared with the
notice, by the bounded-error matching of the ``regex`` library.

A null or empty text has no words and no notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, word for word, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual wordings of license notices (lower case, no punctuation) and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under a creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Wrong letters that a notice may have: one in so many, and no more than the limit,
#: as the time of a comparison multiplies with each further one.
LETTERS_PER_ERROR, MOST_ERRORS = 10, 4

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCH = "array<struct<label string, exact boolean, first_word long, words long, errors int, similarity double>>"


@dataclass(frozen=True)
class NoticeFinder:
    """Exact phrases and longer notices, each with its label."""

    phrases: dict[str, str]
    notices: dict[str, str]
    letters_per_error: int = LETTERS_PER_ERROR

    def errors(self, notice: str) -> int:
        return min(len(notice) // self.letters_per_error, MOST_ERRORS)

    @cached_property
    def _tools(self):
        """The word pattern, a search for all seeds at once, and one fuzzy pattern per notice."""
        import ahocorasick
        import regex

        seeds: dict[str, list[tuple[str, int]]] = {}
        for notice in self.notices:
            pieces = self.errors(notice) + 1
            cuts = [len(notice) * k // pieces for k in range(pieces + 1)]
            for begin, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[begin:end], []).append((notice, begin))
        search = ahocorasick.Automaton()
        for seed, places in seeds.items():
            search.add_word(seed, (len(seed), places))
        if seeds:
            search.make_automaton()
        fuzzy = {notice: regex.compile(f"(?e)(?:{regex.escape(notice, literal_spaces=True)}){{e<={self.errors(notice)}}}")
                 for notice in self.notices}
        return regex.compile(_WORD), search if seeds else None, fuzzy

    def find(self, text: str) -> tuple[int, list[dict]]:
        """Number of words of a text, and its matches in the order of their first words.

        ``similarity`` is one less the share of wrong letters.
        """
        pattern, search, fuzzy = self._tools
        found = pattern.findall(text.encode().lower().decode())
        line = f" {' '.join(found)} "
        spans = []
        for phrase, label in self.phrases.items():
            at = line.find(f" {phrase} ")
            while at >= 0:
                spans.append((at, at + len(phrase) + 1, label, True, 0, 1.0))
                at = line.find(f" {phrase} ", at + 1)

        places: dict[str, list[int]] = {}
        for end, (size, sources) in search.iter(line) if search else ():
            for notice, begin in sources:
                places.setdefault(notice, []).append(end - size + 1 - begin)
        for notice, begins in places.items():
            slack = self.errors(notice)
            windows: list[list[int]] = []
            for begin in sorted(begins):
                low, high = max(begin - slack, 0), begin + len(notice) + slack
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            for low, high in windows:
                for match in fuzzy[notice].finditer(line, low, min(high, len(line))):
                    wrong = sum(match.fuzzy_counts)
                    spans.append((match.start(), match.end(), self.notices[notice], False, wrong, 1 - wrong / len(notice)))

        out, at, word = [], 0, 0
        for start, end, label, exact, wrong, similarity in sorted(spans):
            # A match that begins with a space begins with the word behind it.
            start += line[start] == " "
            word += line.count(" ", at, start)
            at = start
            out.append({"label": label, "exact": exact, "first_word": word - 1,
                        "words": line.count(" ", start, max(end - 1, start)) + 1, "errors": wrong, "similarity": similarity})
        return len(found), out


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 letters_per_error: int = LETTERS_PER_ERROR) -> DataFrame:
    """``doc_id, n_words, matches``: every license phrase and notice of each text.

    A match has its ``label``, whether it is an ``exact`` phrase, its ``first_word``
    (from 0) and length in ``words``, the ``errors`` in its letters and its ``similarity``.
    """
    finder = NoticeFinder(phrases, notices, letters_per_error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
                                   ("words", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64())]))
        for batch in batches:
            found = [finder.find(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([m for _, m in found], kind)],
                ["doc_id", "n_words", "matches"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_words long, matches {_MATCH}")


def license_labels(found: DataFrame) -> DataFrame:
    """Per text of ``find_notices``: how many exact phrases, where, and all labels.

    ``score`` is the similarity of the best match, 0 without one.
    """
    def labels(matches: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.expr(f"transform({matches}, m -> m.label)"))), ",")

    exact = "filter(matches, m -> m.exact)"
    return found.select(
        "doc_id", "n_words", F.expr(f"size({exact})").cast("long").alias("n_base"),
        F.expr(f"array_min(transform({exact}, m -> m.first_word))").alias("first_word"),
        F.expr(f"array_max(transform({exact}, m -> m.first_word))").alias("last_word"),
        labels(exact).alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.expr("array_max(transform(matches, m -> m.similarity))"), F.lit(0.0)).alias("score"))
