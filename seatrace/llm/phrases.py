"""Phrases whose words keep company more often than chance, from a parse into repeated chunks.

Texts are parsed into overlapping chunks.  A chunk begins where the next words hash
to a trigger, so equal passages give equal chunks wherever they stand, and a
passage that a million documents share is counted once, times a million.  Each
chunk also holds the words that the next one begins with.  A phrase belongs to the
chunk in which it begins ahead of that overlap, so it is counted exactly once.

Most word sequences are rare.  A first pass over the distinct chunks counts hashed
words and pairs; only phrases made of frequent pairs are then counted by their text.
Two pairs that share a hash can only let a rare phrase through to the exact count.

Phrases lie within pieces of text, which end at punctuation marks and line breaks,
and are counted per language.  A null language counts as ``und``, and a null text
as empty.  Without frequent phrases the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb
from seatrace.session import new_work_dir, stored

#: Words of the longest phrase, and occurrences from which a phrase is a candidate.
LONGEST, LEAST = 5, 100
#: Phrases reported per language.
TOP = 2000
#: Words that a chunk shares with the next one, and words between two triggers on average.
OVERLAP, SPACING = LONGEST - 1, 48
#: Text per part of the chunk dictionary, and distinct keys that a task counts before it sends them on.
PART_BYTES, HELD = 16 << 20, 1 << 22
#: Keys are whole numbers below this.
KEYS = 1 << 48

_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?\n\v\f\r")] = True
_GAP = _STOP.copy()
_GAP[list(b" \t")] = True
#: In a chunk, a space joins words of one piece and a line feed parts two pieces.
_MARKS = np.zeros(256, bool)
_MARKS[list(b" \n")] = True


def parse_texts(texts: pa.Array, parts: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts: their bytes, owner text, part, and number of words before the overlap.

    The last chunk of a text has no overlap and ends in a line feed.
    """
    data, offsets = tb.as_bytes(texts)
    data = tb.lower(data)
    starts, ends, word_offsets = tb.words(data, offsets, _GAP)
    n, owner = len(starts), tb.owners(word_offsets)
    if not n:
        none = np.zeros(0, np.int64)
        return pa.array([], pa.binary()), none, none, none
    stops = np.cumsum(_STOP[data])[starts]
    opens = np.append(True, (stops[1:] > stops[:-1]) | (owner[1:] != owner[:-1]))
    first_of_text = np.append(True, owner[1:] != owner[:-1])

    hashes = tb.mix(tb.segment_hashes(data, starts, ends) + opens)
    trigger = first_of_text.copy()
    windows = tb.window_hashes(hashes, OVERLAP)
    inside = owner[:len(windows)] == owner[OVERLAP - 1:] if len(windows) else np.zeros(0, bool)
    trigger[:len(windows)] |= inside & (windows % np.uint64(SPACING) == 0)
    begin = np.flatnonzero(trigger)
    end = np.append(begin[1:], n)
    last = np.append(first_of_text[begin[1:]], True)

    # The words of all texts in one stream, each behind its mark.
    lengths = ends - starts
    place = np.append(0, np.cumsum(lengths + 1))
    stream = np.full(place[-1] + 1, 10, np.uint8)
    stream[place[:-1]] = np.where(opens, 10, 32)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    stream[within + np.repeat(place[:-1] + 1, lengths)] = data[within + np.repeat(starts, lengths)]
    chunk_starts = place[begin] + 1
    chunk_ends = np.where(last, place[end] + 1, place[np.minimum(end + OVERLAP, n)])
    chunks = tb.cut(stream, chunk_starts, chunk_ends)
    part = tb.segment_hashes(*_bytes_of(chunks)) % np.uint64(parts)
    return chunks, owner[begin], part.astype(np.int64), end - begin


def _bytes_of(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = tb.as_bytes(chunks)
    return data, offsets[:-1], offsets[1:]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks ``part, lang, chunk, words, n`` of all texts, stored in the shared folder."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                chunks, owner, part, words = parse_texts(piece.column(0), parts)
                lang = piece.column(1).dictionary_encode()
                code = np.asarray(lang.indices)[owner]
                _, at, n = np.unique(tb.mix(tb.segment_hashes(*_bytes_of(chunks)) + code.astype(np.uint64)),
                                     return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[at], pa.int32()), lang.dictionary.take(pa.array(code[at])), chunks.take(pa.array(at)),
                     pa.array(words[at]), pa.array(n)], ["part", "lang", "chunk", "words", "n"])

    path = new_work_dir(docs.sparkSession, "phrase-chunks")
    (docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
     .mapInArrow(run, "part int, lang string, chunk binary, words long, n long")
     .repartition("part").groupBy("part", "lang", "chunk").agg(F.first("words").alias("words"), F.sum("n").alias("n"))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


class _Words:
    """The words of some chunks: hashes, whether each begins a phrase here, and whether it follows the one before."""

    def __init__(self, chunks: pa.Array, langs: pa.Array, n: np.ndarray):
        self.data, offsets = tb.as_bytes(chunks)
        self.starts, self.ends, word_offsets = tb.words(self.data, offsets, _MARKS)
        self.owner = tb.owners(word_offsets)
        lang = langs.dictionary_encode()
        names, name_offsets = tb.as_bytes(lang.dictionary)
        seed = tb.segment_hashes(names, name_offsets[:-1], name_offsets[1:])[np.asarray(lang.indices)]
        self.hashes = tb.mix(tb.segment_hashes(self.data, self.starts, self.ends) ^ seed[self.owner])
        final = self.data[offsets[1:] - 1] == 10
        stop = word_offsets[1:] - np.where(final, 0, OVERLAP)
        self.own = np.arange(len(self.starts)) < stop[self.owner]
        self.follows = np.append(self.owner[1:] == self.owner[:-1], False)
        self.follows[:-1] &= self.data[self.starts[1:] - 1] == 32
        self.n = n[self.owner]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Short hashes of each word, and of the pair that it begins with the next."""
        pairs = np.append(tb.window_hashes(self.hashes, 2), np.uint64(0))[:len(self.hashes)]
        return (self.hashes >> np.uint64(16)).astype(np.int64), (pairs >> np.uint64(16)).astype(np.int64)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of ``n`` for each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, the first one sorted, as compressed bytes."""
    table = np.stack([np.diff(columns[0], prepend=0), *columns[1:]]).astype("<i8")
    planes = np.moveaxis(table.view(np.uint8).reshape(*table.shape, 8), 2, 1).tobytes()
    return table.nbytes.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    table = np.ascontiguousarray(np.moveaxis(planes.reshape(columns, 8, -1), 1, 2)).view("<i8")[:, :, 0]
    return np.concatenate([np.cumsum(table[:1], axis=1), table[1:]])


def frequent_keys(chunks: DataFrame, least: int) -> DataFrame:
    """``part, keys``: for each part the keys of its words and pairs that occur ``least`` times in the corpus.

    Counts move in blocks of sorted keys, one per part and range of keys.
    """
    ranges = 4 * ((chunks.agg(F.max("part")).first()[0] or 0) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def take() -> Iterator[pa.RecordBatch]:
            for part, (keys, n) in held.items():
                cuts = np.searchsorted(keys, np.arange(ranges + 1) * (KEYS / ranges))
                own = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array(np.full(len(own), part, np.int32)),
                     pa.array([_packed(keys[cuts[k]:cuts[k + 1]], n[cuts[k]:cuts[k + 1]]) for k in own], pa.binary())],
                    ["range", "part", "keys"])
            held.clear()

        for batch in batches:
            for piece in tb.steps(batch, "chunk"):
                words = _Words(piece.column(2), piece.column(1), piece.column(3).to_numpy())
                single, pair = words.keys()
                part = piece.column(0).to_numpy()[words.owner]
                for own in np.unique(part):
                    one = words.own & (part == own)
                    # Pairs of the overlap are counted elsewhere, but this part asks for them too.
                    two = words.follows & (part == own)
                    keys, n = held.get(int(own), (single[:0], words.n[:0]))
                    held[int(own)] = _summed(np.concatenate([keys, single[one], pair[two]]),
                                             np.concatenate([n, words.n[one], (words.n * words.own)[two]]))
                if sum(len(keys) for keys, _ in held.values()) > HELD:
                    yield from take()
        yield from take()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, blocks in groupby(rows, key=lambda row: row[0]):
            tables: dict[int, list[np.ndarray]] = {}
            for _, part, data in blocks:
                tables.setdefault(part, []).append(_unpacked(data, 2))
            keys, n = _summed(*np.concatenate([t for own in tables.values() for t in own], axis=1))
            frequent = keys[n >= least]
            for part, own in tables.items():
                asked = np.unique(np.concatenate([table[0] for table in own]))
                asked = asked[_among(frequent, asked)]
                if len(asked):
                    yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([_packed(asked)])], ["part", "keys"])

    counts = chunks.select("part", "lang", "chunk", "n").mapInArrow(count, "range int, part int, keys binary")
    return counts.repartition("range").sortWithinPartitions("range").mapInArrow(keep, "part int, keys binary")


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted numbers are in the sorted ``values``."""
    if not len(values):
        return np.zeros(len(wanted), bool)
    return values[np.minimum(np.searchsorted(values, wanted), len(values) - 1)] == wanted


def phrase_counts(chunks: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, n`` of all words and phrases that occur ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, current, sealed = [], None, np.zeros(0, np.int64)
        for batch in batches:
            parts = batch.column(0).to_numpy()
            for part in np.unique(parts):
                rows = batch.filter(pa.array(parts == part))
                if part != current:
                    frequent, current, sealed = [], part, None
                is_key = rows.column(1).is_valid()
                frequent += [_unpacked(keys, 1)[0] for keys in rows.filter(is_key).column(1).to_pylist()]
                texts = rows.filter(pc.invert(is_key))
                if not texts.num_rows:
                    continue
                if sealed is None:
                    sealed = np.unique(np.concatenate([*frequent, np.zeros(0, np.int64)]))
                for piece in tb.steps(texts, "chunk"):
                    yield from _frequent_phrases(piece, sealed, longest)

    none = F.lit(None)
    keys = frequent_keys(chunks, least).select(
        "part", "keys", none.cast("string").alias("lang"), none.cast("binary").alias("chunk"), none.cast("long").alias("n"))
    rows = keys.unionByName(chunks.select("part", none.cast("binary").alias("keys"), "lang", "chunk", "n"))
    return (rows.repartition("part").sortWithinPartitions("part", F.col("keys").isNull())
            .mapInArrow(count, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _frequent_phrases(piece: pa.RecordBatch, frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases in some chunks whose words and pairs are all frequent."""
    words = _Words(piece.column(3), piece.column(2), piece.column(4).to_numpy())
    single, pair = words.keys()

    joined = words.follows.copy()
    joined[joined] = _among(frequent, pair[joined])
    alive = words.own & _among(frequent, single)
    for size in range(1, longest + 1):
        at = np.flatnonzero(alive)
        if not len(at):
            return
        hashes = tb.window_hashes(words.hashes, size)[at]
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        n = np.zeros(len(first), np.int64)
        np.add.at(n, place, words.n[at])
        first = at[first]
        yield pa.RecordBatch.from_arrays(
            [piece.column(2).take(pa.array(words.owner[first])),
             tb.cut(words.data, words.starts[first], words.ends[first + size - 1]).cast(pa.string()),
             pa.array(np.full(len(first), size, np.int32)), pa.array(n)], ["lang", "phrase", "size", "n"])
        alive[len(alive) - size:] = False
        alive[:len(alive) - size] &= joined[size - 1:len(alive) - 1]


def cut_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` of whole numbers, without rounding on the way."""
    wide = "decimal(19,0)"
    above = (a.cast(wide) * F.lit(1000).cast("decimal(4,0)")).cast("decimal(18,0)") * n.cast(wide)
    return F.call_function("div", above, left.cast("decimal(18,0)") * right.cast(wide))


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``.  ``a`` counts the phrase, ``l`` and ``r`` the two
    parts of its weakest cut, and ``n`` all words of the language.  A phrase that always
    occurs inside the same longer phrase is left out.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"longest must be from 2 to {LONGEST}")
    chunks = chunk_dictionary(docs)
    counts = stored(phrase_counts(chunks, longest, least))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))

    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    split = F.split("phrase", " ")
    inner = (phrases.filter("size > 2").select("lang", F.col("a").alias("a"), F.explode(F.array(
        F.array_join(F.slice(split, F.lit(1), F.col("size") - 1), " "),
        F.array_join(F.slice(split, F.lit(2), F.col("size") - 1), " "))).alias("phrase")).distinct())
    phrases = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = (cuts.join(totals, "lang").withColumn("score", cut_score(*map(F.col, ("a", "n", "l", "r"))))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
