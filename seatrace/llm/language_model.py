"""Language-model scores from an n-gram trie in Elias-Fano coded levels.

Word counts cover the whole training corpus, and so do the word pairs and triples
that occur at least ``LEAST`` times, however large the corpus.  The probabilities
of pairs and triples are discounted, and what is left goes to the shorter context;
single words have their add-one probability.

The log probability of a text is a sum over its words, pairs and triples: a pair
or triple of the trie adds what its context changes against the shorter context.
So each n-gram is looked up on its own, and no task needs the whole trie.  It is
split into parts by a hash of the last two words.  In a part, a pair is found by
its hash, and a triple by the number of its last pair and the hash of its first
word.  Both levels are monotone sequences in Elias-Fano form.  Parts lie in the
shared checkpoint folder; the n-grams of texts are sent to their part, for
counting as for look-up, in compressed blocks that name each word once: a frequent
one by its place in a list that all tasks hold, any other by its hash.

Texts are lower-cased (A-Z); each ends with an end token.  A null or empty text
is the end token alone.  Without training texts every token has probability 1.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb
from seatrace.llm.elias_fano import EliasFano
from seatrace.session import new_work_dir

#: Occurrences from which a pair or triple is in the trie.
LEAST = 2
#: Least share of all tokens of a word that tasks hold in memory; others are joined.
SHARE = 2.0 ** -20
#: Taken off each count in the trie, and given to the shorter context.
DISCOUNT = 0.5
#: Hash of the end token, and what stands before the opening token.
END, NOTHING = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0)
#: Distinct entries that a task counts before it sends them on.
HELD = 1 << 21
#: Training tokens per part of the trie, and tokens that a task splits into blocks at once.
PART_TOKENS, BLOCK_TOKENS = 1 << 21, 1 << 20
#: Shares of the documents whose n-grams are looked up one after another.
ROUNDS = 2
#: Setting by which Spark deletes what a query shuffled as soon as it ends, not at some later time.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Setting for the bytes that Spark hands to Python at once.  Blocks are large, so a limit on rows doesn't bound memory.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: What tables of n-grams are computed with, and rows that a task hands back at once.
SETTINGS, BATCH_ROWS = {FREE_SHUFFLES: "true", BATCH_BYTES: str(4 << 20)}, 1 << 16
#: Bits of the numbers in both levels, and of a word's number in a block.
KEY_BITS, WORD_BITS = 62, 32


def _kept(df: DataFrame, made: list[str] | None = None) -> DataFrame:
    """The rows of ``df`` as a compressed table in the shared checkpoint folder, computed once.

    ``made`` gets its path, for tables that are deleted after use.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "language-model")
    if made is not None:
        made.append(path)
    previous = {key: spark.conf.get(key) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        # Nearly all columns are hashes, which a dictionary can't shorten.
        df.write.option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(path)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, made: list[str]) -> None:
    """Delete tables that ``_kept`` has written."""
    for name in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def token_hashes(column) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, an end token before and after each, and the offsets between texts."""
    data, offsets = tb.as_bytes(column)
    starts, ends, word_offsets = tb.words(data, offsets)
    hashes = tb.word_hashes(tb.lower(data), starts, ends)
    out_offsets = word_offsets + 2 * np.arange(len(word_offsets))
    tokens = np.full(out_offsets[-1], END, np.uint64)
    tokens[np.arange(len(hashes)) + 2 * tb.owners(word_offsets) + 1] = hashes
    return tokens, out_offsets


class _Counter:
    """Counts per key.  New keys wait until they are half as many as the counted ones."""

    def __init__(self) -> None:
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.fresh, self.waiting = [], 0

    def add(self, keys: np.ndarray) -> None:
        self.fresh.append(keys)
        self.waiting += len(keys)
        if self.waiting > len(self.keys) // 2 + HELD // 4:
            self.merge()

    def merge(self) -> None:
        fresh, times = np.unique(np.concatenate([self.keys[:0], *self.fresh]), return_counts=True)
        keys, counts = np.append(self.keys, fresh), np.append(self.counts, times)
        self.fresh, self.waiting = [], 0
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys = keys[first]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else first

    def take(self) -> pa.RecordBatch:
        self.merge()
        out = pa.RecordBatch.from_arrays([pa.array(self.keys, pa.int64()), pa.array(self.counts, pa.int64())], ["key", "n"])
        self.__init__()
        return out


def count_tokens(train: DataFrame) -> DataFrame:
    """Counts ``key, n`` of all tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Counter()
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                tokens, offsets = token_hashes(piece.column(0))
                found.add(np.delete(tokens, offsets[:-1]).view(np.int64))
                if len(found.keys) > HELD:
                    yield found.take()
        yield found.take()

    return _kept(train.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))


def look_up(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in a sorted array, or -1."""
    if not len(sorted_values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return np.where(sorted_values[at] == wanted, at, -1)


def _packed(**arrays: np.ndarray) -> bytes:
    """Named arrays as compressed bytes."""
    file = io.BytesIO()
    np.savez(file, **arrays)
    return len(file.getbuffer()).to_bytes(8, "little") + pa.compress(file.getvalue(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    size = int.from_bytes(data[:8], "little")
    with np.load(io.BytesIO(pa.decompress(data[8:], size, "zstd", asbytes=True))) as arrays:
        return dict(arrays)


def _planes(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2**32 as four rows of bytes each, which compress well."""
    return np.ascontiguousarray(np.moveaxis(numbers.astype("<u4")[..., None].view(np.uint8), -1, 0))


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.moveaxis(planes, 0, -1)).view("<u4")[..., 0].astype(np.int64)


def _sent_words(words: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted words as steps between their places among the frequent ones, and hashes where ``place`` is -1."""
    return {"steps": _planes(np.diff(place[place >= 0], prepend=0)), "words": words[place < 0]}


def _received_words(block: dict[str, np.ndarray], frequent: np.ndarray) -> np.ndarray:
    return np.sort(np.append(frequent[np.cumsum(_numbers(block["steps"]))], block["words"]))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return tb.mix(first * tb.BASE + second)


def part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The part of the trie that holds a pair, from the low half of its hash."""
    return (((pairs & np.uint64(0xFFFFFFFF)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _merged(blocks: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """One block with the distinct n-grams of all and their counts, ordered by their last two words.

    Takes the blocks out of the list one by one, so that they are never held along with their copies.
    """
    words, place = np.unique(np.concatenate([b["words"] for b in blocks]), return_inverse=True)
    begin, first, pair, n = 0, [], [], []
    while blocks:
        block = blocks.pop(0)
        number = place[begin:begin + len(block["words"])]
        begin += len(number)
        u, v, w = block["codes"]
        first.append(number[u].astype(np.uint32))
        pair.append(number[v] << WORD_BITS | number[w])
        n.append(block["n"])
        del block, u, v, w
    first, pair, n = np.concatenate(first), np.concatenate(pair), np.concatenate(n)
    pairs, grams = np.unique(pair, return_inverse=True)
    del pair
    grams = grams << WORD_BITS | first
    order = np.argsort(grams)
    grams, n = grams[order], n[order]
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    n, grams = np.add.reduceat(n, begins), grams[begins]
    low, pair = (1 << WORD_BITS) - 1, pairs[grams >> WORD_BITS]
    return {"words": words, "codes": np.stack([grams & low, pair >> WORD_BITS, pair & low]), "n": n}


def _counted(block: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The distinct n-grams of one block with their counts, in the order of ``_merged``."""
    u, v, w = block["codes"]
    bits = len(block["words"]).bit_length()
    if 3 * bits > 63:
        return _merged([block | {"n": np.ones(len(u), np.int64)}])
    grams, n = np.unique((v << bits | w) << bits | u, return_counts=True)
    low = (1 << bits) - 1
    return {"words": block["words"], "codes": np.stack([grams & low, grams >> 2 * bits, grams >> bits & low]), "n": n}


def _renumbered(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``codes``, which are below ``size``, and the place of each code among them."""
    if codes.size < size // 16:
        used, place = np.unique(codes, return_inverse=True)
        return used, place.reshape(codes.shape)
    found = np.zeros(size, bool)
    found[codes] = True
    return np.flatnonzero(found), (np.cumsum(found) - 1)[codes]


def _blocks(tokens: np.ndarray, offsets: np.ndarray, parts: int,
            frequent: np.ndarray) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Per part its n-grams: distinct ``words``, three word numbers each in ``codes``, and the ``owner`` text.

    ``place`` is where each word stands among the frequent ones, or -1.
    """
    words, number = np.unique(np.append(tokens, NOTHING), return_inverse=True)
    place = look_up(frequent, words)
    at = np.delete(np.arange(len(tokens)), offsets[:-1])
    before = at - 2
    before[np.isin(at - 1, offsets[:-1])] = len(tokens)
    owner = tb.owners(offsets)[at]
    part = part_of(pair_hashes(tokens[at - 1], tokens[at]), parts)
    # Numpy sorts numbers of at most 16 bits by their digits, which is much quicker.
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    codes = np.stack([number[before], number[at - 1], number[at]])[:, order]
    owner, ends = owner[order], np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(ends)):
        own = slice(ends[k], ends[k + 1])
        used, local = _renumbered(codes[:, own], len(words))
        yield int(k), {"words": words[used], "place": place[used], "codes": local, "owner": owner[own]}


_PARTS = "part int, is_text boolean, data binary"


def _part_rows(parts: list[int], is_text: bool, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([is_text] * len(parts), pa.bool_()),
                                       pa.array(data, pa.binary())], ["part", "is_text", "data"])


def text_blocks(docs: DataFrame, parts: int, counted: bool, frequent: np.ndarray) -> DataFrame:
    """The n-grams of all texts in blocks for their parts: ``counted``, or with the ``doc_id`` of each."""
    def send(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table.column(0).to_numpy()
        numbers, data = [], []
        for part, block in _blocks(*token_hashes(table.column(1)), parts, frequent):
            owner, place = block.pop("owner"), block.pop("place")
            if counted:
                block = _counted(block)
                block["n"] = _planes(block["n"])
            else:
                texts, size = np.unique(owner, return_counts=True)
                block |= {"ids": ids[texts], "size": _planes(size), "group": ids[:1]}
            numbers.append(part)
            data.append(_packed(**block | _sent_words(block["words"], place) | {"codes": _planes(block["codes"])}))
        return _part_rows(numbers, True, data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                held.append(piece)
                size += piece.num_rows + tb.as_bytes(piece.column(1))[1][-1] // 6
                if size > BLOCK_TOKENS:
                    yield send(held)
                    held, size = [], 0
        if held:
            yield send(held)

    return docs.select("doc_id", "text").mapInArrow(run, _PARTS)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Rows of sorted batches, part by part; they stream."""
    rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns))))
    return groupby(rows, key=lambda row: row[0])


def count_ngrams(train: DataFrame, parts: int, frequent: np.ndarray, least: int = LEAST,
                 made: list[str] | None = None) -> DataFrame:
    """Pairs and triples that occur at least ``least`` times, ``n`` times.

    ``pair`` is the hash of the last two words and ``n_pair`` its count.  For a triple ``u`` is the
    first word and ``context`` the hash of the first two; for a pair ``u`` is 0, ``context`` the
    first word and ``w`` the last.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_part(batches):
            held, size = [], 0
            for _, _, data in rows:
                block = _unpacked(data)
                held.append({"words": _received_words(block, frequent), "codes": _numbers(block["codes"]), "n": _numbers(block["n"])})
                size += len(held[-1]["n"])
                if size > len(held[0]["n"]) + HELD // 2:
                    held, size = [_merged(held)], 0
            block = _merged(held)
            words, (u, v, w), n = block["words"], block["codes"], block["n"]
            opens = np.append(True, (v[1:] != v[:-1]) | (w[1:] != w[:-1]))
            first, last_pair = np.flatnonzero(opens), np.cumsum(opens) - 1
            total, hashes = np.add.reduceat(n, first), pair_hashes(words[v[first]], words[w[first]])
            pairs, triples = np.flatnonzero(total >= least), np.flatnonzero((n >= least) & (words[u] != NOTHING))
            at, of = first[pairs], last_pair[triples]
            columns = {"u": (np.full(len(pairs), NOTHING), words[u[triples]]), "pair": (hashes[pairs], hashes[of]),
                       "context": (words[v[at]], pair_hashes(words[u[triples]], words[v[triples]])),
                       "w": (words[w[at]], np.full(len(triples), NOTHING)),
                       "n": (total[pairs], n[triples]), "n_pair": (total[pairs], total[of])}
            out = pa.RecordBatch.from_pydict({name: pa.array(np.concatenate(both).view(np.int64)) for name, both in columns.items()})
            for begin in range(0, out.num_rows, BATCH_ROWS):
                yield out.slice(begin, BATCH_ROWS)

    blocks = text_blocks(train, parts, True, frequent).repartition("part").sortWithinPartitions("part")
    return _kept(blocks.mapInArrow(count, "u long, pair long, context long, w long, n long, n_pair long"), made)


def _backoff(taken: F.Column, covered: F.Column) -> F.Column:
    """Log weight of the shorter context, from the shares that its longer one takes and covers."""
    return F.log10(F.greatest(1 - taken, F.lit(1e-9)) / F.greatest(1 - covered, F.lit(1e-9)))


def weigh_ngrams(ngrams: DataFrame, counts: DataFrame, size: int,
                 made: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """What each pair and triple adds to a text (``u, pair, gain``), and backoff weights ``key, backoff`` of words."""
    left = F.col("n") - DISCOUNT
    single = (F.col("n_w") + 1) / size
    pairs = _kept(ngrams.filter("u = 0").join(counts.select(F.col("key").alias("w"), F.col("n").alias("n_w")), "w")
                  .select("pair", F.col("context").alias("v"), "n", "n_w"), made)
    contexts = _kept(pairs.groupBy("v").agg(F.sum(left).alias("taken"), F.sum(single).alias("covered"))
                      .join(counts.select(F.col("key").alias("v"), F.col("n").alias("n_v")), "v")
                      .select("v", "n_v", _backoff(F.col("taken") / F.col("n_v"), F.col("covered")).alias("backoff")), made)
    # The context of a triple is a pair, whose last word is the context of the triple's last pair.
    same = Window.partitionBy("context")
    triples = (ngrams.filter("u != 0").select("u", "pair", "context", "n", "n_pair")
               .join(pairs.select(F.col("pair").alias("context"), F.col("n").alias("n_uv"), F.col("n_w").alias("n_v")), "context")
               .select("u", "pair", "context", (left / F.col("n_uv")).alias("p"),
                       ((F.col("n_pair") - DISCOUNT) / F.col("n_v")).alias("shorter"))
               .withColumn("backoff", _backoff(F.sum("p").over(same), F.sum("shorter").over(same))))
    added = F.log10(F.col("p") / F.col("shorter")) - F.col("backoff")
    triples = _kept(triples.select("u", "pair", "context", added.cast("float").alias("gain"), "backoff"), made)
    after = triples.groupBy(F.col("context").alias("pair")).agg(F.first("backoff").alias("after"))
    gain = F.log10(left / F.col("n_v") / single) - F.col("backoff") + F.coalesce("after", F.lit(0.0))
    return (pairs.join(contexts, "v").join(after, "pair", "left").select(F.lit(0).cast("long").alias("u"), "pair", gain.cast("float").alias("gain"))
            .unionByName(triples.select("u", "pair", "gain"))), contexts.select(F.col("v").alias("key"), "backoff")


@dataclass
class TriePart:
    """The pairs of one part, the triples that end in them, and what each adds to a text."""

    pairs: EliasFano
    pair_gain: np.ndarray
    triples: EliasFano
    triple_gain: np.ndarray

    @staticmethod
    def _below(pair: np.ndarray, first: np.ndarray, n_pairs: int) -> np.ndarray:
        """Number of a triple: that of its last pair, then the hash of its first word."""
        bits = KEY_BITS - n_pairs.bit_length()
        return pair << bits | (tb.mix(first) >> np.uint64(64 - bits)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, pair: np.ndarray, gain: np.ndarray) -> TriePart:
        """From first words (0 for pairs), hashes of the last two words, and gains."""
        pair = (pair >> np.uint64(64 - KEY_BITS)).astype(np.int64)
        is_pair = first == NOTHING
        order = np.argsort(pair[is_pair])
        keys = pair[is_pair][order]
        below = cls._below(np.searchsorted(keys, pair[~is_pair]), first[~is_pair], len(keys))
        down = np.argsort(below)
        return cls(EliasFano.encode(keys, 1 << KEY_BITS), gain[is_pair][order],
                   EliasFano.encode(below[down], 1 << KEY_BITS), gain[~is_pair][down])

    def to_bytes(self) -> bytes:
        levels = {f"{name}_{key}": np.asarray(value) for name in ("pairs", "triples")
                  for key, value in vars(getattr(self, name)).items() if key[0] != "_"}
        return _packed(pair_gain=self.pair_gain, triple_gain=self.triple_gain, **levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> TriePart:
        arrays = _unpacked(data)
        pairs, triples = (EliasFano(int(arrays[f"{name}_size"]), int(arrays[f"{name}_low_bits"]), arrays[f"{name}_low"],
                                    arrays[f"{name}_high"], arrays[f"{name}_zeros"]) for name in ("pairs", "triples"))
        return cls(pairs, arrays["pair_gain"], triples, arrays["triple_gain"])

    def gains(self, words: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What each n-gram of a block adds to its text."""
        low = (1 << WORD_BITS) - 1
        pairs, pair = np.unique(codes[1] << WORD_BITS | codes[2], return_inverse=True)
        hashes = pair_hashes(words[pairs >> WORD_BITS], words[pairs & low])
        found = self.pairs.find((hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64))
        out = np.where(found >= 0, np.append(self.pair_gain, 0)[found], 0.0)[pair]
        at = np.flatnonzero((found[pair] >= 0) & (words[codes[0]] != NOTHING))
        triple = self.triples.find(self._below(found[pair[at]], words[codes[0][at]], self.pairs.size))
        out[at[triple >= 0]] += self.triple_gain[triple[triple >= 0]]
        return out


def build_parts(gains: DataFrame, parts: int) -> DataFrame:
    """The trie, one row per part, in the shared checkpoint folder."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish() -> pa.RecordBatch:
            u, pair, gain = (np.concatenate(column) for column in zip(*held))
            return _part_rows([part], False, [TriePart.build(u.view(np.uint64), pair.view(np.uint64), gain).to_bytes()])

        part, held = None, []
        for batch in batches:
            numbers, *columns = (column.to_numpy() for column in batch.columns)
            cuts = np.flatnonzero(np.diff(numbers)) + 1
            for begin, end in zip(np.append(0, cuts), np.append(cuts, len(numbers))):
                if begin == end:
                    continue
                if held and numbers[begin] != part:
                    yield finish()
                    held = []
                part = int(numbers[begin])
                held.append([column[begin:end] for column in columns])
        if held:
            yield finish()

    # The same part as by part_of().
    part = F.shiftright(F.col("pair").bitwiseAND(0xFFFFFFFF) * F.lit(parts).cast("long"), 32).cast("int")
    placed = gains.select(part.alias("part"), "u", "pair", "gain")
    return _kept(placed.repartition("part").sortWithinPartitions("part").mapInArrow(build, _PARTS))


@dataclass
class NgramTrie:
    """Sizes of the training corpus, its frequent words, and the trie's parts."""

    total: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    word_backoff: np.ndarray
    n_parts: int
    parts: DataFrame


def train_model(train: DataFrame, share: float = SHARE) -> tuple[NgramTrie, DataFrame]:
    """The trie, and the table of all words (``key``, ``n``, ``backoff``)."""
    counts = count_tokens(train)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_parts = total // PART_TOKENS + 1
    if "doc_id" not in train.columns:
        train = train.withColumn("doc_id", F.lit(0).cast("long"))
    often = F.col("n") >= total * share  # at most 1 / share rows
    words = np.sort(counts.filter(often).select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    made: list[str] = []
    gains, backoff = weigh_ngrams(count_ngrams(train, n_parts, words, made=made), counts, total + distinct + 1, made)
    parts = build_parts(gains, n_parts)
    counts = _kept(counts.join(backoff, "key", "left").select("key", "n", F.coalesce("backoff", F.lit(0.0)).alias("backoff")))
    _delete(train.sparkSession, made)
    frequent = counts.filter(often).toPandas()
    order = np.argsort(frequent["key"].to_numpy(np.int64).view(np.uint64))
    return NgramTrie(total, distinct, words, frequent["n"].to_numpy(np.int64)[order],
                     frequent["backoff"].to_numpy(float)[order], n_parts, parts), counts


def score_ngrams(docs: DataFrame, trie: NgramTrie) -> DataFrame:
    """``doc_id, gain``: what all pairs and triples of the trie add to a document.

    The n-grams of texts take several times the room of the texts, so ``ROUNDS`` shares of the
    documents are sent to the parts one after another.
    """
    share = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    return reduce(DataFrame.unionByName, [
        _kept(_part_gains(docs.filter(share == k), trie))
        for k in range(ROUNDS)])


def _part_gains(docs: DataFrame, trie: NgramTrie) -> DataFrame:
    """``doc_id, gain``: what all pairs and triples add to the documents that were sent together.

    Nearly every part adds to every document, so these sums travel in blocks, too.
    """
    frequent = trie.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_part(batches):
            part = None
            for _, is_text, data in rows:
                if not is_text:
                    part = TriePart.from_bytes(data)
                elif part:
                    block = _unpacked(data)
                    gain = part.gains(_received_words(block, frequent), _numbers(block["codes"]))
                    size = _numbers(block["size"])
                    sums = _packed(ids=block["ids"], gain=np.add.reduceat(gain, np.cumsum(size) - size))
                    yield pa.RecordBatch.from_arrays([pa.array(block["group"], pa.int64()), pa.array([sums], pa.binary())],
                                                     ["first_id", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_part(batches):
            ids, gains = zip(*((block["ids"], block["gain"]) for block in (_unpacked(data) for _, data in rows)))
            ids, at = np.unique(np.concatenate(ids), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.bincount(at, np.concatenate(gains)))],
                                             ["doc_id", "gain"])

    rows = trie.parts.unionByName(text_blocks(docs, trie.n_parts, False, frequent))
    sums = rows.repartition("part").sortWithinPartitions("part", "is_text").mapInArrow(run, "first_id long, data binary")
    return sums.repartition("first_id").sortWithinPartitions("first_id").mapInArrow(add, "doc_id long, gain double")


def score_texts(docs: DataFrame, trie: NgramTrie, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` (log10 probabilities) of every document.

    ``base_score`` takes each token alone, ``score`` in its context.
    """
    scale = float(np.log10(trie.total + trie.distinct + 1))
    words, logs = trie.words, np.append(np.log10(trie.word_counts + 1.0) - scale, 0.0)
    backoff = np.append(trie.word_backoff, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                tokens, offsets = token_hashes(piece.column(1))
                # Each token is predicted once and is the context of another once; the end token opens its text.
                tokens, offsets = np.delete(tokens, offsets[:-1]), offsets - np.arange(len(offsets))
                number = look_up(words, tokens)
                n, owner, first = np.diff(offsets), tb.owners(offsets), offsets[:-1]
                base = np.add.reduceat(logs[number], first)
                lm = base + np.add.reduceat(backoff[number], first)
                known = tb.per_text(number >= 0, offsets)
                # One row per text with its sums, and one per rare word and text.
                rare = np.flatnonzero(number < 0)
                key = tb.mix(tokens[rare] + tb.mix(owner[rare]))
                _, at, times = np.unique(key, return_index=True, return_counts=True)
                rare, m = rare[at], len(n)
                texts = np.append(np.arange(m), owner[rare])
                filler = tb.mix(np.arange(m, dtype=np.uint64) + tokens.sum(dtype=np.uint64))
                empty = np.zeros(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0).take(pa.array(texts)),
                     pa.array(np.append(filler, tokens[rare]).view(np.int64)),
                     pa.array(np.append(np.zeros(m, np.int64), times)),
                     pa.array(np.append(n, empty.astype(np.int64))), pa.array(np.append(known, empty.astype(np.int64))),
                     pa.array(np.append(base, empty)), pa.array(np.append(lm, empty))],
                    ["doc_id", "word", "times", "n_tokens", "n_known", "base", "lm"])

    rows = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, word long, times long, n_tokens long, n_known long, base double, lm double")
    rare = F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 1) - scale)
    none = F.lit(0).cast("long")
    single = rows.join(counts.withColumnRenamed("key", "word"), "word", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base") + rare).alias("base_score"),
        (F.col("lm") + rare + F.col("times") * F.coalesce("backoff", F.lit(0.0))).alias("score"))
    context = score_ngrams(docs, trie).select(
        "doc_id", none.alias("n_tokens"), none.alias("n_known"), F.lit(0.0).alias("base_score"), F.col("gain").alias("score"))
    return single.unionByName(context).groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")))
