"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two documents link when their sets of distinct n-grams have a Jaccard similarity
of at least ``THRESHOLD``.  Linked documents share an n-gram among the rarest
quarter of each set, so only that prefix of every set is joined:

1.  Frequencies of all n-grams are counted in a hashed table of fixed size.  They
    order every set from rare to frequent, the same way in every document.
2.  Prefix n-grams meet in one shuffle.  In each n-gram's group, documents are
    compared with the group's smallest member.  Lengths and positions in the
    sorted sets rule out pairs that can't reach the threshold.
3.  Each remaining pair is verified once on the whole texts, after a suffix
    filter that bounds the overlap by splitting both sets at a common pivot.
4.  Documents already connected need no further comparison.  Pairs whose members
    are still in different components are joined and verified in the same way, so no link
    between different components is missed and no group is expanded into all its pairs.

Texts are lower-cased (A-Z); fewer words than ``WORDS`` make one n-gram; null,
empty and blank texts have an empty set and link with nothing.  Documents with
equal sets meet through a hash of the whole set.  Ids must be unique integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb
from seatrace.llm.components import connected_components
from seatrace.session import new_work_dir, stored

#: Words in an n-gram.
WORDS = 5
#: Least similarity of a link, as a fraction.
THRESHOLD = (3, 4)
#: Slots of the hashed frequency table, as a power of two, and slices that are summed apart.
TABLE_BITS, SLICES = 20, 64
#: Bits of the bitmap that drops texts before a join, as a power of two.
FILTER_BITS = 24


def gram_hashes(column, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of all texts in order, repeats included, and the offsets between texts."""
    data, offsets = tb.as_bytes(column)
    starts, ends, word_offsets = tb.words(data, offsets)
    hashes = tb.segment_hashes(tb.lower(data), starts, ends)
    n_words = np.diff(word_offsets)
    counts = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    out_offsets = np.append(0, np.cumsum(counts))
    windows = tb.window_hashes(hashes, words)
    whole = n_words >= words
    grams = np.empty(out_offsets[-1], np.uint64)
    from_window = np.repeat(whole, counts)
    within = np.arange(out_offsets[-1]) - np.repeat(out_offsets[:-1], counts)
    grams[from_window] = windows[(within + np.repeat(word_offsets[:-1], counts))[from_window]]
    for text in np.flatnonzero((n_words > 0) & ~whole):
        few = hashes[word_offsets[text]:word_offsets[text + 1]]
        grams[out_offsets[text]] = tb.window_hashes(few, len(few))[0] ^ np.uint64(len(few))
    return grams, out_offsets


def frequency_levels(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """Frequency of the n-grams in each table slot over all documents, as a rounded logarithm.

    Tasks count their own texts; the tables are then summed slice by slice.
    The result has a fixed size whatever the number of documents.
    """
    width = (1 << TABLE_BITS) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                grams, _ = gram_hashes(piece.column(0), words)
                table += np.bincount((grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64), minlength=len(table))
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(
            [table[k * width:(k + 1) * width].astype("<u4").tobytes() for k in range(SLICES)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[key] = total.get(key, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(total, pa.int32()), "levels": pa.array(
            [np.round(8 * np.log2(t + 1)).clip(0, 255).astype(np.uint8).tobytes() for t in total.values()],
            pa.binary())})

    slices = (docs.select("text").mapInArrow(count, "slice int, counts binary").repartition("slice")
              .mapInArrow(add, "slice int, levels binary").collect())
    levels = np.zeros(1 << TABLE_BITS, np.uint8)
    for key, found in slices:
        levels[key * width:(key + 1) * width] = np.frombuffer(found, np.uint8)
    return levels


def rare_first(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """N-grams as keys that sort from rare to frequent."""
    level = levels[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(np.uint64)
    return (level << np.uint64(56)) | (tb.mix(grams) >> np.uint64(8))


def prefix_size(n: int) -> int:
    """How many of the rarest n-grams must hold one that a linked document shares."""
    a, b = THRESHOLD
    return n - -(-n * a // b) + 1


def prefix_rows(docs: DataFrame, levels: np.ndarray, words: int = WORDS) -> DataFrame:
    """``gram, id, size, position`` of each prefix n-gram, and one row per document for its whole set.

    The latter has position -1 and a hash of the set as ``gram``.  If a task meets
    a set again, it sends that row alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                ids = piece.column(0).to_numpy(zero_copy_only=False)
                grams, offsets = gram_hashes(piece.column(1), words)
                keys = rare_first(grams, levels)
                found = []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    own = np.unique(keys[a:b])
                    n = len(own)
                    whole = int(tb.mix(np.array([tb.mix(own).sum(dtype=np.uint64) + np.uint64(n)]))[0])
                    k = prefix_size(n) if n and whole not in seen else 0
                    seen.add(whole)
                    found.append((i, n, whole, own[:k]))
                counts = np.array([len(f[3]) + 1 for f in found])
                row = np.repeat([f[0] for f in found], counts)
                gram = np.concatenate([np.append(np.uint64(f[2]), f[3]) for f in found])
                position = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) - 1
                size = np.repeat([f[1] for f in found], counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.astype(np.uint64).view(np.int64)), pa.array(ids[row]),
                     pa.array(size.astype(np.int32)), pa.array(position.astype(np.int32))],
                    ["gram", "id", "size", "position"])

    return (docs.select("doc_id", "text")
            .mapInArrow(run, "gram long, id long, size int, position int"))


def with_group_heads(rows: DataFrame) -> DataFrame:
    """Rows that share their n-gram with another document, with the group's first row beside them.

    Rows for whole sets all stay.  Groups stream through their task in sorted
    order, so a group of any size needs no more memory than one batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros((1, 4), np.int64)  # first row of the group that a batch may continue
        waiting, begun = False, False
        for batch in batches:
            if not batch.num_rows:
                continue
            row = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            row = np.concatenate([head, row])
            opens = np.append(True, (row[1:, 0] != row[:-1, 0]) | ((row[1:, 3] < 0) != (row[:-1, 3] < 0)))
            opens[1] |= not begun
            first = np.maximum.accumulate(np.where(opens, np.arange(len(row)), 0))
            shared = ~opens
            shared[:-1] |= ~opens[1:]
            shared |= row[:, 3] < 0
            last_alone = opens[-1] and row[-1, 3] >= 0
            shared[0] &= waiting
            begun, waiting, head = True, bool(last_alone), row[first[-1:]]
            keep = np.flatnonzero(shared)
            out = np.hstack([row[keep], row[first[keep]][:, 1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in out.T],
                                             ["gram", "id", "size", "position", "h_id", "h_size", "h_position"])

    return (rows.repartition("gram").sortWithinPartitions("gram", "position", "size", "id")
            .mapInArrow(run, "gram long, id long, size long, position long, h_id long, h_size long, h_position long"))


def can_link(size: str, position: str, other_size: str, other_position: str) -> F.Column:
    """Length and positional filters for two sets that share an n-gram at these positions."""
    a, b = THRESHOLD
    return F.expr(f"{b} * least({size}, {other_size}) >= {a} * greatest({size}, {other_size}) and "
                  f"{a + b} * (1 + least({size} - {position}, {other_size} - {other_position}) - 1)"
                  f" >= {a} * ({size} + {other_size})")


def overlap_bound(x: np.ndarray, y: np.ndarray, depth: int = 3) -> int:
    """Most n-grams that two sorted sets can share, by splitting both at a pivot of the first."""
    if not depth or not len(x) or not len(y):
        return min(len(x), len(y))
    middle = len(x) // 2
    at = int(np.searchsorted(y, x[middle]))
    same = int(at < len(y) and y[at] == x[middle])
    return (overlap_bound(x[:middle], y[:at], depth - 1) + same
            + overlap_bound(x[middle + 1:], y[at + same:], depth - 1))


def verified(pairs: DataFrame, docs: DataFrame, words: int = WORDS) -> DataFrame:
    """The pairs ``a, b`` whose whole texts in ``docs`` reach the threshold."""
    texts = only_ids(docs, stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = THRESHOLD
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                x, x_at = gram_hashes(piece.column(2), words)
                y, y_at = gram_hashes(piece.column(3), words)
                keep = []
                for i in range(piece.num_rows):
                    one, two = np.unique(x[x_at[i]:x_at[i + 1]]), np.unique(y[y_at[i]:y_at[i + 1]])
                    total = len(one) + len(two)
                    good = (a + b) * overlap_bound(one, two) >= a * total
                    if good:
                        union = len(np.union1d(one, two))
                        good = b * (total - union) >= a * union
                    keep.append(good)
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other")
            .mapInArrow(run, "a long, b long"))


def only_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``doc_id`` is in ``ids``, without shuffling most of the others.

    A bitmap of hashed ids, of fixed size whatever their number, first drops rows at
    the scan.  It keeps some rows by chance; the join drops those.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)) + 1
    parts = (ids.select(slot.alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
    found = {part: bytes(bits) for part, bits in parts}
    # Bucket p holds the slots from 32768 * (p - 1) + 1 to 32768 * p.
    size = len(next(iter(found.values()), bytes(4096)))
    table = b"".join(found.get(p, bytes(size)) for p in range((1 << FILTER_BITS) // (8 * size) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table, np.uint8)
        for batch in batches:
            at = batch.column(2).to_numpy() - 1 + 8 * size
            yield batch.filter(pa.array((bits[at >> 3] >> (at & 7)) & 1 == 1)).select(["doc_id", "text"])

    near = texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, text string")
    return near.join(ids, "doc_id", "left_semi")


def written(rows: DataFrame) -> DataFrame:
    """Rows kept as a compressed table in the shared folder.

    Sorted groups repeat most values of the row before, so they take a fraction
    of the space that a checkpoint of plain rows needs.
    """
    path = new_work_dir(rows.sparkSession, "shared-grams")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def link_components(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    The component id is the smallest id that links lead to, the document's own included.
    """
    texts = docs.select("doc_id", "text")
    rows = written(with_group_heads(prefix_rows(texts, frequency_levels(texts, words), words)))
    sets = rows.filter("position < 0")
    equal = sets.filter("size > 0 and id != h_id").select(F.col("id").alias("a"), F.col("h_id").alias("b"))
    shared = rows.filter("position >= 0")

    # Each document is first compared with the one that heads most of its groups.
    pairs = stored(shared.filter("id != h_id").filter(can_link("size", "position", "h_size", "h_position"))
                   .groupBy(F.col("id").alias("a"), F.col("h_id").alias("b")).agg(F.count("*").alias("n"))
                   .groupBy("a").agg(F.max(F.struct("n", -F.col("b"))).alias("most"))
                   .select("a", (-F.col("most.col2")).alias("b")))
    links = stored(verified(pairs, texts, words).unionByName(equal))
    found = connected_components(links)

    # What may still link: members of one group that lie in different components.
    placed = (shared.join(found.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
              .select("gram", "id", "size", "position", F.coalesce("component", "id").alias("part")))
    # A window moves these rows once; an aggregate joined back would move them twice.
    group = Window.partitionBy("gram")
    open_rows = written(placed.withColumns({"low": F.min("part").over(group), "high": F.max("part").over(group)})
                        .filter("low < high").drop("low", "high"))
    other = open_rows.select("gram", *[F.col(c).alias(f"o_{c}") for c in ("id", "size", "position", "part")])
    more = (open_rows.join(other, "gram").filter("part < o_part")
            .filter(can_link("size", "position", "o_size", "o_position"))
            .select(F.col("id").alias("a"), F.col("o_id").alias("b")).distinct()
            .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")).unionByName(pairs), ["a", "b"], "left_anti"))
    late = stored(verified(stored(more), texts, words))
    if not late.isEmpty():
        found = connected_components(links.unionByName(late))
    return (sets.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"))
            .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """One document of each component, the one with the smallest id; columns unchanged."""
    keep = link_components(docs, words).filter("doc_id = component_id").select("doc_id")
    return docs.join(keep, "doc_id", "left_semi").select(*docs.columns)
