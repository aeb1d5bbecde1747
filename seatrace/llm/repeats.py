"""Long repeated passages, found with run-length indexes of a repetitive corpus.

Every byte that lies in a string of ``LENGTH`` bytes that also starts somewhere
else in the corpus is a repeat.  Strings never cross texts.

1.  Each string is assigned to an anchor, the smallest hashed n-gram inside it.
    Equal strings have equal anchors.  Neighbouring strings with the same anchor
    form a segment.  Anchors that occur once are dropped after one count, so
    only the repetitive part of the corpus goes on.
2.  Segments meet by anchor.  Over the distinct ones a task builds the
    Burrows-Wheeler transform, and keeps its runs: their symbols, and at both
    ends of each run the text position and the match with the neighbouring run.
3.  Matching statistics are streamed from these samples: between two sampled
    positions, the match of a text position is one shorter than the one before.
    Strings whose match reaches ``LENGTH`` are repeats.

An anchor with very many segments, such as one in a passage that a large share
of all texts has, is split by what surrounds it, so no group holds them all.

Null texts count as empty.  Texts shorter than ``LENGTH`` have no repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb
from seatrace.llm.jaccard_join import with_group_heads
from seatrace.session import stored

#: Bytes in a string that counts as a repeat.
LENGTH = 200
#: Bytes in an anchor, as a power of two.
ANCHOR_BITS = 5
#: Segments of one anchor above which it is split, and strings in each part.
COMMON, PART = 5_000, 8
#: Bytes of distinct segments that one index covers; whole groups only.
INDEX_BYTES = 1 << 20


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start, anchor position and anchor hash of each run of strings."""
    size = 1 << ANCHOR_BITS
    width = LENGTH - size + 1
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    grams, power = tb.CODE[data], np.array([tb.BASE])
    for k in range(ANCHOR_BITS):
        grams = grams[:-(1 << k)] * power + grams[1 << k:]
        power = power * power
    grams = tb.mix(grams)
    order = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    # Smallest value in each window: the later part of one block and the earlier part of the next.
    padded = np.full(-(-len(order) // width) * width, ~np.uint64(0))
    padded[:len(order)] = order
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(offsets)
    inside = np.arange(n) + LENGTH <= np.repeat(offsets[1:], lengths)[:n]
    cut = np.ones(n, bool)
    cut[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    opening = offsets[:-1][(lengths > 0) & (offsets[:-1] < n)]
    cut[opening] = True
    first = np.flatnonzero(cut)
    last = np.append(first[1:], n) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return first, last, anchor[first], grams[anchor[first]]


@dataclass(frozen=True)
class RunLengthIndex:
    """Runs of the Burrows-Wheeler transform of a text, with samples at both ends of each run.

    ``symbols`` and ``lengths`` give the transform itself.  ``heads`` are the text
    positions at run starts, with the length of their match with the suffix before
    them; ``tails`` are those at run ends, with the match with the suffix after.
    Both are sorted by text position.  Matches far shorter than ``LENGTH`` count as 0.
    """

    size: int
    symbols: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    head_match: np.ndarray
    tails: np.ndarray
    tail_match: np.ndarray

    @classmethod
    def build(cls, segments: list[bytes]) -> RunLengthIndex:
        """Index the concatenated segments, each closed by an end of its own."""
        pad = 7
        lengths = np.array([len(s) for s in segments])
        begin = np.cumsum(lengths + pad) - lengths - pad
        text = np.frombuffer((b"\0" * pad).join(segments) + b"\0" * pad, np.uint8).astype(np.uint64) + np.uint64(1)
        n = len(text)
        close = np.repeat(begin + lengths, lengths + pad)
        at = np.arange(n)
        text[at >= close] = 0
        key = np.zeros(n, np.uint64)
        for k in range(pad):
            key[:n - k] |= text[k:] << np.uint64(9 * (pad - 1 - k))
        # A rank is the place of the first suffix with the same beginning.  Each round
        # doubles the length that is compared, and sorts only suffixes that still tie.
        rank, open_places = np.empty(n, np.int64), at
        levels, step = [], pad
        group = np.zeros(n, np.int64)
        while True:
            order = np.argsort(key)
            places, ordered = open_places[order], key[order]
            first = np.append(True, ordered[1:] != ordered[:-1])
            within = np.arange(len(order))
            opening = np.maximum.accumulate(np.where(first, within, 0))
            begins = np.append(True, group[order][1:] != group[order][:-1])
            base = np.maximum.accumulate(np.where(begins, within, 0))
            rank[places] = group[order] + opening - base
            levels.append((step, rank.astype(np.int32)))
            ties = ~first
            ties[:-1] |= ~first[1:]
            open_places = places[ties]
            open_places = open_places[open_places < close[open_places]]
            if step > lengths.max() or not len(open_places):
                break
            group = rank[open_places]
            after = rank[np.minimum(open_places + step, close[open_places])]
            key = (group.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)
            step *= 2
        # Equal suffixes keep the order of their segments; closing symbols come first and are left out.
        order = np.argsort((rank.astype(np.uint64) << np.uint64(32)) | at.astype(np.uint64))
        order = order[at[order] < close[order]]
        before = np.where(np.isin(order, begin), 0, text[order - 1])
        edge = np.ones(len(order) + 1, bool)
        edge[1:-1] = (before[1:] != before[:-1]) | (before[1:] == 0)
        first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])

        def match(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            most = np.minimum(close[x] - x, close[y] - y)
            found = np.zeros(len(x), np.int64)
            for size, ranks in reversed(levels):
                a, b = np.minimum(x + found, close[x]), np.minimum(y + found, close[y])
                found += size * (ranks[a] == ranks[b])
            for _ in range(pad - 1):
                a, b = np.minimum(x + found, close[x]), np.minimum(y + found, close[y])
                found += (text[a] == text[b]) & (found < most)
            return np.minimum(found, most)

        def sampled(rows: np.ndarray, neighbour: int) -> tuple[np.ndarray, np.ndarray]:
            other = rows + neighbour
            real = np.flatnonzero((other >= 0) & (other < len(order)))
            # Most neighbours differ early; only those alike for long are compared to the end.
            _, ranks = max((level for level in levels if level[0] <= LENGTH), key=lambda level: level[0])
            real = real[ranks[order[rows[real]]] == ranks[order[other[real]]]]
            value = np.zeros(len(rows), np.int64)
            value[real] = match(order[rows[real]], order[other[real]])
            by_place = np.argsort(order[rows])
            return order[rows][by_place], value[by_place]

        return cls(n, before[first], last - first + 1, *sampled(first, -1), *sampled(last, 1))

    def matches(self) -> np.ndarray:
        """For each text position, the longest string from there that also starts elsewhere."""
        at = np.arange(self.size)
        longest = np.zeros(self.size, np.int64)
        for places, match in ((self.heads, self.head_match), (self.tails, self.tail_match)):
            sample = np.searchsorted(places, at, "right") - 1
            value = match[sample] - (at - places[sample])
            longest = np.maximum(longest, np.where(sample >= 0, value, 0))
        return longest


def repeated_starts(segments: list[bytes]) -> list[np.ndarray]:
    """For each distinct segment, which of its strings start elsewhere too."""
    longest = RunLengthIndex.build(segments).matches()
    out, begin = [], 0
    for segment in segments:
        out.append(longest[begin:begin + len(segment) - LENGTH + 1] >= LENGTH)
        begin += len(segment) + 7
    return out


def _anchors(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                data, offsets = tb.as_bytes(piece.column(1))
                first, _, _, anchor = anchored_runs(data, offsets)
                ids = piece.column(0).to_numpy(zero_copy_only=False)[np.searchsorted(offsets, first, "right") - 1]
                zero = pa.array(np.zeros(len(first), np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(ids), zero, zero],
                                                 ["gram", "id", "size", "position"])

    return texts.mapInArrow(run, "gram long, id long, size int, position int")


def _segments(texts: DataFrame) -> DataFrame:
    """Segments of the shared anchors; a task sends the bytes of equal segments once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            batch = batch.filter(batch.column(batch.num_columns - 2).is_valid())
            for piece in tb.steps(batch, "text"):
                data, offsets = tb.as_bytes(piece.column(1))
                shared, common = (np.unique(piece.column(piece.num_columns - back).flatten().to_numpy(
                    zero_copy_only=False)).astype(np.int64).view(np.uint64) for back in (2, 1))
                first, last, place, anchor = anchored_runs(data, offsets)
                keep = np.isin(anchor, shared)
                first, last, place, anchor = first[keep], last[keep], place[keep], anchor[keep]
                split = np.isin(anchor, common)
                if split.any():
                    first, last, anchor = _split(data, first, last, place, anchor, split)
                order = np.argsort(first)
                first, last, anchor = first[order], last[order], anchor[order]
                owner = np.searchsorted(offsets, first, "right") - 1
                hashes = _overlapping_hashes(data, first, last + LENGTH)
                texts_out = []
                for a, b, h in zip(first, last + LENGTH, hashes.tolist()):
                    texts_out.append(None if h in sent else data[a:b].tobytes())
                    sent.add(h)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(hashes.view(np.int64)),
                     pa.array(texts_out, pa.binary()), piece.column(0).take(pa.array(owner)),
                     pa.array((first - offsets[owner]).astype(np.int64))],
                    ["anchor", "hash", "bytes", "id", "start"])

    return texts.mapInArrow(run, "anchor long, hash long, bytes binary, id long, start long")


def _overlapping_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    source = np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)
    return tb.segment_hashes(data[source], first, first + lengths)


def _split(data, first, last, place, anchor, split):
    """Cut the runs of common anchors into parts that share nearly all their bytes."""
    rest = ~split
    starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[split], last[split])])
    counts = (last - first + 1)[split]
    at, own = np.repeat(place[split], counts), np.repeat(anchor[split], counts)
    part = (at - starts) // PART
    opens = np.append(True, (part[1:] != part[:-1]) | (at[1:] != at[:-1]))
    a = np.flatnonzero(opens)
    b = np.append(a[1:], len(starts)) - 1
    core = at[a] - PART * part[a]
    keys = tb.mix(_overlapping_hashes(data, core, core + LENGTH - PART + 1) + own[a]
                  + part[a].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (np.append(first[rest], starts[a]), np.append(last[rest], starts[b]), np.append(anchor[rest], keys))


def _index_groups(rows: DataFrame) -> DataFrame:
    """Repeated spans ``id, begin, end`` of each segment, from indexes over whole anchor groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def spans(table: pa.Table) -> pa.RecordBatch:
            hashes = table["hash"].to_numpy()
            anchors = table["anchor"].to_numpy()
            sent = np.flatnonzero(table["bytes"].is_valid().to_numpy())
            key = tb.mix(hashes.view(np.uint64) + tb.mix(anchors.view(np.uint64)))
            found, first = np.unique(key[sent], return_index=True)
            texts = table["bytes"].take(pa.array(sent[first])).to_pylist()
            which = np.searchsorted(found, key)
            copies = np.bincount(which, minlength=len(found))
            starts = repeated_starts(texts)
            edges = [np.flatnonzero(np.diff(np.concatenate([[0], s | (c > 1), [0]])))
                     for s, c in zip(starts, copies)]
            n_edges = np.array([len(e) // 2 for e in edges])
            flat = np.concatenate([*edges, np.zeros(0, np.int64)]).astype(np.int64).reshape(-1, 2)
            at = np.cumsum(n_edges) - n_edges
            count = n_edges[which]
            row = np.repeat(np.arange(len(which)), count)
            span = flat[np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(at[which], count)]
            start = table["start"].to_numpy()[row]
            return pa.RecordBatch.from_arrays(
                [pa.array(table["id"].to_numpy()[row]), pa.array(start + span[:, 0]),
                 pa.array(start + span[:, 1] - 1 + LENGTH)], ["id", "begin", "end"])

        for batch in batches:
            held.append(batch)
            if sum(b.column(2).nbytes for b in held) < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield from (spans(t) for t in _portions(table.slice(0, whole)))
                held = table.slice(whole).combine_chunks().to_batches()
        if held and sum(b.num_rows for b in held):
            yield from (spans(t) for t in _portions(pa.Table.from_batches(held)))

    return (rows.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "id long, begin long, end long"))


def _portions(table: pa.Table) -> Iterator[pa.Table]:
    """Cut a sorted table between anchors into portions of about INDEX_BYTES."""
    sizes = np.cumsum(np.nan_to_num(pc.binary_length(table["bytes"]).to_numpy()))
    anchors = table["anchor"].to_numpy()
    groups = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors))
    begin = 0
    while begin < len(anchors):
        reach = np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + INDEX_BYTES)
        end = int(groups[max(np.searchsorted(groups, reach, "right") - 1, np.searchsorted(groups, begin) + 1)])
        yield table.slice(begin, end - begin)
        begin = end


def with_repeats(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``doc_id, text`` and ``spans``: repeated byte ranges of each text, which may overlap (null: none).

    ``keep`` names columns to carry along, as fields of a struct ``rest``.  Both joins
    below read the same rows of the same exchange, so the texts are shuffled once.
    """
    texts = docs.select("doc_id", "text", *([F.struct(*keep).alias("rest")] if keep else []))
    shared = stored(with_group_heads(_anchors(docs.select("doc_id", "text"))).select("gram", "id"))
    common = shared.groupBy("gram").count().filter(F.col("count") > COMMON).select("gram", F.col("gram").alias("common"))
    per_text = (shared.distinct().join(common, "gram", "left").groupBy(F.col("id").alias("_id"))
                .agg(F.collect_list("gram").alias("shared"), F.collect_list("common").alias("common")))
    wanted = texts.join(per_text, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    spans = (_index_groups(_segments(wanted)).groupBy(F.col("id").alias("_id"))
             .agg(F.collect_list(F.struct("begin", "end")).alias("spans")))
    return texts.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")


def merged(spans) -> np.ndarray:
    """Maximal ranges covered by a list of ranges."""
    if not spans:
        return np.zeros((0, 2), np.int64)
    rows = np.array([(s["begin"], s["end"]) for s in spans], np.int64)
    rows = rows[np.argsort(rows[:, 0])]
    reach = np.maximum.accumulate(rows[:, 1])
    first = np.flatnonzero(np.append(True, rows[1:, 0] > reach[:-1]))
    return np.column_stack([rows[first, 0], reach[np.append(first[1:], len(rows)) - 1]])


def without(text: bytes, spans: np.ndarray) -> bytes:
    """The bytes outside the given ranges."""
    cuts = [0, *spans.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are repeats in how many ranges, and a checksum of the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, spans = (text or "").encode(), merged(spans)
                rows.append((len(text), int((spans[:, 1] - spans[:, 0]).sum()), len(spans),
                             hashlib.sha256(without(text, spans)).hexdigest()))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_repeats(docs).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeats cut out of ``text``; other columns stay, and so do all rows.

    A character of which only a part is in a repeat is kept whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if spans:
                    raw = text.encode()
                    tail = np.append((np.frombuffer(raw, np.uint8) & 0xC0) == 0x80, False)
                    spans = merged(spans)
                    for row in spans:
                        while row[0] < row[1] and tail[row[0]]:
                            row[0] += 1
                        while row[0] < row[1] and tail[row[1]]:
                            row[1] -= 1
                    text = without(raw, spans).decode()
                texts.append(text)
            columns = [batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:-1]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    rows = with_repeats(docs, others)
    cut = rows.mapInArrow(run, rows.drop("spans").schema)
    return cut.select(*[F.col(f"rest.`{c}`").alias(c) if c in others else c for c in docs.columns])
