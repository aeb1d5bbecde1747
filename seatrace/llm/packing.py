"""Packing tokenised documents into training sequences by vector bin packing.

A sequence is limited in three ways at once: tokens, segments (pieces of
documents) and loss-bearing tokens.  An item's demand and a sequence's free room
are vectors over these limits, scaled to 1.  The next item put into a sequence
is the one that fits and whose demand has the largest dot product with the free
room.  When nothing fits whole, a piece is cut off the largest item to fill the
gap, so only the last sequence of a task and those full of tiny segments stay
short; the last one is cut at powers of two, which need no padding either.

Every task tokenises and packs its own rows, so no text is shuffled.  Null and
empty texts are one end token.  Rows that repeat an id are packed one by one.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb

MAX_TOKENS = 2048
MAX_SEGMENTS = 256
MAX_LOSS_TOKENS = 2048
#: Id that ends every document.
END_ID = 1
#: Tokens that a task gathers before it packs them; bounds its memory.
WINDOW_TOKENS = 4 << 20

#: Split pattern of the tokenizer's word pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of whole texts; each distinct word is tokenised once per task.

    The tokenizer never joins a word with the white space after it.  A text is
    therefore cut before each run of ASCII white space, and only the distinct
    pieces are tokenised.  Texts with other white space, or with the tokenizer's special
    tokens written out, are one piece.
    """

    def __init__(self, folder: str):
        import tiktoken
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            self.special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        ranks = {token: rank for token, rank in ranks.items() if rank not in self.special.values()}
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.newline = self.coder.encode_ordinary("\n")[0]
        self.keys = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``END_ID`` at its end, and the offsets between texts."""
        data, offsets = tb.as_bytes(column)
        starts, ends, plain = _pieces(data, offsets, [token.encode() for token in self.special])
        hashes = tb.segment_hashes(data, starts, ends)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, starts[first], ends[first], plain[first], keys)
        unit = self.rows[np.searchsorted(self.keys, keys)][which]
        lengths = self.offsets[unit + 1] - self.offsets[unit]
        reached = np.append(0, np.cumsum(lengths))
        n_ids = np.diff(reached[np.searchsorted(starts, offsets)])
        out_offsets = np.append(0, np.cumsum(n_ids + 1))
        shift = np.repeat(np.arange(len(n_ids)), np.diff(np.searchsorted(starts, offsets)))
        source = np.arange(reached[-1]) + np.repeat(self.offsets[unit] - reached[:-1], lengths)
        ids = np.full(out_offsets[-1], END_ID, np.uint16)
        ids[np.arange(reached[-1]) + np.repeat(shift, lengths)] = self.ids[source]
        return ids, out_offsets

    def _learn(self, data, starts, ends, plain, new) -> None:
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, new), len(self.keys) - 1)
            unseen = self.keys[at] != new
            new, starts, ends, plain = new[unseen], starts[unseen], ends[unseen], plain[unseen]
        if not len(new):
            return
        # Plain pieces are tokenised in one go, with line ends between them.
        sizes = ends[plain] - starts[plain]
        place = np.cumsum(sizes + 1) - sizes - 1
        joined = np.full(int((sizes + 1).sum()), 10, np.uint8)
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        joined[within + np.repeat(place, sizes)] = data[within + np.repeat(starts[plain], sizes)]
        ids = self.coder.encode_to_numpy(joined[:-1].tobytes().decode(), disallowed_special=()).astype(np.uint16)
        breaks = np.flatnonzero(ids == self.newline)
        parts, lengths = [np.delete(ids, breaks)], [np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1]
        if not plain.any():
            lengths = []
        for s, e in zip(starts[~plain], ends[~plain]):
            parts.append(np.asarray(self.coder.encode(data[s:e].tobytes().decode(), allowed_special="all"), np.uint16))
            lengths.append([len(parts[-1])])
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        rows = np.empty(len(new), np.int64)
        rows[order] = np.arange(len(new)) + len(self.offsets) - 1
        self.ids = np.concatenate([self.ids, *parts])
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(np.concatenate(lengths)))
        keys, rows = np.concatenate([self.keys, new]), np.concatenate([self.rows, rows])
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], rows[order]


def _pieces(data: np.ndarray, offsets: np.ndarray, special: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces that the tokenizer handles independently.

    The third array tells which pieces stay independent next to a line end:
    words with at most one space before them.
    """
    space = tb.SPACE[data]
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    # A single line end (or tab) between words stands alone, and so does the word after it.
    opens[1:] |= opens[:-1] & ~space[1:] & (data[:-1] != 32)
    alone = np.zeros(len(offsets) - 1, bool)
    odd = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    if len(odd):
        tail = np.append(data, np.zeros(2, np.uint8))
        code = (data[odd].astype(np.int64) << 16) | (tail[odd + 1].astype(np.int64) << 8) | tail[odd + 2]
        # U+0085 and U+00A0; U+1680; U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F; U+3000
        blank = np.isin(code >> 8, (0xC285, 0xC2A0)) | np.isin(
            code, [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
        for text in np.unique(np.searchsorted(offsets, odd[blank], "right") - 1):
            opens[offsets[text]:offsets[text + 1]] = False
            alone[text] = True
    whole = data.tobytes() if special else b""
    for token in special:
        at = whole.find(token)
        while at >= 0:
            text = np.searchsorted(offsets, at, "right") - 1
            opens[offsets[text]:offsets[text + 1]] = False
            alone[text] = True
            at = whole.find(token, offsets[text + 1])
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    long_space = space[starts] & (ends - starts > 1)
    long_space &= space[np.minimum(starts + 1, len(data) - 1)] | (data[starts] != 32)
    return starts, ends, ~(long_space | (data[starts] == 10) | alone[np.searchsorted(offsets, starts, "right") - 1])


def pack(lengths: np.ndarray, prompts: np.ndarray | None = None, max_tokens: int = MAX_TOKENS,
         max_segments: int = MAX_SEGMENTS, max_loss: int = MAX_LOSS_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(item, start, length, sequence, offset)`` that hold every token once.

    ``prompts`` counts the leading tokens of each item that bear no loss; the
    first token of a piece never bears any.
    """
    prompts = np.zeros(len(lengths), np.int64) if prompts is None else prompts
    pieces, sequence = [], 0
    rest: dict[int, int] = {}

    def loss(item: int, start: int, length: int) -> int:
        return max(0, start + length - max(start + 1, int(prompts[item])))

    for item, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= max_tokens and loss(item, start, max_tokens) <= max_loss:
            pieces.append((item, start, max_tokens, sequence, 0))
            start, sequence = start + max_tokens, sequence + 1
        if start < length:
            rest[item] = start
    # Items of equal demand are interchangeable: one queue per demand.
    queues: dict[tuple[int, int], list[int]] = {}
    for item, start in rest.items():
        queues.setdefault((int(lengths[item]) - start, loss(item, start, int(lengths[item]) - start)), []).append(item)
    demand = np.array(sorted(queues), np.int64).reshape(-1, 2)
    waiting = [queues[tuple(d)] for d in demand.tolist()]
    count = np.array([len(q) for q in waiting])
    share = np.column_stack([demand / (max_tokens, max_loss), np.full(len(demand), 1 / max_segments)])
    offset = segments = lost = 0
    begun = len(pieces)

    def put(item: int, length: int) -> None:
        nonlocal offset, segments, lost
        start = rest[item]
        pieces.append((item, start, length, sequence, offset))
        lost += loss(item, start, length)
        offset, segments, rest[item] = offset + length, segments + 1, start + length

    left = int(count.sum())
    held: int | None = None  # an item of which a piece was cut; its rest opens the next sequence
    while left or held is not None:
        if held is not None:
            room = min(max_tokens, max_loss) - offset
            size = min(int(lengths[held]) - rest[held], max(room, 1))
            put(held, size)
            if rest[held] == lengths[held]:
                held = None
        while left and offset < max_tokens and segments < max_segments and lost < max_loss:
            fits = (count > 0) & (demand[:, 0] <= max_tokens - offset) & (demand[:, 1] <= max_loss - lost)
            room = ((max_tokens - offset) / max_tokens, (max_loss - lost) / max_loss, 1 - segments / max_segments)
            value = np.where(fits, share @ room, -1.0)
            best = int(np.argmax(value))
            if value[best] < 0:
                break
            put(waiting[best].pop(), int(demand[best, 0]))
            count[best] -= 1
            left -= 1
        gap = min(max_tokens - offset, max_loss - lost)
        if held is None and left and gap > 0 and segments < max_segments:
            best = int(np.flatnonzero(count)[-1])
            held = waiting[best].pop()
            count[best] -= 1
            left -= 1
            put(held, min(gap, int(lengths[held]) - rest[held]))
            if rest[held] == lengths[held]:
                held = None
        if left or held is not None or offset == max_tokens:
            sequence, offset, segments, lost, begun = sequence + 1, 0, 0, 0, len(pieces)
    if offset:
        pieces[begun:] = _at_powers_of_two(pieces[begun:], offset)
    return pieces


def _at_powers_of_two(pieces: list[tuple[int, int, int, int, int]], total: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the pieces of one short sequence over sequences whose lengths are powers of two."""
    out, sequence = [], pieces[0][3]
    room = 1 << (total.bit_length() - 1)
    offset = 0
    for item, start, length, _, _ in pieces:
        while length:
            size = min(length, room - offset)
            out.append((item, start, size, sequence, offset))
            start, length, offset, total = start + size, length - size, offset + size, total - size
            if offset == room and total:
                room, offset, sequence = 1 << (total.bit_length() - 1), 0, sequence + 1
    return out


SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = MAX_TOKENS,
                   max_segments: int = MAX_SEGMENTS, max_loss: int = MAX_LOSS_TOKENS,
                   with_ids: bool = False, prompt_tokens: str | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``with_ids`` adds the token ids themselves as ``ids``; otherwise a checksum
    of them (CRC-32 over little-endian 32-bit ids) stands for the piece.  The
    tokenizer's folder defaults to the ``TOKENIZER_DIR`` environment variable.
    For instruction data, ``prompt_tokens`` names a column that counts the leading tokens
    of each document that bear no loss (null: none).
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir)
        sequences = TaskContext.get().partitionId() << 32
        window: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequences, size
            names = pa.concat_arrays([w[0] for w in window])
            ids = np.concatenate([w[1] for w in window])
            lengths = np.concatenate([np.diff(w[2]) for w in window])
            first = np.cumsum(lengths) - lengths
            cells = np.array(pack(lengths, np.concatenate([w[3] for w in window]), max_tokens, max_segments, max_loss), np.int64).reshape(-1, 5).T
            item, start, length, sequence, offset = cells
            begin = first[item] + start
            parts = [ids[b:b + n].astype("<u4") for b, n in zip(begin, length)]
            columns = {"doc_id": names.take(pa.array(item)), "start": start, "length": length,
                       "ids_crc32": [zlib.crc32(p.tobytes()) for p in parts],
                       "doc_tokens": lengths[item], "sequence_id": sequence + sequences, "offset": offset}
            if with_ids:
                columns["ids"] = pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
            sequences += int(sequence[-1]) + 1 if len(sequence) else 0
            window.clear()
            size = 0
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for piece in tb.steps(batch, "text"):
                ids, offsets = encoder.encode(piece.column(1))
                window.append((piece.column(0), ids, offsets, piece.column(2).to_numpy()))
                size += len(ids)
                if size >= WINDOW_TOKENS:
                    yield flush()
        if window:
            yield flush()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {SCHEMA}" + (", ids array<int>" if with_ids else "")
    prompts = F.coalesce(F.col(prompt_tokens), F.lit(0)) if prompt_tokens else F.lit(0)
    return docs.select("doc_id", "text", prompts.cast("long").alias("prompts")).mapInArrow(run, schema)
