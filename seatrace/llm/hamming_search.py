"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Vectors become codes of their signs.  A code is cut into segments of
``SEGMENT_BITS`` bits, and every segment has an index of its own.  If two codes
differ in at most ``m * (r + 1) - 1`` bits, one of their ``m`` segments differs in at
most ``r`` bits.  A search therefore looks up all segment values at distance 0,
then 1, and so on, verifies what it finds on the whole codes, and stops once the
k-th best distance lies within what the searched radius covers.  The result is
exact, ties included (smaller ids first).

The index is dealt over shards of bounded size, and queries are searched in
blocks, each against every shard; the best of all shards are merged per query.

Null vectors have no code: they are neither searched nor found.  Positions that a
vector lacks count as zero.  Equal vectors are neighbours at distance 0.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.session import stored

SEGMENT_BITS = 16
#: Vectors in one shard of the index, and queries in one block.
SHARD_ROWS, BLOCK_ROWS = 8192, 2048


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code``: the signs of the vector's numbers, 16 to a segment."""
    signs = F.transform("embedding", lambda x: F.when(x > 0, F.lit("1")).otherwise("0"))
    return vectors.filter("embedding is not null").select("vec_id", F.array_join(signs, "").alias("code"))


def as_segments(codes: list[str], n_segments: int) -> np.ndarray:
    """Codes as rows of 16-bit segments."""
    width = n_segments * SEGMENT_BITS
    bits = np.frombuffer("".join(c.ljust(width, "0") for c in codes).encode(), np.uint8) - 48
    return np.packbits(bits.reshape(-1, SEGMENT_BITS), axis=1).view(">u2").astype(np.uint16).reshape(-1, n_segments)


class SegmentIndexes:
    """One index per segment over the codes of a shard, sorted by id."""

    def __init__(self, ids: np.ndarray, segments: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.segments = ids[order], segments[order]
        self.rows, self.begins = [], []
        for column in self.segments.T:
            rows = np.argsort(column, kind="stable")
            self.rows.append(rows)
            self.begins.append(np.searchsorted(column[rows], np.arange((1 << SEGMENT_BITS) + 1)))
        self.flips: list[np.ndarray] = []

    def _at_radius(self, radius: int) -> np.ndarray:
        while len(self.flips) <= radius:
            self.flips.append(np.array([sum(1 << b for b in bits) for bits in
                                        combinations(range(SEGMENT_BITS), len(self.flips))], np.int64))
        return self.flips[radius]

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest other codes."""
        m = len(query)
        seen = np.zeros(len(self.ids), bool)
        seen[np.searchsorted(self.ids, own_id):np.searchsorted(self.ids, own_id, "right")] = True
        best, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            found = []
            for value, rows, begins in zip(query.tolist(), self.rows, self.begins):
                values = self._at_radius(radius) ^ value
                first, count = begins[values], begins[values + 1] - begins[values]
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                found.append(rows[within + np.repeat(first, count)])
            fresh = np.zeros(len(self.ids), bool)
            fresh[np.concatenate(found)] = True
            new = np.flatnonzero(fresh & ~seen)
            seen[new] = True
            best = np.append(best, new)
            distance = np.append(distance, np.bitwise_count(self.segments[new] ^ query).sum(1))
            order = np.lexsort((best, distance))[:k]
            best, distance = best[order], distance[order]
            if len(best) == k and distance[-1] <= m * (radius + 1) - 1:
                break
        return self.ids[best], distance


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, distance``: the ``k`` nearest of all ``vectors`` for each query.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is no result.
    """
    codes, asked = stored(sign_codes(vectors)), stored(sign_codes(queries))
    n_rows, longest = codes.agg(F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(1))).first()
    n_segments = max(1, -(-max(longest, 1) // SEGMENT_BITS))
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_ROWS) or 1

    def spread(rows: DataFrame, own: int, other: int, own_first: bool) -> DataFrame:
        mine, every = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        rows = rows.select("vec_id", "code", mine.cast("int").alias("mine"), every.alias("every"))
        return rows.select("vec_id", "code", F.col("mine" if own_first else "every").alias("shard"),
                           F.col("every" if own_first else "mine").alias("block"))

    def search(index: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if index.num_rows and wanted.num_rows:
            found = SegmentIndexes(index["vec_id"].to_numpy(), as_segments(index["code"].to_pylist(), n_segments))
            segments = as_segments(wanted["code"].to_pylist(), n_segments)
            for own_id, query in zip(wanted["vec_id"].to_pylist(), segments):
                ids, distance = found.search(own_id, query, k)
                rows.append((np.full(len(ids), own_id), ids, distance))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "distance"])

    found = (spread(codes, shards, blocks, True).groupBy("shard", "block")
             .cogroup(spread(asked, blocks, shards, False).groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, distance long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
