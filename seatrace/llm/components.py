"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces links by links to the smallest id in reach, so that every
component ends as a star around its smallest id.  The number of rounds grows
with the logarithm of the longest path.  Only link rows are shuffled, and the
driver sees nothing but a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.session import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest id around it."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    rows = links.filter("b > a") if larger_only else links
    moved = rows.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node in ``links`` (``a``, ``b``).

    Nodes without a link to another node are not in the result.
    """
    state = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, larger_only=True)
        state = stored(_to_smallest(larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                                    larger_only=False))
        now = tuple(state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        before = now
    return (state.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(state.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
