"""Mixing sources to target weights with hash thresholds.

Every source gets a share of all words by its weight.  A target may exceed its
source by at most ``MAX_REPEATS`` times; what a capped source can't take is
shared among the others by weight until no target is above its cap.

A target of ``f`` times its source takes every document ``floor(f)`` times and
some documents once more: those whose hash lies below a threshold.  To find the
threshold, words are summed by source and hash bucket.  Running totals show in
which bucket the remaining budget ends, and only that bucket is split into finer
buckets and summed again.  Nothing is sorted, a document's fate depends on its
hash alone, and the sets for two budgets are nested.

Sizes are words of the whole text; null and empty texts have size 0 and are
taken like any other.  A null source is a source of its own, last in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.session import stored

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Most times that the mix may take a document.
MAX_REPEATS = 3
#: Buckets that one refinement step splits a hash range into, as a power of two.
STEP_BITS = 10
#: Refinement steps; together they resolve STEP_BITS * STEPS bits of the hash.
STEPS = 4
#: Most sources whose plan is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> F.Column:
    """Words of a text: runs of anything but space and tab to carriage return."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place() -> F.Column:
    """Where a document lies in the range of hashes."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - STEP_BITS * STEPS)


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and the hash that decides, computed once and stored.

    The rows go to the checkpoint folder, so the texts are read a single time.
    """
    return stored(docs.select("doc_id", "source", word_count().alias("size"), _place().alias("place")))


def targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source_size`` and its ``target`` in words.

    Capped shares are found without a loop: sources are ordered by size per
    weight, and those whose fair share of what the smaller ones leave exceeds
    their cap are the capped ones.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeats)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (sources.withColumn("weight", weight.cast("double"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("capped", F.col("weight") * F.col("level") > cap))
    # The share per weight of the sources below their caps: all after the last capped one.
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"), "level")))
    return (ranked.withColumn("fair", level.over(everything)["level"])
            .select("source", "source_size",
                    F.when(F.col("capped"), cap).otherwise(F.col("weight") * F.col("fair")).alias("target")))


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash ``threshold`` below which documents fill its ``budget`` of words.

    ``budgets`` has one row per source.  Each step sums words per source and
    bucket inside the range that is still open; partial sums are made before
    the shuffle, so a source with most of the rows costs no more than others.
    """
    state = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("low"))
    for step in range(STEPS):
        shift = STEP_BITS * (STEPS - 1 - step)
        open_range = state.withColumnRenamed("source", "_source")
        inside = rows.join(open_range, F.col("source").eqNullSafe(F.col("_source")))
        if step:
            inside = inside.filter(F.shiftright("place", shift + STEP_BITS)
                                   == F.shiftright("low", shift + STEP_BITS))
        buckets = (inside.groupBy("source", "low", "left", F.shiftright("place", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("bucket")
        # The boundary bucket is the first whose words no longer fit.
        found = (buckets.withColumn("upto", F.sum("words").over(running))
                 .filter(F.col("upto") > F.col("left"))
                 .groupBy("source").agg(F.min(F.struct("bucket", (F.col("left") - F.col("upto")
                                                                  + F.col("words")).alias("left"), "words")).alias("b"))
                 .select(F.col("source").alias("_source"), "b"))
        # In the last step the boundary is rounded, so that the mix ends as near its budget as it can.
        last = F.when(F.col("b.left") * 2 >= F.col("b.words"), 1).otherwise(0) if step == STEPS - 1 else F.lit(0)
        state = stored(state.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .select("source", F.coalesce("b.left", "left").alias("left"),
                         # without a boundary the whole range is taken
                         F.coalesce(F.shiftleft(F.col("b.bucket") + last, shift),
                                    F.col("low") + (1 << (shift + STEP_BITS))).alias("low")))
    return state.select("source", F.col("low").alias("threshold"))


def source_plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: size, target, how often all its documents are taken, and the threshold for once more."""
    goal = stored(targets(rows, weights, max_repeats))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    goal = goal.withColumn("whole", whole.cast("long"))
    cut = thresholds(rows, goal.select("source", (F.col("target") - F.col("whole") * F.col("source_size"))
                                       .alias("budget")))
    return stored(goal.join(cut.withColumnRenamed("source", "_cut"), F.col("source").eqNullSafe(F.col("_cut")))
                  .select(F.struct("source", "source_size", "target", "whole", "threshold").alias("_plan")))


def _repeats(max_repeats: int) -> F.Column:
    more = (_place() < F.col("_plan.threshold")).cast("long")
    return F.least(F.col("_plan.whole") + more, F.lit(max_repeats))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: its ``size``, its source's ``source_size`` and ``target``, and ``repeats``."""
    rows = sized(docs)
    return (rows.join(source_plan(rows, weights, max_repeats), F.col("source").eqNullSafe(F.col("_plan.source")))
            .select("doc_id", "source", "size", "_plan.source_size", "_plan.target",
                    _repeats(max_repeats).alias("repeats")))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns unchanged.

    Documents need only their source's row of the plan.  Up to ``BROADCAST_SOURCES``
    of them are sent to every task, so texts stay where they are; more are joined.
    """
    plan = source_plan(sized(docs), weights, max_repeats)
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    copies = F.explode(F.sequence(F.lit(1), _repeats(max_repeats).cast("int")))
    # The columns travel as one, so none of them can clash with those of the plan.
    rows = docs.select("doc_id", "source", F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("_row"))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_plan.source"))).filter(_repeats(max_repeats) > 0)
            .select("_row", copies).select("_row.*"))
