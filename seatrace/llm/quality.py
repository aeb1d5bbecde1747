"""Quality rules kept as a ledger: one bitmask and the measurements of every text.

All rules are evaluated once.  A text's ledger row holds what was measured and
one bit per failed rule.  A policy is a named, versioned set of rules; applying
one is a bitwise test on the stored mask, and so is asking what a policy would
keep without one of its rules.  Changing a policy never reads the texts again.

Null texts count as empty: all measurements are zero, and the ``few_words`` rule fails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb

#: Rules in bit order, as SQL over the measurements; true means that a text fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "stuttering": "100 * n_stutter_words > 30 * n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "overlong_words": "word_chars > 40 * n_words",
}
#: Versioned policies: the rules that each one applies.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "2": ("few_words", "repeated_passages", "symbols", "stuttering", "repeated_lines", "overlong_words"),
}
CURRENT_POLICY = "2"
#: Words in the windows whose repetition is measured.
WINDOW = 8

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_stutter_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their text, and which are not the first."""
    key = tb.mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:]] = same
    twice = again.copy()
    twice[order[:-1]] |= same
    return twice, again


def measure(column) -> dict[str, np.ndarray]:
    """Measurements of each text of an Arrow column."""
    data, offsets = tb.as_bytes(column)
    starts, ends, word_offsets = tb.words(data, offsets)
    owner = tb.owners(word_offsets)
    hashes = tb.segment_hashes(data, starts, ends)
    out = {"n_words": np.diff(word_offsets)}
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    out["word_chars"] = tb.per_text(total[ends] - total[starts], word_offsets)
    out["n_symbols"] = tb.per_text(_SYMBOL[data], offsets)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    of_line = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[of_line], line_ends[of_line]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    _, again = _repeated(line_owner, tb.segment_hashes(data, line_starts, line_ends))
    n = len(offsets) - 1
    out["n_lines"] = np.bincount(line_owner, minlength=n)
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=n)

    windows = tb.window_hashes(hashes, WINDOW)
    own = owner[:len(windows)]
    inside = np.flatnonzero(own == owner[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    twice, _ = _repeated(own[inside], windows[inside])
    edge = np.zeros(len(hashes) + 1, np.int64)
    edge[inside[twice]] += 1
    edge[inside[twice] + WINDOW] -= 1
    out["n_repeat_words"] = tb.per_text(np.cumsum(edge)[:-1] > 0, word_offsets)
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    out["n_stutter_words"] = tb.per_text(stutter, word_offsets)
    return out


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed_rules`` (a bitmask)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tb.steps(batch, "text"):
                found = measure(piece.column(1))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), *(pa.array(found[m].astype(np.int64)) for m in MEASUREMENTS)],
                    ["doc_id", *MEASUREMENTS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASUREMENTS)
    mask = " | ".join(f"(if({rule}, {1 << bit}L, 0L))" for bit, rule in enumerate(RULES.values()))
    return (docs.select("doc_id", "text").mapInArrow(run, schema)
            .withColumn("failed_rules", F.expr(mask)))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str = CURRENT_POLICY, mask: str = "failed_rules") -> F.Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col(mask).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that only this rule drops.

    The ledger is first counted per distinct mask, so what follows handles at
    most one row per combination of rules.
    """
    whole = policy_mask(policy)
    masks = (rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(whole)).alias("mask"))
             .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return (masks.select("mask", "n", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.expr("mask & r.bit") != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.expr("mask = r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule")))
