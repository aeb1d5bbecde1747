"""Toxicity scores from character n-grams with naive Bayes scaled weights.

Texts are lower-cased (A-Z) and cut into overlapping byte n-grams, word gaps
included, so that word beginnings are features of their own.  A feature's value
is its rate per word of the text.  Each feature is scaled by its naive Bayes
log-count ratio between toxic and clean texts, and a logistic regression is
fitted on the scaled features.  The model is one weight per hashed n-gram, and
scoring a text is one table lookup per n-gram.

The fit reads at most ``SAMPLE_ROWS`` labelled texts, drawn by a hash of the id;
scoring reads every whole text.

Null texts count as empty.  An empty text gets the score of the intercept alone.
Labels that are null are left out; an id labelled more than once is toxic if any
of its labels says so.  Without labelled texts every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrace.llm import textbytes as tb
from seatrace.session import stored

#: Most labelled texts that a fit reads.
SAMPLE_ROWS = 16_000
#: Lengths in bytes of the n-grams.
GRAMS = (4, 6, 8)
#: Hashed n-gram table size as a power of two.
TABLE_BITS = 20
#: N-grams that get a weight of their own: those that tell the classes apart best.
FEATURES = 768
#: Tasks that share the texts of a fit, and text that a task handles at once.
FIT_TASKS, STEP_BYTES = 8, 1 << 20
#: Penalty on the squared weights of the scaled n-grams.
RIDGE = 1.0


def gram_slots(data: np.ndarray, size: int) -> np.ndarray:
    """Table slot of the n-gram that starts at each byte (the last ones are cut off)."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    key = np.zeros(n, np.uint64)
    for k in range(size):
        key = (key << np.uint64(8)) | data[k:n + k]
    key *= np.uint64(0x9E3779B97F4A7C15)
    key ^= np.uint64(size * 0x5851F42D4C957F2D & (2**64 - 1))
    key *= np.uint64(0xD6E8FEB86659FD93)
    return (key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _framed(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with every gap a space, a space around each text, and word counts."""
    data, offsets = tb.as_bytes(column)
    _, _, word_offsets = tb.words(data, offsets)
    framed_offsets = offsets + np.arange(len(offsets))
    framed = np.full(len(data) + len(offsets), 32, np.uint8)
    clean = tb.lower(data)
    clean[(clean >= 9) & (clean <= 13)] = 32
    framed[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = clean
    return framed, framed_offsets, np.maximum(np.diff(word_offsets), 1)


def _grams(data: np.ndarray, offsets: np.ndarray):
    """For each n-gram length: slots per start byte, and which starts stay in their text."""
    last = np.repeat(offsets[1:], np.diff(offsets)) + 1
    for size in GRAMS:
        slots = gram_slots(data, size)
        inside = np.arange(size, len(slots) + size) <= last[:len(slots)]
        yield slots, inside


def score_texts(column, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Probability of the toxic class for each text of an Arrow column."""
    data, offsets, n_words = _framed(column)
    total = np.zeros(len(data) + 1)
    for slots, inside in _grams(data[:-1], offsets):
        total[1:len(slots) + 1] += weights[slots] * inside
    total = np.cumsum(total)
    margin = (total[offsets[1:]] - total[offsets[:-1]]) / n_words + intercept
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))


def _by_text(texts, column_of: np.ndarray, features: int) -> np.ndarray:
    """Rate per word of each chosen n-gram in each text; ``column_of`` gives the column of a slot, or -1."""
    data, offsets, n_words = _framed(texts)
    owner, n = tb.owners(offsets), len(n_words)
    cells = np.zeros(n * features)
    for slots, inside in _grams(data[:-1], offsets):
        column = column_of[slots]
        hit = inside & (column >= 0)
        cells += np.bincount(owner[:len(slots)][hit] * features + column[hit], minlength=len(cells))
    return (cells.reshape(n, features) / n_words[:, None]).astype(np.float32)


def slot_rates(texts, toxic: np.ndarray) -> np.ndarray:
    """Per table slot the summed rates of clean and of toxic texts, and the summed squares of all."""
    out = np.zeros((3, 1 << TABLE_BITS))
    data, offsets, n_words = _framed(texts)
    owner = tb.owners(offsets)
    for slots, inside in _grams(data[:-1], offsets):
        own, slots = owner[:len(slots)][inside], slots[inside]
        rate = 1.0 / n_words[own]
        for c in (0, 1):
            out[c] += np.bincount(slots, rate * (toxic[own] == c), out.shape[1])
        out[2] += np.bincount(slots, rate ** 2, out.shape[1])
    return out


def fit_weights(blocks: Sequence[np.ndarray], toxic: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the rates in ``blocks`` (texts by n-grams) and the intercept.

    Each rate is scaled by the log-count ratio of its n-gram, so the penalty weighs least
    on the n-grams that naive Bayes trusts most.
    """
    scaled = np.ones((len(toxic), len(ratio) + 1), np.float32)  # the last column is the intercept's
    begin = 0
    for block in blocks:
        np.multiply(block, ratio.astype(np.float32), out=scaled[begin:begin + len(block), :-1])
        begin += len(block)
    size = float(np.sqrt(np.mean([np.mean(column ** 2) for column in scaled[:, :-1].T]))) or 1.0
    scaled[:, :-1] /= size
    beta, intercept = _logistic(scaled, toxic, RIDGE)
    return beta * ratio / size, intercept


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float, rounds: int = 25):
    """Ridge-penalised logistic regression by Newton steps; the last column of ``x`` is all ones."""
    beta = np.zeros(x.shape[1])
    penalty = np.full(len(beta), float(ridge))
    penalty[-1] = 1e-6

    def loss(at: np.ndarray) -> float:
        margin = x @ at
        return float(np.sum(np.logaddexp(0, margin) - y * margin) + (penalty * at ** 2).sum() / 2)

    best = loss(beta)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        weight = np.maximum(p * (1 - p), 1e-6).astype(np.float32)
        bend = np.diag(penalty)
        for rows in range(0, len(x), 1000):  # a block at a time, to hold no second table
            part = slice(rows, rows + 1000)
            bend += (x[part] * weight[part, None]).T @ x[part]
        step = np.linalg.solve(bend,
                               x.T @ (y - p) - penalty * beta)
        size = 1.0
        while (now := loss(beta + size * step)) > best and size > 1e-4:
            size /= 2
        if best - now < 1e-6 * (1 + best):
            break
        beta, best = beta + size * step, now
    return beta[:-1], float(beta[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams that carry a weight, their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        out = np.zeros(1 << TABLE_BITS, np.float32)
        out[self.slots] = self.weights
        return out


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    The sample's ids are bounded, so they are safe to broadcast.  Its texts are gathered in
    ``FIT_TASKS`` tasks, which read them piece by piece: one pass sums the rates of all n-grams, a second one takes those of the
    ``FEATURES`` best from each text, and the fit sees that table alone.  With a single class,
    or no texts at all, every score is the share of toxic labels.
    """
    sample = (labels.filter("toxic is not null and doc_id is not null")
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
                   .select("text", "_toxic").repartition(FIT_TASKS))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for piece in tb.steps(batch, "text", STEP_BYTES):
                yield piece.column(0), piece.column(1).to_numpy(zero_copy_only=False).astype(np.int64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((3, 1 << TABLE_BITS)), np.zeros(2)
        for column, toxic in pieces(batches):
            total += slot_rates(column, toxic)
            n += np.bincount(toxic, minlength=2)[:2]
        slots = np.flatnonzero(total[2])
        values = np.column_stack([total[:, slots], [*n, 0]])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), *map(pa.array, values.astype(np.float32))],
                                         ["slot", "clean", "toxic", "squares"])

    rates = stored(texts.mapInArrow(sums, "slot long, clean float, toxic float, squares float")
                   .groupBy("slot").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "squares"))))
    clean, toxic = next(((r.clean, r.toxic) for r in rates.filter("slot = -1").collect()), (0.0, 0.0))
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), float(np.log(share / (1 - share))))

    means = F.col("clean") / clean, F.col("toxic") / toxic
    spread = F.sqrt(F.col("squares") / (clean + toxic)) + 1e-5
    chosen = (rates.filter("slot >= 0")
              .select("slot", F.log((means[1] + 1e-5) / (means[0] + 1e-5)).alias("ratio"),
                      (F.abs(means[1] - means[0]) / spread).alias("tells"))
              .orderBy(F.desc("tells"), "slot").limit(FEATURES).toPandas())
    slots, ratio = chosen.slot.to_numpy(np.int64), chosen.ratio.to_numpy()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_of = np.full(1 << TABLE_BITS, -1)
        column_of[slots] = np.arange(len(slots))
        for column, toxic in pieces(batches):
            table = _by_text(column, column_of, len(slots))
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in table], pa.binary()), pa.array(toxic)], ["x", "toxic"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, toxic = zip(*((tb.as_bytes(batch.column(0))[0].view(np.float32).reshape(-1, len(slots)),
                               batch.column(1).to_numpy()) for batch in batches))
        weights, intercept = fit_weights(blocks, np.concatenate(toxic), ratio)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(weights, intercept))], ["weight"])

    fitted = (texts.mapInArrow(features, "x binary, toxic long").repartition(1)
              .mapInArrow(train, "weight double").toPandas().weight.to_numpy())
    return ToxicityModel(slots, fitted[:-1].astype(np.float32), float(fitted[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` (0 to 1) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for piece in tb.steps(batch, "text", STEP_BYTES):
                scores = score_texts(piece.column(1), table, model.intercept)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            for piece in tb.steps(batch, "text", STEP_BYTES):
                texts = piece.column(piece.schema.get_field_index("text"))
                yield piece.filter(pa.array(score_texts(texts, table, model.intercept) < threshold))

    return docs.mapInArrow(run, docs.schema)
