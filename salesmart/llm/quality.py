"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its label depends on its own and its neighbours' shape (length,
capitals, symbols, repetition) and on the labels beside it.  The exact marginal
probabilities of the lines, weighted by their length, make up the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.calibration import fit_logistic, probability
from salesmart.llm.staging import Staging

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*@|<>{}[]=\\/_~^+"
DIGITS = b"0123456789"
FEATURES = 10
LINES_AT_ONCE = 50_000
RIDGE = 1.0


def line_features(text: str | None) -> tuple[list[tuple[float, ...]], list[int]]:
    """Shape and length in bytes of every line; a null or empty text is one empty line."""
    seen: set[bytes] = set()
    shapes, lengths = [], []
    for line in (text or "").encode().split(b"\n"):
        size = len(line)
        words = line.split()
        count = len(words) or 1
        capitals, symbols, digits = (size - len(line.translate(None, m)) for m in (CAPITALS, SYMBOLS, DIGITS))
        shapes.append(
            (
                1.0,
                log1p(size) / 5,
                capitals / (size or 1),
                min(1.0, symbols / count),
                digits / (size or 1),
                min(1.0, line.count(b"!") / count),
                1 - len(set(words)) / count if words else 0.0,
                min(2.0, size / count / 10),
                float(line[-1:] in (b".", b"!", b"?")),
                float(line in seen),
            )
        )
        lengths.append(size + 1)
        seen.add(line)
    return shapes, lengths


class Lines:
    """The lines of several documents, arranged so that all documents advance line by line together."""

    def __init__(self, shapes: np.ndarray, counts: np.ndarray):
        starts = np.cumsum(counts) - counts
        self.counts = counts
        self.document = np.repeat(np.arange(len(counts)), counts)
        first = np.zeros(len(shapes), dtype=bool)
        first[starts] = True
        last = np.roll(first, -1)
        before, after = np.roll(shapes, 1, axis=0), np.roll(shapes, -1, axis=0)
        before[first], after[last] = 0, 0
        self.inputs = np.hstack([shapes, before, after])
        longest_first = np.argsort(-counts, kind="stable")
        reach = np.searchsorted(-counts[longest_first], -np.arange(counts.max(initial=0)), side="left")
        self.steps = [starts[longest_first[:n]] + t for t, n in enumerate(reach)]


def marginals(lines: Lines, weights: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(line is good) by the forward-backward pass, and the expected counts of label pairs."""
    odds = np.clip(lines.inputs @ weights, -30, 30)
    emit = np.column_stack([np.ones_like(odds), np.exp(odds)])
    emit /= emit.sum(axis=1, keepdims=True)
    move = np.exp(transitions)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    pairs = np.zeros((2, 2))
    for t, at in enumerate(lines.steps):
        state = emit[at] if t == 0 else emit[at] * (forward[at - 1] @ move)
        forward[at] = state / state.sum(axis=1, keepdims=True)
    for at in reversed(lines.steps[1:]):
        ahead = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = ahead @ move.T
        backward[at - 1] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit_chain(lines: Lines, good: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions that make the lines' given labels likeliest, by resilient gradient steps."""
    width = lines.inputs.shape[1]
    parameters, step, last = np.zeros(width + 4), np.full(width + 4, 0.1), np.zeros(width + 4)
    same = lines.document[1:] == lines.document[:-1]
    seen = np.bincount((2 * good[:-1] + good[1:])[same].astype(int), minlength=4)
    for _ in range(rounds):
        probabilities, pairs = marginals(lines, parameters[:width], parameters[width:].reshape(2, 2))
        gradient = np.concatenate([lines.inputs.T @ (good - probabilities), seen - pairs.ravel()]) - RIDGE * parameters
        agree = gradient * last
        step = np.clip(np.where(agree > 0, step * 1.2, np.where(agree < 0, step * 0.5, step)), 1e-5, 1.0)
        last = np.where(agree < 0, 0, gradient)
        parameters = parameters + np.sign(last) * step
    return parameters[:width], parameters[width:].reshape(2, 2)


def with_quality(docs: DataFrame, weights: np.ndarray, transitions: np.ndarray) -> DataFrame:
    """Rows (id, quality) from rows (id, text): the share of each text that stands in good lines."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shares(shapes: list, lengths: list[int], counts: list[int]) -> np.ndarray:
            lines = Lines(np.array(shapes).reshape(-1, FEATURES), np.array(counts, dtype=np.int64))
            good, _ = marginals(lines, weights, transitions)
            size = np.array(lengths, dtype=float)
            return np.bincount(lines.document, size * good) / np.bincount(lines.document, size)

        for batch in batches:
            found, shapes, lengths, counts = [], [], [], []
            for text in batch.column(1):
                own_shapes, own_lengths = line_features(text.as_py())
                shapes += own_shapes
                lengths += own_lengths
                counts.append(len(own_lengths))
                if len(lengths) > LINES_AT_ONCE:
                    found.append(shares(shapes, lengths, counts))
                    shapes, lengths, counts = [], [], []
            if counts:
                found.append(shares(shapes, lengths, counts))
            values = np.concatenate(found) if found else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "quality"])

    return docs.mapInArrow(judge, f"id {docs.schema['id'].dataType.simpleString()}, quality double")


def training_lines(sample: DataFrame, longest: int) -> tuple[Lines, np.ndarray]:
    """Lines and document labels of a bounded sample of rows (text, label)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [(label, line_features(text.as_py())[0]) for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True)]
            kept = [(label, np.array(shapes, dtype="<f8").tobytes()) for label, shapes in measured if len(shapes) <= longest]
            columns = [pa.array([row[0] for row in kept], pa.int32()), pa.array([row[1] for row in kept], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["label", "shapes"])

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(measure, "label int, shapes binary").toPandas()
    shapes = np.frombuffer(b"".join(map(bytes, rows["shapes"])), dtype="<f8").reshape(-1, FEATURES)
    counts = rows["shapes"].map(len).to_numpy(dtype=np.int64) // (8 * FEATURES)
    return Lines(shapes, counts), rows["label"].to_numpy(dtype=float)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    learns_from: Column | None = None,
    sample_documents: int = 4000,
    sample_lines: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """One row per document: (id_col, score from 0 to 1, predicted 0 or 1); 1 is good.

    The random field learns from ``sample_documents`` labelled documents of up to
    ``sample_lines`` lines, each line with its document's label; they are drawn by a hash of
    the id from those that the condition ``learns_from`` (over the id column) lets through.
    As many others set the curve from the share of good text to the score.

    Null and empty texts count as one empty line.  Repeated rows get a row each.  Of an id's
    repeated labels the lowest counts; null labels and ids don't.  Without labels of both
    kinds, the score is the share of label 1.
    """
    staging = Staging(docs.sparkSession, "quality")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels if learns_from is None else labels.where(learns_from)
    known = known.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
    drawn = staging.write(known.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(2 * sample_documents))
    learns = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0
    lines, good = training_lines(source.join(F.broadcast(drawn.where(learns)), "id"), sample_lines)
    judged = staging.write(with_quality(source, *fit_chain(lines, good[lines.document])))
    evidence = F.col("quality") * 10
    curve = fit_logistic(judged.join(F.broadcast(drawn.where(~learns)), "id").withColumn("evidence", evidence))
    scored = judged.withColumn("score", probability(evidence, *curve))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
