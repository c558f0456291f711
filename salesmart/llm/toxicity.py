"""Toxicity scores from two Kneser-Ney language models, one per class of labelled text.

The models predict a word's bytes one after the other, each from the whole beginning of the
word, so that an abusive word is known by its stem even in a form that no labelled text
holds.  Both classes smooth what they have rarely seen with the same lower-order counts,
gathered from all labelled texts.  Words are judged one by one: their order doesn't count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.calibration import fit_logistic, probability
from salesmart.llm.staging import Staging

ORDER = 7  # bytes in the longest shared gram; they fit one positive long
DISCOUNT = 0.75
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
# Digits, punctuation and control characters part words.
PARTS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.lower().encode().translate(PARTS).split() if text else []


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of every word and the space that ends it: (word number, longest gram, its length).

    A gram holds the byte and up to ``ORDER - 1`` before it, back to the space that opens
    the word, packed with the last byte lowest.
    """
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.int64)
    spaces = np.flatnonzero(raw == 32)
    owner = np.repeat(np.arange(len(words)), np.diff(spaces))
    within = np.arange(1, len(raw)) - np.repeat(spaces[:-1], np.diff(spaces))
    length = np.minimum(within + 1, ORDER)
    grams = raw[1:].copy()
    for back in range(1, ORDER):
        before = np.zeros(len(grams), dtype=np.int64)
        before[max(0, back - 1) :] = raw[: len(raw) - back] if back > 1 else raw[:-1]
        grams += np.where(length > back, before << (8 * back), 0)
    return owner, grams, length


def beginnings(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every word and the space that ends it: hashes of the word up to it, and up to the byte before."""
    raw = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(raw == 32)
    starts = np.repeat(np.append(0, ends[:-1] + 1), np.diff(ends, prepend=-1))
    down = np.cumprod(np.full(len(raw), pow(FACTOR, -1, 2**64), dtype=np.uint64))
    up = np.cumprod(np.full(len(raw), FACTOR, dtype=np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(CODES[raw] * down))
    here = (sums[1:] - sums[starts]) * up[starts]
    before = (sums[:-1] - sums[starts]) * up[starts]
    return here, before


def class_counts(labelled: DataFrame) -> DataFrame:
    """Rows (word, ordinary, toxic) from rows (text, label): how often each class uses a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[label].update(words_of(text.as_py()))
            words = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ordinary", "toxic"])

    words = labelled.select("text", F.col("label").cast("int")).mapInArrow(count, "word binary, ordinary long, toxic long")
    return words.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in the sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def shared_chances(grams: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The chance of each gram's last byte after those before it, whatever the class.

    A gram counts the distinct bytes seen before it, so that common words weigh no more than
    rare ones; at the start of a word it counts once.
    """
    chance = np.full(len(grams), 1 / 256)
    for size in range(1, ORDER + 1):
        mask = (1 << 8 * size) - 1
        longer = np.unique(grams[length > size] & ((1 << 8 * (size + 1)) - 1)) if size < ORDER else np.empty(0, np.int64)
        keys, kinds = np.unique(np.concatenate([longer & mask, np.unique(grams[length == size])]), return_counts=True)
        histories, own = np.unique(keys >> 8, return_inverse=True)
        total, followers = np.bincount(own, kinds, len(histories)), np.bincount(own, minlength=len(histories))
        at = np.flatnonzero(length >= size)
        place, _ = look_up(keys, grams[at] & mask)
        here = own[place]
        chance[at] = (kinds[place] - DISCOUNT + DISCOUNT * followers[here] * chance[at]) / total[here]
    return chance


class Contrast:
    """How much likelier each byte of a word is in toxic than in ordinary text."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        """``counts`` has a row for each word: its uses in ordinary and in toxic text."""
        if not words:
            self.beginnings = self.histories = np.empty(0, np.uint64)
            self.ratios = self.unseen = np.empty(0)
            return
        owner, grams, length = word_grams(words)
        here, before = beginnings(words)
        self.beginnings, first, at = np.unique(here, return_index=True, return_inverse=True)
        used = np.column_stack([np.bincount(at, column[owner], len(first)) for column in counts.T])
        backoff = shared_chances(grams, length)[first]
        self.histories, own = np.unique(before[first], return_inverse=True)
        totals = np.column_stack([np.bincount(own, column, len(self.histories)) for column in used.T])
        followers = np.column_stack([np.bincount(own, column > 0, len(self.histories)) for column in used.T])
        # What a class leaves to the shared counts; all of it, if it never saw the history.
        left = np.where(totals > 0, DISCOUNT * followers / np.maximum(totals, 1), 1.0)
        chances = np.maximum(used - DISCOUNT, 0) / np.maximum(totals[own], 1) + left[own] * backoff[:, None]
        self.ratios, self.unseen = (np.log(both[:, 1] / both[:, 0]) for both in (chances, left))

    def of(self, words: list[bytes]) -> np.ndarray:
        """Per word, log P(word | toxic) less log P(word | ordinary)."""
        if not words:
            return np.zeros(0)
        here, before = beginnings(words)
        place, known = look_up(self.beginnings, here)
        history, seen = look_up(self.histories, before)
        ratios = np.zeros(len(here))
        ratios[seen] = self.unseen[history[seen]]
        ratios[known] = self.ratios[place[known]]
        return np.add.reduceat(ratios, np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64) + 1)[:-1]))


def strongest_evidence(ratios: np.ndarray, words: int) -> float:
    """The mean log ratio of the most toxic words of a text, that many or all it has; 0 for a text without words."""
    if not len(ratios):
        return 0.0
    strongest = np.partition(ratios, -words)[-words:] if len(ratios) > words else ratios
    return float(strongest.sum() / words)


def with_evidence(docs: DataFrame, contrast: Contrast, strongest: int) -> DataFrame:
    """Rows (id, evidence) from rows (id, text)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            places: dict[bytes, int] = {}
            numbers = [np.array([places.setdefault(w, len(places)) for w in words_of(text.as_py())], dtype=np.int64) for text in batch.column(1)]
            ratios = contrast.of(list(places))
            found = [strongest_evidence(ratios[own], strongest) for own in numbers]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["id", "evidence"])

    return docs.mapInArrow(weigh, f"id {docs.schema['id'].dataType.simpleString()}, evidence double")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learns_from: Column | None = None,
    sample_documents: int = 2000,
    strongest_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """One row per document: (id_col, score from 0 to 1, predicted 0 or 1).

    The evidence of a text is the mean difference between the toxic and the ordinary
    log-likelihood of its ``strongest_words`` most toxic words, so that a few abusive words
    count alike in a short and in a very long text.

    The models learn from up to ``sample_documents`` labelled documents of each class, drawn
    by a hash of the id from those that the condition ``learns_from`` (over the id column)
    lets through; a quarter as many others set the curve from evidence to score.  That bounds the
    counts, which are exact and go to every task.

    Null, empty and wordless texts have no evidence and get the score of neutral text.
    Repeated rows get a row each.  Of an id's repeated labels the highest counts; null labels
    and ids don't.  Without labels of both kinds, the score is the share of label 1.
    """
    staging = Staging(docs.sparkSession, "toxicity")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels if learns_from is None else labels.where(learns_from)
    known = known.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    classes = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_documents * 5 // 4) for label in (0, 1)]
    drawn = staging.write(classes[0].unionByName(classes[1]))
    fits_curve = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    counts = class_counts(source.join(F.broadcast(drawn.where(~fits_curve)), "id")).toPandas()
    contrast = Contrast([bytes(word) for word in counts["word"]], counts[["ordinary", "toxic"]].to_numpy())
    weighed = staging.write(with_evidence(source, contrast, strongest_words))
    curve = fit_logistic(weighed.join(F.broadcast(drawn.where(fits_curve)), "id"))
    scored = weighed.withColumn("score", probability(F.col("evidence"), *curve))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
