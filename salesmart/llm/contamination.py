"""Documents that contain test items, found by shared word n-grams and scored by alignment.

Every n-gram of an item seeds possible matches, however common it is.  The seeded passages are
then aligned with the item word by word (Smith-Waterman), so that edited and paraphrased
copies count by how much of the item they keep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.staging import Staging

FILTER_BITS = 1 << 24
ITEM_BYTES_AT_ONCE = 32_000_000  # text of the items that a task holds; more items take more passes
WORDS_KEPT = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
MISMATCH, GAP = -0.5, -0.5
ASCII_PARTS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
# Scripts written without spaces (Thai, Lao, Tibetan, Burmese, Khmer, Chinese, Japanese), and
# mathematical signs: each character is a word.  After them, the punctuation beyond ASCII.
UNSPACED_OR_PARTS = re.compile(
    "([\xd7\xf7\u2190-\u22ff\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3021-\u302f\u3031-\u312f\u31a0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff])"
    "|[\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\u2000-\u200b\u2010-\u205f\u3000-\u3004\u3008-\u3020\u3030"
    "\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits in lower case; in scripts without spaces, single characters."""
    if not text:
        return []
    parted = text if text.isascii() else UNSPACED_OR_PARTS.sub(r" \1 ", text)
    return parted.lower().encode().translate(ASCII_PARTS).split()


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """A hash for each of the text's words."""
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def gram_hashes(words: np.ndarray, gram_words: int) -> np.ndarray:
    """A signed 64-bit hash of every ``gram_words`` consecutive words."""
    count = len(words) - gram_words + 1
    if count < 1:
        return np.empty(0, dtype=np.int64)
    mixed = np.zeros(count, dtype=np.uint64)
    for at in range(gram_words):
        mixed = (mixed ^ words[at : at + count]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment's score, 1 for each word in common, and where it lies in the passage."""
    slope = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    start = np.arange(len(passage) + 1)
    best = (0.0, 0, 0)
    for word in item:
        through = np.where(passage == word, 1.0, MISMATCH) + row[:-1]
        down = row + GAP
        new = np.maximum(0, down)
        origin = np.where(down > 0, start, np.arange(len(new)))
        diagonal = through > new[1:]
        new[1:] = np.where(diagonal, through, new[1:])
        origin[1:] = np.where(diagonal, start[:-1], origin[1:])
        # A gap in the item carries a score to the right at a constant price per word.
        level = new - slope
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level >= top, np.arange(len(new)), 0))
        row, start = top + slope, origin[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(start[end]), end)
    return best


def highest_score(item: np.ndarray, passage: np.ndarray) -> float:
    """A limit no alignment exceeds: words the item lacks cost, all others count as matched in any order."""
    sums = np.concatenate([[0.0], np.cumsum(np.where(np.isin(passage, item), 1.0, max(MISMATCH, GAP)))])
    return float((sums - np.minimum.accumulate(sums)).max())


class ItemIndex:
    """Test items as word hashes, and for each n-gram the items that hold it."""

    def __init__(self, texts: list[str], gram_words: int, least_score: float):
        hashes = WordHashes()
        self.gram_words, self.least_score = gram_words, least_score
        self.words = [hashes.of(text) for text in texts]
        # Words beyond an item's length cost a gap each, so a match that scores enough spans no more.
        lengths = np.array([len(words) for words in self.words], dtype=np.int64)
        self.reach = np.ceil(lengths * (1 + (1 - least_score) / -GAP)).astype(np.int64)
        # An item shorter than an n-gram is sought as a whole.
        sizes = np.minimum(lengths, gram_words).tolist()
        self.sizes = sorted({gram_words, *filter(None, sizes)})
        grams = [np.unique(gram_hashes(words, size)) for words, size in zip(self.words, sizes, strict=True)]
        owners = np.repeat(np.arange(len(grams)), [len(own) for own in grams])
        every = np.concatenate([np.empty(0, dtype=np.int64), *grams])
        order = np.argsort(every, kind="stable")
        self.owners = owners[order]
        self.grams, self.first, self.holders = np.unique(every[order], return_index=True, return_counts=True)
        present = np.zeros(FILTER_BITS, dtype=np.uint8)
        present[self.grams & (FILTER_BITS - 1)] = 1
        self.filter = np.packbits(present)

    def known(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the n-grams that some item holds, and their numbers in ``grams``."""
        bits = own & (FILTER_BITS - 1)
        at = np.flatnonzero((self.filter[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1)
        gram = np.minimum(np.searchsorted(self.grams, own[at]), len(self.grams) - 1)
        held = self.grams[gram] == own[at]
        return at[held], gram[held]

    def seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the text shares an n-gram with an item, and the item, sorted by item and place."""
        found = [self.known(gram_hashes(words, size)) for size in self.sizes]
        at, gram = map(np.concatenate, zip(*found, strict=True))
        holders = self.holders[gram]
        within = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
        places, items = np.repeat(at, holders), self.owners[np.repeat(self.first[gram], holders) + within]
        order = np.lexsort((places, items))
        return places[order], items[order]

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, last word) for every seeded passage that scores enough."""
        places, items = self.seeds(words)
        if not len(places):
            return
        reach = self.reach[items]
        apart = np.flatnonzero((np.diff(items) != 0) | (np.diff(places) > 2 * reach[1:])) + 1
        for start, end in zip([0, *apart], [*apart, len(places)], strict=True):
            number = int(items[start])
            item = self.words[number]
            first = max(0, int(places[start] - reach[start]))
            passage = words[first : int(places[end - 1] + self.gram_words + reach[start])]
            if highest_score(item, passage) < self.least_score * len(item):
                continue
            points, begins, ends = align(item, passage)
            if points >= self.least_score * len(item):
                yield number, points / len(item), first + begins, first + ends - 1


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    gram_words: int = 3,
    least_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Rows (id_col, item_col, score, first_word, last_word), one per document and item it contains.

    ``score`` is the alignment score divided by the item's words: 1 for a full copy, less for
    each word changed, lost or put in.  Pairs from ``least_score`` on are returned, with the
    place of the best match in the document's words.  A match shares at least ``gram_words``
    consecutive words with the item; how many documents hold them makes no difference.

    Letters and digits make words, in lower case; in scripts without spaces every character is
    one.  Items with fewer than ``gram_words`` words match where all their words follow each
    other.  Null texts and texts without words match nothing.  Repeated rows count once.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    item_type = items.schema[item_col].dataType.simpleString()
    tested = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    tested = Staging(spark, "contamination").write(tested)
    passes = 1 + (tested.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES_AT_ONCE

    def matches_of(part: int) -> DataFrame:
        table = tested.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).toArrow()
        names = table["item"].combine_chunks()
        known = spark.sparkContext.broadcast((names, ItemIndex(table["text"].to_pylist(), gram_words, least_score)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            names, index = known.value
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(batch.column(1)) for match in index.matches(hashes.of(text.as_py()))]
                rows, numbers, scores, firsts, lasts = zip(*found, strict=True) if found else [()] * 5
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), names.take(pa.array(numbers, pa.int64()))]
                columns += [pa.array(scores, pa.float64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "score", "first_word", "last_word"])

        return source.mapInArrow(search, f"id {id_type}, item {item_type}, score double, first_word int, last_word int")

    scored = reduce(DataFrame.unionAll, map(matches_of, range(passes)))
    best = scored.groupBy("id", "item").agg(F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("best"))
    return best.select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_col),
        "best.score",
        (-F.col("best.col2")).alias("first_word"),
        "best.last_word",
    )
