"""Likelihood of texts under a subword lattice.

Every way to build a word from the pieces of an existing tokenizer's vocabulary adds to the
word's probability; the forward recursion sums them in log space.  The pieces' scores are
fitted to the corpus, apart for each common language, and a text's probability is the sum
over the languages.  Words of the corpus are pieces as well, scored by their counts, so the
lattice spells out mostly what is new or rare.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import split_words, text_slices, to_list
from salesmart.llm.staging import Staging

BASE_COUNT = 0.1  # what the base model adds to every count
END = b" "  # stands for the end of a word
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level vocabularies write as themselves


def vocabulary_pieces(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary in its order; those that end a word end with a space."""
    model = json.loads(tokenizer_json)["model"]
    suffix = model["end_of_word_suffix"]
    hidden = [byte for byte in range(256) if byte not in VISIBLE]
    bytes_of = {chr(byte): byte for byte in VISIBLE} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    pieces = [bytes([byte]) + end for byte in range(256) for end in (b"", END)]
    for piece in sorted(model["vocab"], key=model["vocab"].get):
        stem = piece.removesuffix(suffix)
        if stem and bytes_of.keys() >= set(stem):
            pieces.append(bytes(map(bytes_of.get, stem)) + (END if stem != piece else b""))
    return list(dict.fromkeys(pieces))


class Lattice:
    """All ways to build words from pieces, for many words at once.

    ``scores`` holds a row for each piece and a column for each language: natural logarithms
    of probabilities.
    """

    def __init__(self, pieces: list[bytes]):
        rng = np.random.default_rng(1)
        self.codes = rng.integers(1, 2**63, 256, dtype=np.uint64)
        self.factor = np.uint64(rng.integers(2**62, 2**63) | 1)
        numbers = {piece: n for n, piece in enumerate(pieces)}
        starts = list({piece[:end] for piece in pieces for end in range(1, len(piece) + 1)})
        hashes = np.array([self._hash(start) for start in starts], dtype=np.uint64)
        order = np.argsort(hashes)
        self.starts = hashes[order]
        self.pieces = np.array([numbers.get(start, -1) for start in starts])[order]

    def _hash(self, text: bytes) -> int:
        value = 0
        for byte in text:
            value = (value * int(self.factor) + int(self.codes[byte])) % 2**64
        return value

    def arcs(self, words: list[bytes]) -> Arcs:
        """Every place in the words where a piece fits."""
        raw = np.frombuffer(END.join(words) + END, dtype=np.uint8)
        codes, ends = self.codes[raw], np.flatnonzero(raw == END[0])
        first, values = np.arange(len(raw)), np.zeros(len(raw), dtype=np.uint64)
        last = first
        found = []
        while len(first):
            values = values * self.factor + codes[last]
            place = np.minimum(np.searchsorted(self.starts, values), len(self.starts) - 1)
            fits = self.starts[place] == values
            first, last, values, piece = first[fits], last[fits], values[fits], self.pieces[place[fits]]
            found.append(np.stack([first, last, piece])[:, piece >= 0])
            inside = raw[last] != END[0]
            first, last, values = first[inside], last[inside] + 1, values[inside]
        return Arcs(np.concatenate(found, axis=1), ends)


class Arcs:
    """Pieces in their places, in the order in which their last letters stand in the words."""

    def __init__(self, found: np.ndarray, ends: np.ndarray):
        starts = np.append(0, ends[:-1] + 1)
        depth = np.arange(ends[-1] + 1) - np.repeat(starts, ends - starts + 1)
        first, last, _ = found
        order = np.argsort(depth[last] * len(depth) + last)
        first, self.last, self.piece = found[:, order]
        # What stands before a word's first letter is the place after all words.
        self.before = np.where(depth[first] == 0, len(depth), first - 1)
        self.size, self.ends = len(depth), ends
        self.steps = np.append(0, np.cumsum(np.bincount(depth[self.last])))

    def forward(self, scores: np.ndarray) -> np.ndarray:
        """The log probability of every word's text up to each letter, over all ways to build it."""
        reached = np.zeros((self.size + 1, scores.shape[1]))
        for start, end in zip(self.steps[:-1], self.steps[1:], strict=True):
            last = self.last[start:end]
            ways = reached[self.before[start:end]] + scores[self.piece[start:end]]
            groups = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
            best = np.maximum.reduceat(ways, groups)
            ways -= np.repeat(best, np.diff(np.append(groups, len(last))), axis=0)
            reached[last[groups]] = best + np.log(np.add.reduceat(np.exp(ways), groups))
        return reached

    def expected(self, scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used to build the words, given their weights, over all ways by their probability."""
        reached = self.forward(scores)
        share = np.exp(reached[self.before] + scores[self.piece] - reached[self.last])
        passing = np.zeros_like(reached)
        passing[self.ends] = weights
        for start, end in zip(self.steps[-2::-1], self.steps[:0:-1], strict=True):
            share[start:end] *= passing[self.last[start:end]]
            np.add.at(passing, self.before[start:end], share[start:end])
        return np.column_stack([np.bincount(self.piece, column, len(scores)) for column in share.T])


def count_words(docs: DataFrame, groups: int) -> DataFrame:
    """Rows (word, counts) from rows (text, group): counts per group; texts of no group add words, but no counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_slices(batch, 0) for batch in batches):
            bounds, words, numbers = split_words(batch.column(0))
            group = np.repeat(batch.column(1).to_numpy(), np.diff(bounds))
            times = np.bincount(numbers * (groups + 1) + group)
            found = np.flatnonzero(times)
            columns = [words.cast(pa.binary()).take(pa.array(found // (groups + 1))), pa.array(found % (groups + 1), pa.int32()), pa.array(times[found])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "group", "times"])

    rows = docs.select("text", F.coalesce("group", F.lit(groups)).alias("group")).mapInArrow(count, "word binary, group int, times long")
    per_group = [F.sum(F.when(F.col("group") == g, F.col("times")).otherwise(0)).alias(f"c{g}") for g in range(groups)]
    return rows.groupBy("word").agg(*per_group).select("word", F.array(*[f"c{g}" for g in range(groups)]).alias("counts"))


def count_matrix(column: pa.Array, groups: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, groups)


def fit_scores(words: DataFrame, pieces: list[bytes], groups: int, rounds: int) -> np.ndarray:
    """Scores of the pieces per group, fitted to the group's distinct words by expectation maximisation.

    The first scores fall with a piece's place in the vocabulary.  A task returns one sum for
    each piece, so the driver gets a table of the vocabulary's size, whatever the corpus.
    """
    lattice = Lattice(pieces)
    chances = np.repeat(1 / np.arange(10, len(pieces) + 10)[:, None], groups, axis=1)
    for _ in range(rounds):
        scores = np.log(chances / chances.sum(axis=0))

        def use(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(scores)
            for batch in batches:
                seen = count_matrix(batch.column(1), groups) > 0
                # Most words occur in a single group, so each group takes only its own.
                for group in np.flatnonzero(seen.any(axis=0)):
                    own = to_list(batch.column(0).filter(pa.array(seen[:, group])))
                    used[:, group] += lattice.arcs(own).expected(scores[:, [group]], np.ones((len(own), 1)))[:, 0]
            at = np.flatnonzero(used.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, used[at].T)], ["piece", *sums])

        sums = [f"s{g}" for g in range(groups)]
        used = words.mapInArrow(use, "piece long, " + ", ".join(f"{s} double" for s in sums))
        totals = used.groupBy("piece").agg(*[F.sum(s).alias(s) for s in sums]).toPandas()
        chances = np.full_like(chances, 0.01)
        chances[totals["piece"].to_numpy()] += totals[sums].to_numpy()
    return np.log(chances / chances.sum(axis=0))


def with_values(words: DataFrame, pieces: list[bytes], scores: np.ndarray, corpus: Corpus) -> DataFrame:
    """Rows (word, count, values) from rows (word, counts).

    The values are 1 for a word seen before, its base score, and its log probability in each
    group: a discount is taken from every count, and what it frees goes to the lattice.
    """
    lattice, groups = Lattice(pieces), scores.shape[1]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = count_matrix(batch.column(1), groups)
            seen = counts.sum(axis=1)
            arcs = lattice.arcs(to_list(batch.column(0)))
            spelled = arcs.forward(scores)[arcs.ends] + np.log((corpus.discounts * corpus.kinds + 1) / (corpus.totals + 1))
            with np.errstate(divide="ignore"):
                chances = np.logaddexp(np.log(np.maximum(counts - corpus.discounts, 0) / (corpus.totals + 1)), spelled)
            table = np.column_stack([seen > 0, corpus.base_score(seen), chances])
            lists = pa.ListArray.from_arrays(np.arange(0, table.size + 1, groups + 2, dtype=np.int32), table.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(seen), lists], ["word", "count", "values"])

    return words.mapInArrow(weigh, "word binary, count long, values array<double>")


class Corpus:
    """What the training texts hold, per group: texts, words, distinct words, and the discount of their counts."""

    def __init__(self, words: DataFrame, texts: list[int]):
        self.texts = np.array(texts)
        counts = [F.col("counts")[g] for g in range(len(texts))]
        figures = [F.sum(c) for c in counts] + [F.count_if(c > 0) for c in counts] + [F.count_if(c == n) for n in (1, 2) for c in counts]
        seen = F.count_if(F.exists("counts", lambda c: c > 0))
        *row, distinct = words.agg(*[f.alias(str(n)) for n, f in enumerate([*figures, seen])]).first()
        self.totals, self.kinds, once, twice = np.array([n or 0 for n in row], dtype=np.int64).reshape(4, -1)
        self.discounts = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        self.tokens = int(self.totals.sum() + self.texts.sum())
        self.distinct = distinct + int(self.texts.any())

    def base_score(self, count: np.ndarray | int) -> np.ndarray:
        return np.log10((count + BASE_COUNT) / (self.tokens + BASE_COUNT * (self.distinct + 1)))

    def likelihood(self, words: Column, sums: list[Column]) -> Column:
        """The log10 probability of a text from its number of words and their summed log probabilities in each group."""
        ends = (self.texts + 1) / (self.totals + self.texts + 2)
        shares = (self.texts + (self.texts.sum() == 0)) / max(self.texts.sum(), 1)
        ways = F.array(
            *[total + words * float(np.log1p(-end)) + float(np.log(end * share)) for total, end, share in zip(sums, ends, shares, strict=True) if share]
        )
        best = F.array_max(ways)
        return (best + F.ln(F.aggregate(ways, F.lit(0.0), lambda total, way: total + F.exp(way - best)))) / float(np.log(10))


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The rows with the largest counts, at most that many; words of about the same count go in or stay out together."""
    level = F.round(F.ln(F.col("count") + 1) * 50)
    taken = cut = 0
    for row in words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        taken += row["words"]
        if taken > most:
            break
        cut = row["level"]
    else:
        return words
    return words.where(level >= cut) if cut else words.limit(0)


def with_common_words(docs: DataFrame, common: pa.Array, scores: np.ndarray) -> DataFrame:
    """Rows (id, learned, words, sums, rare) from rows (id, text, learned): common words' scores summed, other words listed."""
    scores = np.vstack([scores, np.zeros(scores.shape[1])])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_slices(batch, 1) for batch in batches):
            bounds, words, numbers = split_words(batch.column(1))
            words = words.cast(pa.binary())
            at = pc.fill_null(pc.index_in(words, value_set=common), -1).to_numpy()
            sizes = np.diff(bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            sums = np.column_stack([np.bincount(text, column[at][numbers], len(sizes)) for column in scores.T])
            others = at[numbers] < 0
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(others))[bounds], pa.int32()), words.take(pa.array(numbers[others])))
            lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel())
            columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), lists, rare]
            yield pa.RecordBatch.from_arrays(columns, ["id", "learned", "words", "sums", "rare"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(look_up, f"id {id_type}, learned boolean, words long, sums array<double>, rare array<binary>")


def score_likelihood(
    docs: DataFrame,
    tokenizer_path: str,
    learns_from: Column,
    languages: int = 8,
    rounds: int = 3,
    common_words: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per document: (id_col, learned, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are the words of a text, A to Z in lower case, and one end.  The model learns from
    all texts that the condition ``learns_from`` (over the documents' columns) lets through.
    ``score`` is the log10 probability of the text.  ``base_score`` is the same under single
    token counts, each raised by a tenth; ``n_known`` tells how many tokens were seen in training.

    Scores are fitted apart for the ``languages`` with most training texts and for all others
    together; the language of a text that is scored isn't used.  Up to ``common_words`` of the
    most frequent words are sent to every task, all others are joined to the texts that hold them.

    A null or empty text is an end alone.  Repeated rows get a row each.  Without training
    texts the vocabulary's order alone gives the scores.
    """
    staging = Staging(docs.sparkSession, "likelihood")
    learned = F.coalesce(learns_from, F.lit(False))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learned.alias("learned"), F.coalesce(lang_col, F.lit("")).alias("lang"))
    by_lang = source.where("learned").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    groups = len(by_lang) + 1
    group = F.coalesce(*[F.when(F.col("lang") == row["lang"], g) for g, row in enumerate(by_lang)], F.lit(groups - 1))
    words = staging.write(count_words(source.select("text", F.when(F.col("learned"), group).alias("group")), groups))
    named = [row["count"] for row in by_lang]
    corpus = Corpus(words, [*named, source.where("learned").count() - sum(named)])

    pieces = vocabulary_pieces(Path(tokenizer_path).read_text(encoding="utf-8"))
    valued = staging.write(with_values(words, pieces, fit_scores(words, pieces, groups, rounds), corpus))
    common = most_frequent(valued, common_words).toPandas()
    scores = np.array(common["values"].tolist()).reshape(-1, groups + 2)
    looked_up = with_common_words(source.select("id", "text", "learned"), pa.array(map(bytes, common["word"]), pa.binary()), scores)
    texts = staging.write(looked_up.withColumn("row", F.monotonically_increasing_id()))
    rare = texts.select("row", F.explode("rare").alias("word")).join(valued, "word").groupBy("row")
    rare = rare.agg(*[F.sum(F.col("values")[n]).alias(f"rare{n}") for n in range(groups + 2)])
    known, base, *chances = (F.col("sums")[n] + F.coalesce(f"rare{n}", F.lit(0.0)) for n in range(groups + 2))
    ends = int(corpus.texts.sum())
    return texts.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "learned",
        (F.col("words") + 1).alias("n_tokens"),
        (F.round(known).cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (base + float(corpus.base_score(ends))).alias("base_score"),
        corpus.likelihood(F.col("words"), chances).alias("score"),
    )
