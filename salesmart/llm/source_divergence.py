"""How far the sources of a language differ in their words, and by which words.

Copies of a text are collapsed first, so that each text is split into words once, whatever
the number of its copies; its word counts are then weighted by the copies in each source.
Pairs of sources are compared through the words they share: what all other words add
follows from each source's own counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.staging import Staging

SCALE = 1_000_000_000
# Everything but ASCII letters and characters beyond ASCII parts words; ASCII letters count in lower case.
LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c > 127 else 32 for c in range(256))


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def collapsed(docs: DataFrame) -> DataFrame:
    """Rows (lang, text, sources) with each distinct text of a language once; sources holds its copies per source.

    Copies are counted by the texts' digests, so that texts travel only once.
    """
    known = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = known.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    held = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = known.select("lang", "digest", "text").dropDuplicates(["lang", "digest"])
    return texts.join(held, ["lang", "digest"]).select("lang", "text", "sources")


def term_counts(texts: DataFrame) -> DataFrame:
    """Partial counts (lang, term, documents, sources) of collapsed texts; sources holds the occurrences per source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            words = Numbers()
            flat = [np.fromiter(map(words.__getitem__, text.as_py().encode().translate(LETTERS).split()), np.int64) for text in batch.column(1)]
            lengths = np.fromiter(map(len, flat), np.int64, len(flat))
            if not lengths.sum():
                continue
            text_of = np.repeat(np.arange(len(flat)), lengths)
            pairs, times = np.unique(text_of * len(words) + np.concatenate(flat), return_counts=True)
            text_of, word = np.divmod(pairs, len(words))
            # Every (text, word) stands once for each source of the text, weighted by its copies there.
            held = batch.column(2).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            repeats = held[text_of]
            nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            place = np.repeat((np.cumsum(held) - held)[text_of], repeats) + nth
            langs, listed = batch.column(0).dictionary_encode(), batch.column(2).flatten()
            sources, copies = listed.field(0).dictionary_encode(), listed.field(1).to_numpy(zero_copy_only=False)[place]
            term = np.repeat(langs.indices.to_numpy()[text_of] * len(words) + word, repeats)
            keys, at = np.unique(term * len(sources.dictionary) + sources.indices.to_numpy()[place], return_inverse=True)
            documents, occurrences = np.zeros((2, len(keys)), np.int64)
            np.add.at(documents, at, copies)
            np.add.at(occurrences, at, copies * np.repeat(times, repeats))
            term, source = np.divmod(keys, len(sources.dictionary))
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            lang, word = np.divmod(term[starts], len(words))
            counts = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(source)), pa.array(occurrences)], ["source", "occurrences"])
            columns = [
                langs.dictionary.take(pa.array(lang)),
                pa.array(words, pa.binary()).cast(pa.string()).take(pa.array(word)),
                pa.array(np.add.reduceat(documents, starts)),
                pa.ListArray.from_arrays(np.append(starts, len(keys)).astype(np.int32), counts),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "sources"])

    return texts.mapInArrow(count, "lang string, term string, documents long, sources array<struct<source string, occurrences long>>")


def share(count: Column | str, total: str, terms: str) -> Column:
    """A word's smoothed share of a group's words in billionths, rounded down, plus one; exact for any count."""
    size = "decimal(27,0)"
    numerator = (F.lit(count) if isinstance(count, int) else F.col(count)).cast(size) + 2
    scaled = F.call_function("div", numerator * F.lit(SCALE).cast("decimal(10,0)"), F.col(total).cast(size) + 2 * F.col(terms))
    return scaled + 1


def distance(one: str, other: str) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.expr(f"(({one} - {other}) * ({one} - {other})) div ({one} + {other})")


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Per language and source, its distance from every other source and its most typical words.

    Words are runs of letters (ASCII letters in lower case, and all characters beyond ASCII);
    those in at least ``min_documents`` documents of a language count there.  Rows: (lang,
    source, part, item, value, rank).  In part 'pair' the item is another source of the
    language and the value their distance over all words.  In part 'term' it is one of the
    ``top_terms`` words that the source uses more than its language does, with the distance
    of these two shares.  Ranks start at 1 with the largest value; ties go to the smaller item.

    Null texts, languages and sources count as ''.  Repeated rows are documents of their own.
    Sources without words take part; a source alone in its language has no pair.  An empty
    table gives no rows.
    """
    staging = Staging(docs.sparkSession, "source-divergence")
    given = docs.select(*[F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = staging.write(term_counts(collapsed(given)))
    frequent = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    kept = staging.write(
        counts.join(frequent.select("lang", "term"), ["lang", "term"])
        .select("lang", "term", F.inline("sources"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    overall = kept.groupBy("lang", "term").agg(F.sum("occurrences").alias("of_lang"))
    langs = overall.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("of_lang").alias("lang_total"))
    own = kept.groupBy("lang", "source").agg(F.count("*").alias("own_terms"), F.sum("occurrences").alias("total"))
    groups = staging.write(
        given.select("lang", "source")
        .distinct()
        .join(own, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0)
        .withColumn("absent", F.when(F.col("terms") > 0, share(0, "total", "terms")))
    )
    shares = staging.write(
        kept.join(groups, ["lang", "source"])
        .join(overall, ["lang", "term"])
        .withColumn("share", share("occurrences", "total", "terms"))
        .withColumn("lang_share", share("of_lang", "lang_total", "terms"))
        .select("lang", "source", "term", "share", "lang_share", "absent")
    )
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("share", "lang_share").alias("value")
    )
    largest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = typical.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= top_terms)

    def other(rows: DataFrame) -> DataFrame:
        return rows.select("lang", *[F.col(c).alias(f"other_{c}") for c in rows.columns if c != "lang"])

    # What each source's own words add if the other lacks them, summed by how often a share occurs.
    spread = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("words"))
    alone = (
        spread.join(other(groups.select("lang", "source", "absent")), "lang")
        .where("source != other_source")
        .groupBy("lang", "source", "other_source")
        .agg(F.sum(F.col("words") * distance("share", "other_absent")).alias("value"))
    )
    # Shared words correct that, and count twice among the words that only one source has.
    both = shares.drop("lang_share")
    shared = (
        both.join(both.select("lang", "term", *[F.col(c).alias(f"other_{c}") for c in ("source", "share", "absent")]), ["lang", "term"])
        .where("source < other_source")
        .groupBy("lang", "source", "other_source")
        .agg(
            F.sum(
                distance("share", "other_share") - distance("share", "other_absent") - distance("absent", "other_share") + distance("absent", "other_absent")
            ).alias("value")
        )
    )
    # Words that neither has; it is the sum over all words of the language less those of each.
    sides = groups.select("lang", "source", "absent", "own_terms", "terms")
    neither = (F.col("terms") - F.col("own_terms") - F.col("other_own_terms")) * distance("absent", "other_absent")
    pairs = sides.join(other(sides), "lang").where("source != other_source")
    keys = ["lang", "source", "other_source"]
    either_way = alone.unionByName(shared)
    swapped = either_way.select("lang", F.col("other_source").alias("source"), F.col("source").alias("other_source"), "value")
    compared = (
        pairs.select(*keys, F.coalesce(neither, F.lit(0)).alias("value"))
        .unionByName(either_way)
        .unionByName(swapped)
        .groupBy(keys)
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other_source").alias("item"), "value")
        .withColumn("rank", F.row_number().over(largest))
    )
    return compared.unionByName(top)
