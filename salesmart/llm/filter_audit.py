"""What each text filter removes, in every order in which the filters can run.

Documents are dealt out by ranges of their ids.  In each range, every filter has a sorted
list of the documents that fail it.  What a filter removes after others is its list without
the union of theirs; only the sizes of these differences leave a range, and are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import Staging

FILTERS = "ABCDE"
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"


def text_failures(text: str) -> tuple[int, bytes]:
    """Bits of the filters A to D that a text fails (short, repetitive, capitals, symbols), and its digest."""
    raw = text.encode()
    words = raw.split()
    short = len(words) < FEWEST_WORDS
    repetitive = 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)
    capitals = 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)
    symbols = len(raw.translate(None, SYMBOLS)) < len(raw)
    return short | repetitive << 1 | capitals << 2 | symbols << 3, blake2b(raw, digest_size=16).digest()


def with_failures(docs: DataFrame) -> DataFrame:
    """Rows (id, part, failed, digest) from rows (id, part, text)."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [text_failures(text.as_py()) for text in batch.column(2)]
            columns = [pa.array([row[0] for row in judged], pa.int32()), pa.array([row[1] for row in judged], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "part", "failed", "digest"])

    return docs.mapInArrow(judge, f"id {docs.schema['id'].dataType.simpleString()}, part string, failed int, digest binary")


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that the other sorted list lacks; the shorter list gallops through the longer one."""
    if len(ids) <= len(others):
        at = np.searchsorted(others, ids)
        return ids[(at == len(others)) | (others[np.minimum(at, len(others) - 1)] != ids)] if len(others) else ids
    at = np.searchsorted(ids, others)
    at = at[at < len(ids)][ids[at[at < len(ids)]] == others[at < len(ids)]]
    return np.delete(ids, at)


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without common ids."""
    return np.insert(others, np.searchsorted(others, ids), ids)


def removal_sizes(lists: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """What each filter removes after each set of others.

    Yields (filter, bits of the filters before it, ids removed, of these those on each
    marked list).
    """
    unions = {0: np.empty(0, dtype=np.int64)}
    for before in range(1 << len(lists)):
        for number, failing in enumerate(lists):
            if before >> number & 1:
                continue
            removed = without(failing, unions[before])
            yield number, before, len(removed), *(len(removed) - len(without(removed, ids)) for ids in marked)
            unions.setdefault(before | 1 << number, merged(removed, unions[before]))


def removals(judged: DataFrame) -> DataFrame:
    """Rows (part, filter, before, documents, removed, good_lost, toxic_lost), from rows (part, id, failed, good, toxic)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            failed, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("failed", "good", "toxic"))
            for code, part in enumerate(parts.dictionary.to_pylist()):
                # Documents count by their place in the range, so that rows sharing an id stay apart.
                own = codes == code
                lists = [np.flatnonzero(own & (failed >> n & 1 == 1)) for n in range(len(FILTERS))]
                sizes = np.array(list(removal_sizes(lists, [np.flatnonzero(own & good), np.flatnonzero(own & toxic)])), dtype=np.int64)
                documents = np.full(len(sizes), own.sum())
                columns = [pa.array([part] * len(sizes)), *map(pa.array, [sizes[:, 0], sizes[:, 1], documents, *sizes.T[2:]])]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "filter", "before", "documents", "removed", "good_lost", "toxic_lost"]
    ranges = judged.repartitionByRange("part", "id", "digest").sortWithinPartitions("part", "id")
    sizes = ranges.select("part", "failed", "good", "toxic").mapInArrow(count, "part string, " + ", ".join(f"{n} long" for n in names[1:]))
    return sizes.groupBy(names[:3]).agg(*[F.sum(n).alias(n) for n in names[3:]])


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """One row per part, order of the five filters and step, with what the step does there.

    A document fails A with under 200 words, B if under half of its words are distinct, C if
    over 3 % of its characters are capitals, D with any of ``#$%&*|``, and E if a document
    with a smaller id, in any part, has the same text.  Columns: part, filter_order, step,
    and the numbers of documents kept after the step, removed by it, redundant (removed
    before, though they fail the filter), unique_fails (failing no other filter), good_lost
    and toxic_lost (removed with that label), and shapley (removed by the filter, summed over
    all orders).

    Null texts count as empty and null parts as ''.  Repeated rows and rows that share an id
    count one by one; none of them is a copy of the other.  A null id is neither smaller nor
    larger than others and has no label.  Of an id's repeated labels the highest counts.
    Without documents there are no rows.
    """
    staging = Staging(docs.sparkSession, "filter-audit")
    empty = F.lit("")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, empty).alias("part"), F.coalesce(text_col, empty).alias("text"))
    judged = staging.write(with_failures(source))
    # A text's first document meets itself under (text, id); so even a text with countless copies has no hot key.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copied = F.when(F.col("first").isNull() & F.col("id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    labelled = staging.write(
        judged.join(first, ["digest", "id"], "left")
        .join(known, "id", "left")
        .select(
            "id",
            "part",
            "digest",
            F.col("failed").bitwiseOR(copied).alias("failed"),
            *[F.coalesce(F.col(label) == 1, F.lit(False)).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic"))],
        )
    )
    orders = [
        ("".join(order), step + 1, FILTERS.index(own), sum(1 << FILTERS.index(f) for f in order[:step]))
        for order in permutations(FILTERS)
        for step, own in enumerate(order)
    ]
    steps = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, filter long, before long")
    own_filter, so_far = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    alone = (F.lit((1 << len(FILTERS)) - 1) - F.expr("shiftleft(1L, int(filter))")) == F.col("before")
    return (
        removals(labelled)
        .join(F.broadcast(steps), ["filter", "before"])
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
            "removed",
            (F.max(F.when(F.col("before") == 0, F.col("removed"))).over(own_filter) - F.col("removed")).alias("redundant"),
            F.max(F.when(alone, F.col("removed"))).over(own_filter).alias("unique_fails"),
            "good_lost",
            "toxic_lost",
            F.sum("removed").over(own_filter).alias("shapley"),
        )
    )
