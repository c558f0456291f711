"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of its shingles' 64-bit hashes.  Two
fingerprints within ``radius`` bits of each other must be linked without comparing all
pairs.  Each of the 64 bits gets a non-zero vector of ``radius + 1`` bits; every non-zero
vector of that length then defines a mask, made of the bits whose vectors have an odd
overlap with it.  For any ``radius`` bits some mask avoids them all, so two fingerprints
that near agree on all of that mask and meet in its table, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.components import connected_components
from salesmart.llm.staging import Staging

BITS = 64
SEED = 42
# Shingles whose bits are counted at once, which bounds memory on very long texts.
COUNTED_AT_ONCE = 1 << 15
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: A-Z lower-cased, words split at ASCII white space.

    A bit is set if more than half of the shingles' hashes set it.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    total = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=total)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, COUNTED_AT_ONCE):
        part = hashes[start : start + COUNTED_AT_ONCE].view(np.uint8)
        set_bits += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks, as signed longs, of which at least one avoids any ``radius`` given bits."""
    vectors = range(1, 1 << (radius + 1))
    masks = [
        sum(1 << bit for bit in range(BITS) if (vector & vectors[bit % len(vectors)]).bit_count() % 2)
        for vector in vectors
    ]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def with_fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, print), one for each row of ``docs``."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "print"])

    return source.mapInArrow(prints, f"id {id_type}, print bigint")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges (node, near) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints.  Those that share a table's key with another
    one emit every value half the radius away, over the bits that the mask leaves free.
    Two fingerprints share such a value if and only if they are near, and each is linked to
    the smallest one it shares a value with, so even a very large group of near copies
    makes a number of rows in proportion to its size.
    """
    if radius != 2:
        raise ValueError("links are exact for a radius of 2 bits")
    masks = covering_masks(radius)
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])))
    keyed = keyed.withColumnsRenamed({"pos": "table", "col": "key"})
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = keyed.join(shared, ["table", "key"])
    free = F.element_at(
        F.array(
            *[
                F.array(F.lit(0).cast("bigint"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(BITS) if not mask >> b & 1])
                for mask in masks
            ]
        ),
        F.col("table") + 1,
    )
    halfway = met.select("print", F.explode(free).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle")
    )
    least = halfway.groupBy("middle").agg(F.min("print").alias("near"), F.max("print").alias("last"))
    least = least.where("near != last").drop("last")
    return halfway.join(least, "middle").where("print != near").select(F.col("print").alias("node"), "near").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: (id_col, fingerprint as 16 hex digits, component_id).

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Texts that are null or hold no word share fingerprint zero and are linked like any
    others.  Repeated rows each get a row; a null id takes part but never names a group
    unless the group has no other id.  Other columns of ``docs`` are ignored.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    printed = staging.write(with_fingerprints(docs, shingle_words, id_col, text_col))
    firsts = printed.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(firsts.select("print"), radius), staging)
    rooted = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("print", "component_id")
    return printed.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each group, that whose id names it; rows without an id are kept."""
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("kept_id")).distinct()
    named = docs.join(kept, docs[id_col] == kept["kept_id"], "left_semi")
    return named.dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))
