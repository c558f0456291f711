"""Exact removal of long byte strings that occur earlier in the corpus, by suffix sorting.

Equal strings must meet in one task although they lie anywhere.  Each window of the wanted
length is therefore dealt by its anchor, the smallest hash of its short grams: equal windows
have equal anchors.  Windows whose anchor occurs only once can't repeat and go no further.
The rest is suffix-sorted with the difference cover of 3: triples at two of three
positions are sorted and named, the names' order is found in the same way, the remaining
suffixes are merged in, and neighbours in the order are compared over the whole length.
Stretches of text none of whose windows shares its hash with another are left out before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import Staging, free_names

# Bytes of an anchor's gram.  Shorter ones also recur by chance, the more often the larger the corpus is.
GRAM = 48
FILTER_BITS = 1 << 27  # fixed size of the filter for repeated anchors; an exact step follows it
BITMAP_BITS = 1 << 15  # bits in one of Spark's bitmaps
HASHED_AT_ONCE = 1 << 14  # bytes of text: enough to spread the cost of a call, few enough for the processor's cache
MOST_STARTS = 128  # windows in one stretch of text
SORTED_AT_ONCE = 1 << 20  # bytes in one suffix array; names then fit three to a long
TASK_BYTES = 4 << 20  # of text to sort in one task
MOST_STRETCHES = 2_000  # of one anchor; more are compared window by window


def slide(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = choose(values[:-done], values[done:])
        done *= 2
    return choose(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def gram_hashes(raw: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 63-bit hash above 0 of every ``size`` consecutive bytes, from hashes of two parts, which may overlap."""
    hashes, width = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < size:
        step = min(width, size - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        width += step
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.maximum((hashes ^ (hashes >> np.uint64(29))) >> np.uint64(1), np.uint64(1))


def text_blocks(texts: pa.Array, length: int) -> Iterator[tuple[int, list[bytes]]]:
    """Blocks of consecutive texts as bytes, each with the number of its first text; blocks under ``length`` are left out."""
    first, block, size = 0, [], 0
    for row, text in enumerate(texts):
        block.append((text.as_py() or "").encode())
        size += len(block[-1])
        if size >= HASHED_AT_ONCE or row == len(texts) - 1:
            if size >= length:
                yield first, block
            first, block, size = row + 1, [], 0


def anchors_of(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of the texts strung together (0 if it lies in several), and the hash of every gram."""
    grams = gram_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    anchors = slide(np.minimum, grams, length - GRAM + 1)
    sizes = np.array(list(map(len, texts)))
    ends = np.repeat(np.cumsum(sizes), sizes)[: len(anchors)]
    anchors[np.arange(length, length + len(anchors)) > ends] = 0
    return anchors, grams


def anchor_grams(anchors: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The hashes of all grams that are some window's anchor, each as often as it stands in the text."""
    width = len(grams) - len(anchors) + 1
    return grams[grams == slide(np.maximum, np.pad(anchors, width - 1), width)]


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Ranks that order all suffixes by at least their first ``depth`` symbols (which are above 0)."""
    size = len(text)
    padded = np.concatenate([text, np.zeros(3, dtype=np.int64)])
    base = int(padded.max()) + 1
    first, second = np.arange(1, size, 3), np.arange(2, size, 3)
    sample = np.concatenate([first, second])
    triples = (padded[sample] * base + padded[sample + 1]) * base + padded[sample + 2]
    distinct, names = np.unique(triples, return_inverse=True)
    names = names.astype(np.int64) + 1
    if len(distinct) < len(sample) and depth > 3:
        # A symbol below all names keeps the two halves apart.
        joined = np.concatenate([names[: len(first)] + 1, [1], names[len(first) :] + 1])
        names = np.delete(suffix_ranks(joined, -(-depth // 3) + 1), len(first))
    ranks = np.zeros(size + 3, dtype=np.int64)
    ranks[sample] = names
    wide = int(ranks.max()) + 1

    def after_one(at: np.ndarray) -> np.ndarray:
        return padded[at] * wide + ranks[at + 1]

    def after_two(at: np.ndarray) -> np.ndarray:
        return (padded[at] * base + padded[at + 1]) * wide + ranks[at + 2]

    rest = np.arange(0, size, 3)
    rest = rest[np.argsort(after_one(rest), kind="stable")]
    sample = sample[np.argsort(names, kind="stable")]
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(after_one(first), after_one(rest)) + np.searchsorted(after_two(second), after_two(rest))
    place = np.maximum.accumulate(before) + np.arange(len(rest))
    order = np.empty(size, dtype=np.int64)
    others = np.ones(size, dtype=bool)
    others[place] = False
    order[place] = rest
    order[others] = sample
    result = np.empty(size, dtype=np.int64)
    result[order] = np.arange(1, size + 1)
    return result


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, in corpus order, the window starts whose window also starts earlier."""
    raw = np.frombuffer(b"".join(stretches) + b"\0" * 8, dtype=np.uint8)
    sizes = np.array(list(map(len, stretches)))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    starts = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
    ranks = suffix_ranks(raw[:-8].astype(np.int64) + 1, length)
    order = starts[np.argsort(ranks[starts], kind="stable")]
    eights = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw, strides=(1,))
    equal = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        equal = equal[eights[order[equal - 1] + at] == eights[order[equal] + at]]
    opens = np.ones(len(order), dtype=bool)
    opens[equal] = False
    heads = np.flatnonzero(opens)
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    again = np.sort(order[order != earliest])
    return [part - begin for part, begin in zip(np.split(again, np.searchsorted(again, begins[1:])), begins, strict=True)]


def may_repeat(stretches: list[bytes], length: int) -> np.ndarray:
    """For each stretch, whether one of its windows has the same hash as another window of the stretches."""
    sizes = np.array(list(map(len, stretches)))
    counts = sizes - length + 1
    firsts = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - firsts, counts)
    hashes = gram_hashes(np.frombuffer(b"".join(stretches), dtype=np.uint8), length)[starts]
    _, numbers, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.maximum.reduceat(times[numbers], firsts) > 1


def runs(starts: np.ndarray) -> np.ndarray:
    """First and last of every run of consecutive numbers, as pairs."""
    if not len(starts):
        return np.empty((0, 2), dtype=np.int64)
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return np.column_stack([starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]])


def _bitmap(keys: DataFrame, staging: Staging) -> np.ndarray:
    """A filter of the rows' non-negative ``key``, built from bitmaps that Spark aggregates."""
    number = F.pmod("key", F.lit(FILTER_BITS)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
    maps = staging.write(maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))
    table = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for row in maps.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    staging.drop(maps)
    return table.ravel()


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & (FILTER_BITS - 1)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _prefiltered(rows: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The rows whose ``key`` may be in the filter, so that a join needn't shuffle the others."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column("key").to_numpy())))

    return rows.mapInArrow(keep, rows.schema)


def _stretches(source: DataFrame, bitmap: np.ndarray, length: int) -> DataFrame:
    """Rows (id, tie, start, anchor, bytes, periodic): text whose windows share an anchor that may repeat.

    Only a periodic stretch, which holds its anchor more than once, can repeat itself.
    """
    shared = source.sparkSession.sparkContext.broadcast(bitmap)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            rows, starts, anchors, parts, periodic = [], [], [], [], []
            for first_row, texts in text_blocks(batch.column(2), length):
                raw = b"".join(texts)
                own, grams = anchors_of(texts, length)
                opens = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                kept = (own[opens] > 0) & may_hold(bits, own[opens].astype(np.int64))
                ends = np.append(opens[1:], len(own))
                begins = np.cumsum([0, *map(len, texts)])
                places = np.searchsorted(begins, opens[kept], side="right") - 1
                for place, begin, first, end in zip(places.tolist(), begins[places].tolist(), opens[kept].tolist(), ends[kept].tolist(), strict=True):
                    for at in range(first, end, MOST_STARTS):
                        rows.append(first_row + place)
                        starts.append(at - begin)
                        anchors.append(int(own[first]))
                        last = min(end, at + MOST_STARTS)
                        parts.append(raw[at : last + length - 1])
                        periodic.append(np.count_nonzero(grams[at : last + length - GRAM] == own[first]) > 1)
            taken = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(starts, pa.int32())]
            columns += [pa.array(anchors, pa.int64()), pa.array(parts, pa.binary()), pa.array(periodic, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "tie", "start", "anchor", "bytes", "periodic"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {id_type}, tie bigint, start int, anchor bigint, bytes binary, periodic boolean")


def _sorted_shares(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Suffix-sorts stretches that come ordered by anchor, a share of whole anchors at a time."""

    def sort_share(share: pd.DataFrame) -> pd.DataFrame:
        share = share[may_repeat(share["bytes"].tolist(), length)]
        if share.empty:
            return share[["one", "two"]].assign(spans=pd.Series(dtype=object))
        share = share.sort_values(["id", "tie", "start"], na_position="first")
        found = repeated_starts(share["bytes"].tolist(), length)
        spans = [runs(starts).ravel() for starts in found]
        return share[["one", "two"]].assign(spans=spans)[[len(span) > 0 for span in spans]]

    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True) if len(held) else batch
        while len(held):
            filled = held["bytes"].map(len).cumsum().to_numpy()
            if filled[-1] <= SORTED_AT_ONCE // 2:
                break
            anchors = held["anchor"].to_numpy()
            closes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            fitting = closes[filled[closes - 1] <= SORTED_AT_ONCE] if len(closes) else closes
            end = int(fitting[-1]) if len(fitting) else int(closes[0]) if len(closes) else 0
            if not end:
                break
            yield sort_share(held.iloc[:end])
            held = held.iloc[end:].reset_index(drop=True)
    if len(held):
        yield sort_share(held)


def repeated_spans(docs: DataFrame, length: int, staging: Staging) -> DataFrame:
    """Rows (id, tie, first, last): runs of window starts of ``docs`` (id, tie, text) that repeat earlier text."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, dtype=np.uint64)]
            for _, texts in text_blocks(batch.column(0), length):
                found.append(anchor_grams(*anchors_of(texts, length)))
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(counts)], ["anchor", "n"])

    anchors = docs.select("text").mapInArrow(select, "anchor bigint, n bigint")
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select(F.col("anchor").alias("key"))
    marked = _stretches(docs, _bitmap(repeated, staging), length)
    named = marked.withColumns(
        {"one": F.xxhash64("bytes"), "two": F.xxhash64("bytes", F.lit(1)), "windows": F.octet_length("bytes") - length + 1}
    )
    stretches = staging.write(named)

    # Of equal stretches all but the first repeat earlier text in full, so only first ones are sorted.
    place = ["id", "tie", "start"]
    kinds = stretches.groupBy("anchor", "one", "two").agg(
        F.min(F.struct(*place)).alias("owner"), F.count("*").alias("n"), F.max("periodic").alias("periodic")
    )
    kinds = staging.write(kinds)
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("periodic").alias("any_periodic"))
    firsts = kinds.join(crowds.where("kinds > 1 or any_periodic"), "anchor").select("one", "two", "owner.*", "kinds")
    keys = ["one", "two", "tie", "start"]
    firsts = firsts.withColumnRenamed("id", "owner_id")
    key = F.xxhash64(*keys).bitwiseAND(F.lit((1 << 63) - 1)).alias("key")
    candidates = _prefiltered(stretches.select(key, "anchor", *keys, "id", "bytes"), _bitmap(firsts.select(key), staging))
    texts = candidates.drop("key").join(firsts, keys).where(F.col("id").eqNullSafe(F.col("owner_id")))
    texts = staging.write(texts.drop("owner_id").dropDuplicates(["one", "two"]))

    sorted_bytes = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    dealt = texts.where(F.col("kinds") <= MOST_STRETCHES).select("one", "two", "anchor", "id", "tie", "start", "bytes")
    dealt = dealt.repartition(1 + sorted_bytes // TASK_BYTES, "anchor").sortWithinPartitions("anchor")
    inner = dealt.mapInPandas(lambda batches: _sorted_shares(batches, length), "one bigint, two bigint, spans array<int>")

    # Very common anchors: each window goes its own way, so that no task gets them all.
    crowded = texts.where(F.col("kinds") > MOST_STRETCHES)
    offsets = F.sequence(F.lit(0), F.octet_length("bytes") - length)
    windows = crowded.select("one", "two", "id", "tie", "start", "bytes", F.explode(offsets).alias("at"))
    windows = windows.select("one", "two", F.struct("id", "tie", (F.col("start") + F.col("at")).alias("start")).alias("place"), "at", F.substring("bytes", F.col("at") + 1, F.lit(length)).alias("window"))
    windows = windows.withColumns({"w1": F.xxhash64("window"), "w2": F.xxhash64("window", F.lit(1))}).drop("window")
    firsts = windows.groupBy("w1", "w2").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts, ["w1", "w2"]).where("place != earliest")
    later = later.groupBy("one", "two").agg(F.flatten(F.collect_list(F.array("at", "at"))).alias("spans"))

    inside = inner.unionByName(later)
    owners = kinds.select("one", "two", "owner", "n").join(inside, ["one", "two"], "left")
    owners = owners.where("n > 1 or spans is not null").drop("n")
    whole = F.array(F.lit(0), F.col("windows") - 1)
    spans = stretches.select("one", "two", *place, "windows").join(owners, ["one", "two"])
    is_first = F.struct(*place).eqNullSafe(F.col("owner"))
    spans = spans.select(*place, F.when(is_first, F.col("spans")).otherwise(whole).alias("spans"))
    pair = F.explode(F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)))
    spans = spans.where("spans is not null").withColumn("at", pair)
    found = staging.write(spans.select(
        "id", "tie", (F.col("start") + F.col("spans")[F.col("at")]).alias("first"), (F.col("start") + F.col("spans")[F.col("at") + 1]).alias("last")
    ))
    staging.drop(stretches, kinds, texts)
    return found


def remove_repeated_text(
    docs: DataFrame, length: int = 100, as_text: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cuts every byte covered by a string of ``length`` bytes that also starts earlier in ``docs``.

    Earlier means in a document with a smaller id, or in the same document further ahead;
    overlaps count, matches never cross documents, and all strings are judged on the texts as
    they come.  The result has every row and column of ``docs`` and adds ``kept`` (the
    remaining bytes strung together), ``n_bytes``, ``n_removed`` and ``n_spans``.  With
    ``as_text``, ``kept`` is text, without the parts of characters that a cut went through.

    A null text counts as empty.  A null id comes before all others.  Different texts under
    one id are ordered by a hash; a row repeated whole is the same document, so each copy gets
    the same answer.
    Columns of ``docs`` may have any names; those named like added ones are replaced.
    """
    staging = Staging(docs.sparkSession, "repeated-text")
    tie = F.xxhash64(text_col).alias("tie")
    source = docs.select(F.col(id_col).alias("id"), tie, F.col(text_col).alias("text"))
    spans = repeated_spans(source, length, staging)
    cuts = spans.groupBy("id", "tie").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("cuts"))
    places, cut_id, cut_tie = free_names(docs, "cuts", "cut_id", "cut_tie")
    cuts = cuts.select(F.col("id").alias(cut_id), F.col("tie").alias(cut_tie), F.flatten(F.transform("cuts", lambda c: F.array(c["first"], c["last"]))).alias(places))
    same = F.col(id_col).eqNullSafe(F.col(cut_id)) & (F.xxhash64(text_col) == F.col(cut_tie))
    joined = docs.join(cuts, same, "left").drop(cut_id, cut_tie)
    added = f"kept {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint"
    fields = [f for f in docs.schema if f.name not in ("kept", "n_bytes", "n_removed", "n_spans")]
    names = [f.name for f in fields]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed, counts = [], [], [], []
            for text, own in zip(batch.column(text_col), batch.column(places), strict=True):
                raw = (text.as_py() or "").encode()
                parts, at, n, end = [], 0, 0, -1
                pairs = own.as_py() or []
                for first, last in zip(pairs[::2], pairs[1::2], strict=True):
                    if first > end:
                        parts.append(raw[at:first])
                        n += 1
                    end = max(end, last + length)
                    at = end
                parts.append(raw[at:])
                kept.append(b"".join(parts))
                totals.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                counts.append(n)
            rest = pa.array([part.decode(errors="ignore") for part in kept]) if as_text else pa.array(kept, pa.binary())
            columns = [batch.column(name) for name in names] + [rest, *(pa.array(v, pa.int64()) for v in (totals, removed, counts))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return joined.select(*names, places).mapInArrow(cut, f"{schema}, {added}")
