"""Packing documents into token sequences of a fixed length by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.staging import Staging
from salesmart.llm.tokens import ID, word_encoder


def sum_of_squares_pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places items in bins one by one; returns each item's bin number and its offset there.

    An item goes where the sum, over all gaps, of the squared number of open bins with
    that gap becomes smallest: into a bin with some gap, or into a new one.  Ties take the
    fullest bin.  Items come longest first, so that short ones can close what long ones
    leave.  Lengths must lie between 1 and ``capacity``.
    """
    open_bins = np.zeros(capacity + 1, dtype=np.int64)  # number of open bins by gap; full ones don't count
    members: dict[int, list[int]] = {}
    gaps: list[int] = []
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        before = open_bins[size:]
        change = 2 * (open_bins[: capacity + 1 - size] - before) + 2
        change[0] = 1 - 2 * before[0]
        change[before == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        new = 2 * int(open_bins[capacity - size]) + 1 if size < capacity else 0
        if change[best] <= new:
            gap = size + best
            place = members[gap].pop()
            open_bins[gap] -= 1
        else:
            gap, place = capacity, len(gaps)
            gaps.append(capacity)
        bins[item], offsets[item] = place, capacity - gap
        gaps[place] = gap - size
        if gap > size:
            members.setdefault(gap - size, []).append(place)
            open_bins[gap - size] += 1
    return bins, offsets


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut only where longer than a sequence.

    One row per piece: (id_col, piece from 0, start in the document's ids, length,
    ids_crc32 of the little-endian unsigned 32-bit ids) and, on request, the ids
    themselves.  A null or empty text is the end id alone.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    ending = np.array([end_id], dtype=ID).tobytes()
    piece_bytes = sequence_tokens * ID.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in chain.from_iterable(text_slices(batch, 1) for batch in batches):
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, encoded in enumerate(encoder.encode(batch.column(1))):
                encoded += ending
                for piece, at in enumerate(range(0, len(encoded), piece_bytes)):
                    part = encoded[at : at + piece_bytes]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // ID.itemsize)
                    lengths.append(len(part) // ID.itemsize)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype=ID).astype(np.int32))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(sums, pa.int64()),
            ]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return source.mapInArrow(cut, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 4096,
    end_id: int = 1,
    pieces_per_group: int = 20_000,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Packs all documents into as few token sequences as the sum-of-squares rule finds.

    Returns the rows of :func:`token_pieces` with ``sequence_id`` and ``offset``, the
    piece's place there; pieces fill a sequence without gaps from 0.  Pieces are dealt
    at random into groups of about ``pieces_per_group``, packed side by side; a group
    leaves a sequence or two partly filled, so the loss stays far below a thousandth at
    any size.  Repeated rows are packed each; an empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "packing")
    cut = token_pieces(docs, tokenizer_path, sequence_tokens, end_id, with_ids, id_col, text_col)
    pieces = staging.write(cut.withColumn("row", F.monotonically_increasing_id()))
    groups = -(-pieces.count() // pieces_per_group) or 1
    numbered = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = sum_of_squares_pack(group["length"].to_numpy(), sequence_tokens)
        sequences = (group["group"].to_numpy() << 32) + bins
        return pd.DataFrame({"row": group["row"], "sequence_id": sequences, "offset": offsets})

    placed = numbered.groupBy("group").applyInPandas(place, "row bigint, sequence_id bigint, offset bigint")
    return pieces.join(placed, "row").drop("row")
