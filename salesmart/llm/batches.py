"""Arrow batches of rows with texts of very different lengths, and the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_AT_ONCE = 8_000_000  # bytes


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``TEXT_AT_ONCE`` bytes of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Runs of anything but white space, only A to Z in lower case, of all texts together.

    Returns where each text's words begin and the last one's end, the distinct words, and
    for every word in order its place among the distinct ones.  Null counts as empty.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    numbers = words.indices.to_numpy()
    filled = pc.binary_length(words.dictionary).to_numpy() > 0  # white space at an end leaves an empty word
    if not filled.all():
        kept = filled[numbers]
        bounds, numbers = np.append(0, np.cumsum(kept))[bounds], (np.cumsum(filled) - 1)[numbers[kept]]
    return bounds, words.dictionary.filter(pa.array(filled)), numbers


def to_list(column: pa.Array) -> list:
    """The column as a list, by way of numpy, which is much faster for many short strings."""
    return column.to_numpy(zero_copy_only=False).tolist()
