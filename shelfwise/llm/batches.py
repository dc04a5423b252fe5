"""Executor-side text helpers: split Arrow batches into size-bounded chunks and tokenise them into numpy arrays."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

Rows = pa.Array | pa.RecordBatch


def split_by_size(rows: Rows, sizes: np.ndarray, limit: int) -> Iterator[Rows]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below ``limit``."""
    slice_starts = np.flatnonzero(run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        rows.slice(start, end - start)
        for start, end in pairwise([*slice_starts, len(rows)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        yield from split_by_size(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        )


def map_text_chunks(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``schema`` by applying ``compute_columns`` to each text chunk."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            passthrough_columns = {
                name: chunk[name] for name in chunk.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough_columns | compute_columns(chunk["text"]))

    return df.mapInArrow(
        process_partition,
        StructType([*df.drop("text").schema, *StructType.fromDDL(schema)]),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive slices to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array, num_groups: int
) -> pa.Array:
    """Collect values into ``num_groups`` lists. The input must be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def get_buffer_and_offsets(array: pa.LargeBinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the contiguous data buffer (zero-copy) and offsets of a binary array without nulls."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    data, offsets = get_buffer_and_offsets(texts.cast(pa.large_binary()).fill_null(b""))
    return data.to_pybytes(), offsets


def split_bytes(data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at consecutive int64 offsets into a binary array, without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def bytes_matching(data: bytes, pattern: str) -> np.ndarray:
    """Return a mask of the bytes that match the pattern when read as code points."""
    regex = re.compile(pattern)
    lookup_table = bytes(bool(regex.fullmatch(chr(value))) for value in range(256))
    return np.frombuffer(data.translate(lookup_table), bool)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


class Words:
    """A tokenised chunk of texts, with words indexed across the chunk. The pattern must match all non-ASCII characters.

    ``counts`` and ``firsts`` hold each text's word count and first word index; ``owners`` holds each word's text index.
    """

    def __init__(self, texts: pa.Array, pattern: str):
        self._data, self._bounds = text_bytes(texts)
        is_word_byte = bytes_matching(self._data, pattern)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self._bounds)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        """Return the words as byte strings."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return split_bytes(self._data, offsets).take(np.arange(1, len(offsets), 2))

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given sorted, disjoint word spans removed, each with its trailing separator."""
        offsets = np.full(2 * len(starts) + 2, len(self._data))
        offsets[0], offsets[1:-1:2] = 0, self.starts[starts]
        offsets[2::2] = np.minimum(
            self.ends[ends - 1] + 1, self._bounds[self.owners[starts] + 1]
        )
        retained_data, _ = get_buffer_and_offsets(
            split_bytes(self._data, offsets).take(np.arange(0, len(offsets), 2))
        )
        bytes_removed_before = sizes_to_offsets(np.diff(offsets)[1::2])[
            np.searchsorted(starts, self.firsts)
        ]
        return (
            split_bytes(retained_data, self._bounds - bytes_removed_before)
            .cast(pa.binary())
            .view(pa.string())
        )
