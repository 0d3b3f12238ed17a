"""Array helpers for executor-side code. A ragged array is stored as a flat values array plus the length of each run."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 6 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    step_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches into slices with at most ``step_bytes`` of ``column``, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            offsets(run_lengths(offsets(sizes)[:-1] // step_bytes))
        ):
            yield batch.slice(start, end - start)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.diff(
        np.flatnonzero(values[1:] != values[:-1]), prepend=-1, append=len(values) - 1
    )


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run, returning 0 for empty runs. For boolean input, count the true values."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    run_offsets = offsets(lengths)
    indices = np.repeat(starts - run_offsets[:-1], lengths)
    indices += np.arange(run_offsets[-1])
    return indices


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each run into a binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    column: pa.BinaryArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_binary_array` into values and run lengths."""
    concatenated = pc.binary_join(to_list_array(column, np.array([len(column)])), b"")[
        0
    ]
    values = np.frombuffer(concatenated.as_buffer(), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the distinct words, the dictionary index of each occurrence, and the word count per text.
    """
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        run_sums(is_word, pc.list_value_length(parts).to_numpy()),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)
