"""Vectorized shingling and set segmentation for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from casemill.llm.arrays import (
    offsets,
    concat_ranges,
    run_ids,
    run_sums,
    mix64,
    split_words,
)

SLICE_BYTES = 3 << 20

# The segment count grows with the inverse square of the threshold. Below this it would exceed 100 per shingle.
MIN_SIMILARITY_PERCENT = 10


class Segments(NamedTuple):
    """A batch of shingle sets, each partitioned into ``per_set`` segments.

    ``subsets`` holds each segment's signature: the sum of its shingle hashes and a hash of its band and position.
    """

    per_set: np.ndarray
    sizes: np.ndarray
    subsets: np.ndarray
    shingles: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return np.repeat(self.subsets, self.sizes) - self.shingles


class EncodedShingles(NamedTuple):
    """Dictionary-encoded shingle sets of the given ``sizes``.

    ``numbers`` holds indices into the distinct ``shingles``, each of which is a packed sequence of word ids.
    """

    words: pa.Array
    shingles: pa.Array
    numbers: np.ndarray
    sizes: np.ndarray


class JaccardSimilarity:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` words yields
    a single shingle. A text without words yields none and matches nothing.

    Set sizes are grouped into bands wide enough that any smaller match falls in a set's own band or the one below.
    Each pair is compared using the segmentation of the smaller set's band.
    """

    def __init__(self, shingle_words: int = 5, percent: int = 80):
        if shingle_words < 1 or not MIN_SIMILARITY_PERCENT <= percent <= 100:
            raise ValueError(
                f"shingles need a word or more, and the similarity from {MIN_SIMILARITY_PERCENT} to 100 percent"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(-(-starts[-1] * 100 // min(percent, 90)))
        self._band_starts = np.array(starts)

    def links(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.percent * (size + other_sizes - overlaps)

    def numbered_shingles(
        self, texts: pa.Array, vocabulary: pa.Array | None = None
    ) -> EncodedShingles:
        """Losslessly encode each text's distinct shingles. Words in ``vocabulary`` use their index there as an id."""
        words, word_ids, n_words = split_words(pc.ascii_lower(texts))
        if vocabulary is not None:
            vocab_indices = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
            word_ids = np.where(
                vocab_indices >= 0,
                vocab_indices,
                len(vocabulary) + np.arange(len(words)),
            )[word_ids]
        # Pad each text with -1 so that a short text still yields one full-width shingle.
        text_offsets = offsets(n_words + self.shingle_words)
        padded = np.full(text_offsets[-1], -1, np.int32)
        padded[concat_ranges(text_offsets[:-1], n_words)] = word_ids
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        windows = sliding_window_view(padded, self.shingle_words)[
            concat_ranges(text_offsets[:-1], counts)
        ]
        packed = pa.Array.from_buffers(
            pa.binary(4 * self.shingle_words),
            len(windows),
            [None, pa.py_buffer(windows)],
        )
        encoded = packed.dictionary_encode()
        text_shingle_keys = run_ids(counts) << 32 | encoded.indices.to_numpy()
        text_shingle_keys.sort()
        is_first = np.diff(text_shingle_keys, prepend=-1) != 0
        return EncodedShingles(
            words,
            encoded.dictionary,
            text_shingle_keys[is_first].astype(np.int32),
            run_sums(is_first, counts),
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in ascending order, and the count per text."""
        words, word_ids, n_words = split_words(pc.ascii_lower(texts))
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
        )
        # Pad each text with zeros so that a short text still yields one full-width shingle.
        text_offsets = offsets(n_words + self.shingle_words)
        padded = np.zeros(text_offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(text_offsets[:-1], n_words)] = word_hashes[word_ids]
        rolling_hashes = np.zeros(text_offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            rolling_hashes *= 0x9E3779B97F4A7C15
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        hashes = mix64(rolling_hashes[concat_ranges(text_offsets[:-1], counts)])
        bounds = offsets(counts)
        for shingle_hashes in np.split(hashes, bounds[1:-1]):
            shingle_hashes.sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[bounds[:-1][counts > 0]] = True
        return hashes[is_first], run_sums(is_first, counts)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._band_starts, sizes, side="right") - 1

    def reaches(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return whether each set can have a match in its own band (offset 0) or the one below (offset 1)."""
        return (sizes > 0) & (
            self.band(-(-sizes * self.percent // 100)) <= self.band(sizes) - band_offset
        )

    def _largest(self, bands: np.ndarray) -> np.ndarray:
        return self._band_starts[bands + 1] - 1

    def _greatest_difference(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 - self.percent) * (sizes + other_sizes) // (100 + self.percent)

    def _segment_count(self, bands: np.ndarray) -> np.ndarray:
        """Return about 25% more than each band's maximum symmetric difference, so frequent segments can be skipped."""
        max_differences = self._greatest_difference(
            self._largest(bands), self._largest(bands) * 100 // self.percent
        )
        return max_differences + max_differences // 4 + 2

    def equal_segments(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return how many segments each set must share with any match, larger or smaller, compared in that band."""
        bands = self.band(sizes) - band_offset
        max_match_sizes = (
            self._largest(bands) if band_offset else sizes * 100 // self.percent
        )
        return self._segment_count(bands) - self._greatest_difference(
            sizes, max_match_sizes
        )

    def spare_allowance(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return the slack in each set's probe budget of 2 steps per segment.

        A set can skip this many steps and still find every match up to its own size in that band.
        """
        bands = self.band(sizes) - band_offset
        max_differences = self._greatest_difference(
            sizes, np.minimum(sizes, self._largest(bands))
        )
        return 2 * self._segment_count(bands) - max_differences - 1

    def segments(
        self,
        hashes: np.ndarray,
        sizes: np.ndarray,
        is_selected: np.ndarray,
        band_offset: int,
    ) -> Segments:
        """Partition the selected sets from :meth:`hashed_shingles` into segments for their band or the one below."""
        shingles = hashes[np.repeat(is_selected, sizes)]
        sizes = sizes[is_selected]
        bands = self.band(sizes) - band_offset
        segments_per_set = self._segment_count(bands)
        # Segments are hash ranges, so they are contiguous within a sorted set.
        segment_indices = (shingles >> 33).astype(np.int64) * np.repeat(
            segments_per_set, sizes
        ) >> 31
        counts = np.bincount(
            np.repeat(offsets(segments_per_set)[:-1], sizes) + segment_indices,
            minlength=segments_per_set.sum(),
        )
        position_hashes = mix64(concat_ranges(bands + 1 << 40, segments_per_set))
        return Segments(
            segments_per_set,
            counts,
            run_sums(shingles, counts) + position_hashes,
            shingles,
        )
