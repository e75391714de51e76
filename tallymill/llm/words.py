"""Word splitting for batches of texts, and 64-bit hashing of words and word n-grams.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.arrays import ArrowColumn, from_binary, mix64

LINE_FEED = ord("\n")
SPACE = ord(" ")

# Spans up to this size are hashed in bulk, eight bytes at a time; longer ones individually.
_SHORT_SPAN_BYTES = 64
# An odd multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i] : ends[i]]``; ``bounds`` holds the per-text word offsets.

    ``text_bounds`` holds byte offsets into ``data``, where each text is followed by one line feed.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: ArrowColumn, lower: bool = False) -> WordSpans:
    """Split texts into words. If ``lower`` is set, first lowercase ASCII A-Z only."""
    filled = texts.cast(pa.string()).fill_null("")
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(filled) if lower else filled, "", "\n"
    )
    data, text_bounds = from_binary(terminated)
    edges = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span, independently of the span's position in ``data``."""
    chunks = sliding_uint64(data)
    sizes = ends - starts

    def update_hash(
        state: np.ndarray, pos: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        return mix64(state ^ (chunks[pos] << excess_bits))

    hashes = update_hash(sizes.view(np.uint64) * _GOLDEN_RATIO_64, starts, sizes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        hashes[pending] = update_hash(
            hashes[pending], starts[pending] + offset, sizes[pending] - offset
        )
        pending = pending[sizes[pending] > offset + 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_word_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` words starting at each position. N-grams may cross text boundaries."""
    ngram_hashes = hashes.copy()
    for shift in range(1, n):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes[:-shift] += hashes[shift:]
    return mix64(ngram_hashes)
