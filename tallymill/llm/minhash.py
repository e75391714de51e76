"""Select one representative per group of near duplicates, so statistics count each group once.

Texts are matched by MinHash LSH banding, without verifying candidate pairs. This is sufficient for
weighting examples; to remove duplicate documents, use the exact join in ``jaccard``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, xxhash64

from tallymill.llm.arrays import sizes_to_offsets, from_binary, mix64, concat_ranges
from tallymill.llm.bundles import slice_texts_by_size
from tallymill.llm.vectors import to_lists
from tallymill.llm.words import sliding_uint64
from tallymill.operators.sizing import repartition_across_cores

# A small edit may change a duplicate's hash in some bands, but very rarely in all of them.
_NUM_BANDS = 8
_HASH_MULTIPLIERS = (
    mix64(np.arange(1, 2 * _NUM_BANDS + 1, dtype=np.uint64)) | 1
).astype(np.uint32)
# Unlike word shingles, byte shingles also work for scripts written without spaces.
_SHINGLE_BYTES = 16
_BLOCK_BYTES = 1 << 16


def hash_text() -> Column:
    """Hash ``text`` into a ``key`` column, which also gives a deterministic pseudorandom order."""
    return xxhash64("text").alias("key")


def select_representatives(docs: DataFrame, group_col: str) -> DataFrame:
    """Return distinct ``(group_col, key)`` for texts with the minimum ``hash_text`` in every band.

    Rows are compared only within the same ``group_col`` value. Each group keeps at least one text.
    """

    @arrow_udf("array<bigint>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        blocks = [
            _compute_band_hashes(texts[block])
            for block in slice_texts_by_size(texts, _BLOCK_BYTES)
        ]
        return to_lists(np.concatenate(blocks))

    bands_df = repartition_across_cores(docs).select(
        group_col, hash_text(), posexplode(hash_bands("text"))
    )
    min_keys_df = bands_df.groupBy(group_col, "pos", "col").agg(
        F.min("key").alias("key")
    )
    return (
        min_keys_df.groupBy(group_col, "key")
        .count()
        .filter(col("count") == _NUM_BANDS)
        .drop("count")
    )


def _compute_band_hashes(texts: pa.Array) -> np.ndarray:
    """Compute two MinHash values per band for each text, ignoring ASCII whitespace and case."""
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    padded = pc.binary_join_element_wise(
        pc.binary_join(words, ""), " " * _SHINGLE_BYTES, ""
    )
    data, offsets = from_binary(padded)
    text_lengths = np.diff(offsets) - _SHINGLE_BYTES
    shingle_counts = np.maximum(text_lengths - _SHINGLE_BYTES + 1, 1)
    byte_windows = sliding_uint64(data).copy()
    hashes = mix64(mix64(byte_windows[:-8]) + byte_windows[8:]).astype(np.uint32)
    shingles = hashes[concat_ranges(offsets[:-1], shingle_counts)]
    starts = sizes_to_offsets(shingle_counts)[:-1]
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in _HASH_MULTIPLIERS
    ]
    return np.stack(min_hashes, axis=1).view(np.int64)
