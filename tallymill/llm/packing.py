"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Each chunk starts as a partial partition: one context window holds it and the others are empty. The
two partial partitions with the largest imbalance are merged, pairing the fullest windows of one with
the emptiest of the other, until a single balanced partition remains. If its fullest window exceeds
the capacity, differencing is retried with more windows.

Documents are shuffled into pools of bounded size, which mixes sources and lengths, and each pool
is packed independently.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallymill.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    get_segment_ids,
    concat_ranges,
    to_binary,
)
from tallymill.llm.bundles import slice_texts_by_size
from tallymill.llm.vocabulary import TOKEN_ID_DTYPE

# Approximate per-pool limits on token id bytes and document count.
POOL_BYTES = 16 << 20
_DOCUMENTS_PER_POOL = 16_384
# Minimum split size, as a fraction of capacity, when splitting remainders to reduce padding.
_MIN_CHUNK_FRACTION = 1 / 32

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# A context window's token count and the indices of its chunks.
Window = tuple[int, tuple[int, ...]]


def pack_sequences(
    encoded_df: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack ``(doc_id, ids)`` into sequences of at most ``capacity`` tokens, with one row per chunk.

    Each document gets ``end_id`` appended, for a total of ``doc_tokens``. A chunk holds ``length`` of
    its ``ids`` from ``start``, placed at ``offset`` in ``sequence_id``. Sequences have no gaps.

    Long documents are first split into full sequences. Each document's remainder stays in one
    chunk, unless the pool's padding fraction would exceed ``max_padding``: in that case
    remainders are split at half the capacity, then at a quarter, and so on.

    Null or empty ids produce only the end id. Every row is packed, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored.
    """

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for batch in batches:
            for pool in slice_texts_by_size(
                batch["ids"], POOL_BYTES, POOL_BYTES // _DOCUMENTS_PER_POOL
            ):
                ids, doc_offsets = from_binary(batch["ids"][pool], TOKEN_ID_DTYPE)
                chunk_offsets, windows = _plan_packing(
                    doc_offsets, capacity, max_padding
                )
                doc_indices = (
                    np.searchsorted(doc_offsets, chunk_offsets[:-1], "right") - 1
                )
                window_ids, offsets_in_window = _locate_chunks(
                    windows, np.diff(chunk_offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][pool].take(doc_indices),
                        "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                        "length": np.diff(chunk_offsets),
                        "doc_tokens": np.diff(doc_offsets)[doc_indices],
                        "sequence_id": (batch["part"][0].as_py() << 32)
                        + num_sequences
                        + window_ids,
                        "offset": offsets_in_window,
                        "ids": to_binary(ids, chunk_offsets),
                    }
                )
                num_sequences += len(windows)

    end_token = lit(np.array(end_id, TOKEN_ID_DTYPE).tobytes())
    terminated_df = encoded_df.select(
        col("doc_id").cast("bigint"),
        concat(coalesce("ids", lit(b"")), end_token).alias("ids"),
    )
    # Sort so that a retried task builds identical sequences.
    shuffled_df = terminated_df.hint("rebalance", "doc_id").sortWithinPartitions(
        xxhash64("doc_id"), "doc_id", "ids"
    )
    return shuffled_df.withColumn("part", spark_partition_id()).mapInArrow(
        pack_pools, _CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble ``pack_sequences`` output into ``(sequence_id, ids, n_tokens, offsets)`` rows.

    The ids are padded to ``capacity`` unless the token count is a power of two. ``offsets`` holds
    each chunk's start position, for building attention masks.
    """
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    tokens = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences_df.select(
        "sequence_id",
        concat(tokens, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def partition_by_differencing(lengths: Sequence[int], count: int) -> list[Window]:
    """Partition chunks into at most ``count`` windows of near-equal load."""
    # Each partial partition is (negated imbalance, tie-breaker, max load, heap of non-empty windows).
    partitions = [(-size, i, size, [(size, (i,))]) for i, size in enumerate(lengths)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tie_break, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort()
        # Fill empty windows with the other partition's fullest, then merge the rest lightest with heaviest.
        for i in reversed(range(len(windows) + len(other_windows) - count)):
            load, chunks = heapq.heappop(windows)
            other_windows[i] = (
                load + other_windows[i][0],
                chunks + other_windows[i][1],
            )
        for window in other_windows:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, max(other_windows)[0])
        min_load = windows[0][0] if len(windows) == count else 0
        heapq.heappush(partitions, (min_load - max_load, tie_break, max_load, windows))
    return partitions[0][3] if partitions else []


def _plan_packing(
    doc_offsets: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, list[Window]]:
    """Return a pool's chunk offsets and windows, using the largest chunks ``max_padding`` allows."""
    max_windows = math.ceil(doc_offsets[-1] / (1 - max_padding) / capacity)
    chunk_size = capacity
    while True:
        chunk_offsets = _split_into_chunks(doc_offsets, capacity, chunk_size)
        is_min_size = chunk_size // 2 < capacity * _MIN_CHUNK_FRACTION
        windows = _try_pack_windows(
            np.diff(chunk_offsets).tolist(),
            capacity,
            math.inf if is_min_size else max_windows,
        )
        if windows:
            return chunk_offsets, windows
        chunk_size //= 2


def _try_pack_windows(
    lengths: list[int], capacity: int, max_windows: float
) -> list[Window] | None:
    """Pack chunks into windows within ``capacity``, or return None if that exceeds ``max_windows``."""
    num_windows = math.ceil(sum(lengths) / capacity)
    while num_windows <= max_windows:
        windows = partition_by_differencing(lengths, num_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return windows
        num_windows += max(math.ceil(overflow / capacity), num_windows // 400)
    return None


def _split_into_chunks(
    doc_offsets: np.ndarray, capacity: int, longest: int
) -> np.ndarray:
    def get_chunk_starts(
        starts: np.ndarray, counts: np.ndarray, step: int
    ) -> np.ndarray:
        return (
            np.repeat(starts, counts)
            + concat_ranges(np.zeros_like(starts), counts) * step
        )

    full_counts, remainders = np.divmod(np.diff(doc_offsets), capacity)
    remainder_starts = get_chunk_starts(
        doc_offsets[1:] - remainders, -(-remainders // longest), longest
    )
    return np.sort(
        np.concatenate(
            [
                get_chunk_starts(doc_offsets[:-1], full_counts, capacity),
                remainder_starts,
                doc_offsets[-1:],
            ]
        )
    )


def _locate_chunks(
    windows: list[Window], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's window index and its offset within that window."""
    chunk_ids = np.array([chunk_id for _, chunks in windows for chunk_id in chunks])
    window_offsets = sizes_to_offsets([len(chunks) for _, chunks in windows])
    window_ids = get_segment_ids(window_offsets)
    token_offsets = sizes_to_offsets(lengths[chunk_ids])
    order = np.argsort(chunk_ids)
    return (
        window_ids[order],
        (token_offsets[:-1] - token_offsets[window_offsets[window_ids]])[order],
    )
