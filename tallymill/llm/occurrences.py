"""Compute a value once per distinct word, n-gram or other key, and map it to every occurrence.

Exploding a corpus into one row per key would shuffle many times its size and cause skew on hot keys
such as "the". Instead, each document batch (``bundle``) is pre-aggregated into keys and counts:

1. Each batch hash-partitions its distinct keys into one compressed request per shard.
2. Each shard aggregates corpus-wide counts for its keys and responds with a value for each.
3. Responses are joined back to their batch, which maps the values to the original key positions.

No table of keys is ever broadcast or collected, and the number of shards scales with the input.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, lit, pmod
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.arrays import (
    ArrowColumn,
    sizes_to_offsets,
    from_binary,
    mix64,
    find_run_offsets,
    to_contiguous_array,
    to_binary,
)
from tallymill.llm.bundles import DocumentBatch, BatchedCorpus, Columns
from tallymill.llm.words import hash_spans

# Stored input bytes per shard.
SHARD_BYTES = 4 << 20
_PRIME = 1_000_000_007

# Maps texts to all their keys in order, plus any position metadata that ``FinalizeFn`` needs.
SplitFn = Callable[[pa.Array], tuple[pa.Array, Any]]
# Maps a batch, its position metadata and the value of each key in order to the output columns.
FinalizeFn = Callable[[DocumentBatch, Any, pa.Array], Columns]

_MESSAGE_SCHEMA = "struct<numbers: binary, bytes: binary>"
_REQUEST_SCHEMA = f"shard int, bundle bigint, size int, keys {_MESSAGE_SCHEMA}, counts {_MESSAGE_SCHEMA}"
_RESPONSE_SCHEMA = f"shard int, bundle bigint, answers {_MESSAGE_SCHEMA}"


class Shard(NamedTuple):
    """A shard's distinct ``keys``, their corpus-wide ``counts``, and the requested key indices.

    ``asked`` holds a key's index once for every batch that contains the key, in batch order.
    """

    keys: pa.Array
    counts: np.ndarray
    asked: np.ndarray


def choose_shard_count(corpus: BatchedCorpus) -> int:
    """Choose a shard count that bounds shard size and keeps some parallelism on small inputs."""
    return max(16, corpus.stored_bytes // SHARD_BYTES)


class Occurrences:
    """Sharded counts and lookups for the keys that ``split_fn`` extracts from a batched corpus.

    ``key_type`` is binary, int64, or uint64 for high-cardinality hashes.
    """

    def __init__(
        self, corpus: BatchedCorpus, split_fn: SplitFn, key_type: pa.DataType
    ) -> None:
        self._bundles = corpus
        self._split = split_fn
        self._key_type = key_type
        self._shards = choose_shard_count(corpus)

    def counts(self) -> DataFrame:
        """Return ``(key, count)`` for each distinct key."""
        key_type = self._key_type

        def count_keys(requests: pa.Table) -> pa.Table:
            shard = _read_shard(requests, key_type)
            return pa.table({"key": shard.keys, "count": shard.counts})

        schema = f"key {from_arrow_type(key_type).simpleString()}, count bigint"
        return self._questions().applyInArrow(count_keys, schema)

    def resolve(
        self,
        value_fn: Callable[[Shard], pa.Array],
        value_type: pa.DataType,
        finalize_fn: FinalizeFn,
        schema: str | StructType,
    ) -> DataFrame:
        """Compute values for each shard's requested keys with ``value_fn``, then finalize each batch."""
        key_type = self._key_type

        def handle_requests(requests: pa.Table) -> pa.Table:
            sorted_requests = requests.sort_by("bundle")
            return _build_responses(
                sorted_requests, value_fn(_read_shard(sorted_requests, key_type))
            )

        responses_df = self._questions().applyInArrow(handle_requests, _RESPONSE_SCHEMA)
        return self._lay_out(responses_df, value_type, finalize_fn, schema)

    def join(
        self, lookup_df: DataFrame, finalize_fn: FinalizeFn, schema: str | StructType
    ) -> DataFrame:
        """Finalize each batch with numbers from a ``(key, value)`` lookup table; missing keys get 0."""
        key_type = self._key_type
        num_shards = self._shards

        @arrow_udf("int")
        def get_shard_ids(keys: pa.Array) -> pa.Array:
            return pa.array(_assign_shards(keys, num_shards), pa.int32())

        def handle_requests(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            requested_keys = _deserialize_messages(requests["keys"], key_type)
            values = lookup["value"].take(
                pc.index_in(requested_keys, to_contiguous_array(lookup["key"]))
            )
            return _build_responses(requests, to_contiguous_array(values.fill_null(0)))

        # Shard integer keys in the JVM, so a table built in Python needs no second worker per task.
        shard_id = (
            pmod("key", lit(_PRIME)) % num_shards
            if key_type == pa.int64()
            else get_shard_ids("key")
        )
        lookup_by_shard = lookup_df.select(
            shard_id.cast("int").alias("shard"), "key", "value"
        ).groupBy("shard")
        responses_df = (
            self._questions()
            .cogroup(lookup_by_shard)
            .applyInArrow(handle_requests, _RESPONSE_SCHEMA)
        )
        return self._lay_out(
            responses_df,
            to_arrow_type(lookup_df.schema["value"].dataType),
            finalize_fn,
            schema,
        )

    def _questions(self) -> GroupedData:
        split_fn, num_shards = self._split, self._shards

        def build_requests(batch: DocumentBatch) -> Columns:
            encoded = _dictionary_encode(split_fn(batch.rows["text"])[0])
            shard_ids = _assign_shards(encoded.dictionary, num_shards)
            order = np.argsort(shard_ids, kind="stable")
            offsets = find_run_offsets(shard_ids[order])
            counts = np.zeros(len(order), np.int32)
            np.add.at(counts, encoded.indices.to_numpy(), np.int32(1))
            return {
                "shard": shard_ids[order[offsets[:-1]]],
                "bundle": np.full(len(offsets) - 1, batch.id),
                "size": np.diff(offsets),
                "keys": _serialize_messages(encoded.dictionary.take(order), offsets),
                "counts": _serialize_messages(pa.array(counts[order]), offsets),
            }

        return self._bundles.scan(build_requests, _REQUEST_SCHEMA).groupBy("shard")

    def _lay_out(
        self,
        responses_df: DataFrame,
        value_type: pa.DataType,
        finalize_fn: FinalizeFn,
        schema: str | StructType,
    ) -> DataFrame:
        split_fn, num_shards = self._split, self._shards

        def finalize_batch(batch: DocumentBatch, responses: pa.Table) -> Columns:
            # Splitting the texts again is cheaper than shuffling the position of every key.
            keys, positions = split_fn(batch.rows["text"])
            keys = _dictionary_encode(keys)
            order = np.argsort(
                _assign_shards(keys.dictionary, num_shards), kind="stable"
            )
            inverse_order = np.empty_like(order)
            inverse_order[order] = np.arange(len(order))
            values = _deserialize_messages(
                responses.sort_by("shard")["answers"], value_type
            )
            return finalize_fn(
                batch, positions, values.take(inverse_order).take(keys.indices)
            )

        return self._bundles.meet(responses_df, finalize_batch, schema)


def _dictionary_encode(keys: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode ``keys``, ordering the dictionary by first appearance."""
    if keys.type == pa.uint64():
        # pandas preallocates its hash table for all keys, whereas Arrow would resize it repeatedly.
        return pa.DictionaryArray.from_arrays(
            *pd.factorize(keys.to_numpy()), safe=False
        )
    return keys.dictionary_encode()


def _assign_shards(keys: pa.Array, shards: int) -> np.ndarray:
    if keys.type == pa.int64():
        return (keys.to_numpy() % _PRIME % shards).astype(np.min_scalar_type(shards))
    if pa.types.is_binary(keys.type):
        data, offsets = from_binary(keys)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
    else:
        hashes = mix64(keys.to_numpy().view(np.uint64))
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def _read_shard(requests: pa.Table, key_type: pa.DataType) -> Shard:
    encoded = _dictionary_encode(_deserialize_messages(requests["keys"], key_type))
    key_indices = encoded.indices.to_numpy()
    counts = np.bincount(
        key_indices, _deserialize_messages(requests["counts"], pa.int32()).to_numpy()
    )
    return Shard(encoded.dictionary, counts.astype(np.int64), key_indices)


def _build_responses(requests: pa.Table, values: pa.Array) -> pa.Table:
    messages = _serialize_messages(
        values, sizes_to_offsets(requests["size"].to_numpy())
    )
    return requests.select(["shard", "bundle"]).append_column("answers", messages)


def _serialize_messages(values: pa.Array, message_offsets: np.ndarray) -> pa.Array:
    """Compress each slice of values into a message: numbers, or string lengths and bytes.

    Numbers are split into byte planes (all first bytes, then all second, ...) so zeros compress well.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    spans = list(pairwise(message_offsets.tolist()))
    if pa.types.is_binary(values.type):
        data, offsets = from_binary(values)
        numbers = np.diff(offsets).astype(np.int32)
        compressed_strings = [
            compress(data[offsets[start] : offsets[stop]]) for start, stop in spans
        ]
    else:
        numbers, compressed_strings = values.to_numpy(), [b""] * len(spans)
    byte_planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    compressed_numbers = [
        compress(byte_planes[:, start:stop].tobytes()) for start, stop in spans
    ]
    fields = [
        pa.array(field, pa.binary())
        for field in (compressed_numbers, compressed_strings)
    ]
    return pa.StructArray.from_arrays(fields, ["numbers", "bytes"])


def _deserialize_messages(messages: ArrowColumn, value_type: pa.DataType) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    compressed_numbers, compressed_strings = (
        field.to_pylist() for field in to_contiguous_array(messages).flatten()
    )
    dtype = np.dtype(
        np.int32 if pa.types.is_binary(value_type) else value_type.to_pandas_dtype()
    )
    byte_planes = [
        np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, -1)
        for raw in (b"", *map(decompress, compressed_numbers))
    ]
    numbers = np.hstack(byte_planes).T.ravel().view(dtype)
    if not pa.types.is_binary(value_type):
        return pa.array(numbers)
    return to_binary(
        np.frombuffer(b"".join(map(decompress, compressed_strings)), np.uint8),
        sizes_to_offsets(numbers),
    )
