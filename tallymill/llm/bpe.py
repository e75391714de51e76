"""Byte-level BPE encoding and decoding of a corpus.

A document's ``ids`` are stored as one binary value of little-endian uint32s, the layout that
training data loaders memory-map. Read it with ``numpy.frombuffer(ids, "<u4")``. The vocabulary is
broadcast because its size depends only on the vocabulary file, not on the corpus.
"""

from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallymill.llm.arrays import from_binary, to_binary
from tallymill.llm.bundles import (
    BUNDLE_BYTES,
    DocumentBatch,
    BatchedCorpus,
    Columns,
    slice_texts_by_size,
)
from tallymill.llm.occurrences import Occurrences, Shard
from tallymill.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from tallymill.operators.sizing import repartition_across_cores

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}".encode()
_DECODE_BATCH_SIZE = 1 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, encoding each distinct word only once.

    Texts are pre-tokenised and the distinct pre-tokens are shuffled, so BPE merges for each run in
    exactly one task. The token ids are then joined back and concatenated in position order.

    Texts and words are never truncated, and no special tokens are added. Null or empty text yields
    no ids. Returns one row per input row, preserving other columns unless a new one replaces them.
    ``and_decode`` also adds the output of ``decode``, without a second Python worker per task.
    """
    vocab_bc = _broadcast_vocabulary(docs, vocabulary)
    table_bc = _broadcast_token_table(docs, vocabulary)

    def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return Vocabulary(*vocab_bc.value).pre_tokens(texts)

    def encode_shard(shard: Shard) -> pa.Array:
        return Vocabulary(*vocab_bc.value).encode_words(shard.keys).take(shard.asked)

    def assemble_batch(
        batch: DocumentBatch, offsets: np.ndarray, word_ids: pa.Array
    ) -> Columns:
        ids = _concat_binary_segments(word_ids, offsets)
        new_columns = {
            "ids": ids,
            "n_tokens": np.diff(from_binary(ids, TOKEN_ID_DTYPE)[1]),
        }
        if and_decode:
            new_columns["decoded"] = _decode_token_ids(ids, table_bc.value)
        return batch.with_columns(new_columns)

    corpus = BatchedCorpus(docs)
    schema = corpus.schema_with(
        "ids binary, n_tokens bigint" + ", decoded binary" * and_decode
    )
    return Occurrences(corpus, pre_tokenize, pa.binary()).resolve(
        encode_shard, pa.binary(), assemble_batch, schema
    )


def encode_without_shuffle(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with the same ``ids`` as ``encode``, computed map-side.

    This avoids shuffling words, but re-encodes a word in each batch (a few MB) that contains it.
    """
    vocab_bc = _broadcast_vocabulary(docs, vocabulary)

    def encode_slice(texts: pa.Array) -> pa.Array:
        vocab = Vocabulary(*vocab_bc.value)
        words, offsets = vocab.pre_tokens(texts)
        dict_array = words.dictionary_encode()
        return _concat_binary_segments(
            vocab.encode_words(dict_array.dictionary).take(dict_array.indices), offsets
        )

    @arrow_udf("binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_slice(texts[s]) for s in slice_texts_by_size(texts, BUNDLE_BYTES)]
        )

    return (
        repartition_across_cores(docs)
        .withColumn("ids", encode_udf("text"))
        .drop("text")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a binary ``decoded`` column by looking up the bytes of each token in ``ids``.

    The lookup table is broadcast and indexed by token id, which preserves order and avoids a
    shuffle. Null ``ids`` decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD.
    """
    table_bc = _broadcast_token_table(encoded_df, vocabulary)

    @arrow_udf("binary")
    def decode_udf(packed_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(packed_ids, table_bc.value)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def _broadcast_token_table(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the id-to-bytes lookup table, with a final fallback entry for unknown ids."""
    with_unknown = pa.concat_arrays([vocabulary.token_bytes, pa.nulls(1, pa.binary())])
    return df.sparkSession.sparkContext.broadcast(
        with_unknown.fill_null(_REPLACEMENT_CHARACTER)
    )


def _decode_token_ids(packed_ids: pa.Array, table: pa.Array) -> pa.Array:
    decoded = []
    for row_slice in slice_texts_by_size(packed_ids, _DECODE_BATCH_SIZE):
        ids, offsets = from_binary(packed_ids[row_slice], TOKEN_ID_DTYPE)
        decoded.append(
            _concat_binary_segments(
                table.take(np.minimum(ids, len(table) - 1)), offsets
            )
        )
    return pa.concat_arrays(decoded)


def _concat_binary_segments(values: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = from_binary(values)
    return to_binary(data, byte_offsets[segment_offsets])


def _broadcast_vocabulary(docs: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    values = [getattr(vocabulary, field.name) for field in fields(vocabulary)]
    return docs.sparkSession.sparkContext.broadcast(values)
