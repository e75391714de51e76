"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions, each with a context tree over the preceding bytes.
A node counts the zeros and ones seen in its context and predicts with the Krichevsky-Trofimov (KT)
estimator. Its weighted probability is the mean of the KT probability of its counts and the product
of its children's weighted probabilities. The first term's share is the node's mixture weight
relative to longer contexts, so each prediction mixes all depths.

The model depends only on counts, so training is an aggregation that is independent of document
order. The top levels are bounded by the alphabet size and are broadcast. Below them the tree splits
into independent branches, each built from its n-gram counts within a single task.

Text is normalised by lowercasing A-Z, joining words with single spaces and appending a terminator.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from tallymill.llm.arrays import sizes_to_offsets, find_run_offsets, sum_segments
from tallymill.llm.bundles import DocumentBatch, BatchedCorpus, Columns
from tallymill.llm.occurrences import Occurrences, choose_shard_count
from tallymill.llm.words import SPACE, LINE_FEED, sliding_uint64, is_space, split_words
from tallymill.sources.scratch import materialize

# A branch spans the three deepest levels, so it holds at most 256 ** 3 n-grams. The depth is capped
# so that the broadcast levels above it have contexts of at most two bytes.
_BRANCH_LEVELS = 3
SUPPORTED_DEPTHS = range(3, 6)


class _TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by key (the decision, then the context, latest byte first).

    ``log_children`` is the log of the product of the children's weighted probabilities.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A trained context-tree model.

    ``counts`` holds ``(key, count)`` for all training n-grams of ``depth + 1`` bytes, and ``trunk``
    holds the broadcast predictors for the top levels.
    """

    depth: int
    counts: DataFrame
    trunk: Broadcast
    shards: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_bytes``, ``bits_per_byte`` and ``log10_probability``.

        Text is never truncated; null or empty text is scored as a single terminator byte. Returns
        one row per input row. Other columns are preserved unless a new column has the same name.
        """

        def add_scores(
            batch: DocumentBatch, offsets: np.ndarray, code_lengths: pa.Array
        ) -> Columns:
            bits = sum_segments(code_lengths.to_numpy(), offsets, float)
            return batch.with_columns(
                {
                    "n_bytes": np.diff(offsets),
                    "bits_per_byte": bits / np.diff(offsets),
                    "log10_probability": -bits * math.log10(2),
                }
            )

        corpus = BatchedCorpus(docs, one_query=True)
        ngrams = Occurrences(
            corpus, partial(_extract_ngrams, depth=self.depth), pa.int64()
        )
        score_schema = "n_bytes bigint, bits_per_byte double, log10_probability double"
        return ngrams.join(
            self._code_lengths(ngrams.counts()),
            add_scores,
            corpus.schema_with(score_schema),
        )

    def _code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return ``(key, value)``: the code length in bits of each distinct n-gram's last byte."""
        depth, top_predictors = self.depth, self.trunk

        def score_shard(queries: pa.Table, counts: pa.Table) -> pa.Table:
            predictors = [
                *map(_build_predictor, _build_branch_levels(counts, depth)),
                *top_predictors.value,
            ]
            keys = np.sort(queries["key"].to_numpy())
            return pa.table(
                {
                    "key": keys,
                    "value": _compute_code_lengths(keys, predictors).astype(np.float32),
                }
            )

        query_shards = _shard_by_branch(ngrams.select("key"), depth, self.shards)
        cogrouped = query_shards.cogroup(
            _shard_by_branch(self.counts, depth, self.shards)
        )
        return cogrouped.applyInArrow(score_shard, "key bigint, value float")


def train_context_tree(docs: DataFrame, depth: int = 4) -> ContextTree:
    """Train a context tree on the ``text`` column, using contexts of up to ``depth`` bytes.

    Null text is treated as empty, and rows are not deduplicated. If the input is empty, the model
    assigns eight bits to every byte.
    """
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(f"depth must be one of {list(SUPPORTED_DEPTHS)}")
    corpus = BatchedCorpus(docs.select("text"), one_query=True)
    counts = materialize(
        Occurrences(corpus, partial(_extract_ngrams, depth=depth), pa.int64()).counts()
    )

    def aggregate_shard(shard_counts: pa.Table) -> pa.Table:
        return pa.table(
            _build_parent_level(_build_branch_levels(shard_counts, depth)[-1])._asdict()
        )

    shards = choose_shard_count(corpus)
    partial_sums = _shard_by_branch(counts, depth, shards).applyInArrow(
        aggregate_shard, "keys bigint, zeros double, ones double, log_children double"
    )
    branch_parents = (
        partial_sums.groupBy("keys")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("keys")
    )
    levels = [_TreeLevel(*(column.to_numpy() for column in branch_parents.columns))]
    for _ in range(depth - _BRANCH_LEVELS):
        levels.append(_build_parent_level(levels[-1]))
    top_predictors = docs.sparkSession.sparkContext.broadcast(
        [_build_predictor(level) for level in levels]
    )
    return ContextTree(depth, counts, top_predictors, shards)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and the ``depth`` bytes preceding it into an integer, latest byte first."""
    stream, offsets = _normalise(texts)
    padding = np.array([0] * 6 + [LINE_FEED], np.uint8)
    ngrams = sliding_uint64(np.concatenate([padding, stream]))[: len(stream)] >> 8 * (
        7 - depth
    )
    # Contexts extend back to the previous text's terminator; zero out any earlier bytes.
    for position in range(depth - 1):
        masked_bits = 8 * (depth - 1 - position)
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] = ngrams[indices] >> masked_bits << masked_bits
    return pa.array(ngrams.view(np.int64)), offsets


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    separators = np.delete(words.ends, words.bounds[1:][np.diff(words.bounds) > 0] - 1)
    data = words.data.copy()
    keep_mask = ~is_space(words.data)
    data[separators] = SPACE
    keep_mask[separators] = True
    keep_mask[words.text_bounds[1:] - 1] = True
    sizes = np.maximum(sum_segments(words.ends - words.starts + 1, words.bounds), 1)
    return data[keep_mask], sizes_to_offsets(sizes)


def _shard_by_branch(ngrams: DataFrame, depth: int, shards: int) -> GroupedData:
    context = col("key").bitwiseAND(256**depth - 1)
    branch = shiftright(context, 8 * (_BRANCH_LEVELS - 1))
    return ngrams.withColumn("shard", pmod(F.hash(branch), lit(shards))).groupBy(
        "shard"
    )


def _get_leaf_keys_and_bits(
    ngrams: np.ndarray, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit value at ``bit_index`` of each n-gram's last byte."""
    byte_with_sentinel = ngrams >> 8 * depth | 256
    leaf_keys = (
        byte_with_sentinel >> 8 - bit_index << 8 * depth | ngrams & 256**depth - 1
    )
    return leaf_keys, byte_with_sentinel >> 7 - bit_index & 1


def _build_branch_levels(counts: pa.Table, depth: int) -> list[_TreeLevel]:
    """Build the levels of the branches containing these n-grams, deepest first."""
    sorted_counts = counts.sort_by("key")
    ngrams = sorted_counts["key"].to_numpy()
    frequencies = sorted_counts["count"].to_numpy()
    leaves_per_bit = []
    for bit_index in range(8):
        leaf_keys, bits = _get_leaf_keys_and_bits(ngrams, depth, bit_index)
        order = np.argsort(leaf_keys, kind="stable")
        offsets = find_run_offsets(leaf_keys[order])
        bit_counts = (
            sum_segments((frequencies * (bits == bit))[order], offsets, float)
            for bit in (0, 1)
        )
        leaves_per_bit.append((leaf_keys[order[offsets[:-1]]], *bit_counts))
    keys, zeros, ones = map(np.concatenate, zip(*leaves_per_bit, strict=True))
    # Leaves have no children, so use their own KT estimate as log_children.
    levels = [_TreeLevel(keys, zeros, ones, _log_kt_probability(zeros, ones))]
    while len(levels) < _BRANCH_LEVELS:
        levels.append(_build_parent_level(levels[-1]))
    return levels


def _build_parent_level(level: _TreeLevel) -> _TreeLevel:
    log_kt = _log_kt_probability(level.zeros, level.ones)
    log_weighted = np.logaddexp(log_kt, level.log_children) - math.log(2)
    keys = level.keys >> 8
    offsets = find_run_offsets(keys)
    totals = (
        sum_segments(values, offsets, float)
        for values in (level.zeros, level.ones, log_weighted)
    )
    return _TreeLevel(keys[offsets[:-1]], *totals)


def _log_kt_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(v) for v in encoded.dictionary.to_pylist()])[
        encoded.indices
    ]


def _build_predictor(level: _TreeLevel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's key, mixture weight and estimated probabilities of a zero and a one.

    The last entry is a fallback for unseen contexts.
    """
    log_kt = _log_kt_probability(level.zeros, level.ones)
    weights = np.exp(log_kt - np.logaddexp(log_kt, level.log_children))
    bit_counts = np.column_stack([np.append(level.zeros, 0), np.append(level.ones, 0)])
    estimates = (bit_counts + 0.5) / (bit_counts[:, :1] + bit_counts[:, 1:] + 1)
    return (
        np.append(level.keys, np.iinfo(np.int64).max),
        np.append(weights, 1),
        estimates,
    )


def _compute_code_lengths(
    ngrams: np.ndarray, predictors: Sequence[tuple]
) -> np.ndarray:
    """Compute the code length of each n-gram's last byte, given predictors ordered leaf to root."""
    probability = np.ones(len(ngrams))
    for bit_index in range(8):
        context_keys, bits = _get_leaf_keys_and_bits(
            ngrams, len(predictors) - 1, bit_index
        )
        mixture = None
        for keys, weights, estimates in predictors:
            indices = np.searchsorted(keys, context_keys)
            indices[keys[indices] != context_keys] = -1
            estimate = estimates[indices, bits]
            mixture = (
                estimate
                if mixture is None
                else mixture + weights[indices] * (estimate - mixture)
            )
            context_keys >>= 8
        probability *= mixture
    return -np.log2(probability)
