"""A smoothed word-level unigram model, used as a baseline for language model scores.

A text is tokenized into its words, with A-Z lowercased, followed by one end token.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tallymill.llm.arrays import sizes_to_offsets, sum_segments, to_binary
from tallymill.llm.bundles import DocumentBatch, BatchedCorpus, Columns
from tallymill.llm.occurrences import Occurrences
from tallymill.llm.words import is_space, split_words
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class UnigramModel:
    """Token counts as ``(key, count)``, with the ``total`` and ``distinct`` training counts."""

    counts: DataFrame
    total: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``log10_probability``.

        ``n_known`` counts the tokens seen in training. A token with training count c has
        probability (c + 1/2) / (total + (distinct + 1) / 2). A null or empty text has only the end
        token. Returns one row per input row, preserving the other columns.
        """
        log_denominator = math.log10(self.total + 0.5 * (self.distinct + 1))

        def score_batch(
            batch: DocumentBatch, offsets: np.ndarray, values: pa.Array
        ) -> Columns:
            counts = values.to_numpy()
            return batch.with_columns(
                {
                    "n_tokens": np.diff(offsets),
                    "n_known": sum_segments(counts > 0, offsets),
                    "log10_probability": sum_segments(
                        np.log10(counts + 0.5) - log_denominator, offsets, float
                    ),
                }
            )

        corpus = BatchedCorpus(docs, one_query=True)
        schema = corpus.schema_with(
            "n_tokens bigint, n_known bigint, log10_probability double"
        )
        token_counts = self.counts.withColumnRenamed("count", "value")
        return Occurrences(corpus, _tokenize, pa.binary()).join(
            token_counts, score_batch, schema
        )


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Train a model by counting the tokens in ``text``, without deduplicating rows."""
    corpus = BatchedCorpus(docs.select("text"), one_query=True)
    counts = materialize(Occurrences(corpus, _tokenize, pa.binary()).counts())
    total, distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    return UnigramModel(counts, total, distinct)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return tokens and per-text offsets. The end token is empty, so it never equals a word."""
    words = split_words(texts, lower=True)
    sizes = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    tokens = to_binary(words.data[~is_space(words.data)], sizes_to_offsets(sizes))
    return tokens, sizes_to_offsets(np.diff(words.bounds) + 1)
