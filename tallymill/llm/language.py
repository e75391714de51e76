"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of the hashed byte n-grams of its letters.
Training examples are clustered per language, so each kind of text gets its own centroid. The
centroid with the highest cosine similarity gives the prediction, which is rejected if too weak.

Short texts have too few n-grams to score highly against any centroid, so the rejection threshold is
relative to the expected similarity: about sqrt(n / (n + h)) for n bytes, with h learned per language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expm1,
    isnotnull,
    log1p,
    median,
)

from tallymill.errors import DataError
from tallymill.llm.arrays import ArrowColumn, from_binary, get_segment_ids
from tallymill.llm.minhash import select_representatives, hash_text
from tallymill.llm.tfidf import TermSpace
from tallymill.llm.vectors import spherical_k_means, to_lists
from tallymill.operators.sizing import repartition_across_cores
from tallymill.sources.scratch import materialize

UNDETERMINED = "und"
# Limits the broadcast size: each centroid takes 32 KB.
MAX_LANGUAGES = 1000

_LETTER_PATTERN = r"\p{L}"
_NGRAM_SIZES = (2, 4)
_TERM_BITS = 13
# Lowercases A-Z and maps non-letter ASCII bytes to 0, the word separator.
_CASE_FOLD_TABLE = bytes(b | 32 if chr(b).isalpha() else 0 for b in range(128)) + bytes(
    range(128, 256)
)
# Odd multiplier for Fibonacci hashing: about 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: IDF weights, unit ``centroids``, and each centroid's language and h."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    half_lengths: np.ndarray

    def identify(self, docs: DataFrame, max_shortfall: float = 0.35) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

        A text is rejected if its score is more than the fraction ``max_shortfall`` below the score
        expected for its length; it is still assigned the nearest language. Null texts and texts
        without letters are rejected as ``und`` with score 0, as is every text if the model has no
        languages. Texts are never truncated, and ties go to the first language in sort order.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(vars(self))

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return LanguageIdentifier(**model_bc.value)._judge(texts, max_shortfall)

        prediction = predict_language("text")
        output_cols = ("lang_pred", "score", "rejected")
        return repartition_across_cores(docs).withColumns(
            {name: prediction[name] for name in output_cols}
        )

    def _judge(self, texts: pa.Array, max_shortfall: float) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if len(self.languages):
            blocks = _TERM_SPACE.vectors(texts, self.weights)
            similarities = np.concatenate(
                [block @ self.centroids.T for block in blocks]
            )
            has_letter = _has_letter(texts)
            nearest = similarities[has_letter].argmax(axis=1)
            labels[has_letter] = self.languages[nearest]
            scores[has_letter] = similarities[has_letter].max(axis=1).clip(0, 1)
            lengths = _get_byte_lengths(texts)[has_letter]
            expected_scores = np.sqrt(lengths / (lengths + self.half_lengths[nearest]))
            rejected[has_letter] = scores[has_letter] < expected_scores * (
                1 - max_shortfall
            )
        fields = [pa.array(labels, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])


def train_language_identifier(
    docs: DataFrame, max_examples: int = 1000, centroids: int = 4
) -> LanguageIdentifier:
    """Fit ``centroids`` clusters per language from the rows that have both ``text`` and ``lang``.

    IDF weights and each language's h are estimated from all of these rows. Centroids are fitted on
    a sample of at most ``max_examples`` texts per language, to limit class imbalance. Exact and
    near duplicates count once, both in that sample and when estimating h.
    """
    labelled_df = docs.select("text", "lang").filter(
        isnotnull("lang") & col("text").rlike(_LETTER_PATTERN)
    )
    representatives_df = materialize(select_representatives(labelled_df, "lang"))
    if representatives_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise DataError(f"lang has more than {MAX_LANGUAGES} values")
    weights = _TERM_SPACE.inverse_frequencies(labelled_df)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by("key")
        vectors = np.concatenate(
            [*_TERM_SPACE.vectors(sorted_examples["text"], weights)]
        )
        return pa.table(
            {
                "lang": sorted_examples["lang"][-1:],
                "last_key": sorted_examples["key"][-1:],
                "total": to_lists(vectors.sum(axis=0, keepdims=True)),
                "centroids": to_lists(
                    spherical_k_means(vectors, centroids).reshape(1, -1)
                ),
            }
        )

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample_keys_df = representatives_df.withColumn("place", row_number).filter(
        col("place") <= max_examples
    )
    sample_df = labelled_df.select("*", hash_text()).join(
        broadcast(sample_keys_df), ["lang", "key"], "left_semi"
    )
    schema = "lang string, last_key bigint, total array<float>, centroids array<float>"
    fitted = (
        sample_df.distinct()
        .groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroid_counts = (
        pc.list_value_length(fitted["centroids"]).to_numpy() // _TERM_SPACE.size
    )
    languages = np.repeat(fitted["lang"].to_numpy(), centroid_counts)
    half_lengths = _estimate_half_lengths(
        labelled_df, representatives_df, weights, fitted.drop_columns("centroids")
    )
    return LanguageIdentifier(
        weights,
        pc.list_flatten(fitted["centroids"]).to_numpy().reshape(-1, _TERM_SPACE.size),
        languages,
        np.array([half_lengths[language] for language in languages]),
    )


def _estimate_half_lengths(
    labelled_df: DataFrame,
    representatives_df: DataFrame,
    weights: np.ndarray,
    sample_stats: pa.Table,
) -> dict[str, float]:
    """Estimate each language's h as the median over its deduplicated texts.

    Each text's estimate comes from its cosine similarity to ``total``, the vector sum of its
    language's sample. Texts in the sample (keys up to ``last_key``) use a leave-one-out sum.
    """
    stats_bc = labelled_df.sparkSession.sparkContext.broadcast((weights, sample_stats))

    @arrow_udf("double")
    def estimate_per_text(
        texts: pa.Array, languages: pa.Array, keys: pa.Array
    ) -> pa.Array:
        weights, sample_stats = stats_bc.value
        lang_indices = pc.index_in(
            languages, sample_stats["lang"].combine_chunks()
        ).to_numpy()
        is_sampled = (
            keys.to_numpy() <= sample_stats["last_key"].to_numpy()[lang_indices]
        )
        similarities = np.empty(len(texts))
        for lang_idx in np.unique(lang_indices):
            rows = np.flatnonzero(lang_indices == lang_idx)
            vector_sum, in_sample = (
                sample_stats["total"][lang_idx].values.to_numpy(),
                is_sampled[rows],
            )
            blocks = _TERM_SPACE.vectors(texts.take(rows), weights)
            dot_products = np.concatenate(
                [block @ vector_sum for block in blocks], dtype=float
            )
            sq_norms = vector_sum @ vector_sum - in_sample * (2 * dot_products - 1)
            similarities[rows] = (dot_products - in_sample) / np.sqrt(
                np.maximum(sq_norms, 1)
            )
        return pa.array(
            _get_byte_lengths(texts) * (similarities.clip(1e-3, 1) ** -2 - 1)
        )

    # Round to three decimals so the median's aggregation state stays bounded at any row count.
    log_half_length = F.round(
        log1p(estimate_per_text("text", "lang", hash_text())), 3
    ).alias("step")
    estimates_df = repartition_across_cores(labelled_df).select(
        "lang", hash_text(), log_half_length
    )
    distinct_df = estimates_df.groupBy("lang", "key").agg(F.min("step").alias("step"))
    deduplicated_df = distinct_df.join(representatives_df, ["lang", "key"], "left_semi")
    return dict(deduplicated_df.groupBy("lang").agg(expm1(median("step"))).collect())


def _get_byte_lengths(texts: ArrowColumn) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    return matches.to_numpy(zero_copy_only=False)


def _count_ngrams(texts: ArrowColumn) -> np.ndarray:
    data, offsets = from_binary(
        pc.binary_join_element_wise(" ", texts.fill_null(""), "   ", "")
    )
    case_folded = data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(3)
    byte_windows = np.ndarray(len(data), "<u4", case_folded, strides=1).copy()
    row_offsets = get_segment_ids(offsets) << _TERM_BITS
    counts = 0
    for size in _NGRAM_SIZES:
        terms = (byte_windows & 256**size - 1) * _HASH_MULTIPLIER >> 32 - _TERM_BITS
        # N-grams starting with two separators map to term 0 and are dropped, so none spans two texts.
        terms *= byte_windows & 0xFFFF != 0
        counts += np.bincount(row_offsets + terms, minlength=len(texts) << _TERM_BITS)
    counts[:: 1 << _TERM_BITS] = 0
    return counts.reshape(len(texts), -1)


_TERM_SPACE = TermSpace(1 << _TERM_BITS, _count_ngrams)
