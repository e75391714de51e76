"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

A text's features are its hashed words and word shapes. Its TF-IDF vector is projected onto the
leading singular vectors of the labelled examples. The projection and the examples are broadcast,
and each block of documents is compared with all the examples by exact search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast

from tallymill.llm.arrays import ArrowColumn, from_binary, get_segment_ids, to_binary
from tallymill.llm.tfidf import TermSpace
from tallymill.llm.vectors import bounded_sample, normalise_rows
from tallymill.llm.words import LINE_FEED, WordSpans, split_words
from tallymill.operators.sizing import repartition_across_cores
from tallymill.sources.scratch import materialize

# Byte classes used in word shapes. All other bytes, such as symbols, form one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(i * (byte in chars) for i, chars in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)
# A word shape encodes the classes of the first, second-to-last and last byte, one of four length
# classes, whether the word ends a line, and whether it repeats the previous word.
_WORD_SHAPE_DIMS = (6, 6, 6, 4, 2, 2)
_LENGTH_CLASS = np.array([0, 0, 1, 1, 1, 2, 2, 2, 2, 3])
_SHAPE_TERMS = 1021
_WORD_TERMS = 1024


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: IDF weights, a projection, and labelled examples as projected unit vectors."""

    weights: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(
        self, docs: DataFrame, neighbours: int = 9, sharpness: float = 8
    ) -> DataFrame:
        """Add or replace ``score``, the weighted mean label of each text's nearest examples.

        Each of the ``neighbours`` is weighted by its cosine similarity raised to ``sharpness``.
        Examples tied with the last neighbour are included. Texts are never truncated, and
        identical texts get the same score. Null texts and texts without words score 0. A text
        similar to no example gets the mean label of all examples, or 1 if there are none.
        """
        sc = docs.sparkSession.sparkContext
        broadcast_model = sc.broadcast(vars(self))

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            model = QualityClassifier(**broadcast_model.value)
            blocks = _TERM_SPACE.vectors(texts, model.weights)
            return pa.array(
                np.concatenate([model._vote(b, neighbours, sharpness) for b in blocks])
            )

        return repartition_across_cores(docs).withColumn("score", score_texts("text"))

    def _vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        has_words = vectors.any(axis=1)
        if not len(self.labels):
            return has_words.astype(float)
        cosines = normalise_rows(vectors @ self.projection) @ self.examples.T
        kth = max(0, len(self.labels) - neighbours)
        threshold = np.partition(cosines, kth, axis=1)[:, kth, None]
        neighbour_idx = np.flatnonzero(cosines >= np.maximum(threshold - 1e-6, 1e-6))
        text_idx, example_idx = np.divmod(neighbour_idx, len(self.labels))
        weights = cosines.ravel()[neighbour_idx].astype(float) ** sharpness
        total = np.bincount(text_idx, weights, len(vectors))
        positive = np.bincount(
            text_idx, weights * self.labels[example_idx], len(vectors)
        )
        return np.divide(
            positive, total, out=has_words * self.labels.mean(), where=total > 0
        )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8000, dimensions: int = 32
) -> QualityClassifier:
    """Train a classifier on ``(doc_id, text)`` documents and 0/1 ``(doc_id, quality)`` labels.

    IDF weights are computed over all documents. At most ``max_examples`` labelled documents are
    sampled as examples, which bounds the data collected and broadcast. Null labels, null ids and
    texts without words are excluded from the examples. An id with multiple labels uses their
    mean, and an id with multiple texts uses the first in sort order.
    """
    weights = _TERM_SPACE.inverse_frequencies(docs)

    @arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [*_TERM_SPACE.vectors(texts, weights)], axis=None, dtype=np.float16
        )
        return to_binary(values, np.arange(len(texts) + 1) * _TERM_SPACE.size)

    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = bounded_sample(
        matched_labels, "doc_id", max_examples, matched_labels.count()
    )
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", vectorize("text").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = from_binary(rows["vector"], np.float16)[0].reshape(-1, _TERM_SPACE.size)
    has_words = vectors.any(axis=1)
    vectors = vectors[has_words].astype(np.float32)
    projection = _leading_singular_vectors(vectors, dimensions)
    examples = normalise_rows(vectors @ projection)
    return QualityClassifier(
        weights, projection, examples, rows["label"].to_numpy()[has_words]
    )


def _leading_singular_vectors(
    matrix: np.ndarray, n_components: int, n_iter: int = 4
) -> np.ndarray:
    """Return an orthonormal basis of the leading right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components), np.float32
    )
    for _ in range(n_iter):
        basis = np.linalg.qr(matrix.T @ np.linalg.qr(matrix @ basis).Q).Q
    return basis


def _count_terms(texts: ArrowColumn) -> np.ndarray:
    words = split_words(texts)
    hashes = words.hashes()
    n_terms = _SHAPE_TERMS + _WORD_TERMS
    shapes = _encode_word_shapes(words, hashes) % _SHAPE_TERMS
    terms = np.stack([shapes, _SHAPE_TERMS + (hashes % _WORD_TERMS).astype(np.int64)])
    flat_idx = terms + get_segment_ids(words.bounds) * n_terms
    return np.bincount(flat_idx.ravel(), minlength=len(texts) * n_terms).reshape(
        -1, n_terms
    )


def _encode_word_shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    starts, ends = words.starts, words.ends
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = False
    positions = (starts, np.maximum(starts, ends - 2), ends - 1)
    byte_classes = (_BYTE_TO_CLASS[words.data[pos]] for pos in positions)
    length_class = _LENGTH_CLASS.take(ends - starts, mode="clip")
    ends_line = words.data[ends] == LINE_FEED
    return np.ravel_multi_index(
        (*byte_classes, length_class, ends_line, is_repeat[:-1]), _WORD_SHAPE_DIMS
    )


_TERM_SPACE = TermSpace(_SHAPE_TERMS + _WORD_TERMS, _count_terms)
