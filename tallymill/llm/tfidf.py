"""TF-IDF vectors over hashed terms, computed in blocks of up to a few hundred whole texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.arrays import ArrowColumn
from tallymill.llm.bundles import slice_texts_by_size
from tallymill.llm.vectors import normalise_rows
from tallymill.operators.sizing import repartition_across_cores

_BLOCK_BYTES = 1 << 17
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class TermSpace:
    """A feature space of ``size`` terms; ``count`` returns one row of term counts per text."""

    size: int
    count: Callable[[ArrowColumn], np.ndarray]

    def inverse_frequencies(self, docs: DataFrame) -> np.ndarray:
        """Compute each term's smoothed inverse document frequency over the ``text`` column."""

        def count_doc_freq(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # An extra sentinel term, present in every text, holds the total document count.
            doc_freq = np.zeros(self.size + 1, np.int64)
            for batch in batches:
                for counts in self._count_blocks(batch["text"]):
                    doc_freq += np.append(np.count_nonzero(counts, axis=0), len(counts))
            terms = np.flatnonzero(doc_freq)
            yield pa.record_batch({"term": terms, "texts": doc_freq[terms]})

        partial_counts = repartition_across_cores(docs.select("text")).mapInArrow(
            count_doc_freq, "term bigint, texts bigint"
        )
        terms, doc_counts = (
            partial_counts.groupBy("term").sum("texts").toArrow().columns
        )
        doc_freq = np.zeros(self.size + 1)
        doc_freq[terms.to_numpy()] = doc_counts.to_numpy()
        return (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32)

    def vectors(self, texts: ArrowColumn, weights: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of L2-normalised vectors, using ``sqrt(count) * weight`` for each term."""
        for counts in self._count_blocks(texts):
            yield normalise_rows(np.sqrt(counts, dtype=np.float32) * weights)

    def _count_blocks(self, texts: ArrowColumn) -> Iterator[np.ndarray]:
        for block in slice_texts_by_size(
            texts, _BLOCK_BYTES, _BLOCK_BYTES // _BLOCK_ROWS
        ):
            yield self.count(texts[block])
