"""Inner-product nearest-neighbour search using an IVF index with adaptive dimension sampling.

The scan follows Gao and Long (2023). Unit vectors are randomly rotated and stored in column blocks,
so the distance over the first blocks is a random sample of the full distance. After each block, a
hypothesis test prunes candidates whose partial distance is too large to beat the query's current
k-th best. The remaining candidates are reranked exactly using the original vectors.

Queries are routed to the inverted lists they probe. Large lists are split into segments and their
queries into batches, so the work per task is bounded regardless of vector or query skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from tallymill.llm.arrays import get_segment_ids, find_run_offsets
from tallymill.llm.vectors import (
    bounded_sample,
    normalise_rows_stable,
    is_valid_vector,
    paired_dot_products,
    spherical_k_means,
    to_lists,
    to_matrix,
)
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize
from tallymill.sources.tables import literal_table

BLOCK_COLUMNS = 32
# Approximate number of queries and vectors that a task compares at a time.
BATCH_QUERIES = 512
SEGMENT_VECTORS = 2048
# Minimum number of sampled vectors per centroid, which limits the number of lists.
_SAMPLE_PER_LIST = 16
# Error margin for single-precision distances; comparisons within it are resolved by exact scoring.
_ROUNDING_TOLERANCE = 1e-5

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_NEIGHBOUR_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, recall double"
)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index over ``rows`` of ``(vec_id, embedding, list, norm, block_0, ...)``.

    ``segments`` holds each list's segment count; ``geometry`` the rotation matrix and centroids.
    """

    rows: DataFrame
    segments: DataFrame
    geometry: Broadcast

    @property
    def lists(self) -> int:
        """The number of inverted lists."""
        return len(self.geometry.value[1])

    def search(
        self, queries: DataFrame, k: int, nprobe: int, significance: float
    ) -> DataFrame:
        """Return the top ``k`` from the ``nprobe`` nearest lists for each ``(query_id, embedding)``.

        ``significance`` bounds the probability that a single test wrongly prunes a top-k vector.
        """
        geometry_bc = self.geometry

        @arrow_udf("array<int>")
        def find_probe_lists(vectors: pa.Array) -> pa.Array:
            return to_lists(
                _find_nearest_lists(to_matrix(vectors), geometry_bc.value[1], nprobe)
            )

        routed_df = materialize(
            queries.withColumn("lists", find_probe_lists("embedding"))
        )
        # Scan the nearest lists first to get a score threshold that prunes most later candidates.
        initial_nprobe = math.ceil(nprobe / 8)
        first_pass_df = routed_df.withColumns(
            {"lists": F.slice("lists", 1, initial_nprobe), "floor": lit(-math.inf)}
        )
        top_k_df = materialize(
            _select_top_k(self._scan(first_pass_df, k, significance), k)
        )
        thresholds_df = top_k_df.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        second_pass_df = routed_df.join(thresholds_df, "query_id", "left").fillna(
            {"floor": -math.inf}
        )
        second_pass_df = second_pass_df.withColumn(
            "lists", F.slice("lists", initial_nprobe + 1, nprobe)
        )
        return _select_top_k(
            self._scan(second_pass_df, k, significance).unionByName(
                top_k_df.drop("rank")
            ),
            k,
        )

    def full_search(
        self, queries: DataFrame, k: int, nprobe: int, significance: float
    ) -> DataFrame:
        """Run ``search``, doubling ``nprobe`` until each query has ``k`` rows or probes all lists."""
        results_df = materialize(self.search(queries, k, nprobe, significance))
        if nprobe >= self.lists:
            return results_df
        incomplete_df = queries.join(
            results_df.filter(col("rank") == k), "query_id", "left_anti"
        )
        if incomplete_df.isEmpty():
            return results_df
        incomplete_df = materialize(incomplete_df)
        retried_df = self.full_search(
            incomplete_df, k, min(2 * nprobe, self.lists), significance
        )
        return results_df.join(incomplete_df, "query_id", "left_anti").unionByName(
            retried_df
        )

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact top ``k`` for a small query set by brute force, with each match's ``list``."""
        queries_bc = self.rows.sparkSession.sparkContext.broadcast(queries)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids = queries_bc.value["query_id"].to_numpy()
            query_vectors = _to_float64_matrix(queries_bc.value)
            for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
                scores = query_vectors @ _to_float64_matrix(batch).T
                scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                kth = max(0, batch.num_rows - k)
                kth_scores = np.partition(scores, kth, axis=1)[:, kth, None]
                rows, columns = np.nonzero(
                    scores >= kth_scores - _ROUNDING_TOLERANCE * np.abs(kth_scores)
                )
                top_k, columns = _rerank_exact(
                    queries_bc.value, batch, rows, columns, k
                )
                yield from top_k.append_column(
                    "list", batch["list"].take(columns)
                ).to_batches()

        candidates_df = self.rows.select("vec_id", "embedding", "list")
        return _select_top_k(
            candidates_df.mapInArrow(scan_partition, f"{_CANDIDATE_SCHEMA}, list int"),
            k,
        )

    def _scan(self, queries: DataFrame, k: int, significance: float) -> DataFrame:
        geometry_bc = self.geometry
        thresholds = _compute_pruning_thresholds(
            len(geometry_bc.value[0]), significance
        )

        def scan_tile(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
            if not query_batch.num_rows or not candidates.num_rows:
                empty_ids = np.empty(0, np.int64)
                return pa.table(
                    {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
                )
            rows, columns = _prune_candidates(
                query_batch, candidates, geometry_bc.value[0], thresholds, k
            )
            return _rerank_exact(query_batch, candidates, rows, columns, k)[0]

        def explode_range(count: str) -> Column:
            return explode(sequence(lit(0).cast("bigint"), col(count) - 1))

        probes_df = queries.withColumn("list", explode("lists")).drop("lists")
        batch_counts_df = probes_df.groupBy("list").agg(
            ceil(F.count("*") / BATCH_QUERIES).alias("batches")
        )
        # Safe to broadcast: one row per list, and the sample size limits the number of lists.
        grid_df = broadcast(batch_counts_df.join(broadcast(self.segments), "list"))
        query_batches_df = probes_df.join(grid_df, "list").select(
            "list",
            explode_range("segments").alias("segment"),
            pmod(xxhash64("query_id"), col("batches")).alias("batch"),
            *("query_id", "embedding", "floor"),
        )
        candidates_df = self.rows.join(grid_df, "list").select(
            *self.rows.columns,
            pmod(xxhash64("row"), col("segments")).alias("segment"),
            explode_range("batches").alias("batch"),
        )
        tile_keys = ("list", "segment", "batch")
        return (
            query_batches_df.groupBy(*tile_keys)
            .cogroup(candidates_df.groupBy(*tile_keys))
            .applyInArrow(scan_tile, _CANDIDATE_SCHEMA)
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.95,
    audited_queries: int = 200,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score, recall)`` for each query's top ``k`` inner products.

    Both inputs have ``(vec_id, embedding)``, and a query never matches its own id. Scores are exact,
    in double precision, and ties go to the smaller id. Ground truth is computed by brute force for
    a sample of at most ``audited_queries``. It determines how many lists to probe, and the search
    is widened until ``recall`` on that sample reaches ``min_recall``. A query returns fewer than
    ``k`` rows only if it has fewer candidates.

    A query's candidates are the vectors of the same dimension. Each dimension has its own index,
    audit sample and ``recall``. Rows with a null id are ignored, as are vectors that are null, empty
    or zero, or have a null or non-finite component. Duplicate rows count as separate candidates.
    Queries are deduplicated by id, keeping the first vector in sort order that has a candidate.
    """
    spark = embeddings.sparkSession
    dimension = array_size("embedding")
    by_dimension = _filter_valid_vectors(embeddings).groupBy(dimension.alias("length"))
    id_ranges_df = by_dimension.agg(
        F.min("vec_id").alias("first_id"), F.max("vec_id").alias("last_id")
    )
    has_candidate = (col("vec_id") != col("first_id")) | (
        col("vec_id") != col("last_id")
    )
    valid_queries_df = _filter_valid_vectors(queries).join(
        broadcast(id_ranges_df),
        (dimension == col("length")) & has_candidate,
        "left_semi",
    )
    by_id = valid_queries_df.groupBy(col("vec_id").alias("query_id"))
    unique_queries_df = materialize(by_id.agg(F.min("embedding").alias("embedding")))

    def search_dimension(size: int, count: int) -> DataFrame:
        index = build_index(embeddings, size)
        matching_queries_df = unique_queries_df.filter(dimension == size)
        audit_sample = _collect_sample(
            matching_queries_df, "query_id", audited_queries, count
        )
        return _search_with_recall_target(
            index, matching_queries_df, audit_sample, k, min_recall
        )

    query_counts = unique_queries_df.groupBy(dimension).count().collect()
    results = run_concurrently(
        spark,
        {
            str(size): partial(search_dimension, size, count)
            for size, count in query_counts
        },
    )
    empty_df = literal_table(spark, [], _NEIGHBOUR_SCHEMA)
    return reduce(DataFrame.unionByName, results.values(), empty_df)


def _search_with_recall_target(
    index: VectorIndex,
    queries: DataFrame,
    audit_sample: pa.Table,
    k: int,
    min_recall: float,
) -> DataFrame:
    """Widen the search until recall on ``audit_sample`` reaches ``min_recall``."""
    centroids = index.geometry.value[1]
    ground_truth_df = materialize(index.exact_search(audit_sample, k))
    ground_truth = ground_truth_df.toArrow()
    # Budget half of the allowed misses for unprobed lists, leaving the rest as a safety margin.
    nprobe = _estimate_nprobe(
        audit_sample, ground_truth, centroids, (1 + min_recall) / 2
    )
    significance = (1 - min_recall) / 5
    while True:
        results_df = index.full_search(queries, k, nprobe, significance)
        hits = results_df.join(
            broadcast(ground_truth_df), ["query_id", "vec_id"], "left_semi"
        ).count()
        recall = (
            min(1.0, hits / ground_truth.num_rows) if ground_truth.num_rows else 1.0
        )
        if recall >= min_recall or not significance:
            return results_df.withColumn("recall", lit(recall))
        significance = significance / 4 if nprobe < index.lists else 0
        nprobe = min(2 * nprobe, index.lists)


def build_index(
    embeddings: DataFrame,
    length: int,
    vectors_per_list: int = 512,
    max_sample: int = 32_768,
) -> VectorIndex | None:
    """Index all valid vectors of dimension ``length``, or return None if there are none.

    Centroids are fitted on a sample of at most ``max_sample`` vectors, targeting a list size of
    ``vectors_per_list`` where the sample size allows.
    """
    valid_df = _filter_valid_vectors(embeddings).filter(
        array_size("embedding") == length
    )
    total = valid_df.count()
    if not total:
        return None
    sample = normalise_rows_stable(
        _to_float64_matrix(_collect_sample(valid_df, "vec_id", max_sample, total))
    )
    num_lists = min(
        math.ceil(total / vectors_per_list), max_sample // _SAMPLE_PER_LIST + 1
    )
    centroids = spherical_k_means(sample.astype(np.float32), num_lists)
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((length, length))
    ).Q
    geometry_bc = embeddings.sparkSession.sparkContext.broadcast((rotation, centroids))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, blocks = _rotate(_to_float64_matrix(batch), geometry_bc.value[0])
            list_ids = _find_nearest_lists(
                _to_float64_matrix(batch), geometry_bc.value[1], 1
            ).ravel()
            yield pa.record_batch(
                [*batch.columns, list_ids, norms, *map(to_lists, blocks)], output_cols
            )

    schema = valid_df.schema.toNullable().add("list", "integer").add("norm", "double")
    for block in range(math.ceil(length / BLOCK_COLUMNS)):
        schema.add(f"block_{block}", ArrayType(FloatType()))
    output_cols = schema.names
    indexed_df = valid_df.mapInArrow(index_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    rows = materialize(indexed_df)
    segment_counts_df = rows.groupBy("list").agg(
        ceil(F.count("*") / SEGMENT_VECTORS).alias("segments")
    )
    return VectorIndex(rows, materialize(segment_counts_df), geometry_bc)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(col("vec_id").cast("bigint"), "embedding")
    return vectors_df.filter(isnotnull("vec_id") & is_valid_vector(col("embedding")))


def _collect_sample(rows: DataFrame, key: str, size: int, total: int) -> pa.Table:
    """Collect a bounded sample that is non-empty for non-empty input, even if all rows share a key."""
    sample = bounded_sample(rows, key, size, total).toArrow()
    return sample if sample.num_rows else rows.limit(1).toArrow()


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates_df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _to_float64_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["embedding"]).astype(np.float64)


def _rotate(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vector norms and the rotated unit vectors split into column blocks."""
    unit_vectors = normalise_rows_stable(vectors)
    rotated = (unit_vectors @ rotation).astype(np.float32)
    blocks = np.hsplit(rotated, range(BLOCK_COLUMNS, len(rotation), BLOCK_COLUMNS))
    return np.einsum("ij,ij->i", unit_vectors, vectors), [
        block.copy() for block in blocks
    ]


def _find_nearest_lists(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    batches = np.array_split(
        normalise_rows_stable(vectors).astype(np.float32), len(vectors) // 512 + 1
    )
    nearest = [
        np.argsort(-batch @ centroids.T, axis=1)[:, :count].copy() for batch in batches
    ]
    return np.vstack(nearest, dtype=np.int32)


def _estimate_nprobe(
    audit_sample: pa.Table, ground_truth: pa.Table, centroids: np.ndarray, share: float
) -> int:
    """Estimate how many lists to probe to cover the fraction ``share`` of the true neighbours."""
    if not ground_truth.num_rows:
        return len(centroids)
    list_ranks = np.argsort(
        _find_nearest_lists(
            _to_float64_matrix(audit_sample), centroids, len(centroids)
        ),
        axis=1,
    )
    rows = pc.index_in(
        ground_truth["query_id"], audit_sample["query_id"].combine_chunks()
    ).to_numpy()
    return 1 + int(
        np.quantile(
            list_ranks[rows, ground_truth["list"].to_numpy()], share, method="higher"
        )
    )


def _compute_pruning_thresholds(length: int, significance: float) -> list[float]:
    """Return, per block, the fraction of squared distance exceeded with probability ``significance``.

    Over the first d of D randomly rotated dimensions, this fraction follows Beta(d / 2, (D - d) / 2).
    """
    grid, thresholds = np.linspace(0, 1, 4001), []
    midpoints = (grid[1:] + grid[:-1]) / 2
    for scanned_dims in range(BLOCK_COLUMNS, length, BLOCK_COLUMNS):
        alpha = scanned_dims / 2
        beta = (length - scanned_dims) / 2
        log_density = (alpha - 1) * np.log(midpoints) + (beta - 1) * np.log1p(
            -midpoints
        )
        density = np.exp(log_density - log_density.max())
        tail_probs = np.cumsum(density[::-1]) / density.sum()
        thresholds.append(grid[-1 - np.count_nonzero(tail_probs < significance)].item())
    return [*thresholds, 1.0]


def _prune_candidates(
    queries: pa.Table,
    candidates: pa.Table,
    rotation: np.ndarray,
    thresholds: list[float],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) indices that pass every test and may be in the local top ``k``."""
    query_norms, query_blocks = _rotate(_to_float64_matrix(queries), rotation)
    norms = candidates["norm"].to_numpy()
    # Maximum squared distance between unit vectors that still meets the query's score threshold.
    max_distance = 2 - np.outer(
        2 * queries["floor"].to_numpy() / query_norms, 1 / norms
    )
    for block_idx, (query_block, threshold) in enumerate(
        zip(query_blocks, thresholds, strict=True)
    ):
        vector_block = to_matrix(candidates[f"block_{block_idx}"])
        query_sq_norms = np.square(query_block).sum(axis=1)
        vector_sq_norms = np.square(vector_block).sum(axis=1)
        if block_idx == 0:
            distance = (
                query_sq_norms[:, None]
                + vector_sq_norms
                - 2 * (query_block @ vector_block.T)
            )
            unpruned = np.flatnonzero(
                distance <= threshold * max_distance + _ROUNDING_TOLERANCE
            )
            rows, columns = np.divmod(unpruned, len(norms))
        else:
            dot_products = paired_dot_products(query_block, rows, vector_block, columns)
            distance += (
                query_sq_norms[rows] + vector_sq_norms[columns] - 2 * dot_products
            )
            unpruned = np.flatnonzero(
                distance <= threshold * max_distance + _ROUNDING_TOLERANCE
            )
            rows, columns = rows[unpruned], columns[unpruned]
        distance = distance.take(unpruned)
        max_distance = max_distance.take(unpruned)

    lower_bounds = np.full((queries.num_rows, len(norms)), -np.inf)
    lower_bounds[rows, columns] = (1 - distance / 2 - _ROUNDING_TOLERANCE) * norms[
        columns
    ]
    lower_bounds[
        queries["query_id"].to_numpy()[:, None] == candidates["vec_id"].to_numpy()
    ] = -np.inf
    kth = max(0, len(norms) - k)
    kth_bounds = np.partition(lower_bounds, kth, axis=1)[:, kth]
    may_be_top_k = (1 - distance / 2 + _ROUNDING_TOLERANCE) * norms[
        columns
    ] >= kth_bounds[rows]
    return rows[may_be_top_k], columns[may_be_top_k]


def _rerank_exact(
    queries: pa.Table,
    candidates: pa.Table,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> tuple[pa.Table, np.ndarray]:
    """Score the pairs exactly; return each query's top ``k`` and their indices in ``candidates``."""
    query_ids = queries["query_id"].to_numpy()[rows]
    vec_ids = candidates["vec_id"].to_numpy()[columns]
    scores = paired_dot_products(
        _to_float64_matrix(queries), rows, _to_float64_matrix(candidates), columns
    )
    order = np.lexsort((vec_ids, -scores, rows))
    order = order[query_ids[order] != vec_ids[order]]
    offsets = find_run_offsets(rows[order])
    top_k = order[np.arange(len(order)) - offsets[get_segment_ids(offsets)] < k]
    results = {
        "query_id": query_ids[top_k],
        "vec_id": vec_ids[top_k],
        "score": scores[top_k],
    }
    return pa.table(results), columns[top_k]
