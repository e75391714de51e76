"""An exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

Based on Wang, Xiao, Wang and Ishikawa (2016). A document's tokens are its distinct shingles, sorted
by ascending document frequency. Similar documents must overlap within a prefix of that order.
Rare tokens are used directly as signatures. Frequent tokens would create skewed buckets, so they
are indexed in pairs or triples, and the prefix is extended until every similar document is
guaranteed to share a signature.

Exact duplicates are compared once. Documents are grouped by their highest-frequency signature (the
blocking key, ``home``) into blocks of bounded size (``cell``). Blocks that share a signature form a
candidate pair, which a task verifies with one matrix product. This distributes a large group of
near-duplicates across tasks without materializing its pairs as rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallymill.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    get_segment_ids,
    concat_ranges,
    sum_segments,
)
from tallymill.llm.bundles import DocumentBatch, BatchedCorpus, Columns
from tallymill.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    summarize_edges,
    with_components,
)
from tallymill.llm.occurrences import Occurrences, Shard, choose_shard_count
from tallymill.llm.words import hash_word_ngrams, split_words
from tallymill.operators.joins import join_to_parent
from tallymill.sources.scratch import materialize

# Target number of shingles per block. Each document counts as at least _MIN_WEIGHT shingles.
CELL_SHINGLES = 1 << 17
_MIN_WEIGHT = 256

# A token packs a 4-bit frequency level (log2 of the document frequency) above a 60-bit shingle
# hash. _COMBINATION_SIZES gives the number of tokens per signature at each level.
_HASH_BITS = 60
_COMBINATION_SIZES = (1,) * 5 + (2,) * 7 + (3,) * 4
_PRODUCT_COLUMNS = 4096

_PROFILE_SCHEMA = (
    "doc_id bigint, bundle bigint, slot int, n_shingles bigint, "
    "fingerprint binary, home bigint, signatures array<bigint>, shared binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for documents to match.

    Words are compared with A-Z lowercased. Text shorter than the shingle size forms one shingle.
    Text that is null or has no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent from 1 to 100")

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap, and thus size, needed to match a set of ``size`` tokens."""
        return (size * self.percent + 99) // 100


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    ``n_links`` counts the other rows that match directly, including duplicate texts and rows.
    ``component_id`` is the smallest id in the connected component. There are no false negatives;
    shingles are compared by 60-bit hash. Rows with a null id are matched but never supply a
    component's id. Text is never truncated, and other columns are ignored.
    """
    grouped = _group(BatchedCorpus(docs.select("doc_id", "text")), config)
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each ``jaccard_join`` component.

    All columns are preserved. If several rows share that id, only one is kept. Rows whose text is
    null or has no words are always kept.
    """
    corpus = BatchedCorpus(docs)
    matched = _group(corpus, config).where(isnotnull("component"))
    row_key = struct("bundle", "slot")
    eligible = matched.where(col("doc_id").eqNullSafe(col("component_id")))
    representatives = materialize(
        eligible.groupBy("component").agg(F.min(row_key).alias("keeper"))
    )
    duplicates = join_to_parent(matched, representatives, ["component"]).where(
        row_key != col("keeper")
    )

    def filter_batch(batch: DocumentBatch, rows_to_drop: pa.Table) -> Columns:
        keep_indices = np.setdiff1d(
            np.arange(batch.rows.num_rows), rows_to_drop["slot"].to_numpy()
        )
        return DocumentBatch(batch.id, batch.rows.take(keep_indices)).with_columns({})

    return corpus.meet(
        duplicates.select("bundle", "slot"), filter_batch, docs.schema.toNullable()
    )


def _group(corpus: BatchedCorpus, config: SimilarityConfig) -> DataFrame:
    profiles = materialize(
        _profile_documents(corpus, config).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    candidates = profiles.where(isnotnull("fingerprint"))
    nodes = _assign_blocks(
        candidates.groupBy("fingerprint", "home", "n_shingles").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    members = candidates.join(nodes.select("node", "copies", "cell"), "node")
    edge_summaries = _verify_candidates(
        members, _find_candidate_block_pairs(members), config.percent
    )
    docs = profiles.select("doc_id", "bundle", "slot", "n_shingles", "fingerprint")
    return with_components(docs, nodes, edge_summaries, "doc_id")


def _profile_documents(corpus: BatchedCorpus, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, signatures and shared tokens.

    Signatures and shared tokens are null if the document has too many unique shingles to match.
    """
    # Counts are only used to order tokens, so a truncated hash with rare collisions is a safe key.
    truncated_bits = 36 - choose_shard_count(corpus).bit_length()

    def extract_shingles(texts: pa.Array) -> tuple[pa.Array, tuple]:
        shingles, offsets = _build_shingle_sets(texts, config.words)
        return pa.array(shingles >> truncated_bits), (shingles, offsets)

    def get_frequency_levels(shard: Shard) -> pa.Array:
        levels = (
            np.log2(shard.counts).clip(max=len(_COMBINATION_SIZES) - 1).astype(np.int8)
        )
        return pa.array(levels[shard.asked])

    def build_profiles(
        batch: DocumentBatch, shingle_sets: tuple, levels: pa.Array
    ) -> Columns:
        shingles, offsets = shingle_sets
        tokens = (
            levels.to_numpy().astype(np.uint64) << _HASH_BITS
            | shingles >> 64 - _HASH_BITS
        )
        sizes = np.diff(offsets)
        n_unique = sum_segments(levels.to_numpy() == 0, offsets)
        profiles = [(None,) * 4] * len(sizes)
        can_match = (sizes > 0) & (100 * (sizes - n_unique) >= config.percent * sizes)
        for i in np.flatnonzero(can_match):
            sorted_tokens = np.sort(tokens[offsets[i] : offsets[i + 1]])
            shared_tokens = sorted_tokens[n_unique[i] :]
            blocking_key, signatures = _generate_signatures(
                shared_tokens, len(sorted_tokens), config
            )
            profiles[i] = (
                xxhash.xxh3_128_digest(sorted_tokens),
                blocking_key,
                signatures,
                shared_tokens.tobytes(),
            )
        column_names = ("fingerprint", "home", "signatures", "shared")
        return {
            "doc_id": batch.rows["doc_id"],
            "bundle": np.full(len(sizes), batch.id),
            "slot": np.arange(len(sizes)),
            "n_shingles": sizes,
            **dict(zip(column_names, zip(*profiles, strict=True), strict=True)),
        }

    return Occurrences(corpus, extract_shingles, pa.uint64()).resolve(
        get_frequency_levels, pa.int8(), build_profiles, _PROFILE_SCHEMA
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, with per-text offsets."""
    words = split_words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    # Zero-pad texts shorter than the shingle size so that they produce one shingle.
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    sizes = np.maximum(word_counts + padding - shingle_size + 1, 0)
    shingles = hash_word_ngrams(hashes, shingle_size)[
        concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], sizes)
    ]
    offsets = sizes_to_offsets(sizes)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(
        sum_segments(is_first[:-1], offsets)
    )


def _generate_signatures(
    shared_tokens: np.ndarray, size: int, config: SimilarityConfig
) -> tuple[int, list[int]]:
    """Return the highest-frequency signature and all signatures for a set of ``size`` tokens.

    Tokens not in ``shared_tokens`` are unique to the document. Frequent tokens are partitioned into
    groups and only combined within a group, to limit the number of combinations. Two documents must
    use the same group count, which the smaller one determines, so each document is indexed for both
    its own size and that of its smallest possible match.
    """
    min_overlap = config.least_overlap(size)
    size_classes = range(min_overlap.bit_length() - 1, size.bit_length())
    signature_levels: dict[int, int] = {}
    for n_groups in sorted({_group_count(1 << bits, config) for bits in size_classes}):
        # A match can miss at most size - min_overlap tokens. Missing every signature of a group
        # means missing all but k - 1 of its tokens, so each further token reduces the slack by one.
        slack = len(shared_tokens) - min_overlap
        tokens_by_group = defaultdict(list)
        for token in shared_tokens[: slack + 1 + 3 * n_groups].tolist():
            level = token >> _HASH_BITS
            k = _COMBINATION_SIZES[level] if n_groups else 1
            group = tokens_by_group[k, token % n_groups] if k > 1 else []
            for other_tokens in combinations(group, k - 1):
                signature_levels[sum(other_tokens, token) % 2**63] = level
            group.append(token)
            slack -= len(group) >= k
            if slack < 0:
                break
    return max(signature_levels, key=signature_levels.get), list(signature_levels)


def _group_count(size: int, config: SimilarityConfig) -> int:
    """Return the number of groups per token class.

    The first token of a pair group and the first two of a triple group emit no signature, so the
    count is capped to leave enough tokens that do.
    """
    min_overlap = config.least_overlap(size)
    return min((size - min_overlap) // 2 + 1, (min_overlap - 1) // 3)


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add a block id (``cell``) from the blocking key, salting keys that exceed the block size."""
    nodes = materialize(nodes)
    weight = F.sum(greatest("n_shingles", lit(_MIN_WEIGHT)))
    block_counts = nodes.groupBy("home").agg(
        ceil(weight / CELL_SHINGLES).alias("parts")
    )
    skewed_keys = materialize(block_counts.where(col("parts") > 1))
    block_id = xxhash64("home", pmod(xxhash64("fingerprint"), col("parts")))
    return join_to_parent(nodes, skewed_keys, ["home"], "left").withColumn(
        "cell", block_id
    )


def _find_candidate_block_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct ``(cell, other)`` pairs of blocks that share a signature."""
    postings = members.select(
        explode("signatures").alias("signature"), "cell"
    ).distinct()
    right_postings = postings.withColumnRenamed("cell", "other")
    pairs = postings.join(right_postings, "signature").where(col("cell") < col("other"))
    return pairs.select("cell", "other").distinct()


def _verify_candidates(members: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Return edge summaries for matches within each block and between candidate block pairs."""

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_summaries = []
            for left_sets, right_sets in zip(
                batch["sets"], batch["other_sets"], strict=True
            ):
                left = pa.Table.from_struct_array(left_sets.values)
                right = (
                    pa.Table.from_struct_array(right_sets.values)
                    if right_sets.is_valid
                    else left
                )
                edge_summaries.append(
                    summarize_edges(
                        _find_similar_pairs(left, right, percent), left, right
                    )
                )
            yield from pa.concat_tables(edge_summaries).combine_chunks().to_batches()

    entry = struct("node", "copies", "n_shingles", "shared")
    blocks = members.groupBy("cell").agg(sort_array(collect_list(entry)).alias("sets"))
    right_blocks = blocks.select(
        col("cell").alias("other"), col("sets").alias("other_sets")
    )
    cross_block = materialize(pairs).join(blocks, "cell").join(right_blocks, "other")
    within_block = blocks.where(array_size("sets") > 1)
    comparisons = cross_block.unionByName(
        within_block, allowMissingColumns=True
    ).select("sets", "other_sets")
    return comparisons.mapInArrow(compare_blocks, EDGE_SUMMARY_SCHEMA)


def _find_similar_pairs(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    """Return a boolean matrix of the pairs across two blocks that meet the Jaccard threshold."""
    sides = [from_binary(side["shared"], np.uint64) for side in (left, right)]
    codes, vocabulary = pd.factorize(np.concatenate([tokens for tokens, _ in sides]))
    columns = np.split(codes, [len(sides[0][0])])
    rows = [get_segment_ids(offsets) for _, offsets in sides]

    def build_incidence_matrix(side: int, start: int) -> np.ndarray:
        width = min(_PRODUCT_COLUMNS, len(vocabulary) - start)
        matrix = np.zeros((len(sides[side][1]) - 1, width), np.float32)
        in_range = (columns[side] >= start) & (columns[side] < start + width)
        matrix[rows[side][in_range], columns[side][in_range] - start] = 1
        return matrix

    intersection = np.zeros((left.num_rows, right.num_rows), np.int64)
    for start in range(0, len(vocabulary), _PRODUCT_COLUMNS):
        intersection += (
            build_incidence_matrix(0, start) @ build_incidence_matrix(1, start).T
        ).astype(np.int64)
    union = (
        left["n_shingles"].to_numpy()[:, None]
        + right["n_shingles"].to_numpy()
        - intersection
    )
    return 100 * intersection >= percent * union
