"""Duplicate span removal across a corpus, using seed-and-extend matching.

1. *Anchors.* Each window of ``min_words`` words selects its minimum-hash n-gram (winnowing).
   Identical windows select the same n-gram, so every duplicate span contains a shared anchor.
2. *Seeds.* Documents are joined on their anchors. One occurrence of each shared anchor is the
   leader and the rest are followers, so matches grow linearly with occurrences, not quadratically.
3. *Extension.* Each follower is compared with its leader word by word in both directions, within
   the windows that selected the anchor. A match at least one window long is a duplicate.
4. Followers may also match each other where they differ from the leader. To keep the result
   exact, windows extending past the leader match are compared by hash: first within an Arrow batch,
   where most of an anchor's followers are colocated, then once per batch across the cluster.
5. Overlapping matches are merged into maximal spans, which are removed from the texts.

Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tallymill.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    find_run_offsets,
    sum_segments,
    to_binary,
)
from tallymill.llm.bundles import DocumentBatch, BatchedCorpus, Columns
from tallymill.llm.occurrences import Occurrences, Shard, choose_shard_count
from tallymill.llm.words import hash_word_ngrams, split_words
from tallymill.operators.joins import join_to_parent
from tallymill.sources.scratch import materialize

# ``at``, ``start`` and ``stop`` are word offsets within a document batch (``bundle``). ``flanks``
# holds the hashes of the words before an anchor, then of those after it, both nearest first.
_SEED_SCHEMA = "anchor bigint, bundle bigint, at int, leads boolean, crowded boolean, flanks binary"
_MATCH_SCHEMA = "bundle bigint, start int, stop int"
# A candidate window, confirmed as a match only if another candidate has the same hash.
_CANDIDATE_DTYPE = np.dtype(
    [("hash", "<u8"), ("bundle", "<i8"), ("start", "<i4"), ("stop", "<i4")]
)


class _Anchors(NamedTuple):
    """Anchors within ``words``, with the left and right extent of the windows selecting each."""

    words: np.ndarray
    hashes: np.ndarray
    at: np.ndarray
    before: np.ndarray
    after: np.ndarray


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that occurs more than once.

    All occurrences are removed, including the first, both within and across rows. Words are
    compared without normalisation, ignoring the whitespace between them. ``anchor_words`` only
    affects performance.

    Each span is removed with its trailing whitespace and the remaining text is unchanged, so a
    duplicated row becomes empty and a null text stays null. Returns one row per input row, adding
    or replacing ``n_words`` and ``n_removed`` and preserving the other columns.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    anchor_words = min(anchor_words, min_words)
    corpus = BatchedCorpus(docs)
    winnow, seed, extend = (
        partial(step, anchor_words=anchor_words, reach=min_words - anchor_words)
        for step in (_winnow, _build_seeds, _extend_seeds)
    )
    seeds = materialize(
        Occurrences(corpus, winnow, pa.uint64()).resolve(
            _assign_anchor_roles, pa.int8(), seed, _SEED_SCHEMA
        )
    )

    leaders = seeds.filter("leads").select(
        "anchor",
        *(col(name).alias(f"leader_{name}") for name in ("bundle", "at", "flanks")),
    )
    followers = join_to_parent(seeds.filter(~col("leads")), leaders, ["anchor"])
    extend = partial(extend, shards=choose_shard_count(corpus))
    extended = materialize(
        followers.mapInArrow(extend, f"{_MATCH_SCHEMA}, shard bigint, doubts binary")
    )

    candidates = extended.filter(isnotnull("shard")).select("shard", "doubts")
    confirmed = candidates.groupBy("shard").applyInArrow(
        _resolve_candidates, _MATCH_SCHEMA
    )
    duplicate_spans = (
        extended.filter(isnull("shard")).select(*confirmed.columns).union(confirmed)
    )
    schema = corpus.schema_with("text string, n_words bigint, n_removed bigint")
    return corpus.meet(duplicate_spans, _remove_spans, schema)


def _winnow(
    texts: pa.Array, anchor_words: int, reach: int
) -> tuple[pa.Array, _Anchors]:
    words = split_words(texts)
    hashes = words.hashes()
    ngrams = hash_word_ngrams(hashes, anchor_words)
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost n-gram.
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while covered <= reach:
        step = min(covered, reach + 1 - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    counts = np.maximum(np.diff(words.bounds) - (anchor_words + reach) + 1, 0)
    windows = concat_ranges(words.bounds[:-1], counts)
    selected = minima[windows].astype(np.uint32)
    offsets = find_run_offsets(selected)
    pos = selected[offsets[:-1]].astype(np.int64)
    before = pos - windows[offsets[:-1]]
    after = windows[offsets[1:] - 1] + reach - pos
    return pa.array(ngrams[pos]), _Anchors(hashes, ngrams[pos], pos, before, after)


def _assign_anchor_roles(shard: Shard) -> pa.Array:
    """Return each anchor's count, capped at 3 and negated for the batch holding its leader."""
    counts = np.minimum(shard.counts, 3).astype(np.int8)[shard.asked]
    counts[np.unique(shard.asked, return_index=True)[1]] *= -1
    return pa.array(counts)


def _build_seeds(
    bundle: DocumentBatch,
    anchors: _Anchors,
    roles: pa.Array,
    anchor_words: int,
    reach: int,
) -> Columns:
    shared = np.flatnonzero(np.abs(roles) > 1)
    role = roles.to_numpy()[shared]
    hashes = anchors.hashes[shared]
    pos = anchors.at[shared]
    is_first = np.zeros(len(shared), bool)
    is_first[np.unique(hashes, return_index=True)[1]] = True

    distance = np.arange(reach)
    flanks = np.empty((len(shared), 2, reach), np.uint64)
    flanks[:, 0] = anchors.words.take(pos[:, None] - 1 - distance, mode="clip")
    flanks[:, 1] = anchors.words.take(
        pos[:, None] + anchor_words + distance, mode="clip"
    )
    flanks[:, 0] *= distance < anchors.before[shared, None]
    flanks[:, 1] *= distance < anchors.after[shared, None]
    return {
        "anchor": hashes.view(np.int64),
        "bundle": np.full(len(shared), bundle.id),
        "at": pos,
        "leads": is_first & (role < 0),
        "crowded": np.abs(role) > 2,
        "flanks": to_binary(flanks.ravel(), np.arange(len(shared) + 1) * 2 * reach),
    }


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], anchor_words: int, reach: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows holding a confirmed match, or a batch's candidates (``doubts``) for one shard."""
    for batch in batches:
        flanks, leader_flanks = (
            from_binary(batch[name], np.uint64)[0].reshape(batch.num_rows, 2, reach)
            for name in ("flanks", "leader_flanks")
        )
        left, right = (
            np.logical_and.accumulate((flanks == leader_flanks) & (flanks != 0), axis=2)
            .sum(axis=2)
            .T
        )
        matched = np.flatnonzero(left + right >= reach)
        matches = []
        for prefix in ("", "leader_"):
            batch_ids, pos = (
                batch[prefix + name].to_numpy()[matched] for name in ("bundle", "at")
            )
            matches.append(
                _build_match_table(
                    batch_ids, pos - left[matched], pos + anchor_words + right[matched]
                )
            )

        candidates = _find_unmatched_windows(batch, flanks, left, right, anchor_words)
        confirmed, distinct = _match_candidates_by_hash(candidates)
        shard_ids = (distinct["hash"] % shards).astype(np.int64)
        order = np.argsort(shard_ids)
        offsets = find_run_offsets(shard_ids[order])
        pending = {
            "shard": shard_ids[order[offsets[:-1]]],
            "doubts": to_binary(distinct[order], offsets),
        }
        rows = pa.concat_tables(
            [*matches, confirmed, pa.table(pending)], promote_options="default"
        )
        yield from rows.to_batches()


def _find_unmatched_windows(
    batch: pa.RecordBatch,
    flanks: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    anchor_words: int,
) -> np.ndarray:
    """Return windows extending past the leader match, for anchors occurring more than twice."""
    # A window has ``prefix_len`` words before its anchor and ``reach - prefix_len`` after it.
    reach = flanks.shape[2]
    prefix_len = np.arange(reach + 1)
    before, after = np.count_nonzero(flanks, axis=2).T
    selects_anchor = (prefix_len <= before[:, None]) & (
        reach - prefix_len <= after[:, None]
    )
    is_matched = (prefix_len <= left[:, None]) & (reach - prefix_len <= right[:, None])
    has_multiple_followers = batch["crowded"].to_numpy(zero_copy_only=False)
    seed_idx, n_before = np.nonzero(
        selects_anchor & ~is_matched & has_multiple_followers[:, None]
    )

    distinct, rows = np.unique(seed_idx, return_inverse=True)
    positional_hashes = mix64(
        flanks[distinct] + np.arange(2 * reach, dtype=np.uint64).reshape(2, reach)
    )
    prefix_sums = np.pad(positional_hashes.cumsum(axis=2), ((0, 0), (0, 0), (1, 0)))
    anchor, batch_ids, pos = (
        batch[name].to_numpy()[seed_idx] for name in ("anchor", "bundle", "at")
    )
    hashes = (
        anchor.view(np.uint64)
        + prefix_sums[rows, 0, n_before]
        + prefix_sums[rows, 1, reach - n_before]
    )
    return np.rec.fromarrays(
        [hashes, batch_ids, pos - n_before, pos - n_before + anchor_words + reach],
        _CANDIDATE_DTYPE,
    )


def _match_candidates_by_hash(candidates: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Return matches for candidates that share a hash, and the candidates deduplicated by hash."""
    _, first, group = np.unique(
        candidates["hash"], return_index=True, return_inverse=True
    )
    shared = candidates[np.bincount(group)[group] > 1]
    return (
        _build_match_table(shared["bundle"], shared["start"], shared["stop"]),
        candidates[first],
    )


def _resolve_candidates(shard: pa.Table) -> pa.Table:
    return _match_candidates_by_hash(from_binary(shard["doubts"], _CANDIDATE_DTYPE)[0])[
        0
    ]


def _build_match_table(
    batch_ids: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Table:
    batch_ids, start, stop = _merge_overlapping_spans(batch_ids, start, stop)
    spans = [batch_ids, start.astype(np.int32), stop.astype(np.int32)]
    return pa.table(spans, ["bundle", "start", "stop"])


def _merge_overlapping_spans(
    keys: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort and merge overlaps per key. Adjacent spans may be in different texts, so stay apart."""
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    starts = np.sort(key_idx << 32 | start)
    stops = np.sort(key_idx << 32 | stop)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return unique_keys[starts >> 32], starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def _remove_spans(bundle: DocumentBatch, repeats: pa.Table) -> Columns:
    texts = bundle.rows["text"]
    words = split_words(texts)
    start = repeats["start"].to_numpy()
    stop = repeats["stop"].to_numpy()
    text_idx, start, stop = _merge_overlapping_spans(
        np.searchsorted(words.bounds, start, "right") - 1, start, stop
    )

    # Offsets in ``words`` include one extra byte after each text, so subtract the text index.
    data, offsets = from_binary(texts)
    byte_start = words.starts[start] - text_idx
    next_word = np.append(words.starts, len(words.data))[stop] - text_idx
    byte_stop = np.minimum(next_word, offsets[text_idx + 1])
    edges = np.concatenate(
        [[0], np.column_stack([byte_start, byte_stop]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cleaned = to_binary(
        data[keep_mask],
        offsets - sizes_to_offsets(byte_stop - byte_start)[span_offsets],
    ).view(pa.string())
    return bundle.with_columns(
        {
            "text": pc.if_else(texts.is_valid(), cleaned, texts),
            "n_words": np.diff(words.bounds),
            "n_removed": sum_segments(stop - start, span_offsets),
        }
    )
