"""Byte-level BPE vocabularies: loading, pre-tokenization and byte pair merging."""

import base64
import heapq
import json
import sys
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from tallymill.llm.arrays import (
    ArrowColumn,
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    sum_segments,
    to_binary,
)

# The split pattern for byte-level vocabularies. ``Vocabulary.pre_tokens`` finds the same matches
# from the classes of adjacent characters, many times faster than a regular expression.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Words are bucketed into tables of these widths and merged in bulk; longer ones individually.
_TABLE_WIDTHS = (8, 16, 32, 128)
_TABLE_CELLS = 1 << 18
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token id's bytes, and each mergeable pair's rank and merged id."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    id_of_rank: np.ndarray
    character_kinds: np.ndarray

    def pre_tokens(self, texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
        """Return all ``SPLIT_PATTERN`` matches in order, and the offsets of each text's matches."""
        data, offsets = from_binary(texts)
        classes = self._kinds_of_bytes(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[offsets] = True
        is_token_start = is_text_start.copy()
        is_token_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; a space is attached to the word.
        last_space = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_token_start[1:-1] & ~is_text_start[1:-1]
        )
        is_token_start[last_space + 1] = data[last_space] != ord(" ")
        for _ in range(2):
            last_space -= data[last_space] >> 6 == 0b10
        is_token_start[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
        for suffix in _CONTRACTIONS:
            pos = apostrophes
            for shift, byte in enumerate(suffix, 1):
                pos = pos[~is_text_start[pos + shift]]
                pos = pos[data[pos + shift] == byte]
            is_token_start[pos + 1] = False
            is_token_start[pos + 1 + len(suffix)] = True
        token_offsets = np.flatnonzero(is_token_start)
        return to_binary(data, token_offsets), np.searchsorted(token_offsets, offsets)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each pre-token as ids by repeatedly merging its leftmost lowest-ranked pair."""
        data, offsets = from_binary(words)
        ids, sizes = self.byte_ids[data], np.diff(offsets)
        buckets = np.searchsorted(_TABLE_WIDTHS, sizes)
        for bucket, width in enumerate(_TABLE_WIDTHS):
            word_idx = np.flatnonzero(buckets == bucket)
            for rows in np.array_split(
                word_idx, len(word_idx) * width // _TABLE_CELLS + 1
            ):
                pos = concat_ranges(offsets[rows], sizes[rows])
                mask = np.arange(width + 1) < sizes[rows, None]
                padded_ids = np.full(mask.shape, -1)
                padded_ids[mask] = ids[pos]
                ids[pos] = self._merge_table(padded_ids)[mask]
        for word in np.flatnonzero(buckets == len(_TABLE_WIDTHS)):
            span = slice(offsets[word], offsets[word + 1])
            ids[span] = self._merge_long_word(ids[span].tolist())
        is_token = ids >= 0
        return to_binary(
            ids[is_token].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(sum_segments(is_token, offsets)),
        )

    def _merge_table(self, padded_ids: np.ndarray) -> np.ndarray:
        """Apply merges to one word per row, each terminated by -1. Vacated cells are set to -1."""
        ids = padded_ids.ravel()
        width = padded_ids.shape[1]
        next_idx = np.arange(len(ids)) + 1
        prev_idx = np.arange(len(ids)) - 1
        ranks = np.full(len(ids), _NO_MERGE, np.int32)
        pair_starts = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        ranks[pair_starts] = self._rank(ids[pair_starts], ids[pair_starts + 1])
        rows = np.arange(len(padded_ids))
        while len(rows):
            left = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(
                axis=1
            )
            can_merge = ranks[left] != _NO_MERGE
            rows, left = rows[can_merge], left[can_merge]
            right = next_idx[left]
            before = prev_idx[left]
            after = next_idx[right]
            merged = self.id_of_rank[ranks[left]]
            ids[left], ids[right], ranks[right] = merged, -1, _NO_MERGE
            next_idx[left], prev_idx[after] = after, left
            ranks[before] = self._rank(ids[before], merged)
            ranks[left] = self._rank(merged, ids[after])
        return padded_ids

    def _merge_long_word(self, word: list[int]) -> list[int]:
        ids, pair_ranks = [*word, -1], self._rank_of_pair
        next_idx = list(range(1, len(ids) + 1))
        prev_idx = list(range(-1, len(word)))
        heap: list[tuple[int, int, int]] = []

        def push_pair(left: int) -> None:
            if (
                left >= 0
                and (pair := ids[left] << 32 | ids[next_idx[left]]) in pair_ranks
            ):
                heapq.heappush(heap, (pair_ranks[pair], left, pair))

        for left in range(len(word)):
            push_pair(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if pair == ids[left] << 32 | ids[right]:
                ids[left], ids[right] = self.id_of_rank.item(rank), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return ids[:-1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Unknown pairs get index -1, which selects the ``_NO_MERGE`` sentinel in ``ranks``.
        return self.ranks[self.pairs.get_indexer(left << 32 | right)]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks[:-1].tolist(), strict=True))

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        ascii_classes = self.character_kinds[:256].tobytes()
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data >= 128)
        characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            characters.encode("utf-32-le", "surrogatepass"), "<u4"
        )
        is_invalid_byte = (code_points >= 0xDC80) & (code_points <= 0xDCFF)
        sizes = np.where(
            is_invalid_byte, 1, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        classes[non_ascii] = np.repeat(self.character_kinds[code_points], sizes)
        return classes


def read_rank_file(path: str | Path) -> Vocabulary:
    """Read a ``.tiktoken`` file. Two tokens that concatenate to a third merge at its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = (
        (token[:split], token[split:], rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    )
    return _build_vocabulary(ids, merges)


def read_tokenizer_file(path: str | Path) -> Vocabulary:
    """Read a byte-level BPE ``.json`` file. Special token strings are treated as ordinary text."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if spec["normalizer"] or pre_tokenizer.get("type") != "ByteLevel" or not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # This format stores visible Latin-1 bytes as is, and maps the rest in order from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    vocab = spec["model"]["vocab"]
    raw = {token: token.translate(byte_decoder).encode("latin-1") for token in vocab}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = ((raw[left], raw[right], rank) for rank, (left, right) in enumerate(pairs))
    return _build_vocabulary(
        {raw[token]: token_id for token, token_id in vocab.items()}, merges
    )


def _build_vocabulary(
    ids: Mapping[bytes, int], merges: Iterable[tuple[bytes, bytes, int]]
) -> Vocabulary:
    rows = [
        (ids[left] << 32 | ids[right], rank, ids[left + right])
        for left, right, rank in merges
    ]
    pairs, ranks, merged = np.array(rows, np.int64).reshape(-1, 3).T
    id_of_rank = np.zeros(ranks.max(initial=0) + 1, np.int64)
    id_of_rank[ranks] = merged
    tokens = {token_id: token for token, token_id in ids.items()}
    return Vocabulary(
        token_bytes=pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary()),
        byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        pairs=pd.Index(pairs.copy()),
        ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
        id_of_rank=id_of_rank,
        character_kinds=_build_character_classes(),
    )


def _build_character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, name in (
        (_LETTER, "Letter"),
        (_NUMBER, "Number"),
        (_SPACE, "White_Space"),
    ):
        for run in regex.finditer(rf"\p{{{name}}}+", all_characters):
            classes[run.start() : run.end()] = char_class
    return classes
