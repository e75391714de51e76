"""Tests for BPE encoding and decoding, with tiktoken and tokenizers as references."""

import base64

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp, lit
from tokenizers import Tokenizer

from tallymill.llm import bpe
from tallymill.llm.vocabulary import SPLIT_PATTERN, read_rank_file, read_tokenizer_file
from tallymill.sources.tables import literal_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    sort_null_safe,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \n\t'sStrevmld1.é\x1c\x85\u00a0\u3000٣한😀",
    "  ",
    "'ll",
    "'re",
    "ing",
    "aaa",
    "=" * 70,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=5
)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, generate_text(n, 300, language))
        for n, language in enumerate([*SYLLABLES] * 5)
    ),
    (50, generate_text(50, 50_000)),
    (51, generate_text(51, 3000).replace(" ", "")),
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return read_rank_file(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    lines = map(
        bytes.split, (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_pre_tokens_and_merges_match_reference(vocabulary, library, texts):
    words, offsets = vocabulary.pre_tokens(pa.array(texts, pa.string()))
    pre_tokens = words.to_pylist()
    encoded_words = vocabulary.encode_words(words).to_pylist()
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert [word.decode() for word in pre_tokens[start:stop]] == regex.findall(
            SPLIT_PATTERN, text
        )
        assert unpack_token_ids(
            b"".join(encoded_words[start:stop])
        ) == library.encode_ordinary(text)


def test_corpus_round_trip(spark, small_bundles, vocabulary, library):
    extra_columns = {
        "copy": col("text"),
        "IDS": lit("replaced"),
        "row": current_timestamp(),
    }
    encoded_df = bpe.encode(
        create_documents_df(spark, ROWS).withColumns(extra_columns), vocabulary
    )
    assert encoded_df.columns == ["doc_id", "copy", "row", "ids", "n_tokens"]
    rows = bpe.decode(encoded_df, vocabulary).collect()
    assert sort_null_safe((row.doc_id, row["copy"]) for row in rows) == sort_null_safe(
        ROWS
    )
    for row in rows:
        expected = library.encode_ordinary(row["copy"] or "")
        assert (unpack_token_ids(row.ids), row.n_tokens) == (expected, len(expected))
        assert row.decoded.decode() == (row["copy"] or "")


def test_encode_without_shuffle_matches_hugging_face_tokenizer(spark, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    vocabulary = read_tokenizer_file(tokenizer_dir / "byte_bpe_50k.json")
    rows = bpe.encode_without_shuffle(
        create_documents_df(spark, ROWS), vocabulary
    ).collect()
    assert sort_null_safe(
        (doc_id, unpack_token_ids(ids)) for doc_id, ids in rows
    ) == sort_null_safe(
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in ROWS
    )


def test_round_trip_preserves_invalid_utf8(spark, vocabulary):
    # Synthetic input with deliberately invalid UTF-8.
    raw = b"ok \xff\xe2\x80 \xc3\xa9\x80"
    docs_df = spark.range(1).select(lit(raw).cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).first().decoded == raw
    )


def test_handles_empty_input_null_ids_and_unknown_ids(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    ids_with_unknown = np.array([64, 2**32 - 1], "<u4").tobytes()
    edge_case_df = literal_table(spark, [(None,), (ids_with_unknown,)], "ids binary")
    assert [
        row.decoded.decode() for row in bpe.decode(edge_case_df, vocabulary).collect()
    ] == ["", "a�"]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")
