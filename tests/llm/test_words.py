"""Tests for word splitting and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.words import split_words
from tests.llm.samples import words_of

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\t", "\n", "\v", "\x1c", "\0", "a", "A", "É", "b" * 7, "c" * 60]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_split_words_matches_reference_and_hashes_are_one_to_one(texts, lower):
    result = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    words = [
        result.data[start:end].tobytes().decode()
        for start, end in zip(result.starts, result.ends)
    ]
    assert [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == [words_of(text, lower) for text in texts]
    hashes = result.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
