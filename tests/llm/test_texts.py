"""Tests for word splitting, hashing and counting against plain Python."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS
from twinledger.llm.texts import WordSpans, word_count

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"abcdefgh",
    b"hgfedcba",
    b"\x00",
    b"\xc2\xa0",
    b" ",
    b"\n",
    b"\x0b",
    b"\x1c",
]
TEXTS = st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_spans_match_python_split_and_hashes_match_word_equality(texts):
    spans = WordSpans(texts)
    words = [spans.data[start:end] for start, end in zip(spans.starts, spans.ends)]
    assert [words[a:b] for a, b in pairwise(spans.bounds)] == [
        text.split() for text in texts
    ]
    hashes = spans.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_word_count_handles_edge_case_texts(odd_docs):
    word_counts = odd_docs.select("text", word_count("text")).collect()
    assert dict(word_counts) == {
        row[1]: len((row[1] or "").encode().split()) for row in EDGE_CASE_ROWS
    }
