"""Tests that vectorized tokenization matches a reference regex and that delta packing is lossless."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from entityforge.llm import packing, words

TEXTS = st.lists(
    st.text("abAÉé9 \n\0.-_\N{COMBINING ACUTE ACCENT}𝐀語!", max_size=20), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_match_regex_and_hashes_map_one_to_one(texts):
    expected = [
        (text_index, *match.span(), match[0].lower())
        for text_index, text in enumerate(texts)
        for match in regex.finditer(r"語|(?:(?!語)[\p{L}\p{M}\p{N}])+", text)
    ]
    tokens = words.split_words(texts)
    assert list(zip(*tokens[1:], strict=True)) == [word[:3] for word in expected]
    hash_word_pairs = set(
        zip(tokens.hashes, (word[3] for word in expected), strict=True)
    )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len(set(dict(hash_word_pairs).values()))
    )


def test_ngrams_are_order_sensitive_and_do_not_cross_text_boundaries():
    tokens = words.split_words(["a b a b", "a", "", "B a"])
    hashes, start_indices = words.hash_ngrams(tokens.hashes, tokens.texts, 2)
    assert start_indices.tolist() == [0, 1, 2, 5]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_slices_keep_texts_intact_and_replace_invalid_utf8():
    long_text = "x" * (2 * words.SLICE_CHARS)
    texts = pa.array([long_text.encode(), None, b"a\xff"])
    assert list(words.iter_text_slices(texts)) == [
        [long_text],
        ["", "a\N{REPLACEMENT CHARACTER}"],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_delta_packing_round_trips(values):
    packed = pa.scalar(packing.pack_deltas(np.array(sorted(values), np.uint64)))
    assert packing.unpack_deltas(packed).tolist() == sorted(values)
