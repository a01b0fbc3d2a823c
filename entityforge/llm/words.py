"""Vectorized word tokenization and hashing for batches of texts.

A word is a lowercased sequence of letters, marks and digits. In scripts that are written without
spaces, such as Chinese, each letter is a word. Texts are processed in small slices, so task memory
scales with the longest text rather than the batch size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_CHARS = 1 << 18

SEPARATOR, DIGIT, MARK, LETTER, IDEOGRAPH = range(5)
_KIND_OF_CATEGORY = {"N": DIGIT, "M": MARK, "L": LETTER}
_CODE_POINT_BITS = 21


class Characters(NamedTuple):
    """Characters of concatenated texts, with each text padded by a separator on both sides."""

    codes: np.ndarray
    kinds: np.ndarray
    text_starts: np.ndarray


class Words(NamedTuple):
    """Parallel arrays holding each word's hash, source text index and span within that text."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def iter_utf8_values(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield whole texts in order, in slices of about ``SLICE_CHARS``, treating null as empty."""
    text_slice, slice_size = [], 0
    for text in iter_utf8_values(texts):
        text_slice.append(text.decode(errors="replace"))
        slice_size += len(text) + 1
        if slice_size >= SLICE_CHARS:
            yield text_slice
            text_slice, slice_size = [], 0
    if text_slice:
        yield text_slice


def map_texts(
    text: Column | str, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to one slice of texts at a time, as an Arrow UDF of ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply, return_type)(text)


def group_values_by_text(
    text_indices: np.ndarray, values: pa.Array, n_texts: int
) -> pa.Array:
    """Group values into one list per text. ``text_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _classify_character(character: str) -> int:
    kind = _KIND_OF_CATEGORY.get(unicodedata.category(character)[0], SEPARATOR)
    return (
        IDEOGRAPH
        if kind == LETTER and unicodedata.east_asian_width(character) == "W"
        else kind
    )


def split_characters(texts: list[str]) -> Characters:
    """Convert texts to lowercase code points and classify each character."""
    joined = "".join(f" {text} " for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lower = np.zeros(unique_codes[-1] + 1, np.uint64)
    kinds = np.zeros(unique_codes[-1] + 1, np.uint8)
    lower[unique_codes] = [ord(chr(code).lower()[0]) for code in unique_codes]
    kinds[unique_codes] = [_classify_character(chr(code)) for code in unique_codes]
    padded_lengths = np.array([len(text) + 2 for text in texts])
    return Characters(
        lower[codes], kinds[codes], np.cumsum(padded_lengths) - padded_lengths
    )


def split_stems(texts: list[str], max_lengths: tuple[int | None, ...]) -> list[Words]:
    """Tokenize texts and hash word prefixes for each max length. None hashes the whole word."""
    codes, kinds, text_starts = split_characters(texts)
    in_word = kinds != SEPARATOR
    is_ideograph = kinds == IDEOGRAPH
    is_boundary = ~in_word[:-1] | ~in_word[1:] | is_ideograph[:-1] | is_ideograph[1:]
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) + 1 - starts

    # A word hash is the sum of its (character, position) hashes, so stem hashes are prefix sums.
    word_offsets = np.cumsum(lengths) - lengths
    positions = np.arange(1, lengths.sum() + 1) - np.repeat(word_offsets, lengths)
    sums = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        mix64(codes[in_word] | (positions << _CODE_POINT_BITS).view(np.uint64)),
        out=sums[1:],
    )

    n_words = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
    span_starts = (starts - text_starts[text_indices] - 1).astype(np.int32)
    spans = (text_indices, span_starts, span_starts + lengths.astype(np.int32))
    stem_lengths = (
        lengths if limit is None else np.minimum(lengths, limit)
        for limit in max_lengths
    )
    return [
        Words(sums[word_offsets + size] - sums[word_offsets], *spans)
        for size in stem_lengths
    ]


def split_words(texts: list[str]) -> Words:
    """Tokenize texts into hashed words, preserving order."""
    return split_stems(texts, (None,))[0]


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each word n-gram that lies within a single text."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(n):
        ngram_hashes = mix64(ngram_hashes + hashes[shift : shift + n_ngrams])
    starts = np.flatnonzero(
        text_indices[:n_ngrams] == text_indices[n - 1 : n - 1 + n_ngrams]
    )
    return ngram_hashes[starts], starts
