"""Tests that the optimized search operators return the same results as brute-force search."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from entityforge import vocabulary as v
from entityforge.functions.patterns import anywhere, extract_required_ngrams, whole
from entityforge.operators import keyword_search, word_scores
from entityforge.operators.index import ValueIndex, filter_by_terms
from entityforge.operators.matching import join_patterns, join_ranges, fuzzy_join_terms
from entityforge.operators.sloppy_phrases import find_sloppy_phrase_hits
from entityforge.queries.indexing import load_field_index
from entityforge.sources.tables import load_table
from tests.building import create_df, create_index, collect_sorted_rows
from tests.comparing import assert_same_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_phrase_search_matches_dates_titles_and_authors(spark):
    index = create_index(
        spark,
        **{
            v.EDITION_DATE: {"a": "2011-04-19", "b": "2011-04-19", "c": "2011-19-04"},
            v.NAME: {"a": "Maps of the Northern Isles", "b": "The isles, northern"},
            v.BOOK_AUTHOR: {"a": "Harbor Trade Council", "c": "HARBOR-TRADE council"},
        },
    )
    searches = [
        (1, v.EDITION_DATE, '"2011-04-19"'),
        (2, v.NAME, '"the Northern Isles"'),
        (3, v.BOOK_AUTHOR, '"Harbor Trade Council"'),
        (4, v.EDITION_DATE, "2011-04-19"),
    ]
    counts = keyword_search.count_hits(
        index, create_df(spark, searches, "saved_searches")
    )
    assert dict(counts.select("search_id", "n_hits").collect()) == {
        1: 2,
        2: 1,
        3: 2,
        4: 3,
    }


def test_passage_size_does_not_affect_results(spark, odd_dir):
    values, searches = (
        load_table(spark, odd_dir, t) for t in ("field_values", "saved_searches")
    )
    unsplit_index = ValueIndex(values, 2**31 - 1)
    split_index = ValueIndex(values, passage_size=2)
    for query in (
        ValueIndex.postings,
        lambda index: index.with_stored_fields(index.books(), {"names": v.NAME}),
        lambda index: keyword_search.extract_phrase_snippets(index, searches),
        lambda index: keyword_search.best_hits(index, searches).drop("score"),
    ):
        assert collect_sorted_rows(query(split_index)) == collect_sorted_rows(
            query(unsplit_index)
        )


@pytest.mark.parametrize("n_others", [0, 2000])
def test_term_filter_returns_same_rows_via_predicate_or_join(spark, n_others):
    index = create_index(spark, name={"a": "red fox"}, note={"a": "red hen"})
    query_terms = [
        ("name", "red"),
        ("note", "hen"),
        ("name", "x') OR ('1"),
        (None, "fox"),
    ]
    query_terms += [("name", f"w{number}") for number in range(n_others)]
    actual = filter_by_terms(
        index.mentions(), create_df(spark, query_terms, "field string, term string")
    )
    assert collect_sorted_rows(actual) == [("name", "red", "a"), ("note", "hen", "a")]


@pytest.mark.parametrize("limit", [1, 50])
def test_maxscore_pruning_preserves_top_k_hits(spark, samples, limit):
    data_dir = str(samples / "sf0.01")
    search_log = load_table(spark, data_dir, "search_log")
    searches = search_log.selectExpr(
        "request_id AS search_id", "field", "query_text"
    ).distinct()
    query_terms, postings = keyword_search.fetch_postings(
        load_field_index(spark, data_dir),
        keyword_search.filter_word_searches(searches),
        weighted=True,
    )
    unpruned = word_scores.score_all_matches(query_terms, postings)
    pruned = word_scores.score_with_maxscore(query_terms, postings, limit)

    top_hits = keyword_search.rank_hits(unpruned, "search_id", limit).toArrow()
    assert_same_rows(
        keyword_search.rank_hits(pruned, "search_id", limit).toArrow(), top_hits
    )
    assert (
        pruned.count() - len(top_hits) < (unpruned.count() - len(top_hits)) / 2
    ), "too few are skipped"


def test_pruning_preserves_top_hit_and_hit_count(spark, odd_dir, monkeypatch):
    index = load_field_index(spark, odd_dir)
    searches = load_table(spark, odd_dir, "saved_searches")
    expected = (
        keyword_search.best_hits(index, searches, limit=12)
        .groupBy("search_id")
        .agg(
            F.max("hit_rank"),
            min_by("book_id", "hit_rank"),
            min_by("score", "hit_rank"),
        )
    )
    monkeypatch.setattr(word_scores, "PRUNE_ABOVE", 0)
    actual = keyword_search.get_top_hit_per_search(index, searches, limit=12)
    assert_same_rows(actual.toArrow(), expected.toDF(*actual.columns).toArrow())


def test_fuzzy_join_matches_brute_force_across_word_lengths(spark):
    rng = Random(1)

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "𝐀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    base_words = [
        "".join(rng.choices("abé𝐀", k=n)) for n in (1, 2, 3, 8, 15, 16, 17, 18, 19, 40)
    ]
    terms, words = (
        {add_typos(base_word) for base_word in base_words * 15} for _ in range(2)
    )
    max_edits = {word: rng.randrange(5) for word in sorted(words)}
    actual = fuzzy_join_terms(
        create_df(spark, [("f", term) for term in terms], "field string, term string"),
        create_df(
            spark,
            [("f", *row) for row in max_edits.items()],
            "field string, word string, max_edits int",
        ),
    )
    distances = (
        (term, word, edit_distance(term, word)) for term, word in product(terms, words)
    )
    assert set(collect_sorted_rows(actual.drop("field"))) == {
        d for d in distances if d[2] <= max_edits[d[1]]
    }


def test_pattern_join_matches_python_regex(spark):
    texts = ["abc", "ab", "xabcd", "abc\n", "a$c", "abd", "ABC", "", "é1x", "abcc"]
    patterns = r"abc abc? abc*d abc{0,1}$ ^abc$ abc|ABC a[$]c a\$ .*é1x c+".split()
    actual = join_patterns(
        create_df(spark, [(text,) for text in texts], "text string"),
        "text",
        create_df(
            spark,
            [(p, p) for p in [*patterns, "(abc", None]],
            "name string, pattern string",
        ),
        anywhere,
    )
    assert set(collect_sorted_rows(actual)) == {
        (text, pattern)
        for text, pattern in product(texts, patterns)
        if re.search(re.sub(r"(?<!\\)\$$", r"\\Z", pattern), text)
    }


def test_extracts_required_ngram_for_each_regex_alternative(spark):
    expected = {
        "yy.*": ["^yy"],
        "(up)?grade": ["ade"],
        "qu.*ing": ["ing"],
        "(chubreas|skasland)": ["eas", "and"],
        ".*x[0-9]{2}": ["x"],
        "abc|[a-z]+": ["^"],
        "(?i)abc": ["^"],
    }
    patterns = create_df(spark, [(pattern,) for pattern in expected], "pattern string")
    actual = patterns.select(
        "*", extract_required_ngrams(col("pattern"), from_start=True)
    )
    assert dict(actual.collect()) == expected


@pytest.mark.parametrize(
    ("form", "matches"), [(anywhere, re.search), (whole, re.fullmatch)]
)
def test_ngram_prefilter_preserves_all_matches_for_random_patterns(
    spark, form, matches
):
    rng = Random(4)

    def generate_quantified_atom(depth: int) -> str:
        is_group = depth and rng.random() < 0.25
        atom = (
            f"({generate_pattern(depth - 1)})"
            if is_group
            else rng.choice([*"aabbc.", "[a|(]", r"\^"])
        )
        return atom + rng.choice([""] * 8 + ["?", "*", "+", "{2}", "{0,2}", "+?"])

    def generate_pattern(depth: int) -> str:
        lengths = rng.choices([1, 2, 3, 4], k=rng.choice([1, 1, 2]))
        return "|".join(
            "".join(generate_quantified_atom(depth) for _ in range(length))
            for length in lengths
        )

    patterns = {
        rng.choice(["", "^"]) + generate_pattern(rng.randrange(5)) for _ in range(400)
    }
    texts = {"".join(rng.choices("aabbc^ ", k=rng.randrange(7))) for _ in range(300)}
    actual = join_patterns(
        create_df(spark, [(text,) for text in texts], "text string"),
        "text",
        create_df(spark, [(p, p) for p in patterns], "name string, pattern string"),
        form,
    )
    expected = [(text, p) for text, p in product(texts, patterns) if matches(p, text)]
    assert sorted(collect_sorted_rows(actual)) == sorted(expected)


def test_range_join_returns_terms_within_inclusive_bounds(spark):
    terms = ["1", "19", "195", "1950", "1959", "196", "2", "é", "ｚ", "𝐀"]
    ranges = list(product([None, "", *terms], repeat=2))
    actual = join_ranges(
        create_df(spark, [("f", term) for term in terms], "field string, term string"),
        create_df(
            spark,
            [("f", range_id, *bounds) for range_id, bounds in enumerate(ranges)],
            "field string, number int, low string, high string",
        ),
    )
    assert set(collect_sorted_rows(actual.drop("field"))) == {
        (term, range_id)
        for term, (range_id, (low, high)) in product(terms, enumerate(ranges))
        if (low is None or low <= term) and (high is None or term <= high)
    }


def test_sloppy_phrase_search_matches_brute_force(spark):
    rng = Random(2)
    books = {f"m.{n}": rng.choices("abcde", k=rng.randint(1, 12)) for n in range(40)}
    phrases = [
        (rng.choices("abcd", k=rng.randint(2, 4)), rng.randrange(5)) for _ in range(40)
    ]

    def matches_within_slop(words: list[str], slop: int, tokens: list[str]) -> bool:
        positions = [
            [pos for pos, term in enumerate(tokens) if term == word] for word in words
        ]
        shifts = (
            [pos - offset for offset, pos in enumerate(alignment)]
            for alignment in product(*positions)
            if len(set(alignment)) == len(words)
        )
        return any(max(shift) - min(shift) <= slop for shift in shifts)

    actual = find_sloppy_phrase_hits(
        create_index(
            spark, f={book_id: " ".join(tokens) for book_id, tokens in books.items()}
        ),
        create_df(
            spark,
            [
                (n, "f", " ".join(words), slop)
                for n, (words, slop) in enumerate(phrases)
            ],
            "search_id bigint, field string, query_text string, slop int",
        ),
    )
    assert set(collect_sorted_rows(actual.drop("score"))) == {
        (search_id, book_id)
        for (search_id, phrase), (book_id, tokens) in product(
            enumerate(phrases), books.items()
        )
        if matches_within_slop(*phrase, tokens)
    }
