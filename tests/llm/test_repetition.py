import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.arrays import lexsort_columns
from meterlake.llm.queries import repetition_metrics
from meterlake.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from meterlake.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def find_repeated_positions(words: list[str], length: int) -> set[int]:
    ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    ngram_counts = Counter(ngrams)
    return {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(length)
    }


def brute_force_repetition(doc_id, text, rules=RepetitionRules()) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_word_count = len(find_repeated_positions(words, rules.window))
    longest_repeat = next(
        n for n in range(len(words) + 1) if not find_repeated_positions(words, n + 1)
    )
    covered_fraction = len(find_repeated_positions(words, rules.min_repeat)) / max(
        len(words), 1
    )
    base_failed = len(
        words
    ) < rules.min_words or 100 * repeated_word_count > rules.max_window_percent * len(
        words
    )
    passes_rules = (
        not base_failed
        and covered_fraction <= rules.max_covered_fraction
        and longest_repeat <= rules.max_repeat
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return doc_id, *counts, base_failed, passes_rules, longest_repeat, covered_fraction


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(letters):
    symbols = [*letters, 3]
    suffix_array = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *lcp_lengths,
    ]


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 5, 2**31, 2**62 + 1])] * 3), max_size=40
    )
)
@settings(deadline=None)
def test_lexsort_handles_values_of_any_bit_width(tuples):
    order, group_starts = lexsort_columns(np.array(tuples, np.int64).reshape(-1, 3).T)
    assert [tuples[i] for i in order] == sorted(tuples)
    assert [tuples[i] for i in order[group_starts]] == sorted(set(tuples))


def test_metrics_and_spans_match_brute_force(spark):
    rules = RepetitionRules(5, 3, 80, 4, 0.5, 6)
    rng = random.Random(1)
    random_rows = [
        (i, "".join(rng.choices("aab  \n", k=rng.randrange(150)))) for i in range(200)
    ]
    input_rows = [row[:2] for row in EDGE_CASE_ROWS] + random_rows
    actual = rows(
        measure_repetition(make_documents_df(spark, input_rows), rules).drop(
            "lang", "source"
        )
    )
    expected = [brute_force_repetition(*row, rules) for row in input_rows]
    assert_same_rows([(row[0], *row[2:-1]) for row in actual], expected)
    for _, text, *_, spans in actual:
        positions = [
            position for span in spans for position in range(span["start"], span["end"])
        ]
        assert positions == sorted(
            find_repeated_positions(split_words(text), rules.min_repeat)
        )


def test_coverage_and_length_limits_reject_documents_passing_base_rules(spark):
    def make_repetitive_text(repeat_length: int, filler_length: int) -> str:
        return f"{generate_text(1, repeat_length)} {generate_text(2, filler_length)} {generate_text(1, repeat_length)}"

    texts = [
        make_repetitive_text(20, 60),
        make_repetitive_text(21, 58),
        make_repetitive_text(300, 3000),
        make_repetitive_text(301, 3000),
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    assert measure_repetition(docs).filter("base_failed").isEmpty()
    assert_same_rows(drop_repetitive(docs).select("doc_id"), [(0,), (2,)])


def test_query_matches_brute_force(spark, small_data, given_docs):
    expected = [brute_force_repetition(*row[:2]) for row in rows(given_docs)]
    assert_same_rows(
        repetition_metrics(spark, small_data).drop("repeat_spans"), expected
    )
