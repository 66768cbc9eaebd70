from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm import mixing
from meterlake.llm.mixing import SourceMixer, allocate_budget
from meterlake.llm.queries import source_mix_ledger, standard_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words
from tests.support import assert_same_rows, rows


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    capped = set()
    while True:
        remaining_budget = budget - sum(
            max_repeats * sizes[source] for source in capped
        )
        remaining_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes.keys() - capped
        }
        targets |= {source: max_repeats * sizes[source] for source in capped}
        over_cap = {
            source for source in sizes if targets[source] > max_repeats * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def assert_mixture_matches_targets(ledger_df, docs: list[tuple]) -> None:
    sizes = Counter()
    max_doc_words = Counter()
    sampled_words = Counter()
    for _, text, _, source, *_ in docs:
        sizes[source] += len(split_words(text))
        max_doc_words[source] = max(max_doc_words[source], len(split_words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = reference_source_targets(sizes, weights, 1.5 * sizes.total(), 2.0)
    expected = [
        (i, len(split_words(text)), sizes[s], targets[s]) for i, text, _, s, *_ in docs
    ]
    actual = rows(ledger_df)
    assert_same_rows([row[:4] for row in actual], expected)
    for _, size, _, _, words, source, copies in actual:
        assert words == size * copies and 0 <= copies <= 2
        sampled_words[source] += words
    assert all(
        abs(sampled_words[s] - targets[s]) <= max_doc_words[s] / 2 + 1e-6 for s in sizes
    )


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5))), st.integers(0, 9000)
)
def test_redistributes_excess_from_capped_sources_by_weight(sources, budget):
    sizes, weights = (
        {i: source[k] for i, source in enumerate(sources)} for k in (0, 1)
    )
    actual = allocate_budget(sizes, weights, Fraction(budget), 2)
    assert actual == pytest.approx(reference_source_targets(sizes, weights, budget, 2))


def test_query_meets_all_source_targets(spark, small_data, given_docs):
    assert_mixture_matches_targets(
        source_mix_ledger(spark, small_data), rows(given_docs)
    )


def test_mixture_meets_targets_on_edge_cases(odd_docs):
    mixer = SourceMixer(odd_docs)
    assert_mixture_matches_targets(mixer.ledger(standard_mix(mixer)), EDGE_CASE_ROWS)


def test_skewed_mixtures_are_accurate_nested_and_deterministic(spark):
    corpus = [
        (i, "w " * (1 + i % 9), None, "hot" if i % 8 else None) for i in range(40_000)
    ]
    docs = make_documents_df(spark, corpus)
    weights = {"hot": 9, None: 1}
    mixer = SourceMixer(docs)
    plans = mixer.plan(weights, [0.3, 0.31, 1.4], max_repeats=3)
    assert (
        SourceMixer(docs.repartition(5)).plan(weights, [1.4], max_repeats=3)
        == plans[2:]
    )
    previous_mix = Counter()
    for plan in plans:
        mix = Counter(rows(plan.select(docs)))
        for quota in plan.quotas:
            words = sum(
                len(row[1]) // 2 * n for row, n in mix.items() if row[3] == quota.source
            )
            assert abs(words - quota.target) <= 4.5
        assert previous_mix <= mix
        previous_mix = mix


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 4)
    with pytest.raises(ValueError, match="4 sources"):
        SourceMixer(odd_docs)
