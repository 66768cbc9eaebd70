import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark import SparkFiles

from meterlake.llm import hash_arrays
from meterlake.llm.hash_arrays import HashTable, splitmix64
from meterlake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from meterlake.llm.ngram_counts import BEGIN, FIRST_ID, UNKNOWN
from meterlake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import comparable, rows

START, END = ("start",), ("end",)


def tokenize(text) -> list:
    return [*split_words(lower_ascii(text)), END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(token for text in texts for token in tokenize(text))
        raw_counts = Counter(
            g[-n:] for t in texts for g in self.grams(t) for n in range(1, len(g) + 1)
        )
        adjusted_counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        adjusted_counts.update(
            {g: n for g, n in raw_counts.items() if len(g) == order or g[0] == START}
        )
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        discounts = {
            n: estimate_discounts(
                *(counts_of_counts[n, count] for count in (1, 2, 3, 4))
            )
            for n in range(1, order + 1)
        }
        self.own = {}
        self.total = Counter()
        self.lent = defaultdict(float)
        for ngram, count in adjusted_counts.items():
            discount = discounts[len(ngram)][min(count, 3) - 1]
            self.own[ngram] = count - discount
            self.total[ngram[:-1]] += count
            self.lent[ngram[:-1]] += discount

    def grams(self, text):
        tokens = (START, *tokenize(text))
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.own.get(ngram, 0) + self.lent[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, text):
        counts = [self.tokens[token] for token in tokenize(text)]
        smoothed_total = self.tokens.total() + 0.1 * (len(self.tokens) + 1)
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def assert_close(actual, expected):
    pairs = zip(
        sorted(actual, key=comparable), sorted(expected, key=comparable), strict=True
    )
    for actual_row, expected_row in pairs:
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def test_discounts_match_published_formula():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(9, 1, 9, 1)
        == [*FALLBACK_DISCOUNTS]
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_matches_reference_on_edge_cases(spark, order):
    train_rows = [row[:2] for row in EDGE_CASE_ROWS] + [
        (i, generate_text(i, i % 9, 6)) for i in range(100, 300)
    ]
    eval_rows = train_rows + [(i, generate_text(i, 12, 8)) for i in range(300, 320)]
    model = KneserNeyModel.train(
        make_documents_df(spark, train_rows), order, shard_size=50_000
    )
    reference = ReferenceKneserNeyModel([text for _, text in train_rows], order)
    scored_df = model.score(make_documents_df(spark, eval_rows)).drop(
        "text", "lang", "source", "perplexity"
    )
    assert_close(
        rows(scored_df),
        [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows],
    )


def test_query_matches_reference_model(spark, small_data, given_docs):
    docs = [
        (i, zlib.crc32(b"%d" % i) % 10 == 0, text) for i, text, *_ in rows(given_docs)
    ]
    reference = ReferenceKneserNeyModel(
        [text for _, held_out, text in docs if not held_out], 3
    )
    scored_df = language_model_scores(spark, small_data).select(
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    train_tokens = reference.tokens.total()
    assert_close(
        rows(scored_df),
        [
            (i, held_out, train_tokens, *reference.scores(text))
            for i, held_out, text in docs
        ],
    )


def test_loaded_model_probabilities_sum_to_one(spark, tmp_path):
    docs = make_documents_df(spark, [(i, generate_text(i, 20, 7)) for i in range(30)])
    trained = KneserNeyModel.train(docs, folder=str(tmp_path / "a model"))
    model = KneserNeyModel.load(spark, str(tmp_path / "a model"))
    assert model == trained
    vocab_ids = [UNKNOWN, *range(FIRST_ID, FIRST_ID + model.distinct_tokens)]
    for context in [(BEGIN, BEGIN), (BEGIN, 3), (4, 3), (UNKNOWN, 5), (5, UNKNOWN)]:
        ids = np.array([(*context, token_id) for token_id in vocab_ids]).ravel()
        assert model.probabilities(
            ids, np.arange(2, len(ids), 3)
        ).sum() == pytest.approx(1)


def test_empty_model_treats_all_tokens_as_unknown(spark):
    scored_df = KneserNeyModel.train(make_documents_df(spark, [])).score(
        make_documents_df(spark, [(1, "a b")])
    )
    assert rows(scored_df.select("n_tokens", "n_known", "score", "perplexity")) == [
        (3, 0, 0.0, 1.0)
    ]


def test_remote_shards_are_fetched_and_memory_mapped(spark, tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    original_resolve = hash_arrays._resolve
    monkeypatch.setattr(
        SparkFiles, "get", lambda name: str(tmp_path / "fetched" / name)
    )
    monkeypatch.setattr(
        hash_arrays,
        "_resolve",
        lambda uri: (
            (remote_fs, uri[4:]) if uri[:4] == "far:" else original_resolve(uri)
        ),
    )
    table = HashTable("far:table", 1, 2)
    keys = splitmix64(np.arange(2000, dtype=np.uint64))
    records = np.stack([np.arange(1000), np.arange(1000) << 40])
    table.write_shard(0, keys[:1000], records, 4)
    assert np.array_equal(table.records(keys), np.hstack([records, 0 * records]))
    assert len(list((tmp_path / "fetched").iterdir())) == 1
