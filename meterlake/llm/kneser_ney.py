"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for perplexity.

A text is tokenized into ASCII-lowercased words followed by one end token. The model stores counts,
which workers convert to probabilities at scoring time:

    P(word | context) = (count - D(count) + discounted(context) * P(word | shorter context)) / total

The lowest order backs off to a uniform distribution over the vocabulary plus one unknown word.
"""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import ngram_counts
from meterlake.llm.frames import with_struct_fields
from meterlake.llm.hash_arrays import HashTable
from meterlake.llm.texts import map_texts, to_struct_array, split_words
from meterlake.sources.files import Location
from meterlake.sources.scratch import TempFolder, create_scratch_folder, ship_package

# Discounts for counts of 1, 2 and 3+, used if a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
BASELINE_PSEUDOCOUNT = 0.1
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: handles to its lookup tables, plus corpus-level statistics."""

    vocabulary: HashTable
    tables: list[HashTable]
    discounts: list[list[float]]
    empty_context: list[int]
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_size: int = 2_000_000,
    ) -> "KneserNeyModel":
        """Count all n-grams in the ``text`` column and save the model under ``folder``.

        The folder must be accessible to all executors. If omitted, the model lasts only until the
        program exits. Duplicate rows are all counted, and a null or empty text is one end token. A
        model trained on empty input has only the unknown word, so every probability is 1.
        ``shard_size``, roughly the number of n-grams aggregated per task, only affects partitioning.
        """
        if order < 1:
            raise ValueError("the order must be 1 or more")
        spark = docs.sparkSession
        ship_package(spark)
        root = (
            Location(spark, folder)
            if folder
            else create_scratch_folder(spark, "language_model")
        )
        # Use a new folder each time, since workers may still have an earlier model memory-mapped.
        arrays_uri = TempFolder(root, "arrays").uri
        vocabulary, n_tokens, vocab_size = ngram_counts.count_vocabulary(
            docs, f"{arrays_uri}/words", shard_size
        )
        shards = max(1, math.ceil(n_tokens / shard_size))
        tables = [
            HashTable(
                f"{arrays_uri}/order{n}",
                shards,
                1 + (n < order) * ngram_counts.CONTEXT_FIELDS,
            )
            for n in range(1, order + 1)
        ]
        count_of_counts, empty_context = ngram_counts.count_ngrams(
            docs, vocabulary, tables
        )
        discounts = [estimate_discounts(*counts) for counts in count_of_counts.tolist()]
        model = cls(
            vocabulary, tables, discounts, empty_context.tolist(), n_tokens, vocab_size
        )
        (root / "model.json").write_text(json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNeyModel":
        """Load the model most recently saved in ``folder``."""
        fields = json.loads((Location(spark, folder) / "model.json").read_text())
        tables = [HashTable(**table) for table in fields.pop("tables")]
        return cls(HashTable(**fields.pop("vocabulary")), tables, **fields)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each ``text`` in one pass without a shuffle, adding these columns:

        ``n_tokens``, ``n_known``  total and in-vocabulary token counts
        ``score``                  log10 probability
        ``perplexity``             ``10 ** (-score / n_tokens)``
        ``base_score``             log10 probability under an additively smoothed unigram model

        A null or empty text is scored as one end token, and duplicate rows get identical scores.
        Reads only ``text``, and replaces existing columns with these names.
        """
        return with_struct_fields(
            docs, map_texts(docs, self._score_texts, _SCORE_SCHEMA, 1 << 21)
        )

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, lower=True)
        keys = ngram_counts.token_keys(words)
        codes = ngram_counts.token_codes(words)
        counts, ids = self.vocabulary.records(keys)
        smoothed_total = self.train_tokens + BASELINE_PSEUDOCOUNT * (
            self.distinct_tokens + 1
        )
        tokens = ngram_counts.padded_tokens(words, ids, len(self.tables))
        lengths = words.counts + 1

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths.cumsum() - lengths)

        scores = sum_per_text(np.log10(self.probabilities(*tokens)))
        return to_struct_array(
            n_tokens=lengths,
            n_known=sum_per_text(np.minimum(counts, 1)[codes]),
            base_score=sum_per_text(
                np.log10((counts + BASELINE_PSEUDOCOUNT) / smoothed_total)[codes]
            ),
            score=scores,
            perplexity=10 ** (-scores / lengths),
        )

    def probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return P(token | preceding tokens) at each of ``positions`` in a padded sequence."""
        probability = np.full(len(positions), 1 / (self.distinct_tokens + 1))
        context = np.array(self.empty_context)[:, None]
        keys = np.zeros(len(ids), np.uint64)
        for table, discounts in zip(self.tables, self.discounts):
            keys = ngram_counts.extend_keys(np.roll(keys, 1), ids)
            records = table.records(keys)
            count, (total, *successor_counts) = records[0, positions], context
            adjusted = count - np.take([0, *discounts], count, mode="clip")
            backoff = sum(
                discount * n for discount, n in zip(discounts, successor_counts)
            )
            # For an unseen context, back off entirely to the lower-order probability.
            probability = (
                adjusted + (backoff + (total == 0)) * probability
            ) / np.maximum(total, 1)
            context = records[1:].take(positions - 1, axis=1)
        return probability


def estimate_discounts(*frequencies: int) -> list[float]:
    """Estimate one order's discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if all(frequencies):
        n1, n2 = frequencies[:2]
        ratio = n1 / (n1 + 2 * n2)
        discounts = [
            k - (k + 1) * ratio * frequencies[k] / frequencies[k - 1] for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)
