"""Mix sources to target weights by hash-based sampling, without sorting or shuffling documents.

Each document gets a deterministic sampling hash (the ``ticket`` column) from its id and text. A
source with a target of 1.4 times its word count is included once in full, and again for documents
below the hash threshold that covers 0.4 of its words. The threshold is found with a histogram of
word counts by hash prefix: only the bucket where the cumulative count crosses the budget is
subdivided, until it contains a single hash.

The hashes are the same for every budget, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.frames import create_local_dataframe, temp_column_name
from meterlake.llm.texts import text_or_empty, word_count
from meterlake.sources.scratch import materialize

# A plan has one row per source and is broadcast. At this limit it takes about 10 MB.
MOST_SOURCES = 100_000
_TICKET_BITS, _BUCKET_BITS = 60, 10

Source = str | None


class Quota(NamedTuple):
    """A source's quota: ``passes`` full copies, plus one of rows hashing below ``threshold``."""

    source: Source
    source_size: int
    target: float
    passes: int
    threshold: int


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling quotas for a mix. Unlisted sources are excluded."""

    quotas: list[Quota]
    seed: int

    def select(self, docs: DataFrame) -> DataFrame:
        """Sample and replicate rows according to the plan, returning only the input columns."""
        quota_col = temp_column_name()
        copy_col = temp_column_name()
        copies = F.array_repeat(
            F.lit(0),
            _copy_count(F.col(quota_col), _sampling_hash(self.seed)).cast("int"),
        )
        return (
            self._with_quota(docs, quota_col)
            .withColumn(copy_col, F.explode(copies))
            .drop(quota_col, copy_col)
        )

    def _with_quota(self, rows: DataFrame, name: str) -> DataFrame:
        schema = "source string, source_size long, target double, passes long, threshold long"
        quotas = create_local_dataframe(rows.sparkSession, self.quotas, schema)
        same_source = F.col("source").cast("string").eqNullSafe(F.col(name)["source"])
        return rows.join(
            F.broadcast(quotas.select(F.struct("*").alias(name))), same_source
        )


class SourceMixer:
    """Computes document sizes once and reuses them to plan any number of mixes of a corpus.

    A document's size is its word count, or 0 for a null text. A null ``source`` is treated as its
    own source. Documents are never split, so a source misses its target by at most half the size of
    the boundary document. Rows with the same id and text share a hash and are sampled together.
    Only ``doc_id``, ``text`` and ``source`` are read, and empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self.seed = seed
        doc_sizes = docs.select(
            "doc_id",
            F.col("source").cast("string"),
            word_count(text_or_empty()).alias("size"),
            _sampling_hash(seed).alias("ticket"),
        )
        self._rows = materialize(doc_sizes, "document_sizes")
        totals = (
            self._rows.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
        )
        self.sizes: dict[Source, int] = dict(totals.take(MOST_SOURCES + 1))
        if len(self.sizes) > MOST_SOURCES:
            raise ValueError(
                f"a mix can weigh {MOST_SOURCES} sources; group them first"
            )

    def plan(
        self,
        weights: Mapping[Source, float] | Sequence[float],
        budgets: Sequence[float] = (1.0,),
        max_repeats: float = 1,
    ) -> list[MixPlan]:
        """Build a plan per budget (a multiple of the corpus word count), sharing the data scans.

        ``weights`` maps sources to weights, defaulting to 0; a sequence is cycled over the sources
        in code point order, nulls last. Targets are capped at ``max_repeats`` times source size.
        """
        if not isinstance(weights, Mapping):
            weights = dict(zip(self.sizes, cycle(weights)))
        if min([*weights.values(), *budgets, max_repeats]) < 0:
            raise ValueError("weights, budgets and max_repeats must not be negative")
        total_words = sum(self.sizes.values())
        mixes = [
            allocate_budget(
                self.sizes, weights, Fraction(budget) * total_words, max_repeats
            )
            for budget in budgets
        ]

        def split_target(source: Source, target: Fraction) -> tuple[int, Fraction]:
            return divmod(target, self.sizes[source] or 1)

        remainders = {
            (source, split_target(source, mix[source])[1])
            for mix in mixes
            for source in mix
        }
        thresholds = self._thresholds(
            [(source, remainder) for source, remainder in remainders if remainder]
        )

        def build_quota(source: Source, target: Fraction) -> Quota:
            passes, remainder = split_target(source, target)
            threshold = thresholds.get((source, remainder), 0)
            return Quota(source, self.sizes[source], float(target), passes, threshold)

        return [
            MixPlan([build_quota(*item) for item in mix.items()], self.seed)
            for mix in mixes
        ]

    def ledger(self, plan: MixPlan) -> DataFrame:
        """Return each document's ``size``, ``copies`` in the mix and sampled words (``taken``)."""
        copies = _copy_count(F.col("quota"), F.col("ticket"))
        return plan._with_quota(self._rows, "quota").select(
            "doc_id",
            "size",
            "quota.source_size",
            "quota.target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def _thresholds(self, cuts: list[tuple[Source, Fraction]]) -> dict[tuple, int]:
        """Find the hash threshold that best approximates each (source, word count) target."""
        thresholds = {}
        boundaries = [
            (cut_id, source, 0, int(target_words))
            for cut_id, (source, target_words) in enumerate(cuts)
        ]
        shift = _TICKET_BITS
        while boundaries:
            shift -= _BUCKET_BITS
            refined = self._refine(boundaries, shift)
            boundaries = []
            for (
                cut_id,
                bucket,
                remaining_words,
                bucket_words,
                min_hash,
                max_hash,
            ) in refined:
                source, target_words = cuts[cut_id]
                if min_hash == max_hash:
                    thresholds[source, target_words] = min_hash + (
                        2 * (remaining_words + target_words % 1) >= bucket_words
                    )
                else:
                    boundaries.append((cut_id, source, bucket, remaining_words))
        return thresholds

    def _refine(self, boundaries: list[tuple], shift: int) -> list:
        """Split each boundary bucket and find where the running word count exceeds ``wanted``."""
        schema = "cut int, name string, prefix long, wanted long"
        boundaries_df = create_local_dataframe(
            self._rows.sparkSession, boundaries, schema
        )
        in_bucket = F.col("source").eqNullSafe(F.col("name")) & (
            F.shiftright("ticket", shift + _BUCKET_BITS) == F.col("prefix")
        )
        histogram = (
            self._rows.join(F.broadcast(boundaries_df), in_bucket)
            .groupBy("cut", "wanted", F.shiftright("ticket", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("ticket"), F.max("ticket"))
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("cut").orderBy("bucket")
        ) - F.col("words")
        return (
            histogram.withColumn("wanted", F.col("wanted") - preceding_words)
            .filter("wanted >= 0 AND wanted < words")
            .select("cut", "bucket", "wanted", "words", "min(ticket)", "max(ticket)")
            .collect()
        )


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, redistributing excess over ``max_repeats`` times source size."""
    weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        share = budget * weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_repeats) * sizes[source])
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _TICKET_BITS
    )


def _copy_count(quota: Column, sampling_hash: Column) -> Column:
    return quota["passes"] + (sampling_hash < quota["threshold"]).cast("long")
