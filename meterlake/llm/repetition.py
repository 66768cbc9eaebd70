"""Quality filters for short or repetitive texts.

Maximal repeats are found with a suffix array of each text's words. Matching is exact and
case-sensitive; occurrences may overlap, and the first occurrence is counted too. No shuffle is
required, and a task needs about 150 bytes of memory per word of its longest text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import temp_column_name, with_struct_fields
from meterlake.llm.suffix_array import find_maximal_repeats, merge_spans
from meterlake.llm.texts import to_object_array, map_texts, to_struct_array, split_words

SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, "longest_repeat", "covered_words")
    )
    + ", repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. Lengths are in words, and a text exactly at a threshold passes.

    The base rules require at least ``min_words``, with at most ``max_window_percent`` of them in
    repeated n-grams of length ``window``. In addition, repeats of ``min_repeat`` words or more may
    cover at most ``max_covered_fraction`` of the text, and no repeat may exceed ``max_repeat``.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 10
    max_covered_fraction: float = 0.4
    max_repeat: int = 300


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags for each text.

    ``n_words``, ``word_chars``   number of words, and of code points in them
    ``n_symbols``                 number of characters in ``SYMBOLS``
    ``n_dup_lines``               number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``            number of words in repeated n-grams of length ``rules.window``
    ``longest_repeat``            length of the longest repeated word sequence
    ``repeat_spans``              union of the long repeats, as half-open word ranges
    ``covered_fraction``          fraction of the words in those spans

    Null or empty texts get 0 for every metric and fail as too short. Duplicate rows get the same
    results, only ``text`` is read, and existing columns with these names are replaced.
    """
    metrics_col = temp_column_name()
    metrics = F.col(metrics_col)
    result = F.struct(
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_rules(metrics, rules).alias("kept"),
        metrics["longest_repeat"].alias("longest_repeat"),
        _covered_fraction(metrics).alias("covered_fraction"),
        metrics["repeat_spans"].alias("repeat_spans"),
    )
    return with_struct_fields(_with_metrics(docs, metrics_col, rules), result).drop(
        metrics_col
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks ``kept``, with only the input columns."""
    metrics_col = temp_column_name()
    return (
        _with_metrics(docs, metrics_col, rules)
        .filter(_passes_rules(F.col(metrics_col), rules))
        .drop(metrics_col)
    )


def _with_metrics(
    docs: DataFrame, metrics_col: str, rules: RepetitionRules
) -> DataFrame:
    return docs.withColumn(
        metrics_col, map_texts(docs, partial(_compute_metrics, rules), _METRICS_SCHEMA)
    )


def _fails_base_rules(metrics: Column, rules: RepetitionRules) -> Column:
    num_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_window_percent * num_words
    )
    return (num_words < rules.min_words) | is_repetitive


def _covered_fraction(metrics: Column) -> Column:
    return metrics["covered_words"] / F.greatest(metrics["n_words"], F.lit(1))


def _passes_rules(metrics: Column, rules: RepetitionRules) -> Column:
    return (
        ~_fails_base_rules(metrics, rules)
        & (_covered_fraction(metrics) <= rules.max_covered_fraction)
        & (metrics["longest_repeat"] <= rules.max_repeat)
    )


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words, num_texts = split_words(texts), len(texts)
    # Give each text a disjoint alphabet, using its last symbol as an end-of-text sentinel.
    alphabet_size = len(words.distinct) + 1
    text_ids = np.repeat(np.arange(num_texts), words.counts + 1)
    text_offsets = np.append(0, np.cumsum(words.counts + 1))
    codes = np.insert(words.codes, words.counts.cumsum(), alphabet_size - 1)
    starts, ends = find_maximal_repeats(text_ids * alphabet_size + codes)

    def count_covered_words(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(
            text_ids[span_starts], span_ends - span_starts, num_texts
        ).astype(np.int64)

    longest_repeat = np.zeros(num_texts, np.int64)
    np.maximum.at(longest_repeat, text_ids[starts], ends - starts)
    span_starts, span_ends = merge_spans(starts, ends, rules.min_repeat)
    spans = to_struct_array(
        start=span_starts - text_offsets[text_ids[span_starts]],
        end=span_ends - text_offsets[text_ids[span_starts]],
    )
    char_counts, symbol_counts, dup_line_counts = np.array(
        list(map(_surface_counts, to_object_array(texts)))
    ).T
    return to_struct_array(
        n_words=words.counts,
        word_chars=char_counts,
        n_symbols=symbol_counts,
        n_dup_lines=dup_line_counts,
        n_repeat_words=count_covered_words(*merge_spans(starts, ends, rules.window)),
        longest_repeat=longest_repeat,
        covered_words=count_covered_words(span_starts, span_ends),
        repeat_spans=pa.ListArray.from_arrays(
            span_starts.searchsorted(text_offsets), spans
        ),
    )


def _surface_counts(text: bytes) -> tuple[int, int, int]:
    characters = text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)
    num_symbols = len(characters) - len(characters.translate(None, SYMBOLS))
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(characters), num_symbols, len(lines) - len(set(lines))
