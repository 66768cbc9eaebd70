"""Text processing helpers for Spark columns and executor-side Arrow arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = 1 << 19,
) -> Column:
    """Return a column computed by applying ``function`` to Arrow arrays of UTF-8 encoded text.

    Results are yielded chunk by chunk, so a worker never buffers the output of a whole batch.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, iter_chunks(texts, chunk_bytes))

    # Marked nondeterministic only to stop the optimizer rerunning it for each filter on its result.
    return map_texts_udf.asNondeterministic()(text_or_empty().cast("binary"))


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of whole texts, each at most ``chunk_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // chunk_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to a NumPy object array, much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, flattened in input order."""

    counts: np.ndarray  # Number of words in each text
    codes: np.ndarray  # Index of each word in ``distinct``
    distinct: pa.Array  # Vocabulary as bytes; may contain an unreferenced empty entry


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    strings = texts.view(pa.string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(strings) if lower else strings)
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = tokens.offsets.to_numpy()
    counts = np.diff(offsets - np.flatnonzero(~is_word).searchsorted(offsets))
    return TokenizedTexts(
        counts, encoded.indices.to_numpy()[is_word], encoded.dictionary
    )
