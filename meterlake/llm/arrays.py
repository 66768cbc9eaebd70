"""Sorting and grouping NumPy arrays of non-negative integers inside a task."""

from collections.abc import Iterator

import numpy as np


def bit_width(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def downcast(values: np.ndarray) -> np.ndarray:
    """The values in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys, and where each came from. Equal keys keep their order."""
    index_bits = len(keys).bit_length()
    if bit_width(keys) + index_bits > 63:
        order = keys.argsort(kind="stable")
        return keys[order], order
    # Sorting values with their indices packed in is several times faster than an argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def run_starts(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lexsort_columns(fields: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the columns of a matrix, and which of them then differ from the last.

    This is a radix sort whose digits are as wide as ``sort_with_order`` can sort quickly.
    """
    count = fields.shape[1]
    room = 63 - count.bit_length()
    digits, used = [np.zeros(count, np.int64)], 0
    for field in fields[::-1]:
        width = bit_width(field)
        rest = field.astype(np.int64)
        while used + width > room:
            digits[-1] |= rest << used & (1 << room) - 1
            rest = rest >> room - used
            width = width - (room - used)
            used = 0
            digits.append(np.zeros(count, np.int64))
        digits[-1] |= rest << used
        used += width
    top, order = sort_with_indices(digits[0])
    for digit in digits[1:]:
        top, moves = sort_with_indices(digit[order])
        order = order[moves]
    starts = run_starts(top)
    for digit in digits[:-1]:
        starts |= run_starts(digit[order])
    return order, starts


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value, with the ascending indices at which it stands."""
    values, order = sort_with_indices(values)
    starts = np.flatnonzero(run_starts(values))
    return zip(values[starts].tolist(), np.split(order, starts[1:]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )
