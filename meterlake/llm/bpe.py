"""Byte-level BPE encoding and decoding using a vocabulary in the ``tokenizer.json`` format.

Each pre-token starts as a doubly linked list of bytes. A priority queue orders adjacent pairs by
merge rank, and entries invalidated by an earlier merge are skipped when popped. Decoding
concatenates the tokens' byte strings. Neither operation requires a shuffle.
"""

import json
import re
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.frames import with_struct_fields
from meterlake.llm.memo import ArrayLRUCache
from meterlake.llm.texts import to_object_array, map_texts, to_struct_array
from meterlake.sources.scratch import ship_package

# Letter and number ranges added after Unicode 16. The tokenizers library only supports up to that
# version and splits them like punctuation, so we must do the same to produce matching token ids.
_NEWER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    r"\ua7dd-\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011df1\U00016ea0-\U00016ed3\U00016ff2-\U00016ff3"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f"
)
_NEWER_NUMBERS = r"\U00011de0-\U00011de9\U0001246f-\U00012686\U00016ff4-\U00016ff6"
# Pre-tokenization regex, parameterized by letter and number classes. Merges stay within a match.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^\s{0}{1}]+|\s+(?!\S)|\s+"
_ASCII_PIECES = re.compile(_PIECES.format("A-Za-z", "0-9"), re.ASCII)
_UNICODE_PIECES = regex.compile(
    _PIECES.format(
        rf"[\p{{L}}--[{_NEWER_LETTERS}]]", rf"[\p{{N}}--[{_NEWER_NUMBERS}]]"
    ),
    regex.V1,
)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_REMEMBERED_BYTES = 1 << 24
_CHUNK_BYTES = 1 << 22
_GONE = -1


class BytePairTokenizer:
    """A BPE vocabulary and its merge rules. The broadcast is about the size of the source file."""

    def __init__(self, config: dict):
        _check_supported(config)
        model, symbols = config["model"], _byte_symbols()
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._byte_ids = [vocab[symbol] for symbol in symbols]
        self._merged_ids = [vocab[left + right] for left, right in merges]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        # Reserve a trailing empty entry for out-of-vocabulary ids.
        id_to_bytes = [b""] * (max([*vocab.values(), *self._added.values()]) + 2)
        for token, token_id in (vocab | self._added).items():
            is_byte_level = all(ord(symbol) in byte_decoder for symbol in token)
            token_bytes = (
                token.translate(byte_decoder).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
            id_to_bytes[token_id] = token_bytes
        self._strings = pa.array(id_to_bytes, pa.binary())
        # Merge ranks, indexed by left id and then right id. The ``_GONE`` sentinel has no merges.
        self._ranks = [{} for _ in id_to_bytes]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Load a tokenizer from a vocabulary file, which only needs to exist on the driver."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

        Special tokens are never inserted, but any that appear in the text map to their ids. If
        ``decode_again`` is set, ``decoded_text`` is added in the same pass. Null or empty text
        produces no tokens. Pairs of equal rank merge left to right. Duplicate rows are encoded
        identically, only ``text`` is read, and existing output columns are overwritten.
        """
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(self)

        def encode_texts(texts: pa.Array) -> pa.StructArray:
            ids = tokenizer_bc.value.encode_array(texts)
            extra_fields = (
                {"decoded_text": tokenizer_bc.value.decode_array(ids)}
                if decode_again
                else {}
            )
            token_counts = ids.value_lengths().cast("int64")
            return to_struct_array(token_ids=ids, n_tokens=token_counts, **extra_fields)

        schema = (
            "token_ids array<int>, n_tokens long"
            + ", decoded_text string" * decode_again
        )
        return with_struct_fields(
            docs, map_texts(docs, encode_texts, schema, _CHUNK_BYTES)
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded_text`` column, overwriting it if present.

        Special tokens are kept in the output. Null lists, null ids and unknown ids decode to an
        empty string, and invalid UTF-8 decodes to the replacement character.
        """
        ship_package(rows.sparkSession)
        tokenizer_bc = rows.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return tokenizer_bc.value.decode_array(ids)

        return rows.drop("decoded_text").withColumn(
            "decoded_text", decode_ids("token_ids")
        )

    def encode_array(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode texts to ids, splitting each distinct word once and caching pre-token merges."""
        text_offsets, data = _get_binary_buffers(texts)
        # A space before a word always starts a new pre-token, so it is a safe split point.
        is_boundary = np.zeros(len(data) + 1, bool)
        if not any(regex.search(r"\s", token) for token in self._added):
            is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_plain_word[
                data[1:]
            ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _build_binary_array(word_offsets, data).dictionary_encode()
        pre_tokens = pa.array(
            map(self._split, to_object_array(words.dictionary)), pa.list_(pa.binary())
        )
        offsets, packed_ids = _get_binary_buffers(
            self._memo.map(self._packed_ids, pre_tokens.flatten())
        )
        encoded_words = _build_binary_array(
            offsets[pre_tokens.offsets.to_numpy()], packed_ids
        )
        offsets, packed_ids = _get_binary_buffers(encoded_words.take(words.indices))
        return pa.ListArray.from_arrays(
            offsets[word_offsets.searchsorted(text_offsets)] // 4, packed_ids.view("i4")
        )

    def decode_array(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        offsets, data = _get_binary_buffers(self._strings.take(lookup_ids))
        list_offsets = np.append(
            0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        texts = to_object_array(_build_binary_array(offsets[list_offsets], data))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to a pre-token and return its token ids, in O(n log n) for n bytes."""
        merge_ranks = self._ranks
        merged_ids = self._merged_ids
        size = len(pre_token)
        # The sentinel is at both index ``size`` and index -1, so it terminates both list ends.
        ids = [*map(self._byte_ids.__getitem__, pre_token), _GONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        # Current rank of the pair starting at each position. Heap entries that differ are stale.
        pair_ranks = [*map(dict.get, map(merge_ranks.__getitem__, ids), ids[1:]), None]
        heap = [
            rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            if pair_ranks[pos] != rank:
                continue
            left, removed_pos = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed_pos]
            prev_pos[right] = pos
            token_id = ids[pos] = merged_ids[rank]
            ids[removed_pos], pair_ranks[removed_pos] = _GONE, None
            rank = pair_ranks[left] = merge_ranks[ids[left]].get(token_id)
            if rank is not None:
                heappush(heap, rank * size + left)
            rank = pair_ranks[pos] = merge_ranks[token_id].get(ids[right])
            if rank is not None:
                heappush(heap, rank * size + pos)
        return [token_id for token_id in ids if token_id != _GONE]

    def _split(self, word: bytes) -> list[str]:
        """Split a word into pre-tokens, keeping added tokens intact."""
        text = word.decode(errors="replace")
        for token in self._added:
            if token in text:
                return [
                    pre_token
                    for part in regex.split(
                        r"(\L<added>)", text, added=list(self._added)
                    )
                    for pre_token in (
                        [part] if part in self._added else pre_tokenize(part)
                    )
                ]
        return pre_tokenize(text)

    def _packed_ids(self, pre_token: bytes) -> bytes:
        added_id = self._added.get(pre_token.decode())
        return array(
            "i", self.merge(pre_token) if added_id is None else [added_id]
        ).tobytes()

    @cached_property
    def _starts_plain_word(self) -> np.ndarray:
        """Lookup table of the bytes that cannot start whitespace or an added token."""
        added_first_bytes = [token.encode()[0] for token in self._added]
        return ~_MAY_START_SPACE & ~np.isin(np.arange(256), added_first_bytes)

    @cached_property
    def _memo(self) -> ArrayLRUCache:
        return ArrayLRUCache(_REMEMBERED_BYTES)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_memo"}


def pre_tokenize(text: str) -> list[str]:
    """Split text into contractions, words, numbers, punctuation and whitespace."""
    return (_ASCII_PIECES if text.isascii() else _UNICODE_PIECES).findall(text)


def _get_binary_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's zero-based offsets, including the end offset, and its data buffer."""
    _, offsets, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_symbols() -> list[str]:
    """Map each byte to its vocab symbol: itself if visible, else the next code point from 256."""
    unused_code_points = iter(range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else chr(next(unused_code_points))
        for c in characters
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
