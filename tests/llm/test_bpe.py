import os
import sys
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import bpe
from meterlake.llm.frames import create_local_dataframe
from meterlake.llm.queries import standard_tokenizer, token_digests
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, rows

FRAGMENTS = [
    *"  \n\t\r\0\x1c\x85\xa0\u2003\u3000aaé日😀1²!'<—",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def ours():
    return standard_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(texts=st.lists(TEXTS | st.text(), min_size=1, max_size=5))
@settings(deadline=None, max_examples=400)
def test_encoding_matches_reference_and_round_trips(ours, library, texts):
    ids = ours.encode_array(pa.array([b"skipped", *map(str.encode, texts)])[1:])
    assert ids.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert ours.decode_array(ids).to_pylist() == texts


def test_newer_unicode_letters_and_digits_match_reference(ours, library):
    # An apostrophe starts a contraction after a letter or digit, and joins any other character.
    texts = [
        f"a{character}'s 1{character}'ll"
        for character in "\u088f\U00011de0\U000323b0\u1c89"
    ]
    ids = ours.encode_array(pa.array(map(str.encode, texts)))
    assert ids.to_pylist() == [reference_token_ids(library, text) for text in texts]


def test_pre_tokenization_matches_reference_for_all_assigned_characters(library):
    assigned = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode)))
    )
    for separator, characters in product("a1!", (assigned[:128], assigned)):
        text = separator.join(characters)
        pre_tokens = library.pre_tokenizer.pre_tokenize_str(text)
        assert bpe.pre_tokenize(text) == [
            text[start:end] for _, (start, end) in pre_tokens
        ]


def test_full_cache_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 150)
    tokenizer = standard_tokenizer()
    for text in (generate_text(1, 300), generate_text(1, 300), generate_text(2, 300)):
        ids = tokenizer.encode_array(pa.array([text.encode()]))
        assert ids.to_pylist() == [reference_token_ids(library, text)]
        assert 0 < tokenizer._memo.entries.nbytes <= 150


def test_edge_case_rows_and_very_long_word_round_trip(spark, ours, library):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (12, "ab" * 50_000)])
    result = ours.decode(ours.encode(docs)).select("text", "token_ids", "decoded_text")
    for text, ids, decoded in rows(result):
        assert ids == reference_token_ids(library, text) and decoded == (text or "")


def test_decoding_invalid_ids_matches_reference(spark, ours, library):
    id_lists = [[], None, [50256, 15496], [8582], [995, None, 60_000, -5, 0]]
    decoded = ours.decode(
        create_local_dataframe(
            spark, [(ids,) for ids in id_lists], "token_ids array<int>"
        )
    )
    for ids, text in rows(decoded):
        non_negative_ids = [
            token_id for token_id in ids or () if token_id is not None and token_id >= 0
        ]
        assert text == library.decode(non_negative_ids, skip_special_tokens=False)


def test_token_digests_match_reference(spark, small_data, given_docs, library):
    expected = []
    for doc_id, text, *_ in rows(given_docs):
        ids = reference_token_ids(library, text)
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        digests = (sha256(part.encode()).hexdigest() for part in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_digests(spark, small_data), expected)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairTokenizer.from_file(
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
