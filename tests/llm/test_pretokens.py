"""Tests for batch pre-tokenization against the reference regex."""

from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm.pretokens import SPLIT_PATTERN, make_splitter

TEXT_FRAGMENTS = [*" \n\t\x1c\x85\xa0'.\0stmdrevlS1½é語🐟́", "'re", "'ll", "'ve", "  "]


@pytest.fixture(scope="module")
def split():
    default_splitter = make_splitter()
    return lambda texts: default_splitter(pa.array(texts, pa.string()))


def matches(texts, pattern=SPLIT_PATTERN):
    findall = regex.compile(pattern).findall
    return [[match.encode() for match in findall(text)] for text in texts]


def test_exhaustive_batch_of_short_texts_matches_regex(split):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n'sl.1é", repeat=length)
    ]
    assert split(texts).to_pylist() == matches(texts)


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4)
)
def test_random_batches_match_regex(split, texts):
    assert split(texts).to_pylist() == matches(texts)


@pytest.mark.parametrize(
    "kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(split, kind, member):
    characters = [
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    counts = (
        split([member + character for character in characters])
        .value_lengths()
        .to_numpy()
    )
    class_chars = {
        character for character, count in zip(characters, counts.tolist()) if count == 1
    }
    assert (
        len(
            class_chars
            ^ set(bytes(encoding.encode_ordinary("".join(characters))).decode())
        )
        == 0
    )


def test_splits_with_custom_pattern():
    pretokens = make_splitter(r"\d{1,3}|\D+")(pa.array(["å12345", ""]))
    assert pretokens.to_pylist() == [["å".encode(), b"123", b"45"], []]
