"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import struct
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from fieldlake.llm import bpe, production, queries
from fieldlake.session import task_count
from tests.llm.support import documents, sha256, with_clashing_columns
from tests.support import make_df, collect_values


@pytest.fixture(scope="module")
def vocabulary():
    return production.vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_query_matches_tiktoken(tables, corpus, library):
    def expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)),
            "decoded_sha256": sha256(text),
        }

    tables.check(
        queries.token_round_trips,
        [expected_row(i, t or "") for i, t in corpus.texts.items()],
    )


@settings(deadline=None, max_examples=500)
@given(word=st.text("aeéinorst語", min_size=1, max_size=60))
def test_merge_bytes_matches_tiktoken(vocabulary, library, word):
    assert bpe.merge_bytes(word.encode(), vocabulary.ranks) == library.encode_ordinary(
        word
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    chars = map(chr, [*range(256), *range(0x2000, 0x2070)])
    separator_text = "".join(f"a{char}{char}b {char}" for char in chars)
    texts = [
        None,
        "",
        "  \n\n x\t ",
        "it's I'LL <|endoftext|>",
        "語🐟 ١٢٣ é",
        separator_text,
    ]
    texts += ["ab" * 30_000, "the salmon swims. " * 100_000]
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, texts)), vocabulary, shard_bytes=50
    )
    assert collect_values(
        encoded_df, "doc_id", "ids", bpe.decode("ids", vocabulary)
    ) == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_task_count_scales_with_distinct_words_and_each_is_encoded_once(
    spark, monkeypatch, tmp_path
):
    original_encode_words = bpe._encode_words
    cache_size = 50

    def encode_words_spy(ranks, batches):
        merged_words = []
        original_merge_bytes = bpe.merge_bytes

        def merge_bytes_spy(word, merge_ranks):
            merged_words.append(word)
            return original_merge_bytes(word, merge_ranks)

        with pytest.MonkeyPatch.context() as patch:
            patch.setitem(
                original_encode_words.__globals__, "merge_bytes", merge_bytes_spy
            )
            encoded_batches = list(original_encode_words(ranks, batches))
        (tmp_path / f"{TaskContext.get().partitionId()}.log").write_bytes(
            b"".join(merged_words)
        )
        yield from encoded_batches

    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", cache_size)
    monkeypatch.setattr(bpe, "_encode_words", encode_words_spy)
    text = "".join(
        f" {number}" for number in range(4 * cache_size * task_count(spark.range(0)))
    )
    byte_vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    encoded_df = bpe.encode(
        documents(spark, [text] * 2), byte_vocabulary, shard_bytes=50
    )
    assert collect_values(encoded_df, "ids") == [list(text.encode())] * 2
    words_by_task = [log.read_text().split() for log in tmp_path.glob("*.log")]
    assert Counter(word for words in words_by_task for word in words) == Counter(
        text.split()
    )
    assert max(map(len, words_by_task)) <= cache_size


def test_preserves_null_and_duplicate_doc_ids(spark, vocabulary):
    docs_df = documents(spark, [(None, "a"), (1, "b"), (1, "b"), (1, "c")])
    encoded_df = bpe.encode(docs_df, vocabulary)
    assert collect_values(encoded_df) == [(None, [64]), (1, [65]), (1, [65]), (1, [66])]
    assert collect_values(bpe.round_trip(docs_df, vocabulary))[0] == (
        None,
        [64],
        b"\x40\0\0\0",
        b"a",
    )


def test_unknown_token_ids_and_null_arrays_decode_to_null(spark, vocabulary):
    id_lists = [[64, 65], None, [64, 99_999], [-1], []]
    df = make_df(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = collect_values(df.coalesce(1), "n", bpe.decode("ids", vocabulary))
    assert [content for _, content in decoded] == [b"ab", None, None, None, b""]


def test_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
