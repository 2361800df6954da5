"""Test substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from fieldlake.llm import anchors, queries, sql
from fieldlake.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    collect_by_id,
    documents,
    make_unique_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_values


def reference_retained_words(texts, window):
    seen, retained = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        retained[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained


def make_overlapping_texts(seed):
    """Generate texts that reuse a few phrases in varying contexts, keyed by unordered IDs."""
    rng = random.Random(seed)
    phrases = [" ".join(rng.choices("abcé", k=rng.randint(1, 14))) for _ in range(9)]
    ids = rng.sample(range(-50, 1000), 150)
    return {i: rng.choice(" \n").join(rng.choices(phrases, k=i % 13)) for i in ids}


def assert_matches_reference(spark, texts, window):
    docs = documents(spark, texts.items())
    actual = collect_by_id(remove_repeated_passages(docs, window, shard_bytes=800))
    assert {
        i: split_words(row["text"]) for i, row in actual.items()
    } == reference_retained_words(texts, window)
    for doc_id, row in actual.items():
        words = split_words(texts[doc_id])
        assert (
            row["n_words"]
            == len(words)
            == row["n_removed"] + len(split_words(row["text"]))
        )
        for start, end, source_id, source_start in map(dict.values, row["repeats"]):
            assert (source_id, source_start) < (doc_id, start)
            assert (
                split_words(texts[source_id])[source_start:][: end - start]
                == words[start:end]
            )


def test_query_matches_reference_sql(tables, corpus):
    tables.check(queries.repeated_passages, corpus.sql(sql.REPEATED_PASSAGES_SQL))


@pytest.mark.parametrize("window", [1, 7, 20])
def test_removes_passages_repeated_in_different_contexts(spark, window):
    assert_matches_reference(spark, make_overlapping_texts(window), window)


def test_key_collisions_do_not_affect_results(spark, monkeypatch):
    original_keys = anchors.AnchorConfig.keys
    monkeypatch.setattr(
        anchors.AnchorConfig, "keys", lambda *args: original_keys(*args) % 37
    )
    assert_matches_reference(spark, make_overlapping_texts(5), 20)


def test_hot_shard_replication_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("fieldlake.llm.shards.MESSAGES_PER_COPY", 100)
    assert_matches_reference(spark, make_overlapping_texts(6), 20)


def test_match_is_extended_to_full_passage(spark):
    passage = make_unique_text("p", 57)
    texts = [
        f"{make_unique_text('a', 7)} {passage} end",
        f"One\ttwo  {passage}\nthree",
        make_unique_text("p", 19),
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert actual[1]["repeats"] == [
        {"start": 2, "end": 59, "source_id": 0, "source_start": 7}
    ]
    assert [actual[doc_id]["text"] for doc_id in range(3)] == [
        texts[0],
        "One\ttwo  three",
        texts[2],
    ]


def test_passage_at_any_offset_is_single_repeat_of_first_occurrence(spark):
    texts = [
        f"{make_unique_text(f'own{n}x', n)} {make_unique_text('p', 60)} end{n}"
        for n in range(25)
    ]
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [actual[n]["repeats"] for n in range(1, 25)] == [
        [{"start": n, "end": n + 60, "source_id": 0, "source_start": 0}]
        for n in range(1, 25)
    ]


def test_handles_edge_case_rows(spark):
    text = make_unique_text("w", 25)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, None),
        (5, " "),
        (6, "ha " * 300_000),
    ]
    result_df = remove_repeated_passages(with_clashing_columns(documents(spark, rows)))
    assert collect_values(result_df, "doc_id", "n_words", "n_removed", "text") == [
        (None, 25, 25, ""),
        (3, 25, 0, text),
        (3, 25, 25, ""),
        (4, 0, 0, ""),
        (5, 0, 0, " "),
        (6, 300_000, 299_999, "ha "),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_shards_are_not_shuffled_and_catalog_is_unchanged(spark):
    tables_before = spark.catalog.listTables()
    result_df = remove_repeated_passages(documents(spark, ["a b"]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    bucketed_scan_pattern = (
        r"CoGroups.*\n.*Sort.*\n.*Project.*\n.*FileScan.*Bucketed: true"
    )
    assert len(re.findall(bucketed_scan_pattern, plan)) == 3
    assert spark.catalog.listTables() == tables_before
