"""Tests for source mixing: word budgets, truncation and upsampling."""

from collections import Counter

import pytest

from fieldlake.llm import queries
from fieldlake.llm.mixing import (
    MixConfig,
    allocate_words,
    mix_sources,
    weights_by_source,
)
from fieldlake.llm.production import MIXING_RECIPE
from tests.llm.support import (
    documents,
    make_unique_text,
    has_python_stage,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_rows, collect_values


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes, allocated = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        allocated[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in rows:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(allocated[source] - targets[source]) <= 0.5
        epochs = allocated[source] // max(sizes[source], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]


def test_query_meets_targets_to_nearest_word(tables, corpus):
    result_df = queries.source_mix(tables.spark, tables.folder)
    assert collect_values(result_df, "doc_id", "size") == [
        (doc_id, len(split_words(text))) for doc_id, text in corpus.texts.items()
    ]
    assert_meets_targets(collect_rows(result_df))
    assert not has_python_stage(result_df)


def skewed_docs(spark):
    sizes = {
        "Z": [3],
        "a": [40] * 30,
        "b": [0],
        "é": [25, 30],
        "🐟": [9] * 9,
        None: [50, 7],
    }
    pairs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    return documents(
        spark,
        [
            (n, make_unique_text("w", size), "en", s)
            for n, (s, size) in enumerate(pairs)
        ],
    )


def test_redistributes_excess_budget_of_small_sources_deterministically(spark):
    allocation_df = allocate_words(skewed_docs(spark), MIXING_RECIPE)
    assert_meets_targets(collect_rows(allocation_df))
    assert dict(collect_values(allocation_df, "source", "target")) == pytest.approx(
        {"Z": 9, "a": 808, "b": 0, "é": 165, "🐟": 243, None: 171}
    )
    assert collect_values(
        allocate_words(skewed_docs(spark).repartition(3), MIXING_RECIPE)
    ) == collect_values(allocation_df)


def test_mixed_word_counts_match_allocation(spark):
    docs_df = with_clashing_columns(skewed_docs(spark))
    mixed_df = mix_sources(docs_df, MIXING_RECIPE)
    word_counts = Counter()
    assert mixed_df.dtypes == docs_df.dtypes and not has_python_stage(mixed_df)
    for row in collect_rows(mixed_df):
        assert row["text"] == make_unique_text("w", len(split_words(row["text"]))) != ""
        assert (row["n_chars"], row["key"]) == (len(row["text"]), "key")
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
    assert word_counts == Counter(
        dict(collect_values(allocate_words(docs_df, MIXING_RECIPE), "doc_id", "taken"))
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    config = MixConfig(weights_by_source({"a": 3, None: 1}), share=0.1)
    totals_df = (
        allocate_words(skewed_docs(spark), config).groupBy("source").sum("taken")
    )
    assert {source: n for source, n in collect_values(totals_df) if n} == {
        "a": 105,
        None: 35,
    }


def test_handles_nulls_duplicate_rows_and_long_text(spark):
    rows = [(1, None, None, "a"), *[(None, "w " * 10, None, "a")] * 3]
    rows.append((2, "w " * 300_000, None, "b"))
    config = MixConfig(weights_by_source({"a": 1, "b": 10_000}), share=0.5)
    docs_df = documents(spark, rows)
    assert collect_values(
        allocate_words(docs_df, config), "doc_id", "size", "taken"
    ) == [
        *[(None, 10, 5)] * 3,
        (1, 0, 0),
        (2, 300_000, 150_000),
    ]
    assert collect_values(mix_sources(docs_df, config), "n_chars") == [9, 9, 9, 299_999]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    assert collect_values(
        allocate_words(documents(spark, texts), MIXING_RECIPE), "taken"
    ) == [0] * len(texts)
    assert mix_sources(documents(spark, texts), MIXING_RECIPE).collect() == []
