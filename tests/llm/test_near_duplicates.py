"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from fieldlake.llm import near_duplicates as operator
from fieldlake.llm import queries
from fieldlake.llm.lsh_forest import (
    LSHForestConfig,
    label_texts,
    find_candidate_neighbours,
)
from fieldlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from fieldlake.llm.shingles import SimilarityConfig
from tests.llm.support import documents, make_unique_text, with_clashing_columns
from tests.support import collect_rows, collect_values

STRICT_SIMILARITY = SimilarityConfig(3, 0.85)


def brute_force_groups(texts, width=3, percent=85):
    """Return ``(doc_id, n_shingles, component_id, kept)`` tuples for a mapping of IDs to texts."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        min_size, max_size = sorted(map(len, (left, right)))
        if 100 * min_size >= percent * max_size > 0:
            intersection_size = len(left & right)
            if 100 * intersection_size >= percent * (
                min_size + max_size - intersection_size
            ):
                merged = groups[left_id] | groups[right_id]
                groups |= dict.fromkeys(merged, merged)
    return sorted(
        (i, len(shingles[i]), min(group), i == min(group))
        for i, group in groups.items()
    )


def components(df):
    return collect_values(df, "doc_id", "n_shingles", "component_id", "kept")


def family(num_variants, seed, num_words=150):
    """Generate variants of a text with up to nine words replaced or deleted, omitting the original."""
    rng, texts = random.Random(seed), []
    for _ in range(num_variants):
        words = make_unique_text("w", num_words).split()
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(num_words)] = rng.choice(
                ["", "the", f"x{rng.random()}"]
            )
        texts.append(" ".join(words))
    return texts


def test_query_matches_brute_force(tables, corpus):
    result_df = queries.near_duplicate_groups(tables.spark, tables.folder)
    assert components(result_df) == brute_force_groups(corpus.texts)


def test_dense_cluster_near_threshold_matches_brute_force(spark):
    texts = family(500, seed=3)
    expected = brute_force_groups(dict(enumerate(texts)))
    assert 50 < sum(is_kept for *_, is_kept in expected) < 450
    assert (
        components(find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY))
        == expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = make_unique_text("w", 22).split()
    texts = [" ".join(words[:count]) for count in (22, 19, 17, 14)]
    result_df = find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY)
    assert [row[1:3] for row in components(result_df)] == [
        (20, 0),
        (17, 0),
        (15, 0),
        (12, 3),
    ]


@pytest.fixture
def checked(monkeypatch):
    """Record the number of candidate pairs compared in each verification call."""
    pair_counts = []
    original_confirmed = operator.confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(operator, "confirmed", confirmed_spy)
    return pair_counts


def test_variants_without_original_avoid_all_pairs_comparison(spark, checked):
    find_near_duplicates(documents(spark, family(3000, seed=1)), STRICT_SIMILARITY)
    assert sum(checked) < 8 * 3000


def test_templated_texts_avoid_all_pairs_comparison(spark, checked):
    texts = [
        f"{make_unique_text('w', 100)} {make_unique_text(f'own{n}x', 1 + n % 30)}"
        for n in range(3000)
    ]
    result_df = find_near_duplicates(documents(spark, texts), STRICT_SIMILARITY)
    assert result_df.where("component_id = 0").count() == 1600
    assert sum(checked) < 8 * len(texts)


def test_lsh_depth_increases_only_for_oversized_buckets(spark, settings):
    settings({"spark.sql.shuffle.partitions": 1})
    pair = [make_unique_text("p", 60), make_unique_text("p", 61)]
    texts = (
        pair
        + family(200, seed=1)
        + [make_unique_text(f"alone{n}x", 30) for n in range(200)]
    )
    nodes_df = documents(spark, texts).selectExpr(
        "binary(string(doc_id)) AS node", "text"
    )
    candidates_df = find_candidate_neighbours(
        label_texts(nodes_df, STRICT_SIMILARITY, LSHForestConfig()),
        STRICT_SIMILARITY,
        LSHForestConfig(),
    )
    nodes = {int(row["node"]): row for row in collect_rows(candidates_df)}
    assert b"1" in nodes[0]["neighbours"] and not nodes[0]["is_crowded"]
    assert all(nodes[doc_id]["is_crowded"] for doc_id in range(2, 202))
    assert not any(row["neighbours"] for doc_id, row in nodes.items() if doc_id >= 202)


def test_handles_short_empty_and_long_texts(spark):
    long_text = make_unique_text("w", 200_000)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        "É a",
        "é a",
        long_text,
        long_text + " end",
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(documents(spark, texts)), STRICT_SIMILARITY
    )
    assert components(result_df) == brute_force_groups(dict(enumerate(texts)))
    assert collect_values(result_df.where("NOT kept"), "doc_id") == [4, 9]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    a, b, c = (make_unique_text(prefix, 50) for prefix in "abc")
    rows = [
        (None, a),
        (5, f"{a} more"),
        (None, b),
        (None, b),
        (1, c),
        (1, c),
        (1, "x"),
        (2, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert collect_values(
        find_near_duplicates(docs_df), "doc_id", "component_id", "group_size"
    ) == [
        *[(None, None, 2)] * 2,
        (None, 5, 2),
        (1, 1, 1),
        *[(1, 1, 2)] * 2,
        (2, 2, 1),
        (5, 5, 2),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_values(deduplicated_df, "doc_id", "node") == [
        (i, "node") for i in (None, 1, 1, 2, 5)
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
