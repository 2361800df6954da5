"""Tests for exact deduplication and its underlying trie."""

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from fieldlake.llm import queries, sql
from fieldlake.llm.exact_duplicates import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from fieldlake.llm.patricia import DedupTrie
from tests.llm.support import documents, sha256, with_clashing_columns
from tests.support import collect_values

KEYS = st.text("ab", max_size=6).map(str.encode)
ROWS = st.lists(st.tuples(KEYS, st.none() | st.integers(0, 5)))


@given(ROWS)
def test_trie_matches_dict_reference(rows):
    trie, groups = DedupTrie(), defaultdict(list)
    for key, doc_id in rows:
        trie.insert(key, doc_id)
        groups[key].append(doc_id)
    min_ids = {key: min(set(ids) - {None}, default=None) for key, ids in groups.items()}
    assert {
        key: (node.owner, node.rows, node.owner_rows) for key, node in trie.terminals()
    } == {
        key: (min_ids[key], len(ids), ids.count(min_ids[key]))
        for key, ids in groups.items()
    }


@given(ROWS)
def test_spill_preserves_row_count_and_marks_subtrees_partial(rows):
    trie, spilled = DedupTrie(), []
    for key, doc_id in rows:
        trie.insert(key, doc_id)
        spilled += trie.spill(1000)
        assert trie.size <= 1000
    assert sum(node.rows for _, node in [*spilled, *trie.terminals()]) == len(rows)
    assert not any(trie.is_whole(key) for key, _ in spilled)


def test_query_matches_reference_sql(tables, corpus):
    tables.check(
        queries.exact_duplicate_groups, corpus.sql(sql.EXACT_DUPLICATE_GROUPS_SQL)
    )


def test_folds_only_ascii_case_and_keeps_largest_id_when_configured(spark):
    docs_df = documents(spark, ["Ärger", "ÄRGER", "ärger", "Ärger ", None, ""])
    result_df = find_exact_duplicates(
        docs_df, ExactDedupConfig(fold_case=True, keep_largest_id=True)
    )
    assert collect_values(result_df) == [
        (0, 1, 2, False, sha256("Ärger")),
        (1, 1, 2, True, sha256("Ärger")),
        (2, 2, 1, True, sha256("ärger")),
        (3, 3, 1, True, sha256("Ärger ")),
        (4, 5, 2, False, sha256("")),
        (5, 5, 2, True, sha256("")),
    ]


def test_spilling_does_not_change_the_result(spark):
    choices = random.Random(1).choices
    texts = ["".join(choices("abc", k=5)) * 20 for _ in range(600)] + [
        "x" * 9000,
        "x" * 9001,
    ] * 2
    result_df = find_exact_duplicates(
        documents(spark, texts), ExactDedupConfig(trie_bytes=4000)
    )
    assert collect_values(result_df, "doc_id", "keep_id", "group_size") == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        (None, "a"),
        (7, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (1, "c"),
        (1, "d"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows + [(2, long_text), (3, long_text), (4, long_text + ".")])
    )
    assert collect_values(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[(None, None, 2, True)] * 2,
        (None, 7, 2, False),
        (1, 1, 1, True),
        *[(1, 1, 2, True)] * 2,
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
        (7, 7, 2, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_values(deduplicated_df, "doc_id", "digest") == [
        (i, "digest") for i in (None, 1, 1, 2, 4, 7)
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
