"""End-to-end tests for the corpus pipeline, from documents to token IDs."""

from collections import Counter

import pytest

import corpus_pipeline
from fieldlake.llm.corpus import read_documents
from tests.llm.support import (
    documents,
    make_unique_text,
    sha256,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_near_duplicates import brute_force_groups
from tests.support import make_df, collect_rows, collect_values


def stage_results(spark, data_dir, output_dir):
    docs_df = read_documents(spark, data_dir)
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == read_documents(spark, data_dir).dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        results.append(collect_rows(docs_df))
    return results


def texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def total_words(rows):
    return sum(len(split_words(row["text"])) for row in rows)


def test_each_stage_transforms_previous_stage_output(tables, corpus, out):
    non_toxic, exact_deduped, near_deduped, mixed, tokenized = stage_results(
        tables.spark, tables.folder, out
    )

    dropped_ids = corpus.texts.keys() - texts_by_id(non_toxic).keys()
    clean_ids, toxic_ids = (
        {i for i, row in corpus.labels.items() if row["toxic"] == t} for t in (0, 1)
    )
    assert len(dropped_ids & toxic_ids) >= 0.8 * len(toxic_ids) and len(
        dropped_ids & clean_ids
    ) <= 0.01 * len(clean_ids)

    max_id_by_text = {
        (text or "").encode().lower(): i
        for i, text in sorted(texts_by_id(non_toxic).items())
    }
    assert sorted(row["doc_id"] for row in exact_deduped) == sorted(
        max_id_by_text.values()
    )

    groups = brute_force_groups(texts_by_id(exact_deduped), width=5, percent=80)
    assert sorted(row["doc_id"] for row in near_deduped) == [
        i for i, _, _, is_kept in groups if is_kept
    ]

    assert texts_by_id(mixed).keys() <= texts_by_id(near_deduped).keys()
    assert total_words(mixed) == pytest.approx(total_words(near_deduped), abs=20)

    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in tokenized
    ) == Counter((row["doc_id"], sha256(row["text"])) for row in mixed)


def write_tables(spark, data_dir, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = make_df(
        spark, "doc_id long, quality int, toxic int", [(1, 1, 0), (None, None, None)]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_all_stages_handle_edge_case_rows(spark, tmp_path, out):
    a = make_unique_text("a", 40)
    b = make_unique_text("b", 100_000)
    rows = [
        (1, a),
        (1, a),
        (2, f"{a} more"),
        (None, b),
        (None, None),
        (3, ""),
        (4, " "),
    ]
    results = stage_results(spark, write_tables(spark, tmp_path, rows), out)
    assert [Counter(row["doc_id"] for row in rows) for rows in results[1:]] == [
        Counter(ids)
        for ids in ([1, 2, None, 3, 4], [1, None, 3, 4], [1, None], [1, None])
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        collect_values(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
        == []
    )
