"""Tests for importing and searching the taxonomic backbone."""

import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldlake.jobs.taxonomy import backbone, name_index, relations
from tests.support import make_failing_df, final_plan, make_df, collect_values

TAXA_TSV = "taxonID\tcanonicalName\tkingdom\n1\tSalmo salar\tAnimalia\n2\t\t\n"
VERNACULAR_NAMES_TSV = 'taxonID\tlanguage\tvernacularName\n1\ten\t"Atlantic" salmon \n1\t\tLaks\n9\tnb\tØrret\n'


def test_zipped_backbone_is_published_with_indexes(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "backbone.zip", "w") as archive:
        archive.writestr("Taxon.tsv", TAXA_TSV)
        archive.writestr("VernacularName.tsv", VERNACULAR_NAMES_TSV)
    backbone.import_backbone(spark, str(tmp_path / "backbone.zip"), "zipped")
    taxa_df = spark.table("zipped.taxon")
    assert collect_values(taxa_df, "taxon_id", "canonical_name", "kingdom") == [
        (1, "Salmo salar", "Animalia"),
        (2, None, None),
    ]
    assert collect_values(spark.table("zipped.vernacular_name"), "vernacular_id") == [
        "1|Laks",
        '1|en|"Atlantic" salmon ',
        "9|nb|Ørret",
    ]
    index_df = spark.table("zipped.vernacular_name_index")
    matches_df = name_index.search(index_df, taxa_df, ["SALMON", "ørret", "42"])
    assert collect_values(matches_df, "query", "canonical_name") == [
        ("SALMON", "Salmo salar"),
        ("ørret", None),
    ]


def test_import_publishes_atomically(spark, tmp_path, monkeypatch):
    def run_import(taxa_tsv, names_tsv):
        Path(tmp_path, "Taxon.tsv").write_text(taxa_tsv)
        Path(tmp_path, "VernacularName.tsv").write_text(names_tsv)
        backbone.import_backbone(spark, str(tmp_path), "together")

    def get_row_counts():
        tables = ("taxon", "vernacular_name", "taxon_index")
        return [spark.table(f"together.{table}").count() for table in tables]

    run_import(TAXA_TSV, VERNACULAR_NAMES_TSV)
    updated_tsvs = TAXA_TSV + "3\tLota\t\n", VERNACULAR_NAMES_TSV + "3\ten\tburbot\n"
    original_build_index = name_index.build_index
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(
            name_index,
            "build_index",
            lambda documents: make_failing_df(original_build_index(documents)),
        )
        run_import(*updated_tsvs)
    assert get_row_counts() == [2, 3, 2]
    run_import(*updated_tsvs)
    assert get_row_counts() == [3, 4, 3]


def test_tokenization_ignores_case_accents_and_non_letters(spark):
    names_df = make_df(
        spark, "name string", [("Blå-BLA\N{COMBINING RING ABOVE} 2x ørret ギンザケ",)]
    )
    tokens = names_df.select(name_index.terms(F.col("name"))).first()[0]
    assert tokens == ["bla", "bla", "x", "ørret", "キンサケ"]


def test_index_is_sorted_in_one_shuffle_that_distributes_skewed_term(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    taxa_df = spark.range(260).selectExpr(
        "id AS taxon_id", "concat('salmo ', char(97 + id % 26)) AS canonical_name"
    )
    index_df = name_index.build_index(name_index.build_taxon_documents(taxa_df))
    rows = index_df.withColumn("task", F.spark_partition_id()).collect()
    sort_keys = [(row.term, row.document_id) for row in rows]
    assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) == 520
    assert all(
        row.document_frequency == (260 if row.term == "salmo" else 10) for row in rows
    )
    assert len({row.task for row in rows if row.term == "salmo"}) >= 4
    assert "SortMergeJoin" not in final_plan(index_df)


def test_lineage_uses_nearest_taxon_per_rank_even_if_name_is_null(spark):
    hierarchy = [
        (1, 2, "species", "s"),
        (2, 3, "genus", None),
        (3, 4, "genus", "g"),
        (4, 3, "family", "f"),
    ]
    columns = ("taxon_id", "parent_id", "taxon_rank", "canonical_name")
    taxa_df = make_df(spark, "taxa", [dict(zip(columns, taxon)) for taxon in hierarchy])
    assert collect_values(relations.build_lineages(taxa_df))[0] == (
        1,
        "cycle",
        3,
        [1, 2, 3, 4],
        None,
        "f",
        None,
    )


def test_undeclared_columns_support_type_inference_and_schema_evolution(
    spark, tmp_path
):
    def run_import(taxa_tsv, names_tsv):
        Path(tmp_path, "Taxon.tsv").write_text(taxa_tsv)
        Path(tmp_path, "VernacularName.tsv").write_text(names_tsv)
        backbone.import_backbone(spark, str(tmp_path), "growing")
        return spark.table("growing.taxon"), spark.table("growing.vernacular_name")

    taxa_df, _ = run_import(
        "taxonID\tdepth\tcode\n1\t7\t1\n2\t\t007\n", VERNACULAR_NAMES_TSV
    )
    assert collect_values(taxa_df, "depth", "code") == [(None, "007"), (7, "1")]
    taxa_df, names_df = run_import(
        "taxonID\tdepth\n1\tdeep\n", "taxonID\tis preferred\n1\tTRUE\n"
    )
    assert collect_values(taxa_df, "depth", "depth_string", "code") == [
        (None, "deep", None)
    ]
    assert collect_values(names_df, "is preferred") == [True]
