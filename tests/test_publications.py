"""Tests for the publication jobs. All bibliographic records and authors are synthetic."""

import json
import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from fieldlake.jobs.publications import (
    filtering,
    links,
    loading,
    queries,
    researchers,
    search,
    sql,
)
from fieldlake.jobs.publications.authors import with_authors
from fieldlake.jobs.publications.enrichment import with_dates, with_handles
from fieldlake.sinks.releases import RUN_MARKER, open_release
from fieldlake.sources.tables import read_table
from tests.plain import pages as plain
from tests.support import (
    make_failing_df,
    make_df,
    loads_or_none,
    page,
    make_pages_df,
    collect_rows,
    collect_values,
)

TODAY = date(2025, 6, 30)


def records(spark, *record_fields):
    """Build a publications DataFrame with sequential IDs.

    All supplied fields except ``status`` get the ``entity_description__`` prefix.
    """

    def make_row(index, fields):
        columns = {"row_id": f"r{index}", "id": f"u{index}", "identifier": f"i{index}"}
        for name, value in fields.items():
            column = name if name == "status" else f"entity_description__{name}"
            columns[column] = value if isinstance(value, str) else json.dumps(value)
        return columns

    return make_df(
        spark, "publications", [make_row(*item) for item in enumerate(record_fields)]
    )


def crawl(*hits, year="2024"):
    return page("publications", {"hits": hits}, segment=year)


def test_reference_list_cells(tables):
    tables.check(
        queries.reference_lists_sync, plain.list_cells(tables.rows("api_pages"))
    )


def test_duplicate_clusters(tables):
    clusters = {row["row_id"]: {row["row_id"]} for row in tables.rows("publications")}
    match_keys = [
        (row["parent_row_id"], ("source", row["source_name"], row["value"]))
        for row in tables.rows("publication_identifiers")
    ]
    for row in tables.rows("publications"):
        doi = (loads_or_none(row["entity_description__reference"]) or {}).get(
            "doi"
        ) or ""
        match_keys += [
            (row["row_id"], ("id", row["id"])),
            (row["row_id"], (doi.strip(" ").lower(),)),
        ]
    first_row_id_by_key = {}
    for row_id, key in match_keys:
        if row_id in clusters and all(key):
            merged = (
                clusters[row_id] | clusters[first_row_id_by_key.setdefault(key, row_id)]
            )
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        {"row_id": row_id, "cluster_id": min(cluster), "cluster_size": len(cluster)}
        for row_id, cluster in clusters.items()
    ]
    tables.check(queries.publication_duplicate_clusters, expected)


def test_citation_strings(spark):
    cases = {
        ("Ola Nordmann",): "Nordmann, O.",
        ("Ola Kari Nordmann", "Cher"): "Nordmann, O.K. & Cher, C.",
        ("Jan Van der Kooij", "A B C van Dyk", "de Silva"): (
            "Van der Kooij, J., van Dyk, A.B. & de Silva, d."
        ),
        ("Ola  Nordmann",): "Nordmann, O..",
        (None, "Ola Nordmann"): " & Nordmann, O.",
        (None,): None,
        (): None,
    }
    record_fields = [
        {"contributors": [{"identity": {"name": name}} for name in names]}
        for names in cases
    ]
    citations = collect_values(
        with_authors(records(spark, *record_fields)),
        "row_id",
        "citation_contributors_names",
    )
    assert [text for _, text in citations] == list(cases.values())


def test_contributors_are_ordered_by_sequence_then_position(spark):
    authors = [(None, "E"), (10, "D"), (2, "C"), (2, "B"), (1, "A")]
    contributors = [
        {"sequence": sequence, "identity": {"name": name}} for sequence, name in authors
    ]
    result_df = with_authors(
        records(spark, {"contributors": contributors}, {"contributors": "[{"})
    )
    assert collect_values(result_df, "contributors_names") == [None, "A, C, B, D, E"]


def test_publication_dates(spark):
    cases = [
        ({"year": 2020, "month": "02", "day": 29}, (2, date(2020, 2, 29), False)),
        ({"year": "2020", "month": "13"}, (13, date(2020, 1, 1), False)),
        ({"year": "99"}, (None, date(99, 1, 1), False)),
        ({"month": "3", "day": "4"}, (3, None, False)),
        ({"year": "2021", "month": "2", "day": "29"}, (None, None, True)),
        ({"year": "2021", "month": "May"}, (None, None, True)),
        ({"year": "0"}, (None, None, True)),
        ({"day": ""}, (None, None, True)),
        ('{"year": "2020"', (None, None, False)),
    ]
    result_df = with_dates(
        records(spark, *({"publication_date": parts} for parts, _ in cases))
    )
    actual = collect_values(
        result_df, "row_id", "publication_month", "publication_date", "bad_date"
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_with_handles_uses_first_identifier_even_if_null(spark):
    rows = [("r0", 2, "hub@repo", "later"), ("r0", 1, "hub@repo", None)]
    rows += [("r0", 5, "hub@agency", "later"), ("r0", 4, "hub@agency", "first")]
    columns = ("hub_repo_handle", "hub_agency_handle")
    identifiers_df = make_df(spark, "publication_identifiers", rows)
    assert collect_values(
        with_handles(records(spark, {}), identifiers_df), *columns
    ) == [(None, "first")]
    assert collect_values(with_handles(records(spark, {}), None), *columns) == [
        (None, None)
    ]


def test_loaded_records_are_normalized_and_filterable(spark, out, caplog):
    def make_hit(name, year, instance_type):
        description = {
            "mainTitle": name,
            "publicationDate": {"year": year},
            "reference": {"publicationInstance": {"type": instance_type}},
        }
        identifiers = [{"sourceName": "hub@repo", "value": name}]
        return {
            "id": name,
            "entityDescription": description,
            "additionalIdentifiers": identifiers,
        }

    hits = [("b", "2020", "Book"), ("a", "2020", "Book"), ("c", "2024", "Map")]
    hits += [("other", "2024", "Map"), ("future", "2026", "Book")]
    pages_df = make_pages_df(
        spark,
        crawl({"id": "a", "projects": [{"id": "dropped"}]}, {"identifier": "no id"}),
        crawl(*(make_hit(*values) for values in hits), year="2025"),
        crawl({"id": "unasked"}, year="2026"),
    )
    release = loading.sync_publications(pages_df, 2025, out)
    assert (
        "publications__projects" not in release.tables
        and release["rejected_hits"].count() == 1
    )
    identifiers_df = release["publications__additional_identifiers"]
    assert collect_values(identifiers_df)[0] == ("a", 0, "hub@repo", "a")
    assert "hub_repo_handle" in filtering.get_filterable_columns(spark, out)
    filters = ["pub_instance_type = BOOK", "hub_repo_handle=c", "colour=red", "draft"]
    with caplog.at_level(logging.WARNING):
        run = filtering.export_filtered(
            spark, out, f"{out}/export", "books", filters, TODAY
        )
    assert [row.id for row in run.release["books"].collect()] == ["c", "a", "b"]
    assert (run.rows_before, run.rows_after, caplog.text.count("Skipping")) == (4, 3, 2)
    unfiltered_run = filtering.export_filtered(
        spark, out, f"{out}/export", "all", ["draft"], TODAY
    )
    assert unfiltered_run.rows_after == 4 and set(unfiltered_run.release.tables) == {
        "books",
        "all",
    }
    with pytest.raises(ValueError):
        filtering.export_filtered(spark, "", out, "books", filters, TODAY)


def test_run_marker_is_written_only_after_successful_load(spark, out):
    pages_df = make_pages_df(spark, crawl({"id": "a"}))
    with pytest.raises(Exception, match="stopped on purpose"):
        loading.sync_publications(make_failing_df(pages_df), 2025, out)
    assert not Path(out, RUN_MARKER).exists()
    overview_df = loading.build_publication_overview(
        loading.sync_publications(pages_df, 2025, out)
    )
    assert collect_values(overview_df, "id", "contributors", "project_ids") == [
        ("a", 0, [])
    ]
    assert spark.read.parquet(f"{out}/{RUN_MARKER}").count() == 1


def test_sync_overwrites_only_selected_reference_lists(spark, out):
    def make_list_pages(record_id):
        hit = {
            "id": record_id,
            "code": 1.10,
            "unit": {"Labels": {"nb": "å", "en": None}},
            "x": [[1]],
        }
        return make_pages_df(
            spark, *(page(e, {"hits": [hit]}) for e in ("persons", "projects"))
        )

    loading.sync_reference_lists(make_list_pages("old"), out)
    projects_release = loading.sync_reference_lists(
        make_list_pages("new"), out, ["projects"]
    )["projects"]
    assert collect_values(open_release(spark, f"{out}/persons")["persons"], "id") == [
        "old"
    ]
    assert collect_rows(projects_release["projects"]) == [
        {
            "_row_id": "new",
            "code": "1.1",
            "id": "new",
            "unit__labels": '{"en":null,"nb":"å"}',
        }
    ]
    assert collect_values(projects_release["projects__x"]) == [("new", 0, "[1]")]
    with pytest.raises(ValueError):
        loading.sync_reference_lists(make_list_pages("new"), out, [])


@pytest.mark.parametrize(
    "parameters, expected",
    [
        (["status=A", "status=B"], "r0 r1"),
        (["status_not=A"], "r1 r2"),
        (["title_should=RIVER", "abstract_should=fish"], "r0 r2"),
        (["title_should=river", "status=B"], ""),
        (["publication_year_since=2000", "publication_year_before=2001"], "r0"),
        (["published_between=0001-01-01,2001-01-01"], "r0 r2"),
        (["contributor_name_should=lund"], "r1"),
        (["query=LUND ada"], "r1"),
        (["query=fish", "query=rivers"], ""),
        (["has_issn=false", "query=fish"], "r2"),
        (["has_issn=true"], ""),
    ],
)
def test_search_parameters(spark, parameters, expected):
    contributors = [{"identity": {"name": "Ada Lund"}}]
    publications_df = records(
        spark,
        {"status": "A", "main_title": "Rivers", "publication_date": {"year": "2000"}},
        {
            "status": "B",
            "contributors": contributors,
            "publication_date": {"year": "2001"},
        },
        {"abstract": "On fish", "publication_date": {"year": "999"}},
    )
    assert (
        collect_values(search.search(publications_df, parameters), "row_id")
        == expected.split()
    )


def test_invalid_search_raises_before_writing(spark, out):
    cases = [([], out), (["colour=red"], out), (["status"], out), (["status=A"], "")]
    cases.append((["has_issn=perhaps"], out))
    for parameters, prefix in cases:
        with pytest.raises(ValueError):
            search.export_search(records(spark, {}), None, "name", parameters, prefix)
    assert not Path(out).exists()


def test_exported_search_is_enriched_in_place(spark, out):
    publications_df = records(spark, {"status": "A"}, {"status": "B"})
    rows = [(row_id, 0, "hub@repo", row_id) for row_id in ("r0", "r1")]
    identifiers_df = make_df(spark, "publication_identifiers", rows)
    release = search.export_search(
        publications_df, identifiers_df, "my-list", ["status=A"], out
    )
    assert (
        release["my_list"].columns == publications_df.columns
        and not Path(out, RUN_MARKER).exists()
    )
    for _ in range(2):
        enriched = search.enrich_in_place(spark, out, "my-list")
        assert collect_values(enriched["my_list"], "hub_repo_handle") == ["r0"]
        assert collect_values(enriched["my_list__additional_identifiers"], "value") == [
            "r0"
        ]


def test_export_is_partitioned_by_researcher(spark, out):
    def make_publication(*person_ids):
        contributors = [
            {"identity": {"id": f"{researchers.PERSON_URL}{n}"}} for n in person_ids
        ]
        return {"contributors": contributors}

    employees = [(i, i, "A", "B", n) for i, n in enumerate([1, 1, 2, 3, 4, None])]
    inputs = (
        make_df(spark, "employees", employees),
        records(spark, make_publication(1, 1, 4, 99), make_publication("01", 2)),
        make_df(
            spark, "publication_identifiers", [("r0", n, "s", "v") for n in range(2)]
        ),
    )
    run = researchers.export_per_researcher(*inputs, out)
    trial_run = researchers.export_per_researcher(*inputs, out, trial=True)
    assert (run.total, run.succeeded, run.failed, trial_run.total) == (4, 4, 0, 3)
    assert collect_values(
        trial_run.release["researchers"].select("researcher_id").distinct()
    ) == [(1,), (2,)]
    partition_dir = Path(
        open_release(spark, out).path("researchers"), "researcher_id=4"
    )
    row_kinds = collect_values(spark.read.parquet(str(partition_dir)), "row_kind")
    assert row_kinds == ["identifier", "identifier", "record"]


def test_researcher_export_is_read_without_partition_discovery(spark, tmp_path):
    employees = [(n, n, "A", "B", n) for n in range(60)]
    author_lists = [
        [{"identity": {"id": f"{researchers.PERSON_URL}{n}"}}] for n in range(60)
    ]
    publications_df = records(
        spark, *({"contributors": authors} for authors in author_lists)
    )
    make_df(spark, "employees", employees).write.parquet(
        f"{tmp_path}/employees.parquet"
    )
    publications_df.write.parquet(f"{tmp_path}/publications.parquet")
    result_df = queries.researcher_publications_export(spark, str(tmp_path))
    assert collect_values(result_df, "researcher_id", "row_id") == [
        (n, f"r{n}") for n in range(60)
    ]
    assert not any("researcher_id=" in path for path in result_df.inputFiles())


def test_simple_search_predicates_are_pushed_down(tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    publications_df = read_table(tables.spark, tables.folder, "publications")
    plan = (
        search.search(publications_df, queries.SALMON_RIVER_SEARCH)
        ._jdf.queryExecution()
        .toString()
    )
    pushed_filters = plan.partition("PushedFilters")[2].partition("ReadSchema")[0]
    assert (
        "EqualTo(status,PUBLISHED)" in pushed_filters
        and "In(entity_description__language" in pushed_filters
    )


@pytest.mark.parametrize(
    "parameter, expected",
    [
        ("project=P1", ["r0"]),
        ("project_not=P1", ["r1", "r2"]),
        ("project_should=p", ["r0", "r1"]),
        ("registry_identifier=7", ["r1"]),
        ("index_identifier=7", ["r2"]),
    ],
)
def test_search_by_linked_project_or_identifier(spark, parameter, expected):
    rows = [
        ("r1", 0, "registry@a", "6"),
        ("r1", 1, "registry@b", "7"),
        ("r2", 0, "index@a", "7"),
    ]
    identifiers_df = make_df(
        spark, "publication_identifiers", [*rows, ("r0", 0, "Index@a", "7")]
    )
    projects_df = make_df(
        spark, "parent_row_id string, id string", [("r0", "P1"), ("r1", "P2")]
    )
    result_df = search.search(
        records(spark, {}, {}, {}), [parameter], identifiers_df, projects_df
    )
    assert collect_values(result_df, "row_id") == expected


def test_batch_with_unknown_parameter_raises_before_writing(spark, out):
    searches_df = make_df(
        spark, "parameter string, value string", [("project", "P"), ("colour", "red")]
    )
    with pytest.raises(ValueError, match="colour"):
        links.export_link_searches(
            {"table": (records(spark), None, None)}, searches_df, out
        )
    assert not Path(out).exists()


def test_link_searches(tables):
    cells = plain.list_cells(tables.rows("api_pages"))
    project_ids = {
        cell["record_key"] for cell in cells if cell["table_name"] == "projects"
    }
    records_by_row_id = {row["row_id"]: row for row in tables.rows("publications")}
    hits = {}

    def add_hit(source, value, origin, record, title_col):
        source_type, separator, _ = (source or "").partition("@")
        if value and separator and source_type in ("registry", "index"):
            hits.setdefault(
                (f"{source_type}_identifier", value, origin, record["id"]),
                record[title_col],
            )

    for row in tables.sql(sql.LOADED_PUBLICATIONS_SQL):
        for project_id in project_ids.intersection(row["project_ids"]):
            hits["project", project_id, "crawl", row["id"]] = row["main_title"]
        for source, value in zip(row["identifier_sources"], row["identifier_values"]):
            add_hit(source, value, "crawl", row, "main_title")
    for row in sorted(
        tables.rows("publication_identifiers"), key=lambda r: r["parent_row_id"]
    ):
        if record := records_by_row_id.get(row["parent_row_id"]):
            add_hit(
                row["source_name"],
                row["value"],
                "table",
                record,
                "entity_description__main_title",
            )
    hit_counts = Counter(key[:2] for key in hits)
    columns = "parameter", "value", "origin", "id", "main_title", "total_hits"
    expected = [
        dict(zip(columns, (*key, title, hit_counts[key[:2]])))
        for key, title in hits.items()
    ]
    tables.check(queries.publication_link_search, expected)
