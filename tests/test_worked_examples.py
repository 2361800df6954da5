"""Tests that run queries on small synthetic inputs and compare with hand-computed results."""

import json
import math
from datetime import timedelta

import pytest

from fieldlake.commands import discover_queries
from tests.support import NOON, at, make_df, collect_values
from tests.test_stations import make_delivery


@pytest.fixture
def run(spark, out):
    def run_query(name, columns, **tables):
        for table, rows in tables.items():
            make_df(spark, table, rows).coalesce(1).write.parquet(
                f"{out}/{table}.parquet"
            )
        return collect_values(discover_queries()[name](spark, out), *columns.split())

    return run_query


def dataset(dataset_id="d", title=None, **metadata):
    return {"id": dataset_id, "title": title, "metadata": json.dumps(metadata)}


def resource(resource_id, **overrides):
    return {"id": resource_id, "kind": "raster", "dataset_id": "d"} | overrides


def description(lang, text, description_type="Abstract"):
    return {"lang": lang, "descriptionType": description_type, "description": text}


DESCRIPTIONS = [
    description("en", "One"),
    description(None, "Two"),
    description("en", "How", "Methods"),
    description("en", "Three"),
    description("nb", None),
]


def test_abstracts_pair_every_language_with_every_licence(run):
    rights = [{"rights": "First"}, {"lang": "en"}, {"rights": "Second"}]
    assert run(
        "resource_abstracts",
        "abstract_lang rights_lang abstract rights",
        catalog_datasets=[
            dataset(descriptions=DESCRIPTIONS, rightsList=rights),
            dataset("bare"),
        ],
        catalog_resources=[
            resource("r", description="Own"),
            resource("s", dataset_id="bare"),
        ],
    ) == [
        (None, None, "Two\nOwn", "First"),
        (None, "en", "Two\nOwn", None),
        ("en", None, "One\nThree\nOwn", "First"),
        ("en", "en", "One\nThree\nOwn", None),
        ("nb", None, None, "First"),
        ("nb", "en", None, None),
    ]


def test_collections_have_one_description_per_language(run):
    subjects = [{"subject": "a"}, {}, {"subject": "a"}]
    keywords = ["a", None, "a"]
    assert run(
        "collection_descriptions",
        "lang description keywords",
        catalog_datasets=[dataset(descriptions=DESCRIPTIONS, subjects=subjects)],
        catalog_resources=[resource("r", description="Own"), resource("m", kind="map")],
    ) == [
        (None, "Own\n# Abstract\nTwo", keywords),
        ("en", "Own\n# Abstract\nOne\n# Methods\nHow\n# Abstract\nThree", keywords),
        ("nb", "", keywords),
    ]


def test_percent_sign_in_search_term_is_a_wildcard(run):
    titles = {
        "a": "100% pure river",
        "b": "100r",
        "c": "River salmon",
        "d": None,
        "e": "Salmon",
    }
    assert run(
        "catalog_title_search",
        "term resource_id matched_on",
        catalog_datasets=[
            dataset(language="en"),
            dataset("named", "Salmon river", language="en"),
        ],
        catalog_resources=[
            resource(
                resource_id,
                title=title,
                dataset_id="named" if resource_id == "e" else "d",
            )
            for resource_id, title in titles.items()
        ],
    ) == [
        ("100%r", "a", "resource"),
        ("100%r", "b", "resource"),
        ("Salmon", "e", "both"),
        ("river", "a", "resource"),
        ("river", "e", "dataset"),
    ]


def test_scheme_with_conflicting_uris_keeps_last_used_uri(run):
    rows = [("a", "S", "u1"), ("b", "S", "u2"), ("c", "S", "u1"), ("d", "T", None)]
    subjects = [
        dict(zip(["subject", "subjectScheme", "schemeURI"], row)) for row in rows
    ]
    assert run(
        "dataset_keywords",
        "dataset_id scheme_key keywords vocabulary_name vocabulary_url",
        catalog_datasets=[dataset(subjects=subjects), dataset("e", language="en")],
    ) == [
        ("d", "S", ["a", "c"], "S", "u1"),
        ("d", "T", ["d"], None, None),
        ("e", "default", [], None, None),
    ]


def test_contacts_are_numbered_by_name_and_empty_braces_parse_as_blank_role(run):
    contributions = [
        (1, "d", "{Editor}", None, "Aas", "1@example.org"),
        (2, "d", "{Editor}", "Ola", "Berg", "2@example.org"),
        (3, "d", "{}", "Ada", "Lund", "3@example.org"),
        (4, "e", None, "Per", "Vik", "4@example.org"),
    ]
    columns = "dataset_id contact_key individual_name email"
    assert run("dataset_contacts", columns, catalog_contributions=contributions) == [
        ("d", "", "Lund, Ada", "3@example.org"),
        ("d", "editor", "Berg, Ola", "2@example.org"),
        ("d", "editor_2", None, "1@example.org"),
        ("d", "pointOfContact", "", "post@institute.example"),
    ]


def test_coverage_counts_present_and_missing_researcher_ids(run):
    people = [
        ("Ada", "Lund", 7),
        ("Ada", "Vik", 7),
        ("Ola", "Berg", None),
        (None, "Aas", None),
    ]
    assert run(
        "researcher_id_coverage",
        "finding entry employee_rows total_rows missing_rows",
        employees=[(i, i, *person) for i, person in enumerate(people)],
    ) == [
        ("missing", None, 1, 4, 2),
        ("missing", "Ola Berg", 1, 4, 2),
        ("researcher_id", "7", 2, 4, 2),
    ]


def test_yearly_output_computes_running_total_and_excludes_future_years(run):
    def make_publication(row_id, year, publication_type, doi):
        metadata = {
            "publication_date": {"year": year},
            "reference": {
                "doi": doi,
                "publicationInstance": {"type": publication_type},
            },
            "contributors": [
                {"identity": {"id": "https://api.research.example/person/7"}}
            ]
            * 2,
        }
        json_columns = {
            f"entity_description__{key}": json.dumps(metadata[key]) for key in metadata
        }
        return dict.fromkeys(["row_id", "id", "identifier"], str(row_id)) | json_columns

    rows = [
        ("2020", "ACADEMICARTICLE", "x"),
        ("2020", "Report", ""),
        ("2023", None, None),
    ]
    rows += [("2026", "Report", "y"), (None, "Report", "z")]
    assert run(
        "researcher_output_by_year",
        "year publications articles with_doi cumulative",
        employees=[(1, 1, "Ada", "Lund", 7), (2, 1, "Ada", "Lund", 7)],
        publications=[
            make_publication(row_id, *row) for row_id, row in enumerate(rows)
        ],
        publication_identifiers=[],
    ) == [(2020, 2, 1, 1, 2), (2023, 1, 0, 0, 3)]


def test_preferred_name_ranks_by_checklist_count_then_code_point(run):
    names = [(" Laks", "nb", "a"), ("laks", "nb", None), *[("abbor", "nb", "a")] * 3]
    names += [("é", None, "a"), ("z", None, "b"), (" ", "en", "a")]
    assert run(
        "taxon_vernacular_lookup",
        "language preferred_name support names",
        taxa=[{"taxon_id": 1}],
        vernacular_names=[*((1, *name) for name in names), (2, "unknown", "en", "a")],
    ) == [(None, "z", 1, 2), ("nb", "laks", 2, 2)]


def test_median_duration_with_even_number_of_moves(run):
    detections = [(f"1.{tag}", "S01", 0) for tag in range(4)] + [
        ("1.0", "S01", 3),
        ("1.0", "S01", 3),
    ]
    detections += [
        (f"1.{tag}", "S02", hours) for tag, hours in enumerate([0, 1, 2, 50])
    ]
    detections += [("3E0.A11CE", "S01", 0), ("3E0.A11CE", "S02", 9)]
    assert run(
        "fish_movements",
        "from_site to_site moves fish min_seconds median_seconds",
        station_readings=[
            make_delivery(arrival_id, "tags", hour, site=site, tag=tag)
            for arrival_id, (tag, site, hour) in enumerate(detections)
        ],
    ) == [("S01", "S02", 4, 4, 0, 5400), ("S02", "S01", 1, 1, 10_800, 10_800)]


def test_gap_of_exactly_six_hours_is_not_an_outage(run):
    voltages = {0: 24.0, 6: None, 12.5: 0.0}
    readings = [
        make_delivery(int(hour), "readers_voltage", hour, voltage=voltages[hour])
        for hour in voltages
    ]
    readings.append(make_delivery(99, "readers_voltage", 0, read_at=at("2000-01-01")))
    assert run(
        "reader_outages",
        "silent_from hours voltage_before voltage_after",
        station_readings=readings,
    ) == [(NOON + timedelta(hours=6), 6.5, None, 0.0)]


def test_search_ranks_by_bm25_score_and_breaks_ties(run):
    names = {
        1: "trout trout",
        3: "brown trout",
        2: "brown trout",
        4: "red fox",
        5: "42",
    }
    # The index has four documents of two terms each; three contain the query term.
    idf = math.log(1 + 1.5 / 3.5)
    assert run(
        "name_search_ranked",
        "rank taxon_id score",
        taxa=[],
        vernacular_names=[
            (taxon_id, name, "en", "a") for taxon_id, name in names.items()
        ],
    ) == [
        (1, 1, pytest.approx(idf * 4.4 / 3.2)),
        (2, 2, pytest.approx(idf)),
        (3, 3, pytest.approx(idf)),
    ]
