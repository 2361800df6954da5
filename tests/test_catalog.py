"""Tests for catalog publishing. All datasets and contributors are synthetic test data."""

import json
import struct
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from fieldlake.jobs.catalog import maps, queries, sql, structure
from fieldlake.jobs.catalog.collections import publish_raster_collections
from fieldlake.jobs.catalog.records import (
    build_metadata_records,
    publish_metadata_records,
)
from fieldlake.session import materialize
from tests.plain import catalog as plain
from tests.support import (
    NOON,
    assert_same_rows,
    make_files_df,
    make_df,
    collect_rows,
    collect_values,
)

POINT = struct.pack("<BIdd", 1, 1, 10.5, 63.0).hex()
DATASET_METADATA = {
    "descriptions": [
        {"lang": "nb", "descriptionType": "Abstract", "description": "Elv"},
        {"lang": "en", "descriptionType": "Methods", "description": "Nets"},
    ],
    "subjects": [
        {"subject": "<fish>", "subjectScheme": "themes", "schemeURI": "urn:a&b"}
    ],
}


@pytest.fixture
def datasets(spark):
    rows = [
        ("d", "7", "Rivers", "1", json.dumps(DATASET_METADATA)),
        ("loose", None, "X", "1", '{"a": 1}'),
    ]
    return make_df(spark, "catalog_datasets", rows)


def resources(spark, *rows):
    defaults = {
        "kind": "raster",
        "dataset_id": "d",
        "created_at": NOON,
        "last_modified_at": NOON,
    }
    return make_df(spark, "catalog_resources", [defaults | row for row in rows])


def test_resource_extents_match_reference(tables):
    tables.check(
        queries.resource_extents, plain.extents(tables.rows("catalog_resources"))
    )


def test_metadata_schema_inference_matches_reference(tables):
    expected = plain.path_statistics(tables.rows("catalog_datasets"))
    tables.check(queries.metadata_schema_inference, expected)


def test_exported_schema_parses_metadata(spark, datasets, out):
    structure.export_metadata_schema(datasets, f"{out}/schema.json")
    schema = structure.read_metadata_schema(spark, f"{out}/schema.json")
    parsed_df = datasets.where("id = 'd'").select(
        F.from_json("metadata", schema).alias("about")
    )
    assert collect_rows(parsed_df) == [{"about": DATASET_METADATA | {"a": None}}]


@pytest.mark.parametrize(
    "query, expected, provider_type",
    [
        (queries.raster_collections_publish, plain.raster_collections, "coverage"),
        (queries.vector_collections_publish, plain.vector_collections, "feature"),
    ],
)
def test_collections_match_reference(tables, query, expected, provider_type):
    actual = tables.run(query)
    for row in actual:
        config = json.loads(row.pop("config"))
        expected_extent = {"bbox": [row[name] for name in plain.BOUNDS], "crs": "4326"}
        assert [config[key] for key in ("id", "title")] == [row["id"], row["title"]]
        assert config["extents"]["spatial"] == expected_extent
        assert [(p["type"], p["default"]) for p in config["providers"]] == [
            (provider_type, True)
        ]
    assert_same_rows(actual, expected(tables))


def test_metadata_records_match_reference(tables):
    def get_sorted_keys(query, column, dataset):
        return sorted(
            row[column]
            for row in tables.sql(query)
            if row["dataset_id"] == dataset["id"]
        )

    expected = []
    for resource, dataset in plain.resources_with_metadata(tables, "raster", "tabular"):
        has_extent = resource["extent"] is not None
        is_raster = resource["kind"] == "raster"
        dataset_dir = plain.join(
            "/data/project/", dataset["project_id"], "/datasets/", dataset["id"]
        )
        (extent,) = plain.extents([resource])
        record = {
            "resource_id": resource["id"],
            "path": plain.join(dataset_dir, "/", resource["id"], ".xml"),
            "title": plain.join(dataset["title"], " - ", resource["title"]),
            "hierarchy_level": "dataset" if has_extent else "nonGeographicDataset",
            "datatype": (
                "grid" if is_raster else "vector" if has_extent else "textTable"
            ),
            "content_type": "coverage" if is_raster else "feature_catalogue",
            "link_type": "FILE:GEO" if is_raster or has_extent else "WWW:FILE",
            "language": dataset["about"].get("language"),
            "edition": dataset["version"],
            "datestamp": resource["last_modified_at"],
            "url": resource["uri"],
            "bbox": [extent[name] for name in plain.BOUNDS],
            "contact_keys": get_sorted_keys(
                sql.DATASET_CONTACTS_SQL, "contact_key", dataset
            ),
            "scheme_keys": get_sorted_keys(
                sql.DATASET_KEYWORDS_SQL, "scheme_key", dataset
            ),
        }
        expected += [record] if record["contact_keys"] else []
    allowed_texts = {
        (row["resource_id"], row["abstract"], row["rights"])
        for row in tables.sql(sql.RESOURCE_ABSTRACTS_SQL)
    }
    actual = tables.run(queries.metadata_records_publish)
    for row in actual:
        document = json.loads(row.pop("document"))
        texts = (row.pop("abstract"), row.pop("rights"))
        identification = document["identification"]
        assert (row["resource_id"], *texts) in allowed_texts
        assert (
            identification["abstract"],
            identification["rights"],
            identification["title"],
        ) == (*texts, row["title"])
        assert list(document["contact"]) == row["contact_keys"]
        assert list(identification["keywords"]) == row["scheme_keys"]
    assert_same_rows(actual, expected)


def test_records_are_written_as_iso_xml(spark, datasets, out):
    resources_df = resources(
        spark,
        {"id": "a", "title": "Salmon & co", "description": "Own", "extent": POINT},
        {"id": "b", "title": "Salmon", "dataset_id": "loose"},
        {"id": "c", "title": "Salmon"},
        {"id": "0", "title": "Trout"},
    )
    contribution_rows = [
        (1, "d", "{Editor}", "Ada", "Lund", None),
        (2, "loose", "{}", None, None, None),
    ]
    inputs = (
        resources_df,
        datasets,
        make_df(spark, "catalog_contributions", contribution_rows),
        out,
    )
    result = publish_metadata_records(*inputs, search="Sal%n", limit=2)
    assert collect_values(result["not_stored"]) == [("b", None, "no path")]
    (xml_path,) = Path(out).rglob("*.xml")
    assert xml_path == Path(out, "data/project/7/datasets/d/a.xml")
    record = ElementTree.parse(xml_path)
    tags = [
        "title",
        "abstract",
        "keyword",
        "westBoundLongitude",
        "electronicMailAddress",
    ]
    actual = [
        record.findtext(f".//{{*}}identificationInfo//{{*}}{tag}/*") for tag in tags
    ]
    assert actual[:3] == ["Rivers - Salmon & co", "Elv\nOwn", "<fish>"]
    assert (float(actual[3]), actual[4]) == (10.5, "post@institute.example")
    address = [
        record.findtext(f".//{{*}}CI_Address/{{*}}{tag}/*")
        for tag in ("city", "country")
    ]
    assert address == ["Exampleton", "Exampleland"]
    live_files_df = make_files_df(spark, {"live/records/a.xml": xml_path.read_text()})
    rerun = publish_metadata_records(
        *inputs, search="Sal%n", limit=2, live_files=live_files_df
    )
    assert collect_values(rerun["plan"], "id", "action") == [
        ("a", "skip"),
        ("b", "insert"),
    ]
    assert list(Path(out).rglob("*.xml")) == [xml_path]


def test_records_handle_duplicates_nulls_and_unmatched_keys(spark, out):
    dataset_ids = ["d", "twice", "twice", "alone", None]
    dataset_rows = [
        (key, None, "Rivers", "1", json.dumps(DATASET_METADATA)) for key in dataset_ids
    ]
    datasets = make_df(
        spark, "catalog_datasets", [*dataset_rows, ("bare", "7", None, None, None)]
    )
    contribution_keys = enumerate(["d", "d", "twice", "bare", None])
    contribution_rows = [
        (row_id, key, "{Editor}", "Ada", None, None)
        for row_id, key in contribution_keys
    ]
    contributions_df = make_df(
        spark,
        "catalog_contributions",
        [*contribution_rows, (9, "alone", None, "Ada", "L", None)],
    )
    resource_keys = zip(
        "aabcdef", ["d", "d", "twice", "alone", "bare", None, "unknown"]
    )
    resources_df = resources(
        spark, *({"id": row_id, "dataset_id": key} for row_id, key in resource_keys)
    )
    result = publish_metadata_records(resources_df, datasets, contributions_df, out)
    assert collect_values(result["records"], "identifier", "contact_keys") == [
        *[("a", ["editor", "editor_2", "pointOfContact"])] * 2,
        *[("b", ["editor", "pointOfContact"])] * 2,
    ]
    assert collect_values(result["not_stored"], "error") == ["no path"] * 4
    assert publish_metadata_records(resources(spark), datasets, contributions_df, out)[
        "records"
    ].isEmpty()


def make_large_catalog(spark, abstract):
    """Build a catalog of 20 datasets, each with one contributor and 10 resources."""
    metadata = json.dumps(
        {"descriptions": [{"descriptionType": "Abstract", "description": abstract}]}
    )
    dataset_rows = [(f"d{n}", "7", "Rivers", "1", metadata) for n in range(20)]
    contribution_rows = [
        (n, f"d{n}", "{Editor}", "Ada", "Lund", None) for n in range(20)
    ]
    return (
        resources(
            spark, *({"id": f"r{n}", "dataset_id": f"d{n % 20}"} for n in range(200))
        ),
        make_df(spark, "catalog_datasets", dataset_rows),
        make_df(spark, "catalog_contributions", contribution_rows),
    )


def test_rendered_records_are_not_shuffled(spark, out, shuffled):
    publish_metadata_records(*make_large_catalog(spark, "Elv"), out)
    file_sizes = [path.stat().st_size for path in Path(out).rglob("*.xml")]
    assert len(file_sizes) == 200
    assert shuffled("dataSize") < sum(file_sizes) / 2


def test_abstract_is_not_shuffled_per_resource(spark, settings, shuffled):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    abstract = "Elv " * 2500
    assert (
        materialize(
            build_metadata_records(*make_large_catalog(spark, abstract))
        ).count()
        == 200
    )
    assert shuffled("dataSize") < 3 * 20 * len(abstract)


def test_only_new_or_changed_collections_are_published(spark, datasets, out):
    raster = {"extent": POINT, "metadata": "{}", "description": "Own"}
    resources_df = resources(
        spark, raster | {"id": "a"}, raster | {"id": "cut", "extent": POINT[:-4]}
    )

    def run(live_files, **options):
        result = publish_raster_collections(
            resources_df, datasets, make_files_df(spark, live_files), out, **options
        )
        return result, collect_rows(result["plan"])

    result, (plan_row,) = run({}, search="Riv")
    assert plan_row["action"] == "post" and collect_values(
        result["rejected"], "id"
    ) == ["cut"]
    live_files = {"live/collections/a.json": plan_row["document"]}
    assert run(live_files)[1] == [{"id": "a", "action": "skip", "document": None}]
    assert run(live_files, search="Lakes")[1] == []
    _, (plan_row,) = run(live_files, describe_in="en")
    config = json.loads(plan_row["document"])
    assert plan_row["action"] == "put"
    assert (config["description"], config["keywords"]) == (
        "Own\n# Methods\nNets",
        ["<fish>"],
    )


def test_maps_export_writes_single_sorted_json_file(spark, out, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    titles = {"1": None, "2": "b", "3": 'Z "\n', "4": "b", "5": "hidden"}
    rows = [
        {"id": key, "title": titles[key], "kind": "map", "map_type": "inhouse"}
        for key in titles
    ]
    resources_df = resources(spark, *rows)
    path = f"{out}/maps.json"
    for condition in ("no_such_column = 1", "title = = 1", "title"):
        with pytest.raises(ValueError):
            maps.export_maps_document(resources_df, "logo.png", path, condition)
    assert not Path(out).exists()
    maps.export_maps_document(resources_df, "logo.png", path, "false")
    assert json.loads(Path(path).read_text()) == {"maps": [], "icon": "logo.png"}
    maps.export_maps_document(resources_df, "logo.png", path, "id <> '5'")
    assert [
        entry["id"] for entry in json.loads(Path(path).read_text())["maps"]
    ] == list("3241")
    positions = collect_values(maps.read_maps_document(spark, path), "position", "id")
    assert positions == list(enumerate("3241", 1))
