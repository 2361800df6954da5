"""Tests for harvesting occurrence archives. The feeds and corrupt archives here are synthetic."""

import io
import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date
from html import unescape
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow.parquet as pq
import pytest

from fieldlake.jobs.archives import queries
from fieldlake.jobs.archives import tables as geometry_tables
from fieldlake.jobs.archives.conversion import convert_archives, occurrences
from fieldlake.jobs.archives.feeds import read_feed_datasets
from fieldlake.jobs.archives.harvest import CatalogTarget, harvest
from fieldlake.jobs.archives.occurrences import checklist
from fieldlake.jobs.archives.unpacking import LINES_PER_BLOCK, describe_archives
from fieldlake.jobs.taxonomy import sql as taxonomy_sql
from fieldlake.session import materialize
from fieldlake.settings import Publisher
from fieldlake.sinks.releases import open_release
from fieldlake.sources.folders import read_folder
from tests.plain import archives as plain
from tests.plain.catalog import BOUNDS, bounding_box, extents, join
from tests.support import (
    assert_same_rows,
    at,
    make_files_df,
    make_df,
    collect_rows,
    collect_values,
    write_files,
)

CORE_HEADER = "id\tscientificName\tdecimalLatitude\tdecimalLongitude\n"
EML = """<eml><dataset><title>T &amp; t</title>
<contact><individualName><surName>Berg</surName></individualName></contact>
<coverage><geographicCoverage><boundingCoordinates>
<westBoundingCoordinate>1</westBoundingCoordinate><eastBoundingCoordinate>3</eastBoundingCoordinate>
<southBoundingCoordinate>2</southBoundingCoordinate>
<northBoundingCoordinate>4</northBoundingCoordinate>
</boundingCoordinates></geographicCoverage></coverage></dataset></eml>"""
NON_DATA_OUTPUTS = ("catalog", "records", "collections")
SIGHTINGS_SCHEMA = "dataset_id string, scientific_name string"


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def feed(*datasets, version="1"):
    items = "".join(
        f"<item><title>{name}</title><link>?r={name}</link><guid>g/v{version}</guid>"
        f"<i:dwca>{name}.zip</i:dwca></item>"
        for name in datasets
    )
    return f"<rss xmlns:i='urn:i'><channel>{items}<item><title>no guid</title></item></channel></rss>"


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(core, quote="", **extensions):
    def build_descriptor(tag, key, name):
        return (
            rf'<{tag} encoding="UTF-8" fieldsTerminatedBy="\t" fieldsEnclosedBy="{quote}">'
            f'<files><location>{name}.txt</location></files><{key} index="0"/></{tag}>'
        )

    extension_xml = "".join(
        build_descriptor("extension", "coreid", name) for name in extensions
    )
    members = {
        f"{name}.txt": text for name, text in ({"core": core} | extensions).items()
    }
    return zipped(
        {
            "meta.xml": f"<archive>{build_descriptor('core', 'id', 'core')}{extension_xml}</archive>"
        }
        | members
    )


def harvest_data(spark, out, archives):
    contents = {
        f"archives/{name}-v1.zip": content for name, content in archives.items()
    }
    files_df = make_files_df(spark, contents | {"feeds/f.xml": feed(*archives)})
    return harvest(files_df, out, skip=NON_DATA_OUTPUTS)["status"]


def read_dataset_table(spark, out, dataset_id):
    return spark.read.parquet(f"{out}/ipt/datasets/{dataset_id}.parquet")


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.feed_entries, plain.feed_entries),
        (queries.archive_descriptors, plain.descriptors),
        (queries.archive_records_publish, plain.records),
        (queries.archive_collections_publish, plain.collections),
    ],
)
def test_query_matches_python_reference(tables, query, expected):
    tables.check(query, expected(tables))


def test_harvest_statuses(tables):
    tables.check(
        queries.archive_harvest, [status for status, _, _ in plain.harvest(tables)]
    )


def test_geometry_tables(tables):
    rows = [row for _, joined, _ in plain.harvest(tables) for row in joined]
    columns = "dataset_id core_row extension_rows fid scientific_name geom_hex srid"
    tables.check(queries.archive_geoparquet, select_columns(rows, *columns.split()))


def test_catalog_entries(tables):
    def build_entry(entity, entry_id, **fields):
        table = "catalog_datasets" if entity == "dataset" else "catalog_resources"
        existing = [row for row in tables.rows(table) if row["id"] == entry_id]
        action = (
            "skip"
            if select_columns(existing, *fields) == [fields]
            else "update" if existing else "create"
        )
        defaults = dict.fromkeys(["version", "uri", "metadata_url"])
        return defaults | fields | {"entity": entity, "id": entry_id, "action": action}

    expected = []
    for status, _, _ in plain.harvest(tables):
        if status["parquet_url"] and status["xml_url"]:
            dataset_id = f"IPT__{status['dataset_id']}"
            title = status["title"]
            expected.append(
                build_entry("dataset", dataset_id, title=title, version="latest")
            )
            for entity, kind in (("tabular", "Parquet"), ("other", "DWCA")):
                urls = {
                    "uri": status[f"{kind.lower()}_url"],
                    "metadata_url": status["xml_url"],
                }
                resource_id = f"{dataset_id}_{kind.lower()}"
                expected.append(
                    build_entry(
                        entity, resource_id, title=join(title, " ", kind), **urls
                    )
                )
    tables.check(queries.archive_catalog_upsert, expected)


def test_search_text_extraction(tables):
    def extract_search_text(document):
        segments = re.split(r"(?s)<!\[CDATA\[(.*?)\]\]>", document)
        segments[::2] = [
            unescape(re.sub(r"(?s)<!--.*?-->|<[^>]*>", " ", text))
            for text in segments[::2]
        ]
        tokens = "".join(segments).split()
        return {"any_text": " ".join(tokens), "words": len(tokens)}

    null_fields = {"any_text": None, "words": None}
    expected = [
        {"path": path}
        | (
            null_fields
            if plain.xml_or_none(file["body"]) is None
            else extract_search_text(file["body"])
        )
        for path, file in tables.files("eml/*.xml").items()
    ]
    tables.check(queries.metadata_text_bag, expected)


def box_contains(bbox, x, y):
    return bbox["xmin"] <= x <= bbox["xmax"] and bbox["ymin"] <= y <= bbox["ymax"]


def place(row):
    return tuple(map(min, zip(*row["points"])))


def test_extent_check(tables):
    declared_extents = {row["layer"]: row for row in plain.collections(tables)}
    geoms_by_dataset = defaultdict(list)
    for row in plain.occurrences(tables):
        geoms_by_dataset[row["dataset_id"]].append(row["points"] or [])
    expected = []
    for dataset_id, geoms in geoms_by_dataset.items():
        points, bbox = sum(geoms, []), declared_extents.get(dataset_id)
        outside = bbox and sum(
            not all(box_contains(bbox, *point) for point in geom) for geom in geoms
        )
        counts = {
            "occurrences": len(geoms),
            "without_geometry": geoms.count([]),
            "outside": outside,
        }
        expected.append(
            {"dataset_id": dataset_id}
            | counts
            | (bounding_box(points) if points else dict.fromkeys(BOUNDS))
        )
    tables.check(queries.occurrence_extent_check, expected)


def test_taxon_matches(tables):
    columns = "dataset_id core_row match_type taxon_id taxon_rank accepted_id"
    tables.check(
        queries.occurrence_taxon_match,
        select_columns(plain.taxon_matches(tables), *columns.split()),
    )


def test_fuzzy_match_finds_nearest_taxon_for_each_misspelled_name(tables):
    unmatched = [
        row for row in plain.taxon_matches(tables) if row["match_type"] == "none"
    ]
    name_counts = Counter(
        filter(
            None, (plain.normalize_name(row["scientific_name"]) for row in unmatched)
        )
    )
    taxa = {
        row["taxon_id"]: plain.normalize_name(row["canonical_name"])
        for row in tables.rows("taxa")
    }
    reference_sql = """SELECT name, min(levenshtein(name, entry)) AS distance
                   FROM unnest(?) names(name), unnest(?) entries(entry)
                   WHERE entry <> '' GROUP BY name HAVING distance <= 2"""
    expected = (
        duckdb.connect()
        .execute(reference_sql, [list(name_counts), list(taxa.values())])
        .fetchall()
    )
    actual = tables.run(queries.occurrence_fuzzy_names)
    assert sorted((row["name"], row["distance"]) for row in actual) == sorted(expected)
    for row in actual:
        assert row["occurrences"] == name_counts[row["name"]]
        assert row["distance"] == plain.edit_distance(
            row["name"], taxa[row["taxon_id"]]
        )


def test_grid_richness(tables):
    world_bbox = dict(zip(BOUNDS, (-180, -90, 180, 90)))
    rows_by_cell = defaultdict(list)
    for row in plain.taxon_matches(tables):
        if row["points"] and box_contains(world_bbox, *place(row)):
            rows_by_cell[
                tuple(math.floor(2 * degrees) for degrees in place(row))
            ].append(row)
    expected = []
    for (x, y), rows in rows_by_cell.items():
        taxon_counts = Counter(row["taxon_id"] for row in rows)
        unmatched_count = taxon_counts.pop(None, 0)
        expected.append(
            {
                "cell_x": x,
                "cell_y": y,
                "occurrences": len(rows),
                "datasets": len({row["dataset_id"] for row in rows}),
                "taxa": len(taxon_counts),
                "unmatched": unmatched_count,
                "top_taxon_id": max(
                    sorted(taxon_counts), key=taxon_counts.get, default=None
                ),
            }
        )
    tables.check(queries.occurrence_grid_richness, expected)


def test_raster_coverage(tables):
    points = [place(row) for row in plain.occurrences(tables) if row["points"]]
    rasters = [
        row for row in tables.rows("catalog_resources") if row["kind"] == "raster"
    ]
    expected = [
        {
            "resource_id": bbox["resource_id"],
            "occurrences": sum(box_contains(bbox, *p) for p in points),
        }
        for bbox in extents(rasters)
        if bbox["extent_status"] == "ok"
    ]
    tables.check(queries.raster_occurrence_coverage, expected)


def test_corrupt_archives_are_marked_unreadable(spark):
    valid_zip = archive(CORE_HEADER + "1\ta\t1\t2\r\n\r\n2\tb\t1\t2")
    corrupt_zips = {
        "cut": valid_zip[:-30],
        "no-descriptor": zipped({"core.txt": CORE_HEADER}),
        "no-core": zipped({"meta.xml": "<archive/>"}),
        "no-member": zipped(
            {"meta.xml": zipfile.ZipFile(io.BytesIO(valid_zip)).read("meta.xml")}
        ),
        "undecodable": archive(CORE_HEADER, facts=b"id\n\xff\n"),
        "no-header": archive(CORE_HEADER, facts=""),
        "no-content": None,
    }
    descriptors_df = describe_archives(
        make_files_df(spark, corrupt_zips | {"good": valid_zip})
    )
    assert collect_values(descriptors_df.where("readable"), "path", "data_rows") == [
        ("good", 2)
    ]
    assert collect_values(descriptors_df.where("member_no = -1"), "path") == sorted(
        corrupt_zips
    )


def test_joins_extensions_without_column_name_collisions(spark, out):
    multi_block_text = "".join(
        f"k{n}\tname\t1\t2\n" for n in range(2 * LINES_PER_BLOCK + 1)
    )
    zip_with_extensions = archive(
        CORE_HEADER.replace("\n", "\tFID\n")
        + "a\tx\t1\t2\town\n\nb\ty\t1\t\n\tz\t1\t2\nc\tw\t1\t2\n",
        facts="id\tscientificName\na\tp\n\tq\na\tr\nb\ts\nc\tt\n",
        media="id\tscientificName\nb\tu\na\tv\n",
    )
    contents = {
        "archives/joined-v1.zip": zip_with_extensions,
        "archives/many-v1.zip": archive(CORE_HEADER + multi_block_text),
    }
    harvest(
        make_files_df(spark, contents | {"feeds/f.xml": feed("joined", "many")}),
        out,
        skip=NON_DATA_OUTPUTS,
    )
    columns = (
        "scientificName",
        "facts__scientificName",
        "media__scientificName",
        "FID_2",
    )
    joined_df = read_dataset_table(spark, out, "joined")
    assert collect_values(joined_df, "core_row", "extension_rows", *columns) == [
        (1, "1,2", "x", "p", "v", "own"),
        (1, "3,2", "x", "r", "v", "own"),
        (2, "4,1", "y", "s", "u", None),
    ]
    multi_block_df = read_dataset_table(spark, out, "many")
    assert (
        multi_block_df.where("fid = 'k' || (core_row - 1)").count()
        == 2 * LINES_PER_BLOCK + 1
    )


def test_output_is_unaffected_by_archives_with_different_schemas(spark, out):
    core = CORE_HEADER + "a\tx\t1\t2\n"
    facts = "id\tweight\na\t7\n"
    media = "id\turl\na\tu\n"
    extra_columns = "".join(f"\textra{i}" for i in range(1500))
    archives = {
        "both": archive(core, facts=facts, media=media),
        "cased": archive(core.replace("scientificName", "ScientificName"), media=media),
        "swapped": archive(core, media=media, facts="key\tnote\tweight\na\tn\theavy\n"),
        "_wide": archive(core.replace("\n", f"{extra_columns}\n")),
    }
    harvest_data(spark, f"{out}/alone", {"both": archives["both"]})
    urls = dict(
        collect_values(harvest_data(spark, out, archives), "dataset_id", "parquet_url")
    )
    rows = {
        name: pq.read_table(url.replace(Publisher().store_url, out)).to_pylist()[0]
        for name, url in urls.items()
    }
    assert [rows["both"]] == collect_rows(
        read_dataset_table(spark, f"{out}/alone", "both")
    )
    assert (rows["both"]["facts__weight"], rows["swapped"]["facts__weight"]) == (
        7,
        "heavy",
    )
    assert (rows["cased"]["ScientificName"], rows["_wide"]["extra1499"]) == (
        "x",
        "extra1499",
    )
    assert collect_values(
        geometry_tables.read_geometry_tables(spark, out), "dataset_id"
    ) == sorted(urls)


def test_infers_first_type_compatible_with_all_column_values(spark, out):
    cases = {
        "flag": (["TRUE", "false"], [True, False]),
        "count": (["-3", ""], [-3, None]),
        "huge": (["1", "9223372036854775808"], [1.0, 2.0**63]),
        "code": (["1", "007"], ["1", "007"]),
        "padded": (["1", " 2"], ["1", " 2"]),
        "day": (["2024-02-29", ""], [date(2024, 2, 29), None]),
        "no_day": (["2024-02-29", "2023-02-29"], ["2024-02-29", "2023-02-29"]),
        "time": (
            ["2024-01-01 12:00:00", "2024-01-01T14:00:00.123456789+02:00"],
            [at("2024-01-01 12:00"), at("2024-01-01 12:00:00.123456")],
        ),
    }
    lines = [[*CORE_HEADER.split(), *cases]]
    lines += (
        ["k", "7", "1", "2", *(raw[i] for raw, _ in cases.values())] for i in (0, 1)
    )
    harvest_data(spark, out, {"a": archive("\n".join(map("\t".join, lines)))})
    rows = collect_rows(read_dataset_table(spark, out, "a"))
    assert {name: [row[name] for row in rows] for name in cases} == {
        name: expected for name, (_, expected) in cases.items()
    }
    assert (rows[0]["scientificName"], rows[0]["scientific_name"]) == (7, "7")


def test_typed_tables(tables):
    tables.check(queries.occurrence_typed_tables, plain.typed_columns(tables))


def test_checklist(tables):
    resolved_ids = {
        r["taxon_id"]: r["final_id"]
        for r in tables.sql(taxonomy_sql.RESOLVED_SYNONYMS_SQL)
    }
    lineages = {
        row["taxon_id"]: row["lineage"] for row in tables.sql(taxonomy_sql.LINEAGES_SQL)
    }
    taxa = {row["taxon_id"]: row for row in tables.rows("taxa")}
    rollup = defaultdict(list)
    for row in plain.taxon_matches(tables):
        taxon_id = resolved_ids.get(row["taxon_id"], row["taxon_id"])
        for ancestor in lineages.get(taxon_id, []):
            rollup[ancestor].append((taxon_id, row["dataset_id"]))
    species_counts = Counter(
        ancestor
        for t in rollup
        if taxa[t]["taxon_rank"] == "species"
        for ancestor in lineages[t]
    )
    expected = [
        select_columns([taxa[taxon_id]], "taxon_id", "canonical_name", "taxon_rank")[0]
        | {
            "occurrences": len(matches),
            "direct_occurrences": sum(
                matched_id == taxon_id for matched_id, _ in matches
            ),
            "datasets": len({dataset_id for _, dataset_id in matches}),
            "species": species_counts[taxon_id],
        }
        for taxon_id, matches in rollup.items()
    ]
    tables.check(queries.taxon_occurrence_rollup, expected)


def taxon_row(taxon_id, parent_id, name, rank="species", accepted_id=None):
    status = "accepted" if accepted_id is None else "synonym"
    return taxon_id, parent_id, accepted_id, name, name, rank, status


def test_checklist_edge_cases(spark):
    # Synthetic taxa with deliberate data quality issues.
    backbone = [
        taxon_row(1, None, None, "kingdom"),
        taxon_row(2, 1, "Aa  bb"),
        taxon_row(3, 2, "Aa bb cc", "subspecies"),
        taxon_row(4, 1, "Old name", accepted_id=3),
        taxon_row(5, 1, "Lost name", accepted_id=99),
        taxon_row(6, 99, "No parent"),
        taxon_row(7, 8, "In cycle"),
        taxon_row(8, 7, "", None),
        taxon_row(9, 8, "Below cycle"),
        *[taxon_row(10, 1, "Listed twice")] * 2,
        taxon_row(None, None, "No id"),
    ]
    names = [
        "aa bb L.",
        "OLD name",
        "Lost name",
        "No parent",
        "Below cycle",
        "Listed twice",
    ]
    rows = [("a", name) for name in [*names, "No id", "Unknown", "", None]]
    rows += [("b", "Aa bb cc"), ("b", "Aa bb cc"), (None, "Aa bb")]
    taxa_df = make_df(spark, "taxa", backbone)
    sightings_df = make_df(spark, SIGHTINGS_SCHEMA, rows)
    assert collect_values(checklist(sightings_df, taxa_df)) == [
        (1, None, "kingdom", 7, 0, 2, 5),
        (2, "Aa  bb", "species", 5, 2, 2, 1),
        (3, "Aa bb cc", "subspecies", 3, 3, 2, 0),
        (6, "No parent", "species", 1, 1, 1, 1),
        (7, "In cycle", "species", 1, 0, 1, 2),
        (8, "", None, 1, 0, 1, 2),
        (9, "Below cycle", "species", 1, 1, 1, 1),
        *[(10, "Listed twice", "species", 2, 2, 1, 4)] * 2,
    ]
    assert checklist(sightings_df.limit(0), taxa_df).isEmpty()
    assert checklist(sightings_df, make_df(spark, "taxa", [])).isEmpty()


def test_checklist_limits_shuffling_of_unobserved_taxa(spark, settings, shuffled):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    backbone = [
        taxon_row(n, min(n - 1, 6) if n else None, f"name {n}") for n in range(2000)
    ]
    sightings_df = make_df(spark, SIGHTINGS_SCHEMA, [("a", "name 1999")])
    checklist_df = materialize(
        checklist(sightings_df, make_df(spark, "taxa", backbone))
    )
    assert collect_values(checklist_df, "taxon_id") == [*range(7), 1999]
    assert shuffled() < 8 * len(backbone)


def test_preserves_quoted_newlines_and_rejects_unclosed_quotes(spark, out):
    valid_text = CORE_HEADER + '1\t"two\r\n\n""lines""\t"\t1\t2\n2\t5" nail\t1\t2\n'
    core_texts = {"cut": valid_text + '3\t"open\t1\t2\n', "whole": valid_text}
    status_df = harvest_data(
        spark, out, {n: archive(text, "&quot;") for n, text in core_texts.items()}
    )
    assert collect_values(status_df, "dataset_id", "data_failure") == [
        ("cut", "core.txt leaves a quote unclosed"),
        ("whole", None),
    ]
    names = collect_values(
        read_dataset_table(spark, out, "whole"), "core_row", "scientificName"
    )
    assert names == [(1, 'two\r\n\n"lines"\t'), (2, '5" nail')]


def test_streams_large_archive_from_disk_into_multiple_files(spark, out, monkeypatch):
    monkeypatch.setattr(geometry_tables, "TEXT_BYTES_PER_FILE", 1000)
    core = CORE_HEADER + "".join(f"k\tname\t1\t{i}\n" for i in range(100))
    contents = {
        "archives/a-v1.zip": archive(core, facts="id\nk\nk"),
        "feeds/f.xml": feed("a"),
    }
    write_files(f"{out}/landing", contents)
    files_df = read_folder(spark, f"{out}/landing").drop("content")
    harvest(files_df, out, skip=NON_DATA_OUTPUTS)
    output_df = read_dataset_table(spark, out, "a")
    assert (output_df.count(), len(output_df.inputFiles())) == (200, 3)
    expected_df = occurrences(
        convert_archives(read_feed_datasets(files_df), files_df)
    ).drop("joined_rows")
    assert_same_rows(
        geometry_tables.read_harvested_occurrences(spark, out), expected_df
    )


def test_skewed_extension_join_key_is_split_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    facts = "id\tweight\n" + "".join(f"hot\t{i}\n" for i in range(60_000))
    content = archive(CORE_HEADER + "hot\tx\t1\t2\n", facts=facts)
    files_df = make_files_df(
        spark, {"archives/a-v1.zip": content, "feeds/f.xml": feed("a")}
    )
    joined_df = geometry_tables.join_extension_lines(
        convert_archives(read_feed_datasets(files_df), files_df)
    )
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(joined_df.selectExpr("*", "spark_partition_id() task"))
    )
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 30_000


def test_new_dataset_version_overwrites_only_its_own_output(spark, out):
    def run_harvest(version, core_texts):
        zips = {
            f"archives/{n}-v{version}.zip": archive(CORE_HEADER + text)
            for n, text in core_texts.items()
        }
        files_df = make_files_df(
            spark, zips | {"feeds/f.xml": feed(*core_texts, version=version)}
        )
        return harvest(files_df, out, skip=NON_DATA_OUTPUTS)["status"]

    run_harvest(
        1, dict.fromkeys(["kept", "newer", "broken", "emptied"], "1\told\t1\t2\n")
    )
    status_df = run_harvest(
        2,
        {
            "newer": "1\tnew\t1\t2\n",
            "broken": "1\tnew\t1\t2\n2\tx\tnorth\t2\n",
            "emptied": "",
        },
    )
    assert collect_values(status_df, "dataset_id", "rows_written", "data_failure") == [
        ("broken", None, "unreadable coordinate or footprint in core row 2"),
        ("emptied", 0, None),
        ("newer", 1, None),
    ]
    output_rows = collect_values(
        read_dataset_table(spark, out, "*"), "dataset_id", "scientificName"
    )
    assert read_dataset_table(spark, out, "emptied").isEmpty()
    assert output_rows == [("broken", "old"), ("kept", "old"), ("newer", "new")]


def test_harvest_is_idempotent(spark, out):
    files_df = make_files_df(
        spark,
        {
            "feeds/f.xml": feed("a"),
            "feeds/cut.xml": "<rss>",
            "eml/a.xml": EML,
            "archives/a-v1.zip": archive(CORE_HEADER),
        },
    )
    datasets_df = make_df(
        spark, "catalog_datasets", [{"id": "other", "title": "Untouched"}]
    )
    resources_df = make_df(
        spark, "catalog_resources", [{"id": "IPT__a_dwca", "description": "Curated"}]
    )
    publisher = Publisher(map_server_url=None)
    for expected_actions in (["create", "create", "update"], ["skip"] * 3):
        target = CatalogTarget(datasets_df, resources_df, "77", date(2025, 6, 30))
        assert (
            harvest(files_df, out, target, publisher=publisher)["feed_problems"].count()
            == 2
        )
        catalog = open_release(spark, f"{out}/catalog")
        datasets_df = catalog["datasets"]
        resources_df = catalog["resources"]
        actions = (
            collect_values(catalog[plan], "action")
            for plan in ("dataset_plan", "resource_plan")
        )
        assert sum(actions, []) == expected_actions
    assert collect_values(datasets_df) == [
        ("IPT__a", "77", "a", "latest", "{}"),
        ("other", None, "Untouched", None, None),
    ]
    assert collect_values(
        resources_df, "title", "dataset_id", "description", "access_type", "role"
    ) == [
        ("a DWCA", None, "Curated", None, None),
        ("a Parquet", "IPT__a", None, "public", "data"),
    ]
    record = ElementTree.parse(Path(out, "ipt/datasets/a.xml"))
    assert record.findtext(".//{*}pointOfContact//{*}CI_RoleCode") == "owner"
    assert [node.text for node in record.iterfind(".//{*}protocol/*")] == [
        "FILE:GEO",
        "WWW:LINK",
    ]
    (step,) = collect_rows(open_release(spark, f"{out}/archive_collections")["plan"])
    (provider,) = json.loads(step["document"])["providers"]
    assert (step["action"], provider["id_field"], provider["editable"]) == (
        "post",
        "fid",
        False,
    )


def test_harvest_applies_and_validates_options(spark, out):
    files_df = make_files_df(
        spark, {"feeds/f.xml": feed("river_c", "lake", "river_a", "river_b")}
    )
    release = harvest(
        files_df, out, skip=("data", *NON_DATA_OUTPUTS), search="river", limit=2
    )
    assert collect_values(release["status"], "dataset_id", "data_status") == [
        ("river_a", "skipped"),
        ("river_b", "skipped"),
    ]
    assert [path.name for path in Path(out).iterdir()] == ["harvest"]
    for invalid_kwargs in (
        {"output": " ", "skip": NON_DATA_OUTPUTS},
        {"output": out},
        {"output": out, "skip": ["x"]},
    ):
        with pytest.raises(ValueError):
            harvest(files_df, **invalid_kwargs)
