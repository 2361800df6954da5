"""Reference implementation of archive harvesting that processes each dataset row by row."""

import csv
import io
import re
import struct
import zipfile
from datetime import date
from functools import cache
from itertools import product
from xml.etree import ElementTree

from tests.plain.catalog import BOUNDS

STORE_URL = "https://store.example/ipt/datasets"


def xml_or_none(text):
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def texts(parent, path):
    return ["".join(element.itertext()).strip() for element in parent.findall(path)]


def first_text(parent, path):
    return next(iter(texts(parent, path)), None)


def feed_entries(tables):
    for path, file in tables.files("feeds/*.xml").items():
        root = xml_or_none(file["body"])
        for position, item in enumerate(
            [] if root is None else root.findall("channel/item"), 1
        ):
            guid = first_text(item, "guid")
            link = first_text(item, "link")
            if guid and "=" in (link or ""):
                yield {
                    "feed_path": path,
                    "position": position,
                    "dataset_id": link.split("=")[1],
                    "version": (
                        guid.split("/")[1].replace("v", "") if "/" in guid else None
                    ),
                    "title": first_text(item, "title") or None,
                    "dwca_url": first_text(item, "{*}dwca") or None,
                }


def _read_member(archive, node, key_tag):
    filename = first_text(node, "{*}files/{*}location")
    quote_char = node.get("fieldsEnclosedBy")
    header, *rows = csv.reader(
        io.StringIO(archive.read(filename).decode(node.get("encoding"))),
        strict=True,
        delimiter=node.get("fieldsTerminatedBy").replace("\\t", "\t"),
        **({"quotechar": quote_char} if quote_char else {"quoting": csv.QUOTE_NONE}),
    )
    return {
        "member": filename,
        "encoding": node.get("encoding"),
        "separator": node.get("fieldsTerminatedBy"),
        "header": header,
        "key_column": header[int(node.find(key_tag).get("index"))],
        "rows": [{k: v for k, v in zip(header, row) if v} for row in rows if row],
    }


def members(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        meta = xml_or_none(archive.read("meta.xml"))
        extensions = [
            _read_member(archive, node, "{*}coreid")
            for node in meta.findall("{*}extension")
        ]
        return [_read_member(archive, meta.find("{*}core"), "{*}id"), *extensions]
    except (zipfile.BadZipFile, csv.Error, LookupError, ValueError, AttributeError):
        return None


def descriptors(tables):
    null_fields = dict.fromkeys(
        ["member", "encoding", "separator", "header", "key_column", "data_rows"]
    )
    for path, file in tables.files("archives/*.zip").items():
        archive_members = members(file["content"])
        if archive_members is None:
            yield null_fields | {"path": path, "member_no": -1, "readable": False}
        for member_no, member in enumerate(archive_members or []):
            row_count = len(member.pop("rows"))
            yield member | {
                "path": path,
                "member_no": member_no,
                "readable": True,
                "data_rows": row_count,
            }


def _parse_geometry(row):
    """Return a core row's points and WKB. Supports only the three WKT types in the test data."""
    point = [
        float(row[name])
        for name in ("decimalLongitude", "decimalLatitude")
        if name in row
    ]
    if "footprintWKT" not in row:
        return (
            ([point], struct.pack("<BIdd", 1, 1, *point))
            if len(point) == 2
            else (None, None)
        )
    type_codes = {
        r"POINT ?\((.*)\)": 1,
        r"LINESTRING ?\((.*)\)": 2,
        r"POLYGON ?\(\((.*)\)\)": 3,
    }
    for pattern, type_code in type_codes.items():
        if match := re.fullmatch(pattern, row["footprintWKT"]):
            points = [
                [float(x), float(y)] for x, y in map(str.split, match[1].split(","))
            ]
            counts = [1, len(points)][3 - type_code :]
            header = struct.pack(f"<BI{len(counts)}I", 1, type_code, *counts)
            return points, header + b"".join(
                struct.pack("<dd", *point) for point in points
            )
    raise ValueError("not WKT")


def _joined_rows(dataset_id, content):
    core, *extensions = members(content) or [{"header": []}]
    if not {"decimalLatitude", "decimalLongitude"} <= set(core["header"]):
        raise ValueError("no coordinates")
    extension_indexes = [{} for _ in extensions]
    for index, extension in zip(extension_indexes, extensions):
        for row_number, row in enumerate(extension["rows"], 1):
            index.setdefault(row.get(extension["key_column"], ""), []).append(
                row_number
            )
    for row_number, row in enumerate(core["rows"], 1):
        join_key, (points, wkb) = row.get(core["key_column"]), _parse_geometry(row)
        for combination in product(
            *(index.get(join_key, []) for index in extension_indexes)
        ):
            yield {
                "dataset_id": dataset_id,
                "core_row": row_number,
                "extension_rows": ",".join(map(str, combination)),
                "fid": join_key,
                "scientific_name": row.get("scientificName"),
                "geom_hex": wkb and wkb.hex().upper(),
                "srid": 4326,
                "points": points,
            }


@cache
def harvest(tables):
    """Return a (status row, joined rows, EML dataset element) tuple for each dataset."""
    archives = tables.files("archives/*.zip")
    eml_files = tables.files("eml/*.xml")
    results = []
    for dataset_id, entry in {
        entry["dataset_id"]: entry for entry in feed_entries(tables)
    }.items():
        path = f"archives/{dataset_id}-v{entry['version']}.zip"
        rows = None
        data_status = (
            "missing" if entry["dwca_url"] and entry["version"] else "no_archive"
        )
        if data_status == "missing" and path in archives:
            try:
                data_status, rows = "converted", list(
                    _joined_rows(dataset_id, archives[path]["content"])
                )
            except ValueError:
                data_status = "failed"
        eml_file = eml_files.get(f"eml/{dataset_id}.xml")
        root = eml_file and xml_or_none(eml_file["body"])
        status = {
            key: entry[key] for key in ("dataset_id", "title", "version", "dwca_url")
        } | {
            "data_status": data_status,
            "rows_written": None if rows is None else len(rows),
            "parquet_url": (
                None if rows is None else f"{STORE_URL}/{dataset_id}.parquet"
            ),
            "metadata_status": (
                "ok" if root is not None else "failed" if eml_file else "missing"
            ),
            "xml_url": None if root is None else f"{STORE_URL}/{dataset_id}.xml",
        }
        results.append(
            (status, rows or [], None if root is None else root.find("dataset"))
        )
    return results


def _infer_column_type(values):
    """Return the name and parser of the first matching type. Covers only types in the test data."""
    integer_pattern = "-?(0|[1-9][0-9]*)"
    types = {
        "boolean": ("(?i)true|false", str),
        "bigint": (integer_pattern, float),
        "double": (rf"{integer_pattern}(\.\d+)?([eE][+-]?\d+)?", float),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    }
    for data_type, (pattern, parse) in types.items():
        try:
            if values and all(
                re.fullmatch(pattern, v) and parse(v) is not None for v in values
            ):
                return data_type, parse
        except ValueError:
            pass
    return "string", str


def typed_columns(tables):
    archives = tables.files("archives/*.zip")
    for status, joined_rows, _ in harvest(tables):
        if status["data_status"] != "converted":
            continue
        content = archives["archives/{dataset_id}-v{version}.zip".format(**status)][
            "content"
        ]
        row_numbers = [
            "{core_row},{extension_rows}".format(**row).split(",")
            for row in joined_rows
        ]
        for member_no, member in enumerate(members(content)):
            matched_rows = [
                member["rows"][int(numbers[member_no]) - 1] for numbers in row_numbers
            ]
            for position, header in enumerate(member["header"]):
                data_type, parse = _infer_column_type(
                    [row[header] for row in member["rows"] if header in row]
                )
                values = [parse(row[header]) for row in matched_rows if header in row]
                yield {
                    "dataset_id": status["dataset_id"],
                    "member_no": member_no,
                    "position": position,
                    "header": header,
                    "data_type": data_type,
                    "filled": len(values),
                } | {
                    f"{stat}_{kind}": agg_fn(
                        (v for v in values if type(v) is py_type), default=None
                    )
                    for kind, py_type in {"number": float, "date": date}.items()
                    for stat, agg_fn in {"min": min, "max": max}.items()
                }


def occurrences(tables):
    rows = (row for _, joined_rows, _ in harvest(tables) for row in joined_rows)
    return list({(row["dataset_id"], row["core_row"]): row for row in rows}.values())


def records(tables):
    def get_party_names(dataset, role):
        return [
            " ".join(texts(party, "*/givenName")[:1] + texts(party, "*/surName")[:1])
            for party in dataset.findall(role)
        ]

    for status, _, dataset in harvest(tables):
        if dataset is not None:
            dataset_id = status["dataset_id"]
            contacts = get_party_names(dataset, "contact")
            yield {
                "identifier": f"ipt__{dataset_id}",
                "title": first_text(dataset, "title"),
                "creators": get_party_names(dataset, "creator"),
                "contact_name": contacts[0] if contacts else None,
                "contact_organization": "Example Institute" if contacts else None,
                "contact_email": "post@institute.example" if contacts else None,
                "geoparquet_url": f"{STORE_URL}/{dataset_id}.parquet",
                "archive_url": f"https://archives.example/archive.do?r={dataset_id}",
                "features_url": f"https://geo.example/collections/ipt__{dataset_id}/items?f=json",
            }


def collections(tables):
    for status, _, dataset in harvest(tables):
        try:
            bbox = dataset.find("coverage/geographicCoverage").find(
                "boundingCoordinates"
            )
            sides = ("west", "south", "east", "north")
            bounds = [
                float(first_text(bbox, f"{side}BoundingCoordinate")) for side in sides
            ]
        except (AttributeError, TypeError, ValueError):
            continue
        dataset_id = status["dataset_id"]
        paragraphs = texts(dataset, "abstract/para")
        yield dict(zip(BOUNDS, bounds)) | {
            "id": f"ipt__{dataset_id}",
            "layer": dataset_id,
            "title": status["title"],
            "description": "\n".join(paragraphs) if paragraphs else None,
            "keywords": sorted(set(texts(dataset, "keywordSet/keyword")) - {""}),
            "source": f"/vsicurl/{STORE_URL}/{dataset_id}.parquet",
        }


def normalize_name(name):
    return " ".join((name or "").lower().split())


def taxon_matches(tables):
    backbone = {}
    for taxon in sorted(
        tables.rows("taxa"),
        key=lambda t: (t["taxonomic_status"] != "accepted", t["taxon_id"]),
    ):
        backbone.setdefault(normalize_name(taxon["canonical_name"]), taxon)
    backbone.pop("", None)
    for row in occurrences(tables):
        name = normalize_name(row["scientific_name"])
        taxon = backbone.get(name) or backbone.get(" ".join(name.split()[:2])) or {}
        yield row | {
            "match_type": (
                "exact" if name in backbone else "two_words" if taxon else "none"
            ),
            "taxon_id": taxon.get("taxon_id"),
            "taxon_rank": taxon.get("taxon_rank"),
            "accepted_id": taxon.get("accepted_id") or taxon.get("taxon_id"),
        }


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
