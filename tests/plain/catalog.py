"""Reference implementations of catalog extents, collections and metadata schema profiling."""

import struct
from collections import defaultdict

from tests.support import loads_or_none

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
DEFAULT_BOX = (4.99207807783, 58.0788841824, 31.29341841, 80.6571442736)
GEOMETRY_TYPES = "Point LineString Polygon MultiPoint MultiLineString MultiPolygon GeometryCollection".split()


def join(*parts):
    return None if None in parts else "".join(parts)


def bounding_box(points):
    xs, ys = zip(*points)
    return dict(zip(BOUNDS, (min(xs), min(ys), max(xs), max(ys))))


def _parse_wkb(data, offset):
    byte_order = "<" if data[offset] else ">"
    (type_code,) = struct.unpack_from(byte_order + "I", data, offset + 1)
    offset += 9 if type_code & 0x20000000 else 5
    geometry_type, points = type_code & 0xFF, []

    def read_values(fmt):
        nonlocal offset
        values = struct.unpack_from(byte_order + fmt, data, offset)
        offset += struct.calcsize(byte_order + fmt)
        return values

    for _ in range(1 if geometry_type == 1 else read_values("I")[0]):
        if geometry_type < 3:
            points.append(read_values("dd"))
        elif geometry_type == 3:
            points += [read_values("dd") for _ in range(read_values("I")[0])]
        else:
            _, child_points, offset = _parse_wkb(data, offset)
            points += child_points
    return GEOMETRY_TYPES[geometry_type - 1], points, offset


def decode(extent):
    try:
        geometry_type, points, _ = _parse_wkb(bytes.fromhex(extent), 0)
        return geometry_type, bounding_box(points)
    except (TypeError, ValueError, IndexError, struct.error):
        return None, None


def extents(resources):
    for resource in resources:
        if resource["kind"] in ("raster", "tabular"):
            geometry_type, bbox = decode(resource["extent"])
            error_status = "missing" if resource["extent"] is None else "invalid"
            yield {
                "resource_id": resource["id"],
                "extent_status": "ok" if bbox else error_status,
                "geometry_type": geometry_type,
                **(bbox or dict(zip(BOUNDS, DEFAULT_BOX))),
            }


def resources_with_metadata(tables, *kinds):
    datasets_by_id = {row["id"]: row for row in tables.rows("catalog_datasets")}
    for resource in tables.rows("catalog_resources"):
        dataset = datasets_by_id.get(resource["dataset_id"], {})
        metadata = loads_or_none(dataset.get("metadata"))
        if resource["kind"] in kinds and isinstance(metadata, dict) and metadata:
            yield resource, dataset | {"about": metadata}


def _format_name(resource):
    return (loads_or_none(resource["metadata"]) or {}).get("driverShortName")


def raster_collections(tables):
    live_collections = tables.files("live/collections/*.json")
    for resource, dataset in resources_with_metadata(tables, "raster"):
        _, bbox = decode(resource["extent"])
        if bbox and resource["metadata"] is not None:
            yield bbox | {
                "id": resource["id"],
                "title": join(dataset["title"], " - ", resource["title"]),
                "data": join("/vsicurl/", resource["uri"]),
                "format_name": _format_name(resource),
                "mimetype": None if _format_name(resource) is None else "image/tiff",
                "description": "",
                "keywords": [],
                "exists_live": f"live/collections/{resource['id']}.json"
                in live_collections,
            }


def vector_collections(tables):
    for resource, dataset in resources_with_metadata(tables, "tabular"):
        for position, layer in enumerate(resource["datatables"] or []):
            _, bbox = decode(layer and layer["extent"])
            if bbox and layer["metadata"] is not None:
                first_field = ((loads_or_none(layer["fields"]) or [{}])[0] or {}).get(
                    "name"
                )
                yield bbox | {
                    "resource_id": resource["id"],
                    "position": position,
                    "id": join(resource["id"], "__", layer["name"]),
                    "layer": layer["name"],
                    "title": join(dataset["title"], " - ", resource["title"]),
                    "source": join("/vsicurl/", resource["uri"]),
                    "source_type": _format_name(resource),
                    "id_field": "fid" if first_field is None else first_field,
                }


def _walk_json(value, path):
    if isinstance(value, dict | list):
        children = (
            value.items()
            if isinstance(value, dict)
            else ((None, item) for item in value)
        )
        for key, item in children:
            child_path = f"{path}[]" if key is None else f"{path}.{key}"
            yield child_path, item
            yield from _walk_json(item, child_path)


def path_statistics(datasets):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "bigint",
    }
    occurrences_by_path = defaultdict(list)
    for dataset in datasets:
        if isinstance(metadata := loads_or_none(dataset["metadata"]), dict):
            for path, value in _walk_json(metadata, "$"):
                occurrences_by_path[path].append((dataset["id"], value))
    for path, occurrences in occurrences_by_path.items():
        types = {
            type_names.get(type(value), "double")
            for _, value in occurrences
            if value is not None
        }
        types = {"double"} if types == {"bigint", "double"} else types or {"null"}
        yield {
            "json_path": path,
            "data_type": types.pop() if len(types) == 1 else "mixed",
            "occurrences": len(occurrences),
            "null_values": sum(value is None for _, value in occurrences),
            "datasets": len({dataset_id for dataset_id, _ in occurrences}),
        }
