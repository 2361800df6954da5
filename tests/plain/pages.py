"""Reference implementations for flattening and profiling schemaless records from raw API pages."""

import json
import re
from collections import defaultdict

from tests.support import loads_or_none


def latest_valid_pages(pages, endpoint):
    latest_by_url = {}
    for page in sorted(pages, key=lambda page: page["page_id"]):
        body = loads_or_none(page["body"])
        if (
            page["endpoint"] == endpoint
            and page["http_status"] == 200
            and body is not None
        ):
            latest_by_url[page["url"]] = page["page_id"], body
    return sorted(latest_by_url.values(), key=lambda page: page[0])


def to_snake_case(name):
    return re.sub("([a-z0-9])([A-Z])", r"\1_\2", name).lower()


def list_cells(pages):
    key_fields = {
        "persons": "id",
        "projects": "id",
        "categories": None,
        "funding_sources": "identifier",
    }
    for endpoint, key_field in key_fields.items():
        records = {
            (hit or {}).get(key_field) if key_field else f"{page_id}:{position}": hit
            or {}
            for page_id, body in latest_valid_pages(pages, endpoint)
            for position, hit in enumerate(body.get("hits") or [])
        }
        records.pop(None, None)
        for key, record in records.items():
            for table, index, column, value in _record_cells(endpoint, record):
                compact_json = json.dumps(
                    value, sort_keys=True, separators=",:", ensure_ascii=False
                )
                if value is not None:
                    yield {
                        "table_name": table,
                        "record_key": key,
                        "list_idx": index,
                        "column_name": to_snake_case(column),
                        "cell": value if isinstance(value, str) else compact_json,
                    }


def _record_cells(table, record):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from (
                (table, -1, f"{name}__{key}", item) for key, item in value.items()
            )
        elif isinstance(value, list):
            for index, element in enumerate(value):
                fields = element if isinstance(element, dict) else {"value": element}
                yield from (
                    (f"{table}__{to_snake_case(name)}", index, *cell)
                    for cell in fields.items()
                )
        else:
            yield table, -1, name, value


def _flatten_record(record, prefix=""):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from _flatten_record(value, f"{prefix}{to_snake_case(name)}__")
        elif value is not None:
            yield prefix + to_snake_case(name), value


def snapshot_profile(pages):
    for table in ("budget", "projects", "resources", "units", "employees"):
        records = [
            record
            for _, body in latest_valid_pages(pages, f"erp_{table}")
            for record in body
        ]
        values_by_column = defaultdict(list)
        for record in records:
            for name, value in _flatten_record(record or {}):
                values_by_column[name].append(value)
        for name, values in values_by_column.items():
            types = set(map(type, values))
            type_rules = (
                ({bool}, "boolean"),
                ({int}, "bigint"),
                ({int, float}, "double"),
            )
            data_type = next(
                (sql_type for allowed, sql_type in type_rules if types <= allowed),
                "string",
            )
            yield {
                "table_name": table,
                "column_name": name,
                "data_type": data_type,
                "table_rows": len(records),
                "filled": len(values),
                "distinct_values": len(set(values)),
                "total": (
                    float(sum(values)) if data_type in ("bigint", "double") else None
                ),
            }
