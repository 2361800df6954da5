"""Plain-Python reference implementations of the service metadata queries."""

from collections import defaultdict

import yaml

STYLES = {"permit": "is-danger", "private": "is-info", "public": "is-success"}
SOLID_ICONS = {
    "web": "globe",
    "data": "database",
    "docs": "book",
    "mobileApp": "mobile",
    "template": "copy",
    "scripts": "wrench",
}
ICONS = {"code": "fab fa-github", "other": ""} | {
    k: f"fas fa-{v}" for k, v in SOLID_ICONS.items()
}


def text(value):
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def get_list(service, key):
    return service[key] if isinstance(service.get(key), list) else []


def get_mappings(service, key):
    return [item or {} for item in get_list(service, key)]


def read(tables):
    for path, file in tables.files("services/*/*/metadata.yml").items():
        try:
            service = yaml.safe_load(file["body"] or "")
        except yaml.YAMLError:
            continue
        if isinstance(service, dict):
            yield path, "__".join(path.split("/")[1:3]), service


def overview(tables):
    def to_array_literal(items):
        return (
            "{"
            + ",".join(f'"{text(item)}"' for item in items if item is not None)
            + "}"
        )

    for path, service_id, service in read(tables):
        keywords = service.get("keywords")
        yield {
            "path": path,
            "id": service_id,
            "title": text(service.get("title")),
            "description": text(service.get("description")),
            "keywords": (
                to_array_literal(keywords) if isinstance(keywords, list) else None
            ),
            "technologies": to_array_literal(get_list(service, "technologies")),
            "related": len(get_list(service, "related_projects")),
            **{
                key: len(get_list(service, key))
                for key in ("projects", "contributors", "resources")
            },
        }


def resources(tables):
    keys = "title type uri description access internal_ref dms_featured_order dms_featured_icon"
    for path, service_id, service in read(tables):
        for position, resource in enumerate(get_mappings(service, "resources"), 1):
            row = {"path": path, "position": position, "service_id": service_id}
            for key in keys.split():
                value = text(resource.get(key))
                row[key.removeprefix("dms_")] = None if value == "null" else value
            for key in ("external", "dms_featured"):
                flag = str(resource.get(key)).lower()
                row[key.removeprefix("dms_")] = flag in ("true", "t", "yes", "y", "1")
            yield row | {"id": f"{service_id}_{position}"}


def links(tables):
    link_types = {
        "projects": "project",
        "contributors": "contributor",
        "related_projects": "related",
    }
    for path, service_id, service in read(tables):
        for key, link_type in link_types.items():
            for position, item in enumerate(get_list(service, key), 1):
                target = (item or {}) if link_type == "contributor" else {"email": item}
                yield {
                    "path": path,
                    "link": link_type,
                    "position": position,
                    "service_id": service_id,
                    "target": text(target.get("email")),
                    "role": text(target.get("role")),
                }


def dependencies(tables):
    graph = {
        name: get_list(service, "related_projects") for _, name, service in read(tables)
    }
    for start in graph:
        visited, frontier, hops = {start, None}, {start}, 0
        while frontier:
            frontier = {
                text(item) for name in frontier for item in graph.get(name, [])
            } - visited
            visited |= frontier
            hops += 1
            for name in frontier:
                yield {
                    "service_id": start,
                    "depends_on": name,
                    "hops": hops,
                    "known": name in graph,
                }


def dashboards(tables):
    groups_by_dashboard = {"all": defaultdict(list), "curated": defaultdict(list)}
    for path, _, service in read(tables):
        for item in get_mappings(service, "resources"):
            is_internal_url = str(item.get("uri")).startswith("http") and not item.get(
                "external"
            )
            if (
                is_internal_url
                and item.get("access") in STYLES
                and item.get("type", "web") in ICONS
            ):
                entry = {
                    "name": text(item.get("title", service.get("title", ""))),
                    "subtitle": text(item.get("description", "")),
                    "url": item["uri"],
                    "tag": item["access"],
                    "tagstyle": STYLES[item["access"]],
                    "icon": ICONS[item.get("type", "web")],
                }
                groups_by_dashboard["all"][path.split("/")[1]].append(entry)
                if item.get("group"):
                    groups_by_dashboard["curated"][item["group"]].append(entry)
    for dashboard, groups in groups_by_dashboard.items():
        for group_position, (group, entries) in enumerate(groups.items(), 1):
            for item_position, entry in enumerate(entries, 1):
                yield entry | {
                    "dashboard": dashboard,
                    "group_position": group_position,
                    "item_position": item_position,
                    "group_name": group.capitalize() if dashboard == "all" else group,
                }
