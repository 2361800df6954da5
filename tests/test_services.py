"""Tests for service metadata tables and dashboards. The malformed files are synthetic."""

from pathlib import Path

import pytest
import yaml

from fieldlake.jobs.services import queries
from fieldlake.jobs.services.dashboards import publish_dashboards, read_base_config
from fieldlake.jobs.services.tables import export_service_tables
from tests.plain import services as plain
from tests.support import make_files_df, collect_values


def tree(spark, **yaml_by_project):
    files = {
        f"services/{project}/app/metadata.yml": text
        for project, text in yaml_by_project.items()
    }
    return make_files_df(spark, files)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.service_tables_export, plain.overview),
        (queries.service_resources_table, plain.resources),
        (queries.service_link_tables, plain.links),
        (queries.service_dependency_closure, plain.dependencies),
        (queries.service_dashboards_publish, plain.dashboards),
    ],
)
def test_query_matches_python_reference(tables, query, expected):
    tables.check(query, expected(tables))


def test_coerces_unexpected_types_to_strings_and_rejects_invalid_files(spark, out):
    mixed_type_yaml = """
        title: 2.0
        keywords: [a, null, 3, 'say "b"']
        technologies: not a list
        owner: unlisted key
        resources: [{title: 'null', external: 'Y', dms_featured: 2, dms_featured_order: 3}, text]
    """
    release = export_service_tables(
        tree(spark, odd=mixed_type_yaml, cut="a: [", empty="", listed="- a"), out
    )
    assert collect_values(
        release["service"], "id", "title", "keywords", "technologies"
    ) == [("odd__app", "2.0", '{"a","3","say "b""}', "{}")]
    columns = ("id", "title", "external", "featured", "featured_order")
    assert collect_values(release["resource"], *columns) == [
        ("odd__app_1", None, True, False, "3"),
        ("odd__app_2", None, False, False, None),
    ]
    assert "unlisted key" in release["raw"].first().record
    reasons = collect_values(release["rejected_files"], "rejection")
    assert reasons == ["not YAML", "not a mapping", "not a mapping"]


def test_dashboard_yaml_extends_base_config(spark, out):
    title = 'Tricky: "#1"\n\x7f\x85å'
    link = {"uri": "https://a.example", "access": "public"}
    resources = [
        link | {"group": "no", "type": "other", "description": None},
        link | {"external": "false"},
        link | {"access": "internal"},
        link | {"type": None},
        link | {"title": "007", "external": 0},
    ]
    base_config = {"columns": 3, "links": [{"name": "Help"}], "services": ["replaced"]}
    files_df = tree(
        spark, myGIS=yaml.safe_dump({"title": title, "resources": resources})
    )
    release = publish_dashboards(files_df, base_config, out)
    curated_dashboard, full_dashboard = (
        yaml.safe_load(Path(out, f"{name}.yml").read_text())
        for name in ("curated", "all")
    )
    item = {"name": title, "subtitle": None, "url": link["uri"], "tag": "public"}
    item |= {"tagstyle": "is-success", "icon": "", "target": "_blank"}
    assert curated_dashboard == {
        "columns": 3,
        "links": [{"name": "Help"}, {"name": "All services", "url": "#all"}],
        "services": [{"name": "no", "items": [item]}],
    }
    (group,) = full_dashboard["services"]
    assert (group["name"], [item["name"] for item in group["items"]]) == (
        "Mygis",
        [title, "007"],
    )
    assert full_dashboard["links"][-1] == {"name": "Curated services", "url": "/"}
    reasons = collect_values(release["rejected_resources"], "rejection")
    assert reasons == ["unknown access", "unknown type"]
    publish_dashboards(tree(spark), {}, out)
    assert yaml.safe_load(Path(out, "all.yml").read_text())["services"] == []


@pytest.mark.parametrize("text", [None, "", "title: [cut", "- a list", "links: 7"])
def test_invalid_base_config_is_logged_and_ignored(spark, caplog, text):
    assert (
        read_base_config(make_files_df(spark, {"dashboard/base-config.yml": text}))
        == {}
    )
    assert "no base settings" in caplog.text
