"""Tests for ERP snapshots and portrait syncing. All employee data is synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

from fieldlake.jobs.staff import queries, sql
from fieldlake.jobs.staff.business_system import TABLES, sync_snapshots
from fieldlake.jobs.staff.portraits import sync_portraits
from tests.plain import pages as plain
from tests.support import (
    at,
    make_files_df,
    make_df,
    page,
    make_pages_df,
    collect_values,
)


def test_snapshot_profile(tables):
    tables.check(
        queries.erp_snapshot_sync, plain.snapshot_profile(tables.rows("api_pages"))
    )


def test_schema_is_inferred_from_all_records(spark, out):
    records = [
        {"unitId": 1, "hours": 2, "code": 1, "isOpen": True},
        {
            "unitId": 2,
            "hours": 2.0,
            "code": "A",
            "head": {"homeOffice": {"zip": 7}},
            "tags": [1],
        },
    ]
    release = sync_snapshots(make_pages_df(spark, page("erp_units", records)), out)
    assert dict(release["units"].dtypes) == {
        "code": "string",
        "head__home_office__zip": "bigint",
        "hours": "double",
        "is_open": "boolean",
        "tags": "string",
        "unit_id": "bigint",
    }
    assert [release[table].count() for table in TABLES] == [0, 0, 0, 2, 0]


def test_export_exceeding_variant_size_limit_loads_all_records(spark, out):
    record = F.concat(F.lit('{"note":"'), F.repeat(F.lit("x"), 100_000), F.lit('"},'))
    body = F.concat(
        F.lit("["), F.repeat(record, F.col("page_offset")), F.lit('{"amount":1.50}]')
    )
    pages_df = make_pages_df(
        spark, page("erp_budget", None, page_offset=1400)
    ).withColumn("body", body)
    budget_df = sync_snapshots(pages_df, out)["budget"]
    assert budget_df.selectExpr("count(note)", "sum(amount)").first() == (1400, 1.5)


def test_very_wide_record_does_not_fail_any_table(spark, out):
    wide_record = {f"k{number}": number for number in range(10_001)}
    pages_df = make_pages_df(
        spark, page("erp_units", [wide_record]), page("erp_budget", [{"amount": 1}])
    )
    release = sync_snapshots(pages_df, out)
    assert collect_values(release["units"], "k10000") == [10_000]
    assert collect_values(release["budget"]) == [(1,)]


def test_budget_overview(tables):
    tables.check(queries.project_budget_overview, sql.BUDGET_OVERVIEW_SQL)


def test_budgets_are_scoped_by_tenant_and_ignore_non_numeric_values(spark, out):
    leader = {"leader": {"employeeId": 5}}
    exports = {
        "projects": [
            {"projectId": 1, "projectName": "old"},
            {"ProjectID": "1", **leader},
        ],
        "employees": [{"employeeId": "5", "unitId": "u"}],
        "units": [{"unitId": "u", "unitName": "Rivers"}, {"unitName": "nameless"}],
        "budget": [
            {"projectId": 1, "amount": amount} for amount in (5, 5, -1.5, "9", None)
        ],
        "resources": [
            {"projectId": 2, "employeeId": emp_id, "hours": "x"}
            for emp_id in (7, 7, 8, None)
        ],
    }
    pages = [page(f"erp_{table}", records) for table, records in exports.items()]
    pages.append(page("erp_projects", [{"projectId": 1, **leader}], tenant="u"))
    make_pages_df(spark, *pages).write.parquet(f"{out}/api_pages.parquet")
    assert collect_values(queries.project_budget_overview(spark, out)) == [
        ("t", "1", None, "5", "Rivers", 8.5, None, 0),
        ("t", "2", None, None, None, None, None, 2),
        ("u", "1", None, "5", None, None, None, 0),
    ]


def test_portrait_sync_is_idempotent(spark, out):
    employees = [
        (1, 10, "Ada", "Old", None),
        (2, 10, "Ada", "Lund", None),
        (3, 11, "Bo", "Vik", None),
        (4, 12, "Bo", "Vik", None),
        (5, 13, "Cy", "Moe", None),
        (6, 14, "Di", "Aas", None),
        (7, 15, "Ed", "Lie", None),
        (8, 9, None, "Lund", None),
    ]
    photos = [
        ("older", "Ada Lund", "2020-01-01T00:00:00Z"),
        ("first", "Ada Lund", "2021-01-01T00:00:00Z"),
        ("tied", "Ada Lund", "2021-01-01T00:00:00Z"),
        ("undated", "Ada Lund", "soon"),
        ("bo", "Bo Vik", "2022-01-01T02:00:00+02:00"),
        ("lost", "Cy Moe", "2023-01-01T00:00:00Z"),
        ("di", "Di Aas", "2023-01-01T00:00:00Z"),
        ("ed", "Ed Lie", "2023-01-01T00:00:00Z"),
    ]
    assets = [dict(zip(["id", "headline", "dateArchived"], photo)) for photo in photos]
    stored_files = {
        f"media/{name}.jpg": name.encode()
        for name in ("first", "tied", "bo", "di", "ed")
    }
    stored_files |= {"portraits/12.jpg": b"", "portraits/14.jpg": b""}
    inputs = (
        make_df(spark, "employees", employees),
        make_pages_df(spark, page("assets", {"data": assets})),
        make_files_df(spark, stored_files, modified_at=at("2022-01-01")),
    )
    Path(out, "portraits/15.jpg").mkdir(parents=True)
    result = sync_portraits(*inputs, out)
    assert (result.employees, result.matched, result.missing) == (7, 5, 2)
    assert [
        row.employee_id for row in result.reports["without_portrait"].collect()
    ] == [9, 11]
    assert collect_values(result.reports["actions"].dropna(), "asset_id", "action") == [
        ("bo", "up_to_date"),
        ("di", "replace"),
        ("ed", "create"),
        ("first", "create"),
        ("lost", "download_failed"),
    ]
    assert collect_values(result.reports["failed_copies"], "employee_id") == [15]
    assert Path(out, "portraits/10.jpg").read_bytes() == b"first"
    rerun_actions_df = sync_portraits(*inputs, out).reports["actions"]
    assert collect_values(
        rerun_actions_df.where("action IN ('create', 'replace')"), "employee_id"
    ) == [15]
