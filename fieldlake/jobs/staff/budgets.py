"""Aggregate budget, hours and headcount per project from the five business system exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.keyed import keep_last, skew_join
from fieldlake.operators.shredding import get_cell_by_name
from fieldlake.sources.pages import LANDING_ORDER

_PROJECT_KEY = ["tenant", "project_id"]


def _text(name: str) -> Column:
    return get_cell_by_name(name)["text"].alias(name)


def _parse_numeric_cell(name: str) -> Column:
    cell = get_cell_by_name(name)
    return F.when(
        cell["type"].isin("bigint", "double"), cell["text"].cast("double")
    ).alias(name)


def build_budget_overview(export_rows: DataFrame) -> DataFrame:
    """Return one row per tenant and project referenced in the output of ``parse_export_rows``.

    Projects, employees and units are deduplicated to the latest row per key, while all budget and
    resource rows are aggregated. Amounts and hours that are not JSON numbers are ignored.
    """

    def select_rows(table: str, key: str, *columns: Column) -> DataFrame:
        rows = export_rows.where(F.col("table_name") == table)
        return rows.select("tenant", _text(key), *columns, *LANDING_ORDER).dropna(
            subset=key
        )

    def select_latest_rows(table: str, key: str, *columns: Column) -> DataFrame:
        rows = select_rows(table, key, *columns)
        return keep_last(rows, ["tenant", key], LANDING_ORDER).drop(*LANDING_ORDER)

    leader_id = _text("leader__employee_id").alias("employee_id")
    projects = select_latest_rows(
        "projects", "project_id", _text("project_name"), leader_id
    )
    employees = select_latest_rows("employees", "employee_id", _text("unit_id"))
    units = select_latest_rows("units", "unit_id", _text("unit_name"))
    projects_with_leader = skew_join(
        projects, employees, ["tenant", "employee_id"], "left"
    )
    projects_with_unit = skew_join(
        projects_with_leader, units, ["tenant", "unit_id"], "left"
    )

    entries = select_rows(
        "budget", "project_id", _parse_numeric_cell("amount")
    ).unionByName(
        select_rows(
            "resources",
            "project_id",
            _parse_numeric_cell("hours"),
            _text("employee_id"),
        ),
        allowMissingColumns=True,
    )
    totals = entries.groupBy(*_PROJECT_KEY).agg(
        F.sum("amount").alias("budget"),
        F.sum("hours").alias("hours"),
        F.count_distinct("employee_id").alias("staff"),
    )
    return projects_with_unit.join(totals, _PROJECT_KEY, "full").select(
        *_PROJECT_KEY,
        "project_name",
        F.col("employee_id").alias("leader_id"),
        "unit_name",
        "budget",
        "hours",
        F.zeroifnull("staff").alias("staff"),
    )
