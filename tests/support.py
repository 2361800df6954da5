"""Test helpers for building small inputs and comparing results regardless of row order."""

import json
import math
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path, PurePosixPath

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.sources.tables import SCHEMAS


def at(timestamp):
    """Parse an ISO 8601 timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


NOON = at("2025-06-01 12:00")


def collect_rows(df):
    """Collect the rows of a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist() if isinstance(df, DataFrame) else list(df)


def collect_values(df, *columns):
    """Return sorted values if one column is given, otherwise sorted row tuples."""
    rows = [
        tuple(row.values()) for row in collect_rows(df.select(*columns or df.columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _comparable(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
    if isinstance(value, list | tuple):
        return tuple(map(_comparable, value))
    return value


def _approx_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    columns = {frozenset(row) for row in actual + expected}
    assert len(columns) <= 1, f"different columns: {columns}"
    actual_counts, expected_counts = (
        Counter(tuple(_comparable(row[name]) for name in sorted(row)) for row in rows)
        for rows in (actual, expected)
    )

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    extra, missing = (
        sorted(rows.elements(), key=sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for left, right in zip(extra, missing):
        assert all(
            map(_approx_equal, left, right)
        ), f"{sorted(*columns)}: got {left}, expected {right}"


class TableSet:
    """A directory of input tables, accessible from Spark, DuckDB and plain Python."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )
        self.sql = cache(self._sql)

    def _sql(self, query):
        return self._database.sql(query).to_arrow_table().to_pylist()

    def rows(self, table_name):
        return self.sql(f"FROM {table_name}")

    def files(self, pattern):
        """Return the stored files matching a glob pattern, keyed and sorted by path."""
        sorted_files = sorted(self.rows("stored_files"), key=lambda file: file["path"])
        abs_glob = f"/{pattern}"
        return {
            f["path"]: f
            for f in sorted_files
            if PurePosixPath("/", f["path"]).match(abs_glob)
        }

    def run(self, query):
        return collect_rows(query(self.spark, self.folder))

    def check(self, query, expected):
        """Assert that the query result matches ``expected``, given as rows or a SQL query."""
        assert_same_rows(
            self.run(query),
            self.sql(expected) if isinstance(expected, str) else expected,
        )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries; omitted keys become nulls."""
    return spark.createDataFrame(
        list(rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def make_files_df(spark, contents, modified_at=NOON):
    """Create a ``stored_files`` DataFrame from a mapping of paths to text or bytes."""
    rows = [
        {
            "path": path,
            "modified_at": modified_at,
            "content" if isinstance(data, bytes) else "body": data,
        }
        for path, data in contents.items()
    ]
    return make_df(spark, "stored_files", rows)


def write_files(folder, contents):
    """Write files under ``folder`` from a mapping of paths to text or bytes."""
    for path, data in contents.items():
        Path(folder, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, path).write_bytes(
            data if isinstance(data, bytes) else data.encode()
        )


def page(endpoint, body, **columns):
    """Build an ``api_pages`` row, JSON-encoding the body unless it is a string or ``None``."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "endpoint": endpoint,
        "tenant": "t",
        "http_status": 200,
        "body": text,
        **columns,
    }


def make_pages_df(spark, *pages):
    """Create an ``api_pages`` DataFrame, defaulting to sequential page IDs and unique URLs."""
    rows = [
        {"page_id": page_id, "url": f"url-{page_id}", "fetched_at": NOON, **columns}
        for page_id, columns in enumerate(pages)
    ]
    return make_df(spark, "api_pages", rows)


def make_failing_df(df):
    """Return a copy of the DataFrame that raises an error when evaluated."""
    first_col = df.columns[0]
    error = F.when(F.rand() < 2, F.raise_error("stopped on purpose")).otherwise(
        F.col(first_col)
    )
    return df.withColumn(first_col, error)


def loads_or_none(text):
    """Parse a JSON string, returning ``None`` if it is missing or invalid."""
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def final_plan(df):
    """Execute the DataFrame and return its physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_shuffle_metric(plan, metric):
    """Sum a metric over the Exchange nodes of an executed physical plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return sum_shuffle_metric(plan.executedPlan(), metric)
    if name.endswith("QueryStage"):
        return sum_shuffle_metric(plan.plan(), metric)
    node_value = plan.metrics().apply(metric).value() if name == "Exchange" else 0
    return node_value + sum(
        sum_shuffle_metric(children.apply(i), metric) for i in range(children.size())
    )
