"""Schema inference and path statistics over all rows of a column of free-form JSON objects."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import (
    is_object,
    json_nodes,
    json_type,
    parse_json,
    record,
)
from fieldlake.functions.text import concat

_MERGED_TYPE = """CASE WHEN size(types) = 0 THEN 'null'
                       WHEN size(types) = 1 THEN types[0]
                       WHEN sort_array(types) = array('bigint', 'double') THEN 'double'
                       ELSE 'mixed' END"""
_SCALAR_TYPES = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType()}


def _describe_node(node: Column) -> Column:
    segments = F.transform(node["steps"], lambda step: concat(".", step))
    path = concat("$", F.array_join(segments, "", null_replacement="[]"))
    return record(json_path=path, steps=node["steps"], type=json_type(node["value"]))


def count_paths(documents: DataFrame, column: str) -> DataFrame:
    """Count JSON values by ``json_path``, its segments (``steps``) and ``type``.

    An extra row per path, with null steps and type, counts the documents that contain it. Paths are
    deduplicated within each document, so the shuffle is no larger than the schema.
    """
    parsed = compute_once(
        documents, _root=parse_json(F.col(column), exact_numbers=True)
    )
    nodes = F.transform(json_nodes(F.col("_root"), enter_lists=True), _describe_node)
    distinct_paths = F.transform(
        F.array_distinct("_nodes.json_path"),
        lambda path: record(json_path=path, steps=F.lit(None), type=F.lit(None)),
    )
    with_nodes = compute_once(parsed.where(is_object("_root")), _nodes=nodes)
    exploded = with_nodes.select(F.inline(F.concat("_nodes", distinct_paths)))
    return exploded.groupBy("json_path", "steps", "type").count()


def _with_merged_type(counts: DataFrame, key: str, *extra_aggregates: str) -> DataFrame:
    aggregates = ["collect_set(nullif(type, 'null')) AS types", *extra_aggregates]
    merged = counts.groupBy(key).agg(*map(F.expr, aggregates))
    return merged.withColumn("types", F.expr(_MERGED_TYPE)).withColumnRenamed(
        "types", "data_type"
    )


def statistics_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the result of :func:`path_statistics` from the output of :func:`count_paths`."""
    return _with_merged_type(
        counts,
        "json_path",
        "sum(if(type IS NULL, 0, count)) AS occurrences",
        "sum(if(type = 'null', count, 0)) AS null_values",
        "sum(if(type IS NULL, count, 0)) AS documents",
    )


def schema_from_counts(counts: DataFrame) -> StructType:
    """Compute the result of :func:`infer_merged_schema` from the output of :func:`count_paths`."""
    paths = _with_merged_type(counts.where("type IS NOT NULL"), "steps").collect()
    children = defaultdict(dict)
    for steps, data_type in paths:
        children[tuple(steps[:-1])][steps[-1]] = data_type

    def to_spark_type(steps: tuple, data_type: str) -> DataType:
        child_types = children[steps]
        if data_type not in ("array", "object"):
            return _SCALAR_TYPES.get(data_type, StringType())
        if data_type == "array":
            return ArrayType(
                to_spark_type((*steps, None), child_types.get(None, "null"))
            )
        field_types = {
            name: to_spark_type((*steps, name), child_types[name])
            for name in sorted(child_types)
        }
        return StructType([StructField(*field) for field in field_types.items()])

    return to_spark_type((), "object")


def path_statistics(documents: DataFrame, column: str) -> DataFrame:
    """Return one row per path, such as ``$.subjects[].lang``, with its type and occurrence counts."""
    return statistics_from_counts(count_paths(documents, column))


def infer_merged_schema(documents: DataFrame, column: str) -> StructType:
    """Infer a ``from_json`` schema covering every key in the column; mixed types become strings."""
    return schema_from_counts(count_paths(documents, column))
