"""Functions defined as SQL expressions, shared by DataFrame code and ad-hoc queries."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TAG_PATTERN = r"^[0-9A-Fa-f]{1,15}\.[0-9A-Fa-f]{1,15}\z"


def _decimal_tag(tag: str) -> str:
    # Validate in the innermost expression: Spark only eliminates subexpressions outside a CASE.
    valid_tag = f"CASE WHEN {tag} RLIKE r'{TAG_PATTERN}' THEN {tag} END"
    manufacturer, serial = (
        f"conv(substring_index({valid_tag}, '.', {side}), 16, 10)" for side in (1, -1)
    )
    return (
        f"{manufacturer} || '.' || lpad({serial}, greatest(12, length({serial})), '0')"
    )


def _media_type(raster_format: str) -> str:
    return f"CASE WHEN {raster_format} IS NOT NULL THEN 'image/tiff' END"


def decimal_tag(column: str) -> Column:
    """The decimal form of a hexadecimal fish tag: ``3A7.0051000001`` is ``935.001358954497``.

    It is null unless the tag is two runs of 1 to 15 hexadecimal digits around one dot. The serial
    number is padded to twelve digits and never cut.
    """
    return F.expr(_decimal_tag(column))


def media_type(column: str) -> Column:
    """Return the map server's media type for a raster format. All formats are served as TIFF."""
    return F.expr(_media_type(column))


def register_functions(spark: SparkSession) -> None:
    """Register ``decimal_tag`` and ``media_type`` as temporary SQL functions in the session."""
    for name, build_body in {
        "decimal_tag": _decimal_tag,
        "media_type": _media_type,
    }.items():
        signature = f"{name}(argument STRING) RETURNS STRING"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {build_body('argument')}"
        )
