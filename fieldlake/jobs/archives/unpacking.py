"""Unpack Darwin Core archives, which are zips of delimited files described by ``meta.xml``.

Zip compression is not splittable, so a single task streams each archive and only chunks it into
blocks of lines. The blocks are then repartitioned across the cluster and parsed into cells by
Spark, so one very large archive does not become a straggler.
"""

import csv
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.functions.delimited import split_cells
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.text import blank_to_null
from fieldlake.functions.xml_documents import element_text, parse_xml
from fieldlake.session import task_count
from fieldlake.storage import task_file_system

CORE_MEMBER_NO = 0
LINES_PER_BLOCK = 2_000
_BLOCKS_PER_BATCH = 50

_MEMBER_SCHEMA = """struct<
    member_no: int, member: string, encoding: string, separator: string, delimiter: string,
    quote: string, header: array<string>, key_index: int, data_rows: bigint, data_bytes: bigint
>"""
# Block rows populate ``source``, ``first_row`` and ``lines``. Each archive's blocks are followed
# by one summary row with either its ``members`` or an ``error``.
_UNPACKED_SCHEMA = f"""
    path string, source {_MEMBER_SCHEMA}, first_row bigint, lines array<string>,
    members array<{_MEMBER_SCHEMA}>, error string"""
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _read_descriptor_members(archive: zipfile.ZipFile) -> list[Element]:
    root = parse_xml(archive.read("meta.xml"))
    core = None if root is None else root.find("{*}core")
    if core is None:
        raise ValueError("meta.xml is ill-formed or describes no core")
    return [core, *root.findall("{*}extension")]


def _parse_member_format(node: Element, member_no: int) -> dict:
    """Parse a member's format from the descriptor, using the Darwin Core text guide's defaults."""
    key = node.find("{*}id" if member_no == CORE_MEMBER_NO else "{*}coreid")
    index = "" if key is None else key.get("index", "").strip()
    if not index.isdecimal():
        raise ValueError("a member has no key column")
    return {
        "member_no": member_no,
        "member": element_text(node.find("{*}files/{*}location")) or "",
        "encoding": node.get("encoding"),
        "separator": node.get("fieldsTerminatedBy"),
        "delimiter": (node.get("fieldsTerminatedBy") or ",").replace("\\t", "\t"),
        "quote": node.get("fieldsEnclosedBy", '"')[:1],
        "key_index": int(index),
    }


def _read_lines(archive: zipfile.ZipFile, member: dict) -> Iterator[str]:
    """Yield a member's logical lines, splitting on LF or CRLF outside quoted cells."""
    quote = member["quote"]
    quote_re = re.escape(quote or '"')
    delimiter_re = re.escape(member["delimiter"])
    cell_re = f"(?:{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}|(?!{quote_re}))(?:(?!{delimiter_re}).)*+"
    has_balanced_quotes = re.compile(
        f"(?s){cell_re}(?:{delimiter_re}{cell_re})*+"
    ).fullmatch
    buffer = []
    with archive.open(member["member"]) as stream:
        for line in io.TextIOWrapper(
            stream, member["encoding"] or "UTF-8", newline="\n"
        ):
            fragment = quote + line if buffer else line
            buffer.append(line)
            if not (quote and quote in fragment) or has_balanced_quotes(fragment):
                yield "".join(buffer).removesuffix("\n").removesuffix("\r")
                buffer = []
    if buffer:
        raise ValueError(f"{member['member']} leaves a quote unclosed")


def _parse_header(line: str, member: dict) -> list[str]:
    line = line.removeprefix("\N{BYTE ORDER MARK}")
    delimiter = member["delimiter"]
    quote = member["quote"]
    if quote and len(delimiter) == 1:
        names = next(csv.reader([line], delimiter=delimiter, quotechar=quote))
    else:
        names = line.split(delimiter)
    if not line or member["key_index"] >= len(names):
        raise ValueError(f"{member['member']} lacks its key column")
    return names


def _open_source(source: str | bytes | None) -> BinaryIO:
    """Open a zip file as a binary stream from its URI or raw bytes."""
    if isinstance(source, str):
        filesystem, path = task_file_system(source)
        return filesystem.open_input_file(path)
    return io.BytesIO(source)


def _unpack(path: str, source: str | bytes | None, with_lines: bool) -> Iterator[dict]:
    members = []
    try:
        with _open_source(source) as stream, zipfile.ZipFile(stream) as archive:
            for member_no, node in enumerate(_read_descriptor_members(archive)):
                member = _parse_member_format(node, member_no)
                lines = _read_lines(archive, member)
                member["header"] = _parse_header(next(lines, ""), member)
                row_count = size = 0
                for block in batched(filter(None, lines), LINES_PER_BLOCK):
                    if with_lines:
                        yield dict(
                            path=path,
                            source=member,
                            first_row=row_count + 1,
                            lines=block,
                        )
                    row_count, size = row_count + len(block), size + sum(
                        map(len, block)
                    )
                members.append(member | {"data_rows": row_count, "data_bytes": size})
    except _ARCHIVE_READ_ERRORS as error:
        yield {"path": path, "error": str(error) or type(error).__name__}
    else:
        yield {"path": path, "members": members}


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_lines: bool
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for path, source in zip(*batch.columns)
        for row in _unpack(path.as_py(), source.as_py(), with_lines)
    )
    for chunk in batched(rows, _BLOCKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def unpack(archives: DataFrame, with_lines: bool = True) -> DataFrame:
    """Repartition the archives and stream each into blocks of lines and one summary row.

    Archives listed from a filesystem directory are read by ``uri``, so they have no size limit.
    An archive that fails partway through may already have emitted blocks.
    """
    schema = StructType.fromDDL(_UNPACKED_SCHEMA)
    unpack_fn = partial(
        _unpack_batches, schema=to_arrow_schema(schema), with_lines=with_lines
    )
    sources = archives.select("path", "uri" if "uri" in archives.columns else "content")
    return sources.repartition(task_count(sources), "path").mapInArrow(
        unpack_fn, schema
    )


def split_blocks(unpacked: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per data line, with a 1-based ``row_no``, ``cells`` and ``key``.

    Summary rows are preserved. Core rows also get a column for each of ``column_names``, null if
    empty or missing. Column positions are resolved once per block to avoid a header lookup per row.
    """
    header = F.when(F.col("source.member_no") == CORE_MEMBER_NO, F.col("source.header"))
    positions = F.array(
        *(F.array_position(header, name).cast("int") - 1 for name in column_names)
    )
    repartitioned = unpacked.repartition(
        task_count(unpacked), "path", "source.member_no", "first_row"
    )
    lines = repartitioned.select(
        "*", "source.*", positions.alias("positions")
    ).selectExpr("*", "posexplode_outer(lines) AS (index, line)")
    cells = split_cells(F.col("line"), F.col("delimiter"), F.col("quote"))
    selected_cells = (
        blank_to_null(F.get("cells", F.col("positions")[i]))
        for i in range(len(column_names))
    )
    return compute_once(lines, cells=cells).select(
        "path",
        "members",
        "error",
        "member_no",
        F.expr("first_row + index AS row_no"),
        "cells",
        blank_to_null(F.get("cells", "key_index")).alias("key"),
        *(cell.alias(name) for cell, name in zip(selected_cells, column_names)),
    )


def describe_archives(archives: DataFrame) -> DataFrame:
    """Return one row per declared member, or one with ``member_no`` -1 for an unreadable archive."""
    summaries = unpack(archives, with_lines=False)
    return summaries.selectExpr("path", "inline_outer(members)").selectExpr(
        "path",
        "coalesce(member_no, -1) AS member_no",
        "member_no IS NOT NULL AS readable",
        "member",
        "encoding",
        "separator",
        "header",
        "header[key_index] AS key_column",
        "data_rows",
    )
