"""Convert Excel workbooks (``.xlsx``) to the TSV text that the spreadsheet jobs read."""

import io
import posixpath
import re
import zipfile
import zlib
from functools import partial, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import decode_in_batches

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


def _read_string_item(item: Element) -> str:
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _read_worksheet(workbook: zipfile.ZipFile, sheet_name: str | None) -> Element:
    sheets = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        ".//{*}sheet"
    )
    selected_sheet = [
        sheet for sheet in sheets if sheet_name in (None, sheet.get("name"))
    ][0]
    (rel_id,) = (value for key, value in selected_sheet.items() if key.endswith("}id"))
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.get("Target") for rel in relationships}[rel_id]
    return ElementTree.fromstring(
        workbook.read(posixpath.join("xl", target).lstrip("/"))
    )


def _row_to_tsv(row: Element, shared_strings: list[str]) -> str:
    cells: list[str] = []
    for cell in row.iterfind("{*}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        column_number = reduce(
            lambda acc, letter: 26 * acc + int(letter, 36) - 9, column_letters, 0
        )
        text = cell.findtext("{*}v") or "".join(
            map(_read_string_item, cell.iterfind("{*}is"))
        )
        cells += [""] * (column_number - 1 - len(cells))
        cells.append(shared_strings[int(text)] if cell.get("t") == "s" else text)
    return "\t".join(re.sub(r"[\t\r\n]", " ", cell) for cell in cells)


def _sheet_to_tsv(content: bytes, sheet: str | None) -> str | None:
    lines: list[str] = []
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
        has_shared_strings = "xl/sharedStrings.xml" in workbook.namelist()
        items = (
            ElementTree.fromstring(workbook.read("xl/sharedStrings.xml"))
            if has_shared_strings
            else []
        )
        shared_strings = [_read_string_item(item) for item in items]
        for row in _read_worksheet(workbook, sheet).iterfind("{*}sheetData/{*}row"):
            lines += [""] * (int(row.get("r", 0)) - 1 - len(lines))
            lines.append(_row_to_tsv(row, shared_strings))
    except _CORRUPT_WORKBOOK_ERRORS:
        return None
    # Pad rows: workbooks omit trailing blank cells, but a blank last header still defines a column.
    max_tabs = max((line.count("\t") for line in lines), default=0)
    return "\n".join(line + "\t" * (max_tabs - line.count("\t")) for line in lines)


def with_workbook_text(files_df: DataFrame, sheet: str | None = None) -> DataFrame:
    """Set each ``.xlsx`` file's ``body`` to the given sheet (by default the first) as TSV.

    The body is null if the workbook is corrupt or the sheet is missing. Other files are unchanged.
    """
    is_workbook = F.lower("path").endswith(".xlsx")
    content = F.when(is_workbook, F.col("content"))
    text = decode_in_batches(content, partial(_sheet_to_tsv, sheet=sheet), "string")
    return files_df.withColumn(
        "body", F.when(is_workbook, text).otherwise(F.col("body"))
    )
