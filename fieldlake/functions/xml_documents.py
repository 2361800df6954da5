"""Parse mixed-content XML, which ``from_xml`` and ``xpath`` do not preserve.

The parser never fetches external entities; documents that use them are treated as malformed.
"""

from collections.abc import Callable
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import decode_in_batches
from fieldlake.functions.text import normalize_whitespace

_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}
_FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"


def parse_xml(document: str | bytes, keep_comments: bool = False) -> Element | None:
    """Parse a document and return its root element, or ``None`` if it is malformed."""
    parser = ElementTree.XMLParser(
        target=ElementTree.TreeBuilder(insert_comments=keep_comments)
    )
    try:
        return ElementTree.fromstring(document, parser)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None


def element_text(element: Element | None) -> str | None:
    """Return the text of an element and its descendants, without surrounding whitespace."""
    return None if element is None else "".join(element.itertext()).strip()


def read_xml(
    document: Column, extract: Callable[[Element], object], schema: str
) -> Column:
    """Parse XML and return ``extract(root)`` with the given schema, or null if it is malformed."""

    def decode(text: str) -> object:
        root = parse_xml(text)
        return None if root is None else extract(root)

    return decode_in_batches(document, decode, schema)


def _extract_text_nodes(document: str) -> list[str] | None:
    root = parse_xml(document, keep_comments=True)
    if root is None:
        return None
    for comment in root.iter(ElementTree.Comment):
        comment.text = None
    return list(root.itertext())


def plain_text(document: Column) -> Column:
    """Extract a document's text as one line, treating tags and comments as word separators."""
    return normalize_whitespace(
        F.array_join(
            decode_in_batches(document, _extract_text_nodes, "array<string>"), " "
        )
    )


def escape_xml(value: Column) -> Column:
    """Escape a value for use in XML text or attributes; null becomes an empty string."""
    text = F.regexp_replace(
        F.coalesce(value.cast("string"), F.lit("")), _FORBIDDEN_CHARACTERS, ""
    )
    for character, entity in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
