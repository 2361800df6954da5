"""Content hashes for JSON and XML documents that ignore formatting differences.

Unparseable documents have a null fingerprint. Joins shuffle a 32-byte hash instead of the document.
"""

import hashlib
import json
from decimal import Decimal
from xml.etree.ElementTree import Element

from pyspark.sql import Column

from fieldlake.functions.evaluation import decode_in_batches
from fieldlake.functions.xml_documents import read_xml


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _canonical_number(number: Decimal) -> str:
    sign, digits, exponent = number.as_tuple()
    significand = "".join(map(str, digits)).rstrip("0")
    if not significand:
        return "0"
    return f"{'-' * sign}{significand}e{exponent + len(digits) - len(significand)}"


def _canonical_json(value: object, lists_as_sets: bool) -> str:
    if isinstance(value, dict):
        entries = (
            f"{key!a}:{_canonical_json(item, lists_as_sets)}"
            for key, item in value.items()
        )
        return "{" + ",".join(sorted(entries)) + "}"
    if isinstance(value, list):
        items = [_canonical_json(item, lists_as_sets) for item in value]
        return "[" + ",".join(sorted(set(items)) if lists_as_sets else items) + "]"
    return _canonical_number(value) if isinstance(value, Decimal) else ascii(value)


def json_fingerprint(document: Column, lists_as_sets: bool = False) -> Column:
    """Hash a JSON document, ignoring whitespace, escaping, key order and number formatting.

    With ``lists_as_sets``, also ignore element order and duplicates in arrays at every depth.
    """

    def compute_digest(text: str) -> bytes | None:
        try:
            value = json.loads(
                text,
                parse_int=Decimal,
                parse_float=Decimal,
                parse_constant=_reject_json_constant,
            )
            return hashlib.sha256(
                _canonical_json(value, lists_as_sets).encode()
            ).digest()
        except (ValueError, ArithmeticError, RecursionError):
            return None

    return decode_in_batches(document, compute_digest, "binary")


def _xml_digest(root: Element) -> bytes:
    def blank_to_empty(text: str | None) -> str:
        return text if text and text.strip() else ""

    digest = hashlib.sha256()
    # Document order and each element's child count uniquely determine the tree structure.
    for element in root.iter():
        texts = blank_to_empty(element.text), blank_to_empty(element.tail)
        digest.update(
            ascii((element.tag, sorted(element.items()), len(element), texts)).encode()
        )
    return digest.digest()


def xml_fingerprint(document: Column) -> Column:
    """Hash XML, ignoring the declaration, comments, attribute order, escaping and indentation."""
    return read_xml(document, _xml_digest, "binary")
