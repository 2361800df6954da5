"""YAML/JSON conversion, so YAML can be parsed once and then queried with the JSON functions."""

import json
import math
from functools import partial

import yaml
from pyspark.sql import Column

from fieldlake.functions.evaluation import decode_in_batches

_Loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
_Dumper = getattr(yaml, "CSafeDumper", yaml.SafeDumper)

MAX_VALUES_PER_CHARACTER = 100
_UNLIMITED_LINE_WIDTH = 2**30


class _AliasExpansionError(Exception):
    """Raised when alias expansion exceeds the value limit for the document's length."""


def _to_json(values_per_character: int, text: str) -> dict:
    remaining_values = values_per_character * (len(text) + 1)

    def to_serializable(value: object) -> object:
        nonlocal remaining_values
        remaining_values -= 1
        if remaining_values < 0:
            raise _AliasExpansionError
        if isinstance(value, dict):
            return {str(key): to_serializable(item) for key, item in value.items()}
        if isinstance(value, list):
            return [to_serializable(item) for item in value]
        if isinstance(value, float) and math.isfinite(value):
            return value
        return value if value is None or isinstance(value, int) else str(value)

    try:
        return {"json": json.dumps(to_serializable(yaml.load(text, _Loader)))}
    except _AliasExpansionError:
        return {"problem": "aliases expand too far"}
    except (yaml.YAMLError, ValueError, LookupError, AttributeError, RecursionError):
        return {"problem": "not YAML"}


def read_yaml(
    document: Column, values_per_character: int = MAX_VALUES_PER_CHARACTER
) -> Column:
    """Parse YAML into a struct with either a ``json`` string or an error message in ``problem``.

    Non-JSON types such as dates become strings. Aliases can expand a few hundred bytes into
    billions of values, so a document is rejected if its expanded value count exceeds
    ``values_per_character`` times its length.
    """
    decoder = partial(_to_json, values_per_character)
    return decode_in_batches(document, decoder, "struct<json: string, problem: string>")


def _to_line(text: str) -> str:
    style = {
        "default_flow_style": True,
        "default_style": '"',
        "width": _UNLIMITED_LINE_WIDTH,
    }
    value = json.loads(text)
    return yaml.dump(
        value, Dumper=_Dumper, allow_unicode=True, sort_keys=False, **style
    ).strip()


def json_to_yaml_line(document: Column) -> Column:
    """Convert a JSON value to single-line YAML, escaping characters that YAML forbids."""
    return decode_in_batches(document, _to_line, "string")
