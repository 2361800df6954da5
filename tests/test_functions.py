"""Tests for column expressions using hand-written inputs. Malformed documents are synthetic."""

import json
import struct
from datetime import date

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldlake.functions import dates, geometry, text
from fieldlake.functions import json_values as J
from fieldlake.functions.delimited import split_cells
from fieldlake.functions.fingerprints import json_fingerprint, xml_fingerprint
from fieldlake.functions.sql import decimal_tag, register_functions
from fieldlake.functions.xml_documents import escape_xml, plain_text
from fieldlake.functions.yaml_documents import read_yaml
from tests.support import assert_same_rows, at, make_df, collect_rows

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('ab1.5,"\\ {[]}:\nå'),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text('abZ"1.'), children, max_size=4),
)


def encode_wkb(shape):
    return F.arrow_udf(geometry.shapes_to_wkb, "binary")(shape)


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return [
            row["result"]
            for row in collect_rows(
                df.select(column_fn(F.col("value")).alias("result"))
            )
        ]

    return run


@pytest.fixture
def check(evaluate):
    def assert_cases(column_fn, cases):
        assert dict(zip(cases, evaluate(column_fn, cases))) == cases

    return assert_cases


def test_assert_same_rows_detects_count_value_and_column_mismatches():
    rows = [{"a": 1, "b": 0.1 + 0.2}, {"a": None, "b": 1.0}]
    assert_same_rows(rows, [{"a": None, "b": 1.0}, {"a": 1, "b": 0.3}])
    for other in (
        rows[:1],
        rows * 2,
        [rows[0], {"a": None, "b": 1.1}],
        [rows[0], {"a": None}],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(rows, other)


def test_parse_json_accepts_only_complete_valid_documents(check):
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        "1,2",
        "[1]]",
        "",
        "{'a':1}",
        "[NaN]",
        "1.",
    ]
    valid = {
        ' {"b": 1, "a": [1.50, 2e3]} ': '{"a":[1.50,2e3],"b":1}',
        '{"a":1,"a":2}': '{"a":2}',
    }
    check(
        lambda value: J.as_json(J.parse_json(value, exact_numbers=True)),
        dict.fromkeys([*invalid, None]) | valid | {"null": "null", "2.0": "2.0"},
    )


@examples(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(documents=st.lists(JSON_VALUES, min_size=30, max_size=30))
def test_json_round_trips_with_exact_numbers(evaluate, documents):
    serialized = evaluate(
        lambda value: J.as_json(J.parse_json(value, exact_numbers=True)),
        [json.dumps(document, indent=1) for document in documents],
    )
    dump_options = {"sort_keys": True, "separators": ",:", "ensure_ascii": False}
    assert serialized == [
        json.dumps(document, **dump_options) for document in documents
    ]


def test_exact_number_parsing_handles_large_documents(evaluate):
    document = json.dumps({"a": 'x"y' * 200_000, "b": list(range(200_000)), "c": 1.5})
    actual = evaluate(
        lambda value: J.read_json(value, "struct<c: string>", True)["c"], [document]
    )
    assert actual == ["1.5"]


def test_json_type_is_inferred_from_literal_syntax(check):
    cases = {
        "1": "bigint",
        "1.0": "double",
        "1e3": "double",
        '"1.0"': "string",
        "true": "boolean",
    }
    cases |= {"null": "null", "[]": "array", "{}": "object", "9" * 40: "bigint"}
    check(lambda value: J.json_type(J.parse_json(value, exact_numbers=True)), cases)


def test_read_json_nulls_only_values_with_schema_mismatch(check):
    cases = {
        '[{"a": 1, "A": 2}, 7, {"a": {"b": null}}]': ["1", None, '{"b":null}'],
        '{"a": 1}': None,
    }
    check(lambda value: J.read_json(value, "array<struct<a: string>>")["a"], cases)


def test_snake_case(check):
    cases = {
        "startDate": "start_date",
        "Media type": "media_type",
        "rightsURI": "rights_uri",
    }
    check(
        text.snake_case,
        cases | {"ISSNCode": "issn_code", "a1B": "a1_b", "plain": "plain"},
    )


def test_to_number_parses_strictly(check):
    invalid = dict.fromkeys(["NaN", "1d", "1,5", "", "Infinity", None])
    check(text.to_number, invalid | {" -1.5 ": -1.5, "1e2": 100.0, ".5": 0.5})


def test_contains_pattern_supports_like_wildcards_without_escaping(check):
    cases = {"x1ab\\cy": True, "1b\\c": False, "1AB\\C": False, None: False}
    check(lambda value: text.contains_pattern(value, "1%_b\\c"), cases)


def test_parse_date_requires_valid_date_with_four_digit_year(check):
    invalid = [
        "2023-02-29",
        "24-1-5",
        "0000-01-01",
        "2024-01-05T00:00",
        "2024-01-05\n",
        "2024",
    ]
    check(dates.parse_date, dict.fromkeys(invalid) | {"2024-1-5": date(2024, 1, 5)})


def test_utc_date_ignores_session_time_zone(evaluate, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [at("2025-06-01 23:59:59.999999"), at("1969-12-31 23:59:59.5")]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        date(2025, 6, 1),
        date(1969, 12, 31),
    ]


def test_decimal_tag_converts_only_valid_hex_tags(check):
    invalid = [
        "3A7",
        "3A7.1.2",
        "3DZ.01",
        " 3A7.01",
        "3A7.01\n",
        "0x3.1",
        ".1",
        "1." + "F" * 16,
        None,
    ]
    valid = {
        "3A7.0051000001": "935.001358954497",
        "00a.fffffffffffffff": "10.1152921504606846975",
    }
    check(lambda _: decimal_tag("value"), dict.fromkeys(invalid) | valid)


def test_functions_can_be_called_from_sql(spark):
    register_functions(spark)
    result_df = spark.sql(
        "SELECT decimal_tag('3E0.A11CE'), media_type('COG'), media_type(NULL)"
    )
    assert tuple(result_df.first()) == ("992.000000659918", "image/tiff", None)


def test_split_cells_uses_per_row_delimiter_and_quote(spark):
    cases = [
        ('a;"b;c";"d""e";;""', ";", '"', ["a", "b;c", 'd"e', "", ""]),
        ('"a"\t"b', "\t", "", ['"a"', '"b']),
        ("|a|'b|'|", "|", "'", ["", "a", "b|", ""]),
        ('5" pipe,"open,end', ",", '"', ['5" pipe', "open,end"]),
    ]
    df = make_df(
        spark, "line string, delimiter string, quote string, cells array<string>", cases
    )
    result_df = df.select(split_cells(*map(F.col, df.columns[:3])).alias("cells"))
    assert collect_rows(result_df) == collect_rows(df.select("cells"))


def test_wkt_to_wkb_preserves_geometry_type_and_bounds(check):
    ring = "(0 0, 4 0, 4 3, 0 0)"
    cases = {
        "point z (1 2 9)": ("Point", 1, 2, 1, 2),
        "LINESTRING(-1e1 2,3 .5)": ("LineString", -10, 0.5, 3, 2),
        f"POLYGON ({ring}, (1 1, 5 1, 1 2, 1 1))": ("Polygon", 0, 0, 5, 3),
        "MULTIPOINT (1 2, (3 4), EMPTY)": ("MultiPoint", 1, 2, 3, 4),
        "MULTILINESTRING ((1 2, 3 4), (0 9, 1 1))": ("MultiLineString", 0, 1, 3, 9),
        f"MULTIPOLYGON (({ring}), ({ring}))": ("MultiPolygon", 0, 0, 4, 3),
        f"GEOMETRYCOLLECTION (POINT (7 8), POLYGON ({ring}))": (
            "GeometryCollection",
            0,
            0,
            7,
            8,
        ),
    }
    fields = ("geometry_type", *geometry.BOUNDS)
    expected = {wkt: dict(zip(fields, values)) for wkt, values in cases.items()}
    check(
        lambda value: geometry.hex_wkb_bounds(
            F.hex(encode_wkb(geometry.from_wkt(value)))
        ),
        expected | {"POINT EMPTY": None, "POLYGON EMPTY": None},
    )


def test_from_wkt_returns_null_for_invalid_input(check):
    invalid = [
        "POLYGON ((1 2, 3",
        "POINT (1)",
        "POINT (1 2) x",
        "POINT (1 2, 3 4)",
        "CIRCLE (1 2)",
        " ",
    ]
    check(geometry.from_wkt, dict.fromkeys(invalid))


def test_hex_wkb_bounds_handles_big_endian_ewkb_and_malformed_input(check):
    big_endian_with_srid = struct.pack(">BIIdd", 0, 0x20000001, 4326, 10.5, 63.0).hex()
    oversized_count = struct.pack("<BII", 1, 2, 2**32 - 1).hex()
    invalid = dict.fromkeys(
        [big_endian_with_srid[:-2], oversized_count, "zz", "", "0", "å", None]
    )
    check(
        lambda value: geometry.hex_wkb_bounds(value)["xmin"],
        invalid | {big_endian_with_srid: 10.5},
    )


def test_points_are_encoded_little_endian(evaluate):
    encoded = evaluate(
        lambda x: encode_wkb(geometry.point_shape(x, x * 6)), [10.5, None], "double"
    )
    assert encoded == [struct.pack("<BIdd", 1, 1, 10.5, 63.0), None]


def test_extracts_plain_text_from_xml(check):
    document = (
        "<?xml version='1.0'?><a x='no'>on<b>e</b> t<![CDATA[w]]>o<!-- no -->&lt;3 </a>"
    )
    check(plain_text, {document: "on e two <3", "<a/>": "", "<a>": None, None: None})


def test_xml_external_entities_are_not_resolved(evaluate, tmp_path):
    (tmp_path / "private.txt").write_text("private")
    document = (
        f'<!DOCTYPE a [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]><a>&e;</a>'
    )
    assert evaluate(plain_text, [document]) == [None]


def test_xml_escaping(check):
    check(escape_xml, {'<a b="&">\x01': "&lt;a b=&quot;&amp;&quot;&gt;", None: ""})


def test_json_fingerprints(evaluate):
    equivalent = ['{"a":[1,2],"b":"å"}', '{"b": "\\u00e5", "a": [2.0, 10e-1, 1]}']
    different = ['{"a":["1",2],"b":"å"}', '{"a":[true,2],"b":"å"}', '{"a":null}', "{}"]
    set_digests = evaluate(
        lambda value: json_fingerprint(value, True),
        [*equivalent, *different, "{", "NaN"],
    )
    assert (
        set_digests[0] == set_digests[1]
        and len(set(set_digests[1:-2])) == 5
        and set_digests[-2:] == [None, None]
    )
    ordered_digests = evaluate(json_fingerprint, ["[1,2]", "[1.0, 2]", "[2,1]"])
    assert ordered_digests[0] == ordered_digests[1] != ordered_digests[2]


def test_xml_fingerprints(evaluate):
    equivalent = [
        '<a><b x="1" y="2"/>AB</a>',
        "<a>\n <b y='2' x='1'></b>&#65;<!-- c -->B</a>",
    ]
    different = ['<a><b x="1" y="2"/>AB </a>', '<a><b x="1" y="2">AB</b></a>']
    digests = evaluate(xml_fingerprint, [*equivalent, *different, "<a>"])
    assert (
        digests[0] == digests[1]
        and len(set(digests[1:-1])) == 3
        and digests[-1] is None
    )


def test_read_yaml_returns_null_for_invalid_or_unsafe_input(check):
    levels = (f"a{n}: &a{n} [{', '.join([f'*a{n - 1}'] * 9)}]" for n in range(1, 12))
    alias_bomb = "\n".join(["a0: &a0 x", *levels])
    invalid = [
        alias_bomb,
        "a: &a [*a]",
        "a: [",
        "a: !!python/name:os.getcwd",
        "a: 2024-13-45",
    ]
    valid = {"1: 2024-01-05\nb: .nan": '{"1": "2024-01-05", "b": "nan"}', "": "null"}
    check(lambda value: read_yaml(value)["json"], dict.fromkeys(invalid) | valid)
    expected_errors = {
        alias_bomb: "aliases expand too far",
        "a: [": "not YAML",
        "a: 1": None,
    }
    check(lambda value: read_yaml(value)["problem"], expected_errors)


def test_json_validation_requires_single_complete_value(check):
    valid = ['{"a":1}', " [] ", '"x"', "null", "-1.5e3"]
    invalid = [
        '{"a":1},2] junk',
        '{"a":1},null]',
        "1,2",
        "{'a':1}",
        '["\t"]',
        "NaN",
        "",
        "[1",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    check(J.is_json, expected)
    check(lambda value: J.parse_json(value).isNotNull(), expected)
