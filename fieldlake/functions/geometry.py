"""Two-dimensional geometry in the OGC well-known binary (WKB) and text (WKT) formats.

Z (height) and M (measure) values are accepted but discarded.
"""

import binascii
import math
import re
import struct
from collections import deque
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import decode_in_batches, let
from fieldlake.functions.text import DECIMAL_NUMBER, lookup

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
_BOUNDS_FIELDS = ", ".join(f"{name}: double" for name in BOUNDS)

# Simple Features geometry types, keyed by WKB type code.
GEOMETRY_TYPES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}
_GEOMETRY_TYPE_CODES = {name.upper(): code for code, name in GEOMETRY_TYPES.items()}
_POINT, _LINE, _POLYGON, _COLLECTION = 1, 2, 3, 7
_HAS_HEIGHT = 0x80000000
_HAS_MEASURE = 0x40000000
_HAS_SRID = 0x20000000
_WKT_TOKEN = re.compile(r"[(),]|[^\s(),]+")
_WKT_NUMBER = re.compile(DECIMAL_NUMBER)

# A shape struct holds either a type ``code`` and single-part ``coordinates``, or encoded ``wkb``.
_SHAPE_SCHEMA = (
    f"struct<code: int, coordinates: array<double>, wkb: binary, {_BOUNDS_FIELDS}>"
)
_WKT_COORDINATE = rf" *+{DECIMAL_NUMBER} ++{DECIMAL_NUMBER} *+"
_WKT_COORDINATE_LIST = rf"\({_WKT_COORDINATE}(?:,{_WKT_COORDINATE})*+\)"
_SIMPLE_WKT = rf"(?i)\A(?:POINT ?\({_WKT_COORDINATE}\)|LINESTRING ?{_WKT_COORDINATE_LIST}|POLYGON ?\({_WKT_COORDINATE_LIST}\))\z"
_SIMPLE_WKB_HEADERS = [
    None,
    struct.pack("<BI", 1, _POINT),
    struct.pack("<BI", 1, _LINE),
    struct.pack("<BII", 1, _POLYGON, 1),
]

Points = list[tuple[float, float]]


def _compute_bounds(points: Points) -> dict[str, float]:
    valid_points = [point for point in points if not any(map(math.isnan, point))]
    if not valid_points:
        return {}
    xs, ys = zip(*valid_points)
    return {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys)}


def _read_wkb(stream: BytesIO, points: Points) -> str:
    """Read the next geometry, append its coordinates to ``points`` and return its type."""
    byte_order = {b"\x00": ">", b"\x01": "<"}[stream.read(1)]

    def read_uint32() -> int:
        return struct.unpack(f"{byte_order}I", stream.read(4))[0]

    flags = read_uint32()
    if flags & _HAS_SRID:
        read_uint32()
    iso_dimensions, code = divmod(flags & 0x1FFFFFFF, 1000)
    geometry_type = GEOMETRY_TYPES[code]
    ndim = (
        (2, 3, 3, 4)[iso_dimensions]
        + bool(flags & _HAS_HEIGHT)
        + bool(flags & _HAS_MEASURE)
    )
    if code > _POLYGON:
        for _ in range(read_uint32()):
            _read_wkb(stream, points)
        return geometry_type
    for _ in range(read_uint32() if code == _POLYGON else 1):
        count = ndim * (1 if code == _POINT else read_uint32())
        ordinates = struct.unpack(f"{byte_order}{count}d", stream.read(8 * count))
        points.extend(zip(ordinates[::ndim], ordinates[1::ndim]))
    return geometry_type


def _decode_hex(text: str) -> dict | None:
    points: Points = []
    try:
        geometry_type = _read_wkb(BytesIO(binascii.a2b_hex(text)), points)
    except (ValueError, LookupError, struct.error, RecursionError):
        return None
    bounds = _compute_bounds(points)
    return {"geometry_type": geometry_type, **bounds} if bounds else None


def hex_wkb_bounds(geometry: Column) -> Column:
    """Return the geometry type and bounding box of hex-encoded WKB.

    Returns null if the input is not hex, is truncated or has no coordinates. Both byte orders are
    supported, and an embedded SRID is ignored.
    """
    schema = f"struct<geometry_type: string, {_BOUNDS_FIELDS}>"
    return decode_in_batches(geometry, _decode_hex, schema)


class _WktEncoder:
    """Encodes WKT tokens as little-endian WKB, collecting the coordinates in ``points``."""

    def __init__(self, text: str):
        self.tokens = deque(_WKT_TOKEN.findall(text.upper()))
        self.points: Points = []

    def accept(self, *choices: str) -> bool:
        matched = bool(self.tokens) and self.tokens[0] in choices
        if matched:
            self.tokens.popleft()
        return matched

    def items(self, read_item) -> list[bytes]:
        if self.accept("EMPTY"):
            return []
        encoded_items = []
        while self.accept("," if encoded_items else "("):
            encoded_items.append(read_item())
        if not encoded_items or not self.accept(")"):
            raise ValueError("expected a list in brackets")
        return encoded_items

    def counted(self, read_item) -> bytes:
        encoded_items = self.items(read_item)
        return struct.pack("<I", len(encoded_items)) + b"".join(encoded_items)

    def coordinate(self) -> bytes:
        ordinates = []
        while len(ordinates) < 4 and _WKT_NUMBER.fullmatch(self.tokens[0]):
            ordinates.append(float(self.tokens.popleft()))
        self.points.append((ordinates[0], ordinates[1]))
        return struct.pack("<2d", *self.points[-1])

    def part(self, code: int) -> bytes:
        if code == _POINT and _WKT_NUMBER.fullmatch(self.tokens[0]):
            return struct.pack("<BI", 1, code) + self.coordinate()
        return self.shape(code)

    def shape(self, code: int) -> bytes:
        if code == _POINT:
            (body,) = self.items(self.coordinate) or [
                struct.pack("<2d", math.nan, math.nan)
            ]
        elif code == _LINE:
            body = self.counted(self.coordinate)
        elif code == _POLYGON:
            body = self.counted(lambda: self.counted(self.coordinate))
        elif code == _COLLECTION:
            body = self.counted(self.geometry)
        else:
            body = self.counted(lambda: self.part(code - _POLYGON))
        return struct.pack("<BI", 1, code) + body

    def geometry(self) -> bytes:
        code = _GEOMETRY_TYPE_CODES[self.tokens.popleft()]
        self.accept("Z", "M", "ZM")
        return self.shape(code)


def _encode_wkt(text: str) -> dict | None:
    encoder = _WktEncoder(text)
    try:
        wkb = encoder.geometry()
    except (ValueError, LookupError, RecursionError):
        return None
    return None if encoder.tokens else {"wkb": wkb, **_compute_bounds(encoder.points)}


def _build_simple_shape(code: Column, coordinates: Column) -> Column:
    xs, ys = (
        F.filter(coordinates, lambda _, index: index % 2 == axis) for axis in (0, 1)
    )
    bounds = F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
    return F.struct(code, coordinates, F.lit(None), *bounds).cast(_SHAPE_SCHEMA)


def point_shape(x: Column, y: Column) -> Column:
    """Return the shape struct for a point, or null if either coordinate is null."""
    shape = F.struct(F.lit(_POINT), F.array(x, y), F.lit(None), x, y, x, y).cast(
        _SHAPE_SCHEMA
    )
    return F.when(x.isNotNull() & y.isNotNull(), shape)


def from_wkt(text: Column) -> Column:
    """Parse WKT into a shape struct with its bounding box, returning null for invalid input.

    2D points, lines and polygons without holes are parsed in the JVM. The rest fall back to Python.
    """
    is_simple = text.rlike(_SIMPLE_WKT)
    code = lookup(_GEOMETRY_TYPE_CODES, F.upper(F.regexp_extract(text, "[A-Za-z]+", 0)))
    coordinates = F.regexp_extract_all(text, F.lit(DECIMAL_NUMBER), 0).cast(
        "array<double>"
    )
    fallback = decode_in_batches(F.when(~is_simple, text), _encode_wkt, _SHAPE_SCHEMA)
    return F.when(
        is_simple, let(coordinates, lambda coords: _build_simple_shape(code, coords))
    ).otherwise(fallback)


def shapes_to_wkb(shapes: pa.Array) -> pa.Array:
    """Encode an Arrow array of shape structs as little-endian WKB."""
    codes, coordinates, wkb = (
        pc.struct_field(shapes, n) for n in ("code", "coordinates", "wkb")
    )
    lengths = coordinates.value_lengths().fill_null(0).to_numpy()

    def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(counts), buffers)

    needs_count = (
        pc.not_equal(codes, _POINT).fill_null(False).to_numpy(zero_copy_only=False)
    )
    count_bytes = to_binary_array(
        (lengths[needs_count] // 2).astype("<u4"), needs_count
    )
    coord_bytes = to_binary_array(
        coordinates.flatten().to_numpy().astype("<f8"), lengths
    )
    headers = pa.array(_SIMPLE_WKB_HEADERS, pa.binary()).take(codes)
    return pc.coalesce(
        pc.binary_join_element_wise(headers, count_bytes, coord_bytes, b""), wkb
    )
