"""A small Avro binary codec, written from the Avro specification.

It covers the writer schemas the event catalog uses: records of string, int,
long, boolean, float, double, bytes and nested records.  Other schema types
are rejected with :class:`UnsupportedSchema` when the schema is compiled.
Spark runs it inside Arrow-batched pandas UDFs (see
:mod:`tidewater.operators.wire`); on clusters that ship ``spark-avro`` the
built-in ``from_avro`` / ``to_avro`` can take its place.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from functools import lru_cache

PRIMITIVES = ("string", "int", "long", "boolean", "float", "double", "bytes")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class UnsupportedSchema(ValueError):
    """The schema uses an Avro type this codec does not implement."""


class EncodeError(ValueError):
    """A value cannot be written with the schema."""


class Truncated(ValueError):
    """The body ends before the record is complete, or is malformed."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # a primitive name or "record"
    children: tuple[Field, ...] = ()


def _compile_type(t: object, name: str) -> Field:
    if isinstance(t, str):
        if t in PRIMITIVES:
            return Field(name, t)
        raise UnsupportedSchema(f"field {name!r}: Avro type {t!r} is not supported")
    if isinstance(t, dict):
        kind = t.get("type")
        if kind == "record":
            return Field(name, "record", tuple(_compile_field(f) for f in t["fields"]))
        if kind in PRIMITIVES and len(t) == 1:
            return Field(name, kind)
        raise UnsupportedSchema(f"field {name!r}: Avro type {kind!r} is not supported")
    raise UnsupportedSchema(f"field {name!r}: unions and other types are not supported")


def _compile_field(f: dict) -> Field:
    return _compile_type(f["type"], f["name"])


@lru_cache(maxsize=256)
def compile_schema(schema_json: str) -> Field:
    """Parse a writer schema (a record) into a field tree; cached per text."""
    root = json.loads(schema_json)
    if not isinstance(root, dict) or root.get("type") != "record":
        raise UnsupportedSchema("the top-level schema must be a record")
    return _compile_type(root, root.get("name", ""))


# ---------------------------------------------------------------- encoding


def _zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


class JsonNumber(str):
    """A JSON number kept as its source text, with its parsed value."""

    value: int | float

    def __new__(cls, text: str, value: int | float):
        obj = super().__new__(cls, text)
        obj.value = value
        return obj


def loads_keeping_numbers(text: str) -> object:
    """json.loads, but numbers keep their source text (103 stays "103")."""
    return json.loads(
        text,
        parse_int=lambda s: JsonNumber(s, int(s)),
        parse_float=lambda s: JsonNumber(s, float(s)),
    )


def _encode(field: Field, value: object, out: bytearray) -> None:
    if value is None:
        raise EncodeError(f"required field {field.name!r} is missing or null")
    kind = field.kind
    if kind == "record":
        if not isinstance(value, dict):
            raise EncodeError(f"field {field.name!r} is not an object")
        for child in field.children:
            _encode(child, value.get(child.name), out)
    elif kind == "string":
        if isinstance(value, bool) or not isinstance(value, str):
            raise EncodeError(f"field {field.name!r} is not a string")
        data = str.__str__(value).encode("utf-8")
        out += _zigzag_varint(len(data))
        out += data
    elif kind in ("int", "long"):
        if not isinstance(value, JsonNumber) or not isinstance(value.value, int):
            raise EncodeError(f"field {field.name!r} is not an integer")
        lo, hi = (INT_MIN, INT_MAX) if kind == "int" else (LONG_MIN, LONG_MAX)
        if not lo <= value.value <= hi:
            raise EncodeError(f"field {field.name!r} is out of {kind} range")
        out += _zigzag_varint(value.value)
    elif kind == "boolean":
        if not isinstance(value, bool):
            raise EncodeError(f"field {field.name!r} is not a boolean")
        out.append(1 if value else 0)
    elif kind in ("float", "double"):
        if not isinstance(value, JsonNumber):
            raise EncodeError(f"field {field.name!r} is not a number")
        out += struct.pack("<f" if kind == "float" else "<d", float(value.value))
    else:
        raise EncodeError(f"field {field.name!r}: {kind} cannot be written from JSON")


def encode_record(schema: Field, event: object) -> bytes:
    """Avro binary body of ``event`` (parsed by :func:`loads_keeping_numbers`)."""
    out = bytearray()
    _encode(schema, event, out)
    return bytes(out)


# ---------------------------------------------------------------- decoding


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    z = 0
    while True:
        if pos >= len(buf):
            raise Truncated("body ends inside a number")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise Truncated("number is longer than ten bytes")
    return (z >> 1) ^ -(z & 1), pos


def _decode(field: Field, buf: bytes, pos: int) -> tuple[object, int]:
    kind = field.kind
    if kind == "record":
        rec = {}
        for child in field.children:
            rec[child.name], pos = _decode(child, buf, pos)
        return rec, pos
    if kind in ("string", "bytes"):
        n, pos = _read_varint(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise Truncated(f"field {field.name!r} runs past the end of the body")
        data = buf[pos : pos + n]
        return (data.decode("utf-8", errors="replace") if kind == "string" else data), pos + n
    if kind in ("int", "long"):
        v, pos = _read_varint(buf, pos)
        lo, hi = (INT_MIN, INT_MAX) if kind == "int" else (LONG_MIN, LONG_MAX)
        if not lo <= v <= hi:
            raise Truncated(f"field {field.name!r} is out of {kind} range")
        return v, pos
    if kind == "boolean":
        if pos >= len(buf):
            raise Truncated("body ends inside a boolean")
        return buf[pos] != 0, pos + 1
    if kind in ("float", "double"):
        size = 4 if kind == "float" else 8
        if pos + size > len(buf):
            raise Truncated(f"body ends inside field {field.name!r}")
        return struct.unpack("<f" if kind == "float" else "<d", buf[pos : pos + size])[0], pos + size
    raise Truncated(f"field {field.name!r}: unsupported type {kind}")


def decode_record(schema: Field, body: bytes) -> dict:
    """Decode one record from ``body``; bytes after the record are ignored."""
    rec, _ = _decode(schema, body, 0)
    return rec
