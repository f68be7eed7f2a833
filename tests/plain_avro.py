"""Avro datums of the reading schema, read and written one value at a time, to compare the library's codec with."""

from __future__ import annotations

import struct

from telemask.schema import BRANCHES, READING_FIELDS

_DOUBLE = struct.Struct("<d")
_NAN_BYTES = b"\x00\x00\x00\x00\x00\x00\xf8\x7f"



class AvroDecodeError(ValueError):
    """A message that is not exactly one datum of the reading schema."""


# ---------------------------------------------------------------- decoding

def _long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    n = len(buf)
    while True:
        if pos >= n:
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    value = (acc >> 1) ^ -(acc & 1)
    if not -(1 << 63) <= value < (1 << 63):
        raise AvroDecodeError("long out of range")
    return value, pos


def _string(buf: bytes, pos: int) -> tuple[str, int]:
    size, pos = _long(buf, pos)
    end = pos + size
    if size < 0 or end > len(buf):
        raise AvroDecodeError("bad string length")
    try:
        return buf[pos:end].decode("utf-8"), end
    except UnicodeDecodeError as e:
        raise AvroDecodeError("invalid UTF-8") from e


def _double(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 8 > len(buf):
        raise AvroDecodeError("truncated double")
    return _DOUBLE.unpack_from(buf, pos)[0], pos + 8


def _boolean(buf: bytes, pos: int) -> tuple[bool, int]:
    if pos >= len(buf):
        raise AvroDecodeError("truncated boolean")
    b = buf[pos]
    if b > 1:
        raise AvroDecodeError("bad boolean")
    return b == 1, pos + 1


_READERS = {"string": _string, "bigint": _long, "double": _double, "boolean": _boolean}
_BRANCH_READERS = [
    (name, [(leaf, _READERS[dtype.simpleString()]) for leaf, dtype, _ in leaves])
    for name, _, leaves in BRANCHES
]
_FIELD_PLAN = [(name, dtype.simpleString(), nullable) for name, dtype, nullable in READING_FIELDS]


def decode_reading(buf: bytes) -> dict:
    """Decode one datum; it must use every byte of ``buf``."""
    pos = 0
    out: dict = {}
    for name, dtype, nullable in _FIELD_PLAN:
        if name == "unitModel":
            idx, pos = _long(buf, pos)
            if not 0 <= idx < len(_BRANCH_READERS):
                raise AvroDecodeError("bad union index")
            branch, readers = _BRANCH_READERS[idx]
            rec = {}
            for leaf, read in readers:
                rec[leaf], pos = read(buf, pos)
            out[name] = {b: (rec if b == branch else None) for b, _ in _BRANCH_READERS}
            continue
        if nullable:
            idx, pos = _long(buf, pos)
            if idx == 0:
                out[name] = None
                continue
            if idx != 1:
                raise AvroDecodeError("bad optional index")
        out[name], pos = _READERS[dtype](buf, pos)
    if pos != len(buf):
        raise AvroDecodeError("trailing bytes")
    return out


# ---------------------------------------------------------------- encoding

def _put_long(out: bytearray, v: int) -> None:
    z = ((v << 1) ^ (v >> 63)) & 0xFFFFFFFFFFFFFFFF
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _put_string(out: bytearray, s: str) -> None:
    b = s.encode("utf-8")
    _put_long(out, len(b))
    out += b


def _put_double(out: bytearray, v: float) -> None:
    out += _NAN_BYTES if v != v else _DOUBLE.pack(v)


def _put_boolean(out: bytearray, v: bool) -> None:
    out.append(1 if v else 0)


_WRITERS = {"string": _put_string, "bigint": _put_long, "double": _put_double, "boolean": _put_boolean}
_BRANCH_WRITERS = [
    (name, [(leaf, _WRITERS[dtype.simpleString()]) for leaf, dtype, _ in leaves])
    for name, _, leaves in BRANCHES
]


def encode_reading(r: dict) -> bytes:
    """Encode one reading with exactly one non-null branch and no null in a
    required field or leaf."""
    out = bytearray()
    for name, dtype, nullable in _FIELD_PLAN:
        v = r[name]
        if name == "unitModel":
            for idx, (branch, writers) in enumerate(_BRANCH_WRITERS):
                rec = v.get(branch)
                if rec is not None:
                    _put_long(out, idx)
                    for leaf, write in writers:
                        write(out, rec[leaf])
                    break
            continue
        if nullable:
            if v is None:
                out.append(0)
                continue
            out.append(2)  # zigzag(1): the value branch of the optional union
        _WRITERS[dtype](out, v)
    return bytes(out)
