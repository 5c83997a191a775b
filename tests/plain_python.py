"""Straightforward pure-Python versions of the codecs and rules, used as test oracles."""

from __future__ import annotations

import math
import struct


def read_varint(buf: bytes, i: int, max_bytes: int) -> tuple[int, int]:
    acc = 0
    for k in range(max_bytes):
        if i >= len(buf):
            raise ValueError("truncated varint")
        b = buf[i]
        i += 1
        acc |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            return acc, i
    raise ValueError("varint too long")


def unzigzag(u: int) -> int:
    return (u >> 1) ^ -(u & 1)


def zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63) if n < 0 else n << 1


def write_varint(u: int) -> bytes:
    u &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def decode_frame(value, known_ids):
    """Return (schema_id, name, sensorId, temperature, datetime_ms, reason)."""
    if value is None:
        return None, None, None, None, None, "null_value"
    if len(value) < 5:
        return None, None, None, None, None, "short_frame"
    if value[0] != 0:
        return None, None, None, None, None, "bad_magic"
    sid = struct.unpack(">i", value[1:5])[0]
    if sid not in known_ids:
        return sid, None, None, None, None, "unknown_schema"
    try:
        u, i = read_varint(value, 5, 10)
        n = unzigzag(u)
        if n < 0 or i + n > len(value):
            raise ValueError
        name = value[i : i + n].decode("utf-8", errors="replace")
        i += n
        u, i = read_varint(value, i, 5)
        if u >= 1 << 32:
            raise ValueError
        sensor = unzigzag(u)
        if i + 4 > len(value):
            raise ValueError
        temp = struct.unpack("<f", value[i : i + 4])[0]
        i += 4
        u, i = read_varint(value, i, 10)
        ms = unzigzag(u)
        if i != len(value):
            raise ValueError
    except ValueError:
        return sid, None, None, None, None, "bad_body"
    return sid, name, sensor, temp, ms, None


def encode_frame(schema_id, name, sensor, temp, ms) -> bytes:
    raw = name.encode("utf-8")
    return (
        b"\x00"
        + struct.pack(">i", schema_id)
        + write_varint(zigzag(len(raw)))
        + raw
        + write_varint(zigzag(sensor))
        + struct.pack("<f", temp)
        + write_varint(zigzag(ms))
    )


def fahrenheit(raw: int) -> float:
    return raw / 100 * 1.8 + 32


def collector_percentile(values, p):
    s = sorted(values)
    n = len(s)
    return s[min(math.floor(n * p / 100), n - 1)]
