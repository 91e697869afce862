"""A minimal protocol-buffer wire encoder, independent of the library's decoder.

Fields are given as (number, value) pairs; ints become varints (negative
ints as 64-bit two's complement), str/bytes and nested lists become
length-delimited fields, floats become 32-bit fixed.
"""

from __future__ import annotations

import struct


def varint(n: int) -> bytes:
    if n < 0:
        n += 1 << 64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(fields: list[tuple[int, object]]) -> bytes:
    out = bytearray()
    for number, value in fields:
        if isinstance(value, bool):
            out += varint(number << 3) + varint(int(value))
        elif isinstance(value, int):
            out += varint(number << 3) + varint(value)
        elif isinstance(value, float):
            out += varint(number << 3 | 5) + struct.pack("<f", value)
        elif isinstance(value, (str, bytes, list)):
            data = value.encode() if isinstance(value, str) else (
                encode(value) if isinstance(value, list) else value)
            out += varint(number << 3 | 2) + varint(len(data)) + data
        else:
            raise TypeError(value)
    return bytes(out)
