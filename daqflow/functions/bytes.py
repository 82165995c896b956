"""Column expressions that read little-endian integers and text out of binary columns.

All of them are native Spark expressions (they stay inside whole-stage
codegen); none needs a Python worker.  Offsets are 0-based byte offsets.  A
value whose bytes lie past the end of the binary is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_len(b) -> Column:
    return F.octet_length(_col(b))


def le_uint(b, offset: int, nbytes: int) -> Column:
    """Unsigned little-endian integer of ``nbytes`` (1-8) bytes at ``offset`` as BIGINT.

    An unsigned 64-bit value above 2^63-1 does not fit a BIGINT and gives null.
    """
    b = _col(b)
    h = F.hex(F.substring(b, offset + 1, nbytes))
    # hex() writes the bytes in stored order; reverse the byte pairs.
    pairs = [F.substring(h, 2 * i + 1, 2) for i in reversed(range(nbytes))]
    value = F.conv(F.concat(*pairs), 16, 10)
    return F.when(byte_len(b) >= offset + nbytes, value.try_cast("bigint"))


def le_int32(b, offset: int) -> Column:
    """Signed little-endian 32-bit integer at ``offset`` as INT."""
    u = le_uint(b, offset, 4)
    return F.when(u >= 2**31, u - 2**32).otherwise(u).cast("int")


def nul_text(b, start: int, length: int | None = None) -> Column:
    """Text of the bytes from ``start`` (for ``length`` bytes, or to the end), cut at
    the first NUL and decoded as UTF-8, invalid bytes replaced by U+FFFD.

    Null when ``start`` lies past the end of the binary.
    """
    b = _col(b)
    if length is None:
        piece = F.substring(b, start + 1, 2**31 - 1)
    elif isinstance(length, Column):
        piece = F.substring(b, F.lit(start + 1), length)
    else:
        piece = F.substring(b, start + 1, length)
    # A NUL byte never occurs inside a multi-byte UTF-8 sequence, so cutting the
    # raw bytes at the first 0x00 before validation equals cutting the text.
    text = F.make_valid_utf8(F.substring_index(piece.cast("string"), "\u0000", 1))
    return F.when(byte_len(b) > start, text)


def floor_div(c, k) -> Column:
    """Exact integer floor division of an integral column by a positive constant
    (never through a double, which loses digits on nanosecond times)."""
    c = _col(c)
    kk = F.lit(k) if not isinstance(k, Column) else k
    return F.call_function("div", c - F.pmod(c, kk), kk)


def trunc_div(c, k) -> Column:
    """Exact integer division truncating toward zero (SQL ``div``)."""
    c = _col(c)
    kk = F.lit(k) if not isinstance(k, Column) else k
    return F.call_function("div", c, kk)


def ns_of(sec: Column, nsec: Column) -> Column:
    """(sec, nsec) to nanoseconds as BIGINT."""
    return sec * F.lit(1_000_000_000) + nsec


def ns_to_seconds(ns: Column) -> Column:
    """Nanoseconds to seconds as DOUBLE (for display: loses sub-microsecond digits)."""
    return ns / F.lit(1e9)
