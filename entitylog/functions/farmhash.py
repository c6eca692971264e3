"""FarmHash Fingerprint64 and the storage bucket of a type name.

Fingerprint64 is the 64-bit fingerprint of the public FarmHash library; the
bucket of a type is ``abs(Fingerprint64(utf8(type)) rem 4000)`` with the
fingerprint read as a signed 64-bit integer and ``rem`` keeping the
dividend's sign. Spark has no FarmHash, so it is written out here from the
published algorithm.

This module depends on nothing but the standard library (and pandas inside
:func:`bucket_series`), and it is pickled by value, so Spark's Python
workers can run it without the package being installed on the cluster.

FarmHash is Copyright (c) 2014 Google, Inc., under the MIT licence:

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from entitylog.constants import BUCKETS


_MASK = 0xFFFFFFFFFFFFFFFF
# FarmHash 64-bit mixing constants.
_K0 = 0xC3A5C85C97CB3127
_K1 = 0xB492B66FBE98F273
_K2 = 0x9AE16A3B2F90404F


def _fetch64(b: bytes, i: int) -> int:
    return int.from_bytes(b[i : i + 8], "little")


def _fetch32(b: bytes, i: int) -> int:
    return int.from_bytes(b[i : i + 4], "little")


def _rot(v: int, s: int) -> int:
    return ((v >> s) | (v << (64 - s))) & _MASK if s else v


def _shift_mix(v: int) -> int:
    return v ^ (v >> 47)


def _hash16(u: int, v: int, mul: int) -> int:
    a = ((u ^ v) * mul) & _MASK
    a ^= a >> 47
    b = ((v ^ a) * mul) & _MASK
    b ^= b >> 47
    return (b * mul) & _MASK


def _len0to16(b: bytes) -> int:
    n = len(b)
    if n >= 8:
        mul = (_K2 + n * 2) & _MASK
        a = (_fetch64(b, 0) + _K2) & _MASK
        c = _fetch64(b, n - 8)
        d = (_rot(c, 37) * mul + a) & _MASK
        e = ((_rot(a, 25) + c) * mul) & _MASK
        return _hash16(d, e, mul)
    if n >= 4:
        mul = (_K2 + n * 2) & _MASK
        a = _fetch32(b, 0)
        return _hash16((n + (a << 3)) & _MASK, _fetch32(b, n - 4), mul)
    if n > 0:
        y = b[0] + (b[n >> 1] << 8)
        z = n + (b[n - 1] << 2)
        return (_shift_mix(((y * _K2) ^ (z * _K0)) & _MASK) * _K2) & _MASK
    return _K2


def _len17to32(b: bytes) -> int:
    n = len(b)
    mul = (_K2 + n * 2) & _MASK
    a = (_fetch64(b, 0) * _K1) & _MASK
    c = _fetch64(b, 8)
    d = (_fetch64(b, n - 8) * mul) & _MASK
    e = (_fetch64(b, n - 16) * _K2) & _MASK
    return _hash16(
        (_rot((a + c) & _MASK, 43) + _rot(d, 30) + e) & _MASK,
        (a + _rot((c + _K2) & _MASK, 18) + d) & _MASK,
        mul,
    )


def _len33to64(b: bytes) -> int:
    n = len(b)
    mul = (_K2 + n * 2) & _MASK
    a = (_fetch64(b, 0) * _K2) & _MASK
    c = _fetch64(b, 8)
    d = (_fetch64(b, n - 8) * mul) & _MASK
    e = (_fetch64(b, n - 16) * _K2) & _MASK
    y = (_rot((a + c) & _MASK, 43) + _rot(d, 30) + e) & _MASK
    z = _hash16(y, (a + _rot((c + _K2) & _MASK, 18) + d) & _MASK, mul)
    f = (_fetch64(b, 16) * mul) & _MASK
    g = _fetch64(b, 24)
    h = ((y + _fetch64(b, n - 32)) * mul) & _MASK
    i = ((z + _fetch64(b, n - 24)) * mul) & _MASK
    return _hash16(
        (_rot((f + g) & _MASK, 43) + _rot(h, 30) + i) & _MASK,
        (f + _rot((g + a) & _MASK, 18) + h) & _MASK,
        mul,
    )


def _weak32(b: bytes, i: int, a: int, c: int) -> tuple[int, int]:
    w, x, y, z = (_fetch64(b, i + k) for k in (0, 8, 16, 24))
    a = (a + w) & _MASK
    c = _rot((c + a + z) & _MASK, 21)
    keep = a
    a = (a + x + y) & _MASK
    c = (c + _rot(a, 44)) & _MASK
    return (a + z) & _MASK, (c + keep) & _MASK


def fingerprint64_unsigned(data: bytes) -> int:
    """FarmHash Fingerprint64 of ``data`` as an unsigned 64-bit integer."""
    n = len(data)
    if n <= 16:
        return _len0to16(data)
    if n <= 32:
        return _len17to32(data)
    if n <= 64:
        return _len33to64(data)
    seed = 81
    x = seed
    y = (seed * _K1 + 113) & _MASK
    z = (_shift_mix((y * _K2 + 113) & _MASK) * _K2) & _MASK
    v = (0, 0)
    w = (0, 0)
    x = (x * _K2 + _fetch64(data, 0)) & _MASK
    end = ((n - 1) // 64) * 64
    last64 = end + ((n - 1) & 63) - 63
    s = 0
    while True:
        x = (_rot((x + y + v[0] + _fetch64(data, s + 8)) & _MASK, 37) * _K1) & _MASK
        y = (_rot((y + v[1] + _fetch64(data, s + 48)) & _MASK, 42) * _K1) & _MASK
        x ^= w[1]
        y = (y + v[0] + _fetch64(data, s + 40)) & _MASK
        z = (_rot((z + w[0]) & _MASK, 33) * _K1) & _MASK
        v = _weak32(data, s, (v[1] * _K1) & _MASK, (x + w[0]) & _MASK)
        w = _weak32(data, s + 32, (z + w[1]) & _MASK, (y + _fetch64(data, s + 16)) & _MASK)
        z, x = x, z
        s += 64
        if s == end:
            break
    mul = (_K1 + ((z & 0xFF) << 1)) & _MASK
    s = last64
    w0 = (w[0] + ((n - 1) & 63)) & _MASK
    v0 = (v[0] + w0) & _MASK
    w0 = (w0 + v0) & _MASK
    v = (v0, v[1])
    w = (w0, w[1])
    x = (_rot((x + y + v[0] + _fetch64(data, s + 8)) & _MASK, 37) * mul) & _MASK
    y = (_rot((y + v[1] + _fetch64(data, s + 48)) & _MASK, 42) * mul) & _MASK
    x ^= (w[1] * 9) & _MASK
    y = (y + v[0] * 9 + _fetch64(data, s + 40)) & _MASK
    z = (_rot((z + w[0]) & _MASK, 33) * mul) & _MASK
    v = _weak32(data, s, (v[1] * mul) & _MASK, (x + w[0]) & _MASK)
    w = _weak32(data, s + 32, (z + w[1]) & _MASK, (y + _fetch64(data, s + 16)) & _MASK)
    z, x = x, z
    return _hash16(
        (_hash16(v[0], w[0], mul) + _shift_mix(y) * _K0 + z) & _MASK,
        (_hash16(v[1], w[1], mul) + x) & _MASK,
        mul,
    )


def fingerprint64(text: str) -> int:
    """FarmHash Fingerprint64 of the UTF-8 bytes of ``text``, as a signed 64-bit integer."""
    u = fingerprint64_unsigned(text.encode("utf-8"))
    return u - (1 << 64) if u >= (1 << 63) else u


def bucket_of(entity_type: str) -> int:
    """Storage bucket, 0 to 3999, of one type name."""
    return abs(fingerprint64(entity_type)) % BUCKETS


def bucket_series(types):
    """Buckets of a pandas Series of type names; each distinct name is hashed once."""
    import pandas as pd

    codes, uniques = pd.factorize(types, use_na_sentinel=True)
    buckets = [bucket_of(t) for t in uniques]
    return pd.Series([buckets[c] if c >= 0 else None for c in codes], dtype="Int64")

cloudpickle.register_pickle_by_value(sys.modules[__name__])
