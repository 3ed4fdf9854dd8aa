"""A keyed hash of text, computed without Python workers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes at a time


def hmac_sha256(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of the text's UTF-8 bytes under ``key``, as 64 hexadecimal digits; null stays null.

    Without the key nobody can compute it, so trying all possible texts finds nothing.
    """
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
