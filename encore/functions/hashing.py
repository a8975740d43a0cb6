"""Deterministic hashes on which Spark and other SQL engines agree.

``md5_prefix(s)`` is the first eight hex digits of the MD5 of the UTF-8 bytes
of ``s``, read as an unsigned 32-bit integer.  It drives reproducible
splits, samples and the stand-in factor model, independently of how the
data happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix(s: Column) -> Column:
    """Unsigned integer value of the first 8 hex digits of md5(s); null for null s."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def salted_bucket(salt: str, *parts: Column, modulus: int = 100) -> Column:
    """``md5_prefix(salt || parts[0] || ':' || parts[1] ...) mod modulus``."""
    pieces: list[Column] = [F.lit(salt)]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(part.cast("string"))
    return F.pmod(md5_prefix(F.concat(*pieces)), F.lit(modulus))
