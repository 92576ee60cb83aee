"""Tokens that stand for ids: equal for equal ids, and of no use without the secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def token(id_: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``kind:id`` under ``secret``, in hexadecimal; null for a null
    id.  The query plan holds what follows from the secret, so keep plans and event
    logs from those who may not know it."""
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.concat(F.lit(f"{kind}:"), id_.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
