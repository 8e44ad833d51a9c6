"""Tokens that stand for private values in tables that others may read."""

from __future__ import annotations

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def keyed_token(value: Column, secret: str, purpose: str) -> Column:
    """The HMAC-SHA256 of a value as hexadecimal text; NULL stays NULL.

    Equal values get equal tokens for one ``secret`` and ``purpose``, whatever
    other rows there are. Without the secret a token cannot be traced back, not
    even by trying all values, as it could with a plain hash. Query plans and
    event logs show what is derived from the secret: keep them as private as the
    values themselves.
    """
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256").ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)
