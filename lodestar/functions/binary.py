"""Byte decoders for wide-column cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def be_long_text(col: Column | str) -> Column:
    """Decimal text of an 8-byte big-endian signed integer; NULL for any other length."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(F.octet_length(col) == 8, F.conv(F.hex(col), 16, -10))
