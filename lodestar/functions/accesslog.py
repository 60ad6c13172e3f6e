"""Combined access-log line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combined log format: ip ident user [time zone] "request" status bytes "referrer" "agent", then anything.
ACCESS_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)

# Capture-group number of each field in ACCESS_LOG_PATTERN.
ACCESS_LOG_GROUPS = {
    "ip": 1, "ident": 2, "user": 3, "time": 4, "request": 5,
    "status": 6, "bytes_text": 7, "referrer": 8, "agent": 9,
}

_SEP = "\u0000"
# One replacement writes all nine groups separated by NUL, plus a final NUL so
# any text after a line break lands in a tenth piece.
_ALL_GROUPS = _SEP.join(f"${i}" for i in range(1, 10)) + _SEP


def access_log_matched(col: Column | str) -> Column:
    """True when the line parses (a match starting at its first character)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.rlike(ACCESS_LOG_PATTERN)


def access_log_pieces(col: Column | str) -> Column:
    """All nine groups of a parsing line from a single regex pass, as an array.

    The array has exactly ten entries unless a group itself holds a NUL; callers
    then fall back to one extraction per group (see :func:`access_log_field`).
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(col, ACCESS_LOG_PATTERN, _ALL_GROUPS), _SEP, -1)


def access_log_field(col: Column | str, pieces: Column, name: str) -> Column:
    """One field of a parsing line, from ``pieces`` when they are unambiguous."""
    col = F.col(col) if isinstance(col, str) else col
    i = ACCESS_LOG_GROUPS[name]
    return F.when(F.size(pieces) == 10, F.element_at(pieces, i)).otherwise(
        F.regexp_extract(col, ACCESS_LOG_PATTERN, i)
    )


def bytes_or_null(text: Column) -> Column:
    """The byte count when the text is all digits, else NULL."""
    return F.when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))
