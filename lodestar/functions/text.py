"""Text expressions: literal-separator tokenizing, characters and byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split on the literal ``sep``, dropping trailing empty tokens only.

    Leading and inner empty tokens stay, an empty text gives one empty token and
    a text made only of separators gives none; ``sep=''`` gives the characters
    (code points) of the text. This is the classic ``String.split`` contract.
    """
    col = F.col(col) if isinstance(col, str) else col
    if sep == "":
        return F.split(col, "")
    pattern = _quoted(sep)
    # Trimming takes time in proportion to the text; the pattern is for longer separators only.
    stripped = F.rtrim(col, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def characters(col: Column | str) -> Column:
    """The code points of a text as an array; an empty text gives one empty string."""
    col = F.col(col) if isinstance(col, str) else col
    return F.split(col, "")


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD; NULL stays NULL."""
    col = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(col.cast("string"))


def contains_any(col: Column | str, needles: list[str] | tuple[str, ...]) -> Column:
    """True when the text contains any of the literal, case-sensitive needles."""
    col = F.col(col) if isinstance(col, str) else col
    result = None
    for needle in needles:
        test = col.contains(needle)
        result = test if result is None else (result | test)
    return result if result is not None else F.lit(False)
