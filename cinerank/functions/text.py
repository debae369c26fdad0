"""Column expressions for the loose text formats of rating files and catalogue lines.

Fields are separated by commas without quoting, ids are integers, and writers pad fields
with spaces or end lines with CRLF. These helpers state each parsing rule once as a Spark
expression, so parsing stays on the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020 (control characters and the space): the set of
# characters that field trimming removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optional sign followed by ASCII digits and nothing else, except text whose value is the
# missing mark -1 (such as -1 or -001).
_USABLE_INTEGER_TEXT = r"\A(?!-0*1\z)[+-]?[0-9]+\z"
# The same with characters up to U+0020 around it.
_PADDED_INTEGER_TEXT = r"\A[\x00-\x20]*+(?!-0*1[\x00-\x20]*+\z)([+-]?[0-9]++)[\x00-\x20]*+\z"


def trim_controls(col: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, ...) from both ends."""
    return F.btrim(_col(col), F.lit(CONTROL_AND_SPACE))


def usable_integer(col: Column | str, type_name: str = "bigint") -> Column:
    """Parse text that is exactly an optional sign and ASCII digits, other than the missing mark -1.

    NULL if unusable. ``try_cast`` alone accepts padding, decimals and other forms the formats
    reject, so the text is matched first. Values outside the target type give NULL.
    The text is referenced once (the extract yields empty text, hence NULL, when it does
    not match), so the optimizer never copies the argument expression into branches.
    """
    return F.regexp_extract(_col(col), _USABLE_INTEGER_TEXT, 0).try_cast(type_name)


def padded_integer(col: Column | str, type_name: str = "bigint") -> Column:
    """``usable_integer`` of the text without the characters that ``trim_controls`` removes.

    One match does both, which takes less time than trimming first.
    """
    return F.regexp_extract(_col(col), _PADDED_INTEGER_TEXT, 1).try_cast(type_name)


def strip_trailing_commas(col: Column | str) -> Column:
    """Drop commas at the very end of the text (a CR after them keeps them)."""
    return F.rtrim(_col(col), F.lit(","))


def calendar_date(col: Column | str, separator: str) -> Column:
    """Parse text that is exactly year, month and day in ASCII digits; NULL if no such day exists."""
    text = F.regexp_extract(_col(col), rf"\A[0-9]{{4}}{separator}[0-9]{{2}}{separator}[0-9]{{2}}\z", 0)
    return F.replace(text, F.lit(separator), F.lit("-")).try_cast("date")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
