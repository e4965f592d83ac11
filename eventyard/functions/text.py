"""String rules of an event: outer whitespace stripping and length bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace: U+0009-U+000D, U+001C-U+001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Length bounds of the three string fields of an event, in code points.
FIELD_BOUNDS = {"event_type": (1, 128), "actor_id": (1, 256), "source": (1, 64)}
STRING_FIELDS = list(FIELD_BOUNDS)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace; inner whitespace and case stay."""
    return F.btrim(col, F.lit(WHITESPACE))


def within_bounds(col: Column, field: str) -> Column:
    """True when the string's length in code points is within the field's bounds."""
    lo, hi = FIELD_BOUNDS[field]
    n = F.char_length(col)
    return (n >= lo) & (n <= hi)
