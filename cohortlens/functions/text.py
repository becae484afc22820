"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind: tab, line feed, vertical tab, form feed, carriage
# return, next line, and the Unicode space separators (space, no-break space
# U+00A0, ogham space, en quad ... hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x85"
    "\u0020\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression class (Java and RE2 read it alike).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_whitespace(col: Column | str) -> Column:
    """Strip leading and trailing white space of every kind.

    ``F.trim`` alone removes only ASCII spaces; exports pad values with tabs
    and no-break spaces too.  Trimming a character set avoids a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE_CHARS))
