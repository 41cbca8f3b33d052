"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of text: all Unicode white space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind.

    ``F.trim`` only removes spaces; exports carry tabs, newlines and
    non-breaking spaces too.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))
