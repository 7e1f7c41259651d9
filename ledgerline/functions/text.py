"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at either end of a value: ASCII white space, every Unicode
# separator (no-break and ideographic spaces, line and paragraph separators), NEL and the
# information separators U+001C to U+001F. Spark's own trim removes only the ASCII space.
_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_all(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_SPACES))


def clean_code(col: Column | str) -> Column:
    """Trim white space and upper-case, for enumerated codes such as trade side and status."""
    return F.upper(trim_all(col))
