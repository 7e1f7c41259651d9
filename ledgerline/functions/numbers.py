"""Number parsing for decimal text delivered by upstream exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_all

# Surrounding white space (as in text.trim_all), then a plain decimal number (optional sign,
# digits, optional point and fraction, optional exponent) or a non-finite spelling in any case
# (inf, infinity, nan).
_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]*"
_NUMBER = (
    rf"^{_SPACE}([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:[+-]?(inf|infinity|nan))){_SPACE}$"
)


def parse_decimal(col: Column | str) -> Column:
    """Parse decimal text into a double, NULL when malformed.

    Surrounding white space is ignored. Thousands separators, currency signs, hexadecimal and
    Java-style suffixes (``1d``, ``1f``) are rejected, so only the pattern above reaches the cast.
    Spark's cast already ignores ASCII white space; text padded with other Unicode spaces is
    trimmed first, which only the rare values whose plain cast fails pay for.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_NUMBER), F.coalesce(text.try_cast("double"), trim_all(text).try_cast("double")))
