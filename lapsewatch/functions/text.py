"""Text cleaning: Unicode trimming, guest-code cleaning and comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# characters plus the four ASCII separator controls 0x1c-0x1f.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-cell words that mean "no value" in a code column (compared lower-cased).
NULL_CODE_WORDS = ("nan", "none", "null", "n/a", "na")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, newlines, NBSP, ...)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when the cell is null or holds only white space."""
    col = _col(c)
    return col.isNull() | (unicode_trim(col) == F.lit(""))


def clean_code(c: Column | str) -> Column:
    """Clean a guest code: trim white space; blank or NA words become null; case is kept."""
    t = unicode_trim(c)
    return F.when((t == F.lit("")) | F.lower(t).isin(*NULL_CODE_WORDS), F.lit(None)).otherwise(t)


def name_key(c: Column | str) -> Column:
    """Comparison key of a free-text name: lower case, only a-z0-9 kept, 'nan' for null.

    Names that differ in case, spacing or punctuation share a key; names without
    any ASCII letter or digit collapse to the empty key.
    """
    return F.coalesce(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", ""), F.lit("nan"))
