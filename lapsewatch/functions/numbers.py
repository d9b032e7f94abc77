"""Free-text to number coercion without NaN, infinity or locale surprises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.functions.text import unicode_trim

# A plain decimal number: optional sign, digits with optional point and fraction or
# a leading point, optional exponent.  Rejects '1,000', '45000d', '0x1p3', 'nan', 'inf'.
NUMBER_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_number(c: Column | str) -> Column:
    """Trimmed text that is a plain decimal number becomes a double; anything else null."""
    t = unicode_trim(c)
    v = t.try_cast("double")
    return F.when(t.rlike(NUMBER_SHAPE) & (F.abs(v) < F.lit(float("inf"))), v)
