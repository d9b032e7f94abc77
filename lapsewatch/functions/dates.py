"""Mixed-format date cells to ``timestamp_ntz``.

Accepted forms, tried in this order on the trimmed text:

* a decimal number in 20000..60000: spreadsheet serial days after 1899-12-30,
  the fraction being the time of day, rounded to the millisecond;
* day first ``d-M-yyyy``, ``d/M/yyyy`` or ``d.M.yyyy``, optionally followed by a
  space and ``H:mm`` or ``H:mm:ss``;
* ``d-MMM-yyyy`` with an English month abbreviation in any case;
* ISO ``yyyy-M-d``, optionally followed by a space or ``T`` and ``HH:mm:ss``;
* month first ``M-d-yyyy`` only when the day-first reading is impossible.

Everything else, including impossible dates, is null.  The cell's shape is
recognised by anchored patterns, its numbers are taken from one split, and
``try_make_timestamp_ntz`` rejects impossible dates, so bad cells never fail a
job and no time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import NUMBER_SHAPE
from lapsewatch.functions.text import unicode_trim

SERIAL_EPOCH = dt.datetime(1899, 12, 30)
SERIAL_MIN = 20000
SERIAL_MAX = 60000
MS_PER_DAY = 86_400_000

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_DAY_FIRST = r"^\d{1,2}([-/.])\d{1,2}\1\d{4}( \d{1,2}:\d{2}(:\d{2})?)?$"
_MONTH_FIRST = r"^\d{1,2}-\d{1,2}-\d{4}$"
_MONTH_NAME = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"
_ISO = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{2}:\d{2}:\d{2})?$"
# Separators between the numbers of any accepted form (a T only between digits).
_SEPARATORS = r"[-/. :]|(?<=\d)T(?=\d)"


def local_timestamp(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _num(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i)).try_cast("int")


def _clock(parts: Column, i: int) -> Column:
    return F.coalesce(_num(parts, i), F.lit(0))


def _second(parts: Column) -> Column:
    """Seconds of the minute; null, and with it the whole date, from 60 on."""
    second = _clock(parts, 6)
    return F.when(second < 60, second)


def _parse(t: Column, parts: Column) -> Column:
    number = t.try_cast("double")
    serial = F.when(
        number.between(SERIAL_MIN, SERIAL_MAX),
        F.timestamp_add(
            "MILLISECOND",
            F.round(number * F.lit(MS_PER_DAY)).cast("long"),
            local_timestamp(SERIAL_EPOCH),
        ),
    )
    day_first = F.try_make_timestamp_ntz(
        _num(parts, 3), _num(parts, 2), _num(parts, 1), _clock(parts, 4), _clock(parts, 5), _second(parts)
    )
    month_first = F.when(
        t.rlike(_MONTH_FIRST),
        F.try_make_timestamp_ntz(_num(parts, 3), _num(parts, 1), _num(parts, 2), F.lit(0), F.lit(0), F.lit(0)),
    )
    month_no = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.try_element_at(parts, F.lit(2)))
    )
    month_name = F.try_make_timestamp_ntz(
        _num(parts, 3), F.nullif(month_no, F.lit(0)).cast("int"), _num(parts, 1), F.lit(0), F.lit(0), F.lit(0)
    )
    iso = F.try_make_timestamp_ntz(
        _num(parts, 1), _num(parts, 2), _num(parts, 3), _clock(parts, 4), _clock(parts, 5), _second(parts)
    )
    return (
        F.when(t.rlike(NUMBER_SHAPE), serial)
        .when(t.rlike(_DAY_FIRST), F.coalesce(day_first, month_first))
        .when(t.rlike(_MONTH_NAME), month_name)
        .when(t.rlike(_ISO), iso)
    )


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a raw date cell; see the module docstring for the accepted forms."""
    t = unicode_trim(c)
    return _parse(t, F.split(t, _SEPARATORS))


def with_parsed_date(df: DataFrame, source: str, target: str | None = None) -> DataFrame:
    """``df`` with the raw date column ``source`` parsed into ``target`` (default: in place).

    Same rule as :func:`parse_mixed_date`, staged so that the trimmed text and its
    split are computed once per row: the optimizer does not inline an expensive
    expression into the several places that use it.
    """
    target = target or source
    t, parts = f"_{target}_text", f"_{target}_parts"
    staged = df.withColumn(t, unicode_trim(source))
    staged = staged.withColumn(parts, F.split(F.col(t), _SEPARATORS))
    return staged.withColumn(target, _parse(F.col(t), F.col(parts))).drop(t, parts)


def whole_days_between(earlier: Column, later: Column) -> Column:
    """floor((later - earlier) / 24 h) as a signed int; null when either side is null."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("int")
