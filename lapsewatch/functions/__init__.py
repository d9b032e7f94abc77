"""Column expressions that clean raw export cells; all run inside Spark's codegen."""

from lapsewatch.functions.text import clean_code, name_key, unicode_trim, is_blank
from lapsewatch.functions.numbers import coerce_number
from lapsewatch.functions.dates import local_timestamp, parse_mixed_date, whole_days_between, with_parsed_date

__all__ = [
    "clean_code",
    "name_key",
    "unicode_trim",
    "is_blank",
    "coerce_number",
    "local_timestamp",
    "parse_mixed_date",
    "with_parsed_date",
    "whole_days_between",
]
