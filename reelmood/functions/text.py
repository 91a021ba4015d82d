"""Cleaning and parsing of names, numbers, lines and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_LETTER_PATTERN = "[^a-z ]"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_LINE_END_PATTERN = r"(?:\r\n|\r|\n)"
_NUMBERED_FILE_PATTERN = r"(?:\A|/)([0-9]{1,18})_[^/]*\.txt\z"


def clean_name(name: Column | str) -> Column:
    """Lowercase a name and remove all characters except a-z and spaces, without trimming."""
    return F.regexp_replace(F.lower(name), _NON_LETTER_PATTERN, "")


def number_or_zero(text: Column) -> Column:
    """Parse a decimal string as a double, returning 0 for null, invalid or non-finite input."""
    # Modulo infinity leaves a finite number unchanged and gives NaN if the text overflows a double.
    finite_value = F.nanvl(text.try_cast("double") % float("inf"), F.lit(0.0))
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_value).otherwise(0.0)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse 1 to `max_digits` ASCII digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def film_number(text: Column) -> Column:
    """Parse a film id as an integer to normalize leading zeros, returning null if invalid."""
    return parse_digits(text, 9).cast("int")


def extract_file_number(path: Column | str) -> Column:
    """Extract the numeric prefix of a file name like `812_9.txt`, or null if it does not match."""
    return F.regexp_extract(path, _NUMBERED_FILE_PATTERN, 1).try_cast("bigint")


def review_id(path: Column | str, offset: int = 1) -> Column:
    """Return the review id: the file number plus `offset`, or 0 if the file has no number."""
    return F.coalesce(extract_file_number(path) + offset, F.lit(0))


def join_lines(body: Column) -> Column:
    """Join the lines of a text with single spaces."""
    return F.regexp_replace(_strip_trailing_newline(body), _LINE_END_PATTERN, " ")


def count_lines(body: Column) -> Column:
    """Count the lines in a text. A trailing newline does not add a line."""
    n_line_breaks = F.regexp_count(
        _strip_trailing_newline(body), F.lit(_LINE_END_PATTERN)
    )
    return F.when(body == "", 0).otherwise(n_line_breaks + 1)


def _strip_trailing_newline(body: Column) -> Column:
    return F.regexp_replace(body, _LINE_END_PATTERN + r"\z", "")
