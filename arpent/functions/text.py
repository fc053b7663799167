"""Parse dates and numbers from dirty strings. Invalid values become null instead of raising.

Nearly all values are clean, and trimming and regex matching cost several times as much as a cast.
The functions therefore check the first and last characters as a fast path, and fall back to the
slow path only if that check is inconclusive.
"""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, instr, lit, substring, when

# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Spark's casts also accept other formats (NaN, 12d, +2024-01-01), so the text is validated first.
_DATE_PATTERN = r"^\d{4}(?:\z|-\d\d?(?:\z|-\d\d?(?:\z|[T ])))"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    text = _to_column(text)
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(_strip(text))


def parse_date(text: Column | str) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``, ignoring any time component after the day."""
    text = _to_column(text)
    is_clean = _has_digits_at_both_ends(text) & (instr(text, "-") == 5)
    return (
        when(is_clean, text)
        .otherwise(_strip_and_validate(text, _DATE_PATTERN))
        .try_cast("date")
    )


def parse_number(text: Column | str) -> Column:
    """Parse a number with an optional sign, decimal point and exponent."""
    text = _to_column(text)
    # A failed cast throws inside Spark, which is too slow for sources with many decimal commas.
    is_clean = _has_digits_at_both_ends(text) & ~text.contains(",")
    return (
        when(is_clean, text)
        .otherwise(_strip_and_validate(text, _NUMBER_PATTERN))
        .try_cast("double")
    )


def parse_integer(text: Column | str, kind: str = "bigint") -> Column:
    """Parse an integer that fits the Spark data type ``kind``."""
    return _strip_and_validate(_to_column(text), _INTEGER_PATTERN).try_cast(kind)


def _has_digits_at_both_ends(text: Column) -> Column:
    """Check that the text starts with 1-9 and ends with a digit.

    This rules out padding, signs, words, type suffixes and hexadecimals (which start with 0).
    """
    return (text >= "1") & (text < ":") & lit(digits).contains(substring(text, -1, 1))


def _strip_and_validate(text: Column, pattern: str) -> Column:
    return when(_strip(text).rlike(pattern), _strip(text))


def _strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text
