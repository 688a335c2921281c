"""Text helpers shared by the parsers and the hierarchy code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a regex character-class body:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
UNICODE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same characters as a plain string, for Spark's character-set trim.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number - optional minus, digits, at most one decimal point,
# at least one digit - captured whole as group 1.
NUMBER_CAPTURE = r"^(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\z"

# ASCII digits only, as in a count of ratings.
DIGITS_PATTERN = r"^[0-9]+\z"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's one-argument
    `trim` only removes ASCII spaces)."""
    return F.trim(c, F.lit(UNICODE_SPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when `c` is null or holds only Unicode white space."""
    return c.isNull() | (strip_unicode(c) == F.lit(""))


def remove_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in `chars` (a character
    mapping, no regular expression)."""
    if not chars:
        return c
    return F.translate(c, chars, "")
