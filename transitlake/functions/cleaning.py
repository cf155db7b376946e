"""Field cleaning as built-in Spark expressions (JVM-side, inside whole-stage codegen).

Every function takes and returns a Column, so a whole raw row is cleaned by one
``select`` with no Python on the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.schema import BOUND_WORDS, DATE_FORMATS, MINUTES, NULL_TOKENS

# Outer white space removed by the cleaning: the Unicode White_Space characters (tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break space, Ogham
# space, the en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) plus the ASCII file, group, record
# and unit separators, which Python's str.strip also removes.
OUTER_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def drop_null_tokens(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the missing-value tokens, else the text unchanged."""
    return F.when(~c.isin(*tokens), c)


def trim_text(c: Column) -> Column:
    """Strip outer Unicode white space; an empty result becomes NULL. Case and inner spaces stay."""
    t = F.btrim(c.cast("string"), F.lit(OUTER_SPACE_CHARS))
    return F.when(t != F.lit(""), t)


def trimmed_texts(texts: Column) -> Column:
    """:func:`trim_text` of every text in an array, each trimmed only once."""
    trimmed = F.transform(texts, lambda v: F.btrim(v, F.lit(OUTER_SPACE_CHARS)))
    return F.transform(trimmed, lambda v: F.when(v != F.lit(""), v))


def single_spaced(c: Column) -> Column:
    """``trim_text`` with one space for each inner run of Unicode white space."""
    return F.regexp_replace(trim_text(c), r"(?U)[\s\x1c-\x1f]+", " ")


def parse_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First layout in ``formats`` that parses the text, else NULL.

    A trailing time of day (``2024-01-05 00:00:00``, ``2024-01-05T13:00:00``) is removed
    first, so workbook date-times keep their date.  Every row is parsed on its own, so a
    file mixing layouts loses nothing.
    """
    stripped = F.regexp_replace(c, r"^(\d{4}-\d{1,2}-\d{1,2})[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$", "$1")
    t = F.when(c.contains(":"), stripped).otherwise(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


# h:mm, h:mm:ss, each optionally followed by AM or PM (with or without one space).
_TIME = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?(?: ?([AaPp][Mm]))?$"


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def parse_time(c: Column) -> Column:
    """Text time of day as ``HH:mm:ss``, else NULL.

    Accepts ``H:mm``, ``H:mm:ss`` (hour 0-23) and ``h:mm[:ss] AM|PM`` (hour 1-12).
    ``24:00``, ``25:61`` and decimal day fractions are NULL.  Plain string arithmetic,
    so the result never depends on the session time zone.  One regular expression
    checks the shape; the parts are then cut out with cheap string functions.  Pass a
    column reference (not a large expression): the text is read several times.
    """
    suffix = F.upper(F.substring(c, -2, 2))
    ampm = F.when(suffix.isin("AM", "PM"), suffix).otherwise(F.lit(""))
    clock = F.when(ampm == "", c).otherwise(F.rtrim(c.substr(F.lit(1), F.length(c) - 2)))
    parts = F.split(clock, ":")
    hour = F.try_element_at(parts, F.lit(1)).try_cast("int")
    minute = F.try_element_at(parts, F.lit(2)).try_cast("int")
    second = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    h24 = (
        F.when(ampm == "", hour)
        .when((hour >= 1) & (hour <= 12) & (ampm == "AM"), hour % 12)
        .when((hour >= 1) & (hour <= 12) & (ampm == "PM"), hour % 12 + 12)
    )
    ok = c.rlike(_TIME) & (h24 >= 0) & (h24 <= 23) & (minute <= 59) & (second <= 59)
    return F.when(ok, F.concat_ws(":", _two_digits(h24), _two_digits(minute), _two_digits(second)))


def normalize_bound(c: Column) -> Column:
    """Direction as one of N, E, S, W; anything else (``NB``, ``N/B``, ``none``) is NULL."""
    t = F.lower(trim_text(c))
    return F.when(t.isin(*BOUND_WORDS), F.upper(F.substring(t, 1, 1)))


def coerce_numeric(c: Column) -> Column:
    """Decimal minutes or vehicle number; text that is not a plain decimal is NULL, never 0.

    Outer white space and exponents are accepted; ``inf``, ``NaN``, ``5d`` and ``1,000`` are
    not.  Negative values are kept so that the load constraints can report them.
    """
    return trim_text(c).try_cast(MINUTES)
