"""Column expressions that turn page text into typed values.

All of them are built-in Spark expressions (JVM-side, inside whole-stage codegen) and never raise:
text that does not read as the target type gives NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import COMPACT_MULTIPLIERS, PT_DATE, PT_MONTHS, compile_pattern

# Whole-text shapes; ``\z`` is the true end of input (``$`` would also accept a final line feed).
_INT_TEXT = r"^[+-]?[0-9]+\z"
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_YMD_TEXT = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(text: Column | str, patterns: list[str]) -> Column:
    """Group 1 of the leftmost match of the first pattern that matches, else NULL.

    ``regexp_extract`` answers ``''`` on a miss, so each attempt is turned into NULL before the
    ``coalesce`` that moves on to the next pattern.
    """
    text = _col(text)
    tries = [F.nullif(F.regexp_extract(text, p, 1), F.lit("")) for p in patterns]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def strict_bigint(text: Column | str) -> Column:
    """Optional sign and ASCII digits within the 64-bit range, else NULL."""
    text = _col(text)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def strict_date(text: Column | str) -> Column:
    """``Y-M-D`` with a 4-digit year and 1- or 2-digit month and day, optionally followed by ``T``
    or a space and anything; NULL unless that calendar date exists."""
    text = _col(text)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(text, _YMD_TEXT, 1),
        F.regexp_extract(text, _YMD_TEXT, 2),
        F.regexp_extract(text, _YMD_TEXT, 3),
    )
    return F.when(text.rlike(_YMD_TEXT), ymd.try_cast("date"))


def grouped_int(text: Column | str) -> Column:
    """A count printed with ``.`` as thousands separator (``12.345``) as BIGINT."""
    return strict_bigint(F.translate(_col(text), ".", ""))


def compact_number(text: Column | str) -> Column:
    """A compact count such as ``1,5 mil`` or ``4,1 mi de`` as BIGINT.

    No-break spaces become spaces, ``,`` becomes the decimal point, and the text is split at single
    spaces. The first token is the number; a second token ``mil`` multiplies by a thousand and
    ``mi`` by a million, anything else by one. The product is a binary double truncated toward
    zero, so ``4,1 mi`` gives 4,099,999.
    """
    tokens = F.split(F.translate(_col(text), "\u00a0,", " ."), " ")
    number = F.get(tokens, 0)
    multipliers = F.create_map(
        *[x for k, v in COMPACT_MULTIPLIERS.items() for x in (F.lit(k), F.lit(v))]
    )
    multiplier = F.coalesce(F.try_element_at(multipliers, F.get(tokens, 1)), F.lit(1))
    value = number.try_cast("double") * multiplier
    return F.when(number.rlike(_FLOAT_TEXT), value.try_cast("bigint"))


def clock_from_ms(ms: Column | str) -> Column:
    """Milliseconds as a UTC wall-clock ``HH:MM:SS``: the fraction is dropped and the clock wraps
    at 24 hours, so 25 hours reads ``01:00:00``."""
    seconds = (F.pmod(_col(ms), F.lit(86_400_000)) / F.lit(1000)).cast("int")
    return F.format_string(
        "%02d:%02d:%02d",
        (seconds / 3600).cast("int"),
        ((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("int"),
    )


def pt_date(text: Column | str) -> Column:
    """A date written ``5 de mar. de 2012`` (month abbreviation with its dot, any case) as DATE."""
    text = _col(text)
    pattern = compile_pattern(PT_DATE)
    months = F.create_map(*[x for k, v in PT_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    day = F.regexp_extract(text, pattern, 1)
    month = F.try_element_at(months, F.lower(F.regexp_extract(text, pattern, 2)))
    year = F.regexp_extract(text, pattern, 3)
    ymd = F.concat(year, F.lit("-"), month.cast("string"), F.lit("-"), day)
    return F.when(text.rlike(pattern), strict_date(ymd))


def bool_token(text: Column | str) -> Column:
    """``true`` or ``false`` in any case as BOOLEAN; anything else, spaces included, is NULL."""
    low = F.lower(_col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
