"""Lenient parsing of feed text into typed values.

Feeds arrive as comma-separated exports, so every cell is text and missing
values show up either as real NULLs or as null-like tokens. The helpers here
turn that text into typed columns with built-in Spark expressions only, so
they stay inside whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that a CSV reader treats as missing: the default missing-value tokens of
# the pandas CSV reader, matched exactly (case-sensitive, no trimming).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every white-space character, by Python's definition (tabs, newlines, no-break
# and other Unicode spaces included), generated rather than listed.
WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _ranges(chars: str) -> str:
    """The ascending ``chars`` as ranges of a pattern's character class, which is tested faster than a list."""
    starts = [c for c in chars if chr(ord(c) - 1) not in chars]
    ends = [c for c in chars if chr(ord(c) + 1) not in chars]
    return "".join(f"\\u{ord(a):04x}-\\u{ord(b):04x}" for a, b in zip(starts, ends))


_SPACE = f"[{_ranges(WHITESPACE)}]*+"
# Decimal or exponent notation, e.g. 2.7, -3, .5, 1e1.
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def null_if_token(c: Column) -> Column:
    """NULL when the cell is one of the null-like tokens, the cell otherwise."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def _stripped_match(c: Column, pattern: str) -> Column:
    """The text without outer white space if all of it matches ``pattern``, else ''.

    It names ``c`` only once, so Spark doesn't trim a cell several times to check and convert it.
    """
    return F.regexp_extract(c, rf"\A{_SPACE}({pattern}){_SPACE}\z", 1)


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap``, a new word starts after any non-letter, so
    ``o'neil`` becomes ``O'Neil`` and ``mary-jane`` becomes ``Mary-Jane``.
    """
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    capitalised = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(p.substr(F.lit(1), F.lit(1))), F.lower(p.substr(F.lit(2), F.length(p)))),
        ).otherwise(p),
    )
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def iso_date(c: Column) -> Column:
    """Stripped text of the form YYYY-MM-DD naming a real day, else NULL."""
    return _stripped_match(c, _ISO_DATE).try_cast("date")


def number(c: Column) -> Column:
    """Stripped text in decimal or exponent notation as a double, else NULL."""
    return _stripped_match(c, _NUMBER).try_cast("double")


def decimal_number(c: Column, precision: int, scale: int) -> Column:
    """Stripped numeric text as a decimal rounded half away from zero, else NULL."""
    exact = _stripped_match(c, _NUMBER).try_cast("decimal(38,12)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def round_half_even_cents(x: Column) -> Column:
    """Round a double to 2 places half to even on its binary value: rint(100x)/100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def timestamp_literal(ts) -> Column:
    """A wall-clock timestamp without time zone, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero on the decimal value of ``x``."""
    return F.round(x.cast("decimal(38,12)"), places)
