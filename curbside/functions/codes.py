"""Code canonicalisation and sentinel handling as Column expressions.

Lookups are literal maps and `isin` lists, which Catalyst folds into constant
hash sets, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions import lookups as L


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(d.items())])


def to_bigint_or_zero(c) -> Column:
    """The integer a string spells, or 0 when it is null or not an integer.

    Surrounding spaces and a sign are allowed; decimals, words and values
    beyond BIGINT are not integers.
    """
    col = _col(c)
    parsed = F.when(col.rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(col).try_cast("bigint"))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def nullify_values(c, values) -> Column:
    """Null where the value is one of the sentinels, otherwise the value."""
    col = _col(c)
    return F.when(~col.isin(list(values)), col)


def county_map() -> dict:
    return {s: code for code, spellings in L.COUNTY_SPELLINGS.items() for s in spellings}


def canonical_county(c, unknown: str = "keep") -> Column:
    """Map violation-county spellings to borough codes NY, BX, K, Q, R.

    `unknown='keep'` passes unlisted spellings through unchanged and nulls the
    known no-borough spellings; `unknown='null'` nulls everything unlisted.
    """
    col = _col(c)
    code = F.try_element_at(_map(county_map()), col)
    if unknown == "null":
        return code
    if unknown != "keep":
        raise ValueError("unknown must be 'keep' or 'null'")
    return F.when(code.isNotNull(), code).when(~col.isin(L.COUNTY_NO_BOROUGH), col)


def borough_code_to_digit(c) -> Column:
    """Ticket borough code (NY, BX, K, Q, R) to its digit 1..5."""
    return F.try_element_at(_map({v: k for k, v in L.BOROUGH_DIGIT_TO_CODE.items()}), _col(c))


def borough_digit_to_code(c) -> Column:
    """Borough digit (integer or digit text, `4.0` allowed) to its ticket code."""
    digit = _col(c).cast("string").try_cast("double").try_cast("int")
    return F.try_element_at(_map(L.BOROUGH_DIGIT_TO_CODE), digit)


def borough_name_to_digit(c) -> Column:
    """Borough name in any case, surrounding spaces ignored, to its digit."""
    return F.try_element_at(_map(L.BOROUGH_NAME_TO_DIGIT), F.lower(F.trim(_col(c))))


def school_letter_to_digit(c) -> Column:
    return F.try_element_at(_map(L.SCHOOL_LETTER_TO_DIGIT), _col(c))


def weather_slug_to_code(c) -> Column:
    return F.try_element_at(_map(L.WEATHER_SLUG_TO_CODE), _col(c))


def first_street_code(c1, c2, c3) -> Column:
    """First non-zero of three street-code slots, otherwise null."""
    return F.coalesce(*[F.nullif(_col(c), F.lit(0)) for c in (c1, c2, c3)])


def valid_vehicle_year(c, max_year: int = L.MAX_VEHICLE_YEAR) -> Column:
    col = _col(c)
    return F.when((col != 0) & (col <= max_year), col)


def keep_allowed(c, codes, other=None) -> Column:
    """The value when it is an allowed code, otherwise `other` (null by default)."""
    col = _col(c)
    kept = F.when(col.isin(list(codes)), col)
    return kept if other is None else F.coalesce(kept, F.lit(other))


def clean_plate_id(c) -> Column:
    """Upper-cased plate; null unless 5 to 8 letters or digits, and null for BLANKPLATE."""
    up = F.upper(_col(c))
    return F.when(up.rlike(r"^[A-Z0-9]{5,8}\z") & (up != "BLANKPLATE"), up)


def pad_day_mask(c) -> Column:
    """Seven-day mask: null to empty, spaces to B, right-padded with B to 7; never truncated."""
    x = F.translate(F.coalesce(_col(c), F.lit("")), " ", "B")
    return F.rpad(x, F.greatest(F.length(x), F.lit(7)), F.lit("B"))


def unregistered_flag(c) -> Column:
    """True only when the raw value is the string '0'; null is false."""
    return _col(c).eqNullSafe(F.lit("0"))


def strip_leading_zeros(c) -> Column:
    return F.regexp_replace(_col(c), r"^0+", "")


# Borough spelled in each form, in digit order 1..5.
BOROUGH_FORMS = {
    "digit": [1, 2, 3, 4, 5],
    "code": ["NY", "BX", "K", "Q", "R"],
    "name": ["Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island"],
    "letter": ["M", "X", "K", "Q", "R"],
    "slug": ["manhattan", "bronx", "brooklyn", "queens", "staten_island"],
}


def recode_borough(c, src: str, dst: str) -> Column:
    """Convert a borough between forms: `digit`, `code`, `name`, `letter` or `slug`.

    Names match case-insensitively with surrounding spaces ignored; digits may
    be written as text such as `4.0`. Unknown values give null.
    """
    col = _col(c)
    if src == "digit":
        col = col.cast("string").try_cast("double").try_cast("int")
    elif src == "name":
        col = F.lower(F.trim(col))
    keys = [k.lower() if src == "name" else k for k in BOROUGH_FORMS[src]]
    return F.try_element_at(_map(dict(zip(keys, BOROUGH_FORMS[dst]))), col)
