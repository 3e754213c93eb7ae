"""Column expressions shared by every job: money, flags, dates, text, distance.

All are built from Spark SQL functions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in the scraped files (matched exactly, case included).
MISSING_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null"]

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Puerta del Sol, the city centre used by the distance feature (latitude, longitude).
CITY_CENTER = (40.4168, -3.7038)

EARTH_RADIUS_KM = 6371.0

DEFAULT_AS_OF = "2025-07-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """Price text with every '$', ',' and '€' removed and white space trimmed."""
    stripped = F.regexp_replace(_col(c), "[$,€]", "")
    return F.regexp_replace(stripped, r"^\s+|\s+$", "")


def money_is_missing(c: Column | str) -> Column:
    """True when the price text means "no price" (null, empty or a missing token)."""
    t = money_text(c)
    return t.isNull() | (t == "") | t.isin(MISSING_TOKENS)


def money_is_malformed(c: Column | str) -> Column:
    """True when price text is present but not a decimal number."""
    t = money_text(c)
    return (~money_is_missing(c)) & (~t.rlike(_DECIMAL))


def parse_money(c: Column | str) -> Column:
    """Parse price text such as '$1,250.00' or '€85.00' to a double.

    Missing tokens and any text that is not a decimal number give null.
    """
    t = money_text(c)
    return F.when(money_is_missing(c) | ~t.rlike(_DECIMAL), F.lit(None).cast("double")) \
        .otherwise(t.cast("double"))


def flag_to_int(c: Column | str) -> Column:
    """'t' → 1, 'f' → 0, anything else (null included) → null."""
    c = _col(c)
    return F.when(c == "t", F.lit(1)).when(c == "f", F.lit(0)).otherwise(F.lit(None).cast("int"))


def parse_date(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' text to a date; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def as_of_date(as_of: str | _dt.date | None = None) -> Column:
    return F.lit(str(as_of or DEFAULT_AS_OF)).cast("date")


def days_since(c: Column | str, as_of: str | _dt.date | None = None) -> Column:
    """Whole days from the date ``c`` to ``as_of``; negative for later dates."""
    return F.datediff(as_of_date(as_of), _col(c))


def text_length(c: Column | str) -> Column:
    """Length of the text in Unicode code points (an emoji counts as one)."""
    return F.length(_col(c))


def haversine_km(lat1: Column | str | float, lon1: Column | str | float,
                 lat2: Column | str | float, lon2: Column | str | float) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``a`` above 1 (rounding) counts as 1; a null input gives null.
    """
    def c(x):
        return F.lit(float(x)) if isinstance(x, (int, float)) else _col(x)
    p1, p2 = F.radians(c(lat1)), F.radians(c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(c(lon2)) - F.radians(c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def clean_text(c: Column | str) -> Column:
    """Normalise free text: null → '', lower case, drop punctuation, then digits.

    Punctuation is every character that is neither a Unicode word character
    (letter, digit, underscore) nor white space; white space is left alone.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    no_punct = F.regexp_replace(lowered, r"(?U)[^\p{L}\p{N}_\s]", "")
    return F.regexp_replace(no_punct, r"\p{Nd}", "")


def assign_split(id_col: Column | str, seed: int = 42, test_share: float = 0.2) -> Column:
    """'test' or 'train' for a row, from the MD5 of '<seed>:<id>'.

    The first 8 hex digits of the digest, read as an unsigned number, put the
    row in the test split when below ``test_share · 2³²``. The split of a row
    depends on nothing but its id, so it is stable across runs, partitionings
    and feature sets.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.when(bucket < F.lit(float(test_share) * 2 ** 32), F.lit("test")).otherwise(F.lit("train"))
