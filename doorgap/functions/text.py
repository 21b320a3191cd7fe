"""Text cleaning and address-key expressions.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered street rewrites applied after upper-casing: (search, replacement).
# They are plain substring replacements with no word boundaries.
STREET_RULES: tuple[tuple[str, str], ...] = (
    ("COUNTY ROAD", "CR"),
    ("STATE ROAD", "SR"),
    ("RANCH ROAD", "RR"),
    ("HIGHWAY", "HWY"),
    ("MC ", "MC"),
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """Null text read as the empty string."""
    return F.coalesce(col_(c), F.lit(""))


def squeeze_spaces(c: Column | str) -> Column:
    """Turn each run of spaces into one space; no trimming."""
    return F.regexp_replace(col_(c), " {2,}", " ")


def standardize(c: Column | str, rules=STREET_RULES) -> Column:
    """Upper-case, apply the ordered substring rules, squeeze spaces."""
    out = F.upper(col_(c))
    for search, repl in rules:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return squeeze_spaces(out)


def join_parts(*parts: Column | str) -> Column:
    """Join parts with single spaces, nulls read as ''; blanks keep their space."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(blank(p))
    return F.concat(*pieces)


def address_key(number, street, postcode, rules=STREET_RULES) -> Column:
    """'number street postcode', standardized."""
    return standardize(join_parts(number, street, postcode), rules)


def pad_precinct(c: Column | str, width: int = 4) -> Column:
    """Left-pad with '0' to at least ``width`` characters; longer text is kept."""
    c = blank(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def street_line(key: Column | str) -> Column:
    """All but the last 6 characters of 'street zip' ('' when shorter)."""
    key = col_(key)
    return F.left(key, F.greatest(F.length(key) - 6, F.lit(0)))


def zip_part(key: Column | str) -> Column:
    """The last 5 characters (the whole text when shorter)."""
    return F.right(col_(key), F.lit(5))
