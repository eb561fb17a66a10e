"""Text rules of the warehouse.

The source systems compare text without regard to case or trailing spaces, so
keys, classes and joins compare on ``fold(c)``. Values are stored unchanged.
Trimming removes the ordinary space U+0020 only; tabs and non-breaking spaces
are data and stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprocket.settings import UNKNOWN

# Marital status codes of the CRM customer extract -> label.
MARITAL_CODES = {"M": "Married", "S": "Single"}

# Gender codes of the CRM customer extract -> label (spelled-out words are not codes here).
GENDER_CODES = {"F": "Female", "M": "Male"}

# Product line codes of the CRM product extract -> label.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Gender values of the ERP demographics extract -> label.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country codes of the ERP location extract -> country name; other values pass through.
COUNTRY_SYNONYMS = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison form of a text value: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends."""
    return F.trim(_col(c))


def text_length(c: str | Column) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.length(F.rtrim(_col(c)))


def _lookup(key: Column, mapping: dict[str, str]) -> Column | None:
    """A CASE chain of ``key`` over the mapping, grouped by label; NULL when nothing matches."""
    out = None
    labels: dict[str, list[str]] = {}
    for code, label in mapping.items():
        labels.setdefault(label, []).append(code)
    for label, codes in labels.items():
        cond = key.isin(*codes) if len(codes) > 1 else key == codes[0]
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def decode_codes(c: str | Column, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and look up a label; anything else, NULL included, becomes ``default``."""
    return _lookup(F.upper(trim_spaces(c)), mapping).otherwise(F.lit(default))


def standardize_values(c: str | Column, synonyms: dict[str, str], blank: str = UNKNOWN) -> Column:
    """Expand synonyms (compared ignoring case); blank or NULL becomes ``blank``;
    any other value passes through trimmed."""
    t = trim_spaces(c)
    return _lookup(F.upper(t), synonyms).otherwise(F.coalesce(F.nullif(t, F.lit("")), F.lit(blank)))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Drop a leading ``prefix`` matched in any case; other values stay unchanged."""
    col = _col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(col, 1, n)) == prefix.upper(), col.substr(F.lit(n + 1), F.length(col))
    ).otherwise(col)


def remove_separator(c: str | Column, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))
