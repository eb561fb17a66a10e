"""Column expressions used by the cleansing, check and report jobs.

Every function returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them needs a shuffle.
"""

from sprocket.functions.dates import int_to_date, months_between_dates
from sprocket.functions.measures import repaired_price, repaired_sales
from sprocket.functions.text import (
    COUNTRY_SYNONYMS,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    fold,
    remove_separator,
    standardize_values,
    strip_prefix,
    text_length,
    trim_spaces,
)

__all__ = [
    "COUNTRY_SYNONYMS",
    "ERP_GENDER_CODES",
    "GENDER_CODES",
    "MARITAL_CODES",
    "PRODUCT_LINE_CODES",
    "decode_codes",
    "fold",
    "int_to_date",
    "months_between_dates",
    "remove_separator",
    "repaired_price",
    "repaired_sales",
    "standardize_values",
    "strip_prefix",
    "text_length",
    "trim_spaces",
]
