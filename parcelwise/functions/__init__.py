"""Column-level expressions built from Spark's built-in functions (JVM side, codegen friendly)."""

from parcelwise.functions.dates import month_start, next_month_number, parse_issue_date
from parcelwise.functions.numbers import parse_currency, parse_decimal, parse_integral
from parcelwise.functions.text import normalize_headers, normalize_key, rename_columns, strip_space
from parcelwise.functions.transforms import back_transform, log1p_clipped, missing_flag

__all__ = [
    "back_transform",
    "log1p_clipped",
    "missing_flag",
    "month_start",
    "next_month_number",
    "normalize_headers",
    "normalize_key",
    "parse_currency",
    "parse_decimal",
    "parse_integral",
    "parse_issue_date",
    "rename_columns",
    "strip_space",
]
