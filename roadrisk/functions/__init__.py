"""Column-expression helpers: text cleaning, lenient parsing, bins and shares."""

from roadrisk.functions.text import clean_text, slug, strip_accents
from roadrisk.functions.parse import (
    parse_count,
    parse_date,
    parse_decimal,
    parse_id,
    parse_time,
)
from roadrisk.functions.measures import (
    label_order,
    mean2,
    pct_true,
)

__all__ = [
    "clean_text",
    "slug",
    "strip_accents",
    "parse_count",
    "parse_date",
    "parse_decimal",
    "parse_id",
    "parse_time",
    "label_order",
    "mean2",
    "pct_true",
]
