"""Scalar column functions used by the inspection jobs."""

from vendorwatch.functions.expressions import (
    DEFECT_LABELS,
    UNICODE_WHITESPACE,
    concat_key,
    concat_strict,
    days_since,
    map_result,
    mask_when,
    month_of,
    month_start_date,
    normalize_defect_code,
    normalize_disposition,
    normalize_key,
    not_in,
    not_matching,
    pad_item,
    remove_literal,
    starts_with,
    strip_whitespace,
)

__all__ = [
    "DEFECT_LABELS",
    "UNICODE_WHITESPACE",
    "concat_key",
    "concat_strict",
    "days_since",
    "map_result",
    "mask_when",
    "month_of",
    "month_start_date",
    "normalize_defect_code",
    "normalize_disposition",
    "normalize_key",
    "not_in",
    "not_matching",
    "pad_item",
    "remove_literal",
    "starts_with",
    "strip_whitespace",
]
