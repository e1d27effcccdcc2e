"""Reusable Column expressions."""

from lodgeflow.functions.columns import (
    archive_slug,
    bed_label,
    bed_type,
    coerce_bed_flags,
    discount_percentage,
    normalize_property_type,
    overall_status,
    parse_date,
    percent,
    product_id,
    pyround,
    r2,
    risk_level,
)

__all__ = [
    "archive_slug",
    "bed_label",
    "bed_type",
    "coerce_bed_flags",
    "discount_percentage",
    "normalize_property_type",
    "overall_status",
    "parse_date",
    "percent",
    "product_id",
    "pyround",
    "r2",
    "risk_level",
]
